import random
import re
from collections import Counter, defaultdict

import pytest

from lakeshift.llm.phrases import collocations, document_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, at_least=100, longest=5, top=2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p for p, a in found.items() if a >= at_least and len(p) > 1}
        inside = {q for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if found[q := p[i : i + n]] <= found[p]}
        ranked = []
        for p in frequent - inside:
            a = found[p]
            score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with fixed phrases, marks, tabs, empty and long texts."""
    rng = random.Random(5)
    words = ["Ab", "ab", "é", "É", "c-d", "x", "yy", "\x1c", "zebra"]
    fixed = ["new york city hall", "x  yy\tzebra", "one two three four five six", "aa aa aa aa"]

    def text(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(n)]
        return "".join(p + rng.choice([" ", " ", " ", " ", " ", ", ", ".\n", "\t", "\r"]) for p in parts)

    made = [(rng.choice(["en", "en", "en", "de", None, "und"]), text(rng.randint(0, 60))) for _ in range(300)]
    return made + [("en", text(20_000)), ("en", None), ("fr", ""), ("de", "..."), ("rare", "new york city hall"), made[0], made[0]]


@pytest.mark.parametrize(("at_least", "sample"), [(20, 0.125), (20, 0.0), (3, 0.5)])
def test_collocations_equal_brute_force(spark, rows, at_least, sample):
    """A small or empty sample proposes too little, so further passes have to find the rest."""
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, key int, phrase string")
    got = collocations(docs.repartition(5), at_least, top=40, sample=sample)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute_force(rows, at_least, top=40)


def test_score_beyond_64_bits(spark):
    """Counts are exact whole numbers, whatever their product."""
    parts = "select cast(4000000000000 as bigint) a, cast(9000000000001 as bigint) n, cast(5000000000000 as bigint) l"
    row = spark.sql(f"select (1000 * (cast(a as decimal(19, 0)) * cast(n as decimal(19, 0)))) div "
                    f"(cast(l as decimal(19, 0)) * cast(l as decimal(19, 0))) from ({parts})").first()
    assert row[0] == 1000 * 4000000000000 * 9000000000001 // 5000000000000**2


def test_no_texts(spark, nothing):
    assert collocations(nothing).collect() == []


def test_all_documents(spark, sf):
    rows = spark.read.parquet(f"{sf}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, document_phrases(spark, sf).collect())) == brute_force(rows)
