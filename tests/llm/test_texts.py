"""Operators that look at one text at a time, the packer and the whole pipeline."""

import base64
import bz2
import gzip
import itertools
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeshift.llm import decontamination, language_id, packing, quality, secret_scan, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition(docs, by_id, nothing):
    found = {r.doc_id: r for r in quality.repetition_coverage(docs).collect()}
    assert found.keys() == by_id.keys()
    for i, text in by_id.items():
        words, r = WORD.findall(text or ""), found[i]
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        for n in (3, 5, 10):
            count = Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
            inside = {k + j for k in range(len(words) - n + 1) if count[tuple(words[k : k + n])] > 1 for j in range(n)}
            if n == 3:
                assert r.n_repeat_words == len(inside)
            else:
                assert r.dup_ngram_chars >= sum(len(words[k]) for k in inside) / max(1, r.word_chars) - 1e-9
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.repetition_coverage(nothing).count() == 0


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts(spark, docs, by_id, nothing, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = token_counts.token_counts(docs, model_file, limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "")) for i, t in by_id.items()}
    assert all(r.over_limit == (r.n_tokens > 100) and r.n_bytes == len((by_id[r.doc_id] or "").encode()) for r in found)
    odd = ["<s> </s> <unk>", "a▁b", "   lead", "trail   ", "f(x)==[1,2];", "don't.stop…»,", "\t\r\n\x00", "ﬁ ½ ①", "é कि", "....,,,,((((", "<0x0A>"]
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id int, text string")
    assert [r.n_tokens for r in token_counts.token_counts(table, model_file).orderBy("doc_id").collect()] == [
        len(library.encode(t)) for t in odd]
    assert token_counts.token_counts(nothing, model_file).count() == 0


def test_small_cache_counts_alike(model_file, texts):
    ranks = token_counts.piece_ranks(model_file)
    chunks = token_counts.chunk_pattern(ranks).findall(" ".join(t or "" for t in texts[:20]))
    small, large = token_counts.MergeCounter(ranks, 3), token_counts.MergeCounter(ranks)
    assert [small[c] for c in chunks] == [large[c] for c in chunks]


def test_secrets_in_layers():
    # All of these are made up for the test.
    plain = 'my password = "hunter2hunter"'
    nested = plain
    for wrap in (quote, lambda s: base64.b64encode(s.encode()).decode(),
                 lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
                 lambda s: "".join(f"\\u{ord(c):04x}" for c in s)):
        nested = wrap(nested)
        text = f"é before {nested} after"
        (kind, start, end, depth), = secret_scan.find_secrets(text)
        assert kind == "assign" and depth > 0 and 9 <= start < end <= 9 + len(nested)
    assert secret_scan.find_secrets(plain) == [("assign", 3, 28, 0)]
    assert secret_scan.find_secrets("AKIA" + "Q7" * 8 + " " + "0f" * 12 + " token:abc") == [("access", 0, 20, 0), ("hex", 21, 45, 0)]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == secret_scan.find_secrets("%25%32%35 %25") == []


def test_secrets_with_escaped_values():
    # Made up for the test.
    escaped = "".join(f"\\u{ord(c):04x}" for c in "hunter2")
    assert secret_scan.find_secrets(f'"password": "{escaped}" é') == [("assign", 1, 13 + len(escaped), 1)]
    assert secret_scan.find_secrets("é token = %68%75%6e%74%65%72 %") == [("assign", 2, 28, 1)]


def test_secrets_in_base64_of_any_shape():
    # Made up for the test.
    def encoded(data):
        return base64.b64encode(data).decode()

    short = encoded(b"token=abcdef")
    assert secret_scan.find_secrets(f"see {short}.") == [("assign", 4, 20, 1)]
    for before in ("https://example.com/", "a-", "in_", "x/yz/"):
        assert secret_scan.find_secrets(before + short + "/more") == [("assign", len(before), len(before) + 16, 1)]
    noise = " ".join(str(i * i) for i in range(400))
    for data in (b"." * 50 + b"password=hunter2", gzip.compress(f"{noise} password=hunter2".encode())):
        for newline in ("\n", "\r\n", "\n    "):
            wrapped = newline.join(re.findall(".{1,76}", encoded(data)))
            (kind, start, end, depth), = secret_scan.find_secrets(f"begin:\n{wrapped}\nend")
            assert kind == "assign" and depth == 1 and 7 <= start < end <= 7 + len(wrapped) + 4


def test_secrets_anywhere_in_compressed_parts():
    # Made up for the test.
    late = "é" * 40_000 + " password=hunter2 " + "é" * 3000
    for data in (gzip.compress(late.encode()), bz2.compress(late.encode()), zlib.compress(late.encode()),
                 gzip.compress(b"first member, pass") + gzip.compress(b"word=hunter2"),
                 gzip.compress(gzip.compress(late.encode()))):
        text = base64.b64encode(data).decode()
        for piece in (5001, 1 << 20):
            assert [(x[0], x[3]) for x in secret_scan.find_secrets(text, piece=piece)] == [("assign", 1)]
    noise = random.Random(3).randbytes(30_000)
    inner = base64.b64encode(gzip.compress(noise + b" password=hunter2 ")).decode()
    text = base64.b64encode(gzip.compress(f"{'-' * 900}: {inner}".encode())).decode()
    assert [(x[0], x[3]) for x in secret_scan.find_secrets(text, piece=5001)] == [("assign", 2)]


def test_secret_table(docs, nothing):
    (found,) = secret_scan.scan_secrets(docs).where(F.size("secrets") > 0).select(F.inline("secrets")).collect()
    assert tuple(found) == ("hex", 0, 3000, 0)  # the text of 3,000 times "b"
    assert secret_scan.scan_secrets(nothing).count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_words", [200_000, 60])
def test_benchmark_matches(spark, docs, by_id, texts, nothing, part_words):
    rows = [(n, " ".join((texts[n] or "").split()[a : a + size])) for n, a, size in
            [(1, 0, 30), (2, 3, 12), (3, 1, 4), (4, 2, 10), (41, 5, 90), (5, 0, 1)]] + [(90, "na na na na na na na na na na na na"), (91, ""), (92, None), (1, "a b")]
    items = spark.createDataFrame(rows, "item_id int, text string")
    windows = {}
    for name, text in rows:
        words = plain_words(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(name))
    expected = {}
    for i, text in by_id.items():
        words, hit, found = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k : k + n])):
                    found |= names
                    hit |= set(range(k, k + n))
        expected[i] = (len(words), len(hit), sorted(found))
    result = decontamination.benchmark_matches(docs, items, part_words=part_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected
    cleaned = decontamination.remove_benchmark_passages(docs, items, part_words=part_words)
    assert cleaned.schema == docs.schema
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert left.keys() == {i for i, (n, hit, _) in expected.items() if hit <= 0.5 * n}
    for i, text in left.items():
        n, hit, _ = expected[i]
        assert text == by_id[i] if not hit else len(plain_words(text)) in range(n - hit - 1, n - hit + 1)
    assert decontamination.benchmark_matches(nothing, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages(spark, nothing):
    # Made-up "languages" with their own letters in common alphabets.
    def prose(letters, k):
        return " ".join("".join(p) for p in itertools.islice(itertools.permutations(letters, 4), k, k + 60))

    rows = [(i, prose(letters, i % 40), lang) for i in range(120) for lang, letters in [("abcdeno"[i % 3] * 2, ["abcdefgh", "efghijkl", "mnopqrab"][i % 3])]]
    learnt = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    a, b = prose("abcdefgh", 50), prose("mnopqrab", 50)
    odd = [(0, a), (1, b), (2, a + " " + b), (3, None), (4, ""), (5, "12 !? ²½"), (6, b * 20 + a)]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), learnt).collect()}
    assert [found[i].language for i in (0, 1, 3, 4, 5, 6)] == ["aa", "cc", "und", "und", "und", "cc"]
    assert sorted(found[2].languages) == ["aa", "cc"] and 0.4 < found[2].share < 0.6
    assert all(0 <= r.share <= 1 for r in found.values())
    table = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, language string")
    assert {r.doc_id for r in language_id.keep_identified(table, learnt).collect()} == {0, 1, 2, 6}
    unlearnt = language_id.learn_languages(nothing)
    assert {r.language for r in language_id.identify_languages(table, unlearnt).collect()} == {"und"}
    assert {r.doc_id for r in language_id.keep_identified(table, unlearnt).collect()} == {0, 1, 2, 6}
    foreign = spark.createDataFrame([(0, "zyxw vuts zywv " * 9), (1, a + " 12345 $$$ 67890" * 90)], "doc_id long, text string")
    assert [r.doc_id for r in language_id.keep_identified(foreign, learnt).collect()] == [1]


def test_bucket_lengths_are_optimal():
    histogram = {1: 5, 2: 9, 4: 1, 7: 3, 8: 8, 15: 2, 30: 1}

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= size) - size) for size, n in histogram.items())

    for k in range(1, 8):
        best = min(padding((*some, 30)) for some in itertools.combinations([1, 2, 4, 7, 8, 15], k - 1))
        assert padding(packing.bucket_lengths(histogram, k)) == best
    assert packing.bucket_lengths({}, 3) == []


def test_packing(docs, by_id, nothing):
    rows = packing.pack(docs, max_length=64, buckets=4, batch_tokens=256).collect()
    sizes = {i: len(re.findall(r"\w+|[^\w\s]", t or "")) for i, t in by_id.items() if (t or "").isascii()}
    pieces = {}
    for r in rows:
        assert 0 < r.n_tokens <= r.bucket_tokens <= 64
        pieces.setdefault(r.doc_id, []).append((r.start_token, r.start_token + r.n_tokens))
    for i, n in sizes.items():
        spans = sorted(pieces.get(i, []))
        assert [a for a, _ in spans] + [n] * bool(n) == [0] * bool(n) + [b for _, b in spans]
    batches = Counter((r.bucket_tokens, r.shard, r.batch) for r in rows)
    assert all(n * bucket <= 256 for (bucket, _, _), n in batches.items())
    assert len({(r.bucket_tokens, r.shard, r.batch, r.slot) for r in rows}) == len(rows)
    assert packing.pack(nothing).count() == 0


def test_packing_by_tokens(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["x7Qk" * 3000, "这是一个没有空格的句子" * 5, "Plain words, uncommonly tokenized."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = packing.pack_tokens(table, model_file).groupBy("doc_id").agg(F.sum("n_tokens"), F.max("n_tokens")).collect()
    assert {r[0]: r[1] for r in rows} == {i: len(library.encode(t)) for i, t in enumerate(texts)}
    assert all(r[2] <= 4096 for r in rows)


def test_pipeline(spark, workdir, docs, texts):
    import corpus_pipeline

    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("q", " ".join(texts[0].split()[:20]))], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, workdir)
        assert kept.columns == docs.columns and 0 < kept.count() <= before, name
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
