"""Find phrases whose words occur together more often than chance would have it.

A sample of the texts proposes which phrases are frequent.  A pass over all texts then
counts these exactly, and with them the border: every phrase whose first and last parts are
both proposed.  If a counted phrase turns out frequent that nobody proposed, longer ones may
have been left out, so further passes count what the new phrases open up, until none does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.repeats import pack_ints, unpack_ints
from lakeshift.llm.sketches import KeyTable, count_keys, surely_rare
from lakeshift.llm.textarrays import Texts, mix, slices
from lakeshift.session import run_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_KEYS = 3 << 20
_RANGE_BYTES = 8 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True


class _Phrases:
    """Keys of all phrases in a slice of texts.

    ``keys[n][i]`` stands for the n words from word i on, and ``fits[n][i]`` says whether
    they lie in one piece of text.  Equal phrases of different languages have different keys.
    """

    def __init__(self, part: pa.RecordBatch, longest: int):
        texts = Texts(part.column("text"))
        raw = texts.bytes.copy()
        raw[(raw >= 0x41) & (raw <= 0x5A)] += 0x20
        texts.bytes = self.bytes = raw
        apart = _APART[raw]
        turns = np.flatnonzero(np.concatenate(([not apart[0]], apart[1:] != apart[:-1])))
        self.starts, self.ends = turns[0::2], turns[1::2]
        piece = np.searchsorted(np.flatnonzero(_BREAK[raw]), self.starts)
        langs = part.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang_keys = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in self.langs], dtype=np.uint64)
        counts = np.diff(np.searchsorted(self.starts, texts.bounds))
        self.lang = np.repeat(langs.indices.to_numpy(), counts)
        words = mix(texts.hashes(self.starts, self.ends) ^ self.lang_keys[self.lang])
        self.keys, self.fits, chain = [words], [np.ones(len(words), dtype=bool)], words
        for n in range(1, longest):
            chain = chain[:-1] * _STEP + words[n:]
            self.keys.append(mix(chain))
            self.fits.append(piece[n:] == piece[: len(piece) - n])
        self.keys.insert(0, self.lang_keys)
        self.fits.insert(0, np.ones(len(self.langs), dtype=bool))

    def counted(self, n: int, shorter: np.ndarray | None) -> np.ndarray:
        """Phrases of ``n`` words whose two parts of ``n - 1`` words are proposed."""
        return self.fits[n] if n == 1 else self.fits[n] & shorter[:-1] & shorter[1:]


def _known(some: np.ndarray, keys: np.ndarray, table: KeyTable) -> np.ndarray:
    """Those of some phrases that the table proposes."""
    at = np.flatnonzero(some)
    out = np.zeros(len(some), dtype=bool)
    out[at[table.may_have(keys[at])]] = True
    return out


def _counts(texts: DataFrame, tables: list[KeyTable], longest: int, at_least: int, size: int) -> DataFrame:
    """Phrases that occur ``at_least`` times, of those that the last table opens up and no earlier one did.

    Columns are ``words``, ``key`` and ``n``.  With the first table come all single words,
    and for 0 words the number of words of each language.  Keys travel in ranges, whose number
    grows with ``size``, the bytes of all texts; a common phrase costs its range one entry a block.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tables)  # each of 32 MB at most, a few at most
    bits = max(size // _RANGE_BYTES, 1).bit_length()

    def summed(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for words, keys in enumerate(held):
            if keys:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                keys.clear()
                part = (key >> np.uint64(64 - bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                spans = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(spans), words, np.int32)), pa.array(part[cuts[:-1]]),
                     pa.array([key[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([pack_ints(n[a:b]) for a, b in spans], pa.binary())], ["words", "part", "keys", "counts"])

    def add(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words = group[0].as_py()
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()])
        counts = np.concatenate([unpack_ints(c) for c in table.column("counts").to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        n = np.add.reduceat(counts[order], first)
        some = n >= (at_least if words else 0)
        return pa.table({"words": pa.array(np.full(some.sum(), words, np.int32)), "key": keys[first][some].view(np.int64), "n": n[some]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [[] for _ in range(longest + 1)], 0
        for part in slices(batches):
            found = _Phrases(part, longest)
            new, before = [np.False_] * (longest + 1), [np.False_] * (longest + 1)
            for table in shared.value:
                known = None
                for n in range(1, longest + 1):
                    some = found.counted(n, known)
                    new[n], before[n] = some & ~before[n], some | before[n]
                    known = _known(some, found.keys[n], table) if n < longest else None
            if len(shared.value) == 1:
                held[0].append(found.lang_keys[found.lang])
            for n in range(1, longest + 1):
                held[n].append(found.keys[n][new[n]])
                size += len(held[n][-1])
            if size >= _BLOCK_KEYS:
                yield from summed(held)
                held, size = [[] for _ in range(longest + 1)], 0
        yield from summed(held)

    return (texts.mapInArrow(count, "words int, part long, keys binary, counts binary")
            .groupBy("words", "part").applyInArrow(add, "words int, key long, n long"))


def frequent_phrases(texts: DataFrame, folder: str, at_least: int, longest: int, sample: float) -> DataFrame:
    """Exact counts (``words``, ``key``, ``n``) of all phrases that occur ``at_least`` times, kept under ``folder``.

    ``texts`` has ``lang`` and ``text``.  For 0 words, ``n`` counts all words of a language.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def parts_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(iter([batch])):
            phrases = _Phrases(part, longest - 1)
            yield from (phrases.keys[n][phrases.fits[n]] for n in range(1, longest))

    # A phrase is proposed from a third of the occurrences that the sample should have on.
    tables = [count_keys(texts.sample(sample, seed=1), max(2, int(at_least * sample / 3)), int(size * sample / 2), parts_of)]
    while True:
        done = f"{folder}/pass-{len(tables)}"
        _counts(texts, tables, longest, at_least, size).write.parquet(done)
        found = spark.read.parquet(*(f"{folder}/pass-{i}" for i in range(1, len(tables) + 1)))
        parts = f"words between 1 and {longest - 1}"
        if spark.read.parquet(done).where(parts).where(surely_rare(spark, tables[-1])("key")).isEmpty():
            return found
        tables.append(count_keys(found.where(parts).select("key"), 1, found.count()))


def _spelled(texts: DataFrame, wanted: DataFrame, longest: int) -> DataFrame:
    """Language and words of each wanted phrase that the texts have, and the keys on both sides of each cut."""
    table = texts.sparkSession.sparkContext.broadcast(count_keys(wanted.select("key"), 1, wanted.count()))
    names = ["key", "lang", "lang_key", "phrase", "firsts", "rests"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8 << 20):
            found = _Phrases(part, longest)
            raw = found.bytes.tobytes()
            for n in range(2, longest + 1):
                at = np.flatnonzero(_known(found.fits[n], found.keys[n], table.value))
                key, once = np.unique(found.keys[n][at], return_index=True)
                at = at[once]
                spans = zip(found.starts[at].tolist(), found.ends[at + n - 1].tolist())
                phrases = [b" ".join(raw[a:b].split()).decode() for a, b in spans]
                firsts = np.stack([found.keys[k][at] for k in range(1, n)], axis=1)
                rests = np.stack([found.keys[n - k][at + k] for k in range(1, n)], axis=1)
                offsets = pa.array(np.arange(len(at) + 1) * (n - 1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(found.langs, pa.string()).take(pa.array(found.lang[at])),
                     pa.array(found.lang_keys[found.lang[at]].view(np.int64)), pa.array(phrases, pa.string()),
                     *(pa.ListArray.from_arrays(offsets, pa.array(p.ravel().view(np.int64))) for p in (firsts, rests))], names)

    return (texts.mapInArrow(spell, "key long, lang string, lang_key long, phrase string, firsts array<long>, rests array<long>")
            .join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"]))


def collocations(docs: DataFrame, at_least: int = 100, longest: int = 5, top: int = 2000, sample: float = 0.125) -> DataFrame:
    """The phrases of each language whose weakest joint is the strongest.

    ``docs`` has ``text`` and ``lang`` (null counts as ``und``); a null text is empty.  A to Z
    are lower-cased.  Pieces end at line breaks and at ``.,;:!?``, words at spaces and tabs.
    Phrases of 2 to ``longest`` words that occur ``at_least`` times (``a``; overlaps count)
    are cut after each word: with ``l`` and ``r`` occurrences of the two parts, among ``n``
    words of the language, a cut scores 1000 * a * n / (l * r), rounded down.  The lowest score
    counts, the earliest cut among equals.  A phrase that occurs only inside a longer one is left out.

    Returns each language's first ``top`` by score, then ``a``, then the phrase's bytes:
    ``lang, rank, phrase, a, l, r, n, score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    folder = run_dir(docs.sparkSession, "phrases")
    frequent = frequent_phrases(texts, folder, at_least, longest, sample)
    # A few texts hold most of the phrases, so only the others are looked for in all texts.
    wanted = frequent.where("words > 1")
    _spelled(texts.sample(sample / 4, seed=2), wanted, longest).write.parquet(f"{folder}/spelled/1")
    rest = wanted.join(docs.sparkSession.read.parquet(f"{folder}/spelled/1"), "key", "left_anti")
    _spelled(texts, rest, longest).write.parquet(f"{folder}/spelled/2")
    counts = frequent.where("words > 0").select("key", "n")
    phrases = docs.sparkSession.read.parquet(f"{folder}/spelled/1", f"{folder}/spelled/2").join(counts.withColumnRenamed("n", "a"), "key")
    cuts = (phrases.select("key", "a", "lang_key", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"), F.size("firsts").alias("joints"))
            .select("key", "a", "lang_key", "cut", "joints", F.col("parts.firsts").alias("first"), F.col("parts.rests").alias("rest"))
            .join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
            .join(frequent.where("words = 0").select(F.col("key").alias("lang_key"), F.col("n").alias("total")), "lang_key"))
    # What lies in a longer phrase that is as frequent also lies in one a single word longer.
    inside = (cuts.where("cut = joints - 1 and l = a and joints > 1").select(F.col("first").alias("key"))
              .union(cuts.where("cut = 0 and r = a and joints > 1").select("rest")))
    whole = "decimal(19, 0)"
    score = F.expr(f"(1000 * (cast(a as {whole}) * cast(total as {whole}))) div (cast(l as {whole}) * cast(r as {whole}))")
    weakest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("weakest"))
    scored = (phrases.select("key", "lang", "phrase", "a").join(inside, "key", "left_anti").join(weakest, "key")
              .select("key", "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score"))
    best = (F.desc("score"), F.desc("a"), "phrase")
    # A common language is first ranked in parts, so that no task sorts all of its phrases.
    in_part = F.row_number().over(Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return (scored.withColumn("place", in_part).where(F.col("place") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
