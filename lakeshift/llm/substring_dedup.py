"""Remove passages of words that a text with a smaller id has too, by prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.repeats import Keep, Windows, repeated_spans
from lakeshift.llm.textarrays import Texts, ngram_hashes, slices, window_starts

#: Words of a prefix, from the shortest on; a suffix goes by the first that is rare enough.
_PREFIXES = (1, 2, 4)
_BINS = 4096


class SuffixGroups:
    """Deals suffixes to subtrees of at most about ``capacity`` suffixes by prefixes of varying length.

    ``counts`` has the number of suffixes of each prefix length and bin of prefixes.  A bin
    too large for one subtree is dealt by longer prefixes; what is still too large after the
    longest by the whole window, whose copies share a node and so a group.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        self.group = np.full(counts.shape, -1, dtype=np.int64)
        group, held = 0, 0
        for level, row in enumerate(counts.tolist()):
            for b, n in enumerate(row):
                if n <= capacity:
                    if held + n > capacity:
                        group, held = group + 1, 0
                    self.group[level, b], held = group, held + n
        self.split = np.maximum(1, -(-counts[-1] // capacity))
        self.base = group + 1 + np.cumsum(self.split) - self.split

    def of(self, words: np.ndarray, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(at), -1, dtype=np.int64)
        left = np.arange(len(at))
        for level, length in enumerate(_PREFIXES):
            b = prefix_bins(words, at[left], length)
            out[left] = self.group[level, b]
            deeper = out[left] < 0
            left, b = left[deeper], b[deeper]
        out[left] = self.base[b] + (keys[left] % self.split[b].astype(np.uint64)).astype(np.int64)
        return out


def prefix_bins(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return (ngram_hashes(words, at, length) >> np.uint64(52)).astype(np.int64)


def _suffixes(part: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, and the suffixes of at least ``length`` words."""
    texts = Texts(part.column("text"))
    starts, ends, first = texts.words()
    return texts.hashes(starts, ends), first, window_starts(first, length)


def suffix_groups(docs: DataFrame, length: int, capacity: int) -> SuffixGroups:
    """Count all suffixes by prefix; 12,288 counts reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_PREFIXES), _BINS), dtype=np.int64)
        for part in slices(batches):
            words, _, at = _suffixes(part, length)
            for level, n in enumerate(_PREFIXES):
                counts[level] += np.bincount(prefix_bins(words, at, min(n, length)), minlength=_BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], ["bin", "n"])

    total = docs.select("doc_id", "text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(_PREFIXES) * _BINS, dtype=np.int64)
    for r in total.collect():
        counts[r.bin] = r.n
    return SuffixGroups(counts.reshape(len(_PREFIXES), _BINS), capacity)


def repeated_passages(docs: DataFrame, length: int = 13, capacity: int = 2_000_000) -> DataFrame:
    """Spans of words that repeat ``length`` or more words of a text with a smaller ``doc_id``.

    Every suffix of every text belongs to the subtree of its prefix.  Of a subtree only the
    nodes ``length`` words deep are built, each named by a hash of its path: what lies
    deeper can't cover other words.  A node reached from several texts is a repeat, and
    overlapping repeats merge into maximal ones.

    Returns ``doc_id``, ``starts`` and ``ends`` (in words) for texts that have such spans.
    """
    groups = docs.sparkSession.sparkContext.broadcast(suffix_groups(docs, length, capacity))  # under 1 MB

    def windows(part: pa.RecordBatch) -> Windows:
        words, first, at = _suffixes(part, length)
        keys = ngram_hashes(words, at, length)
        return Windows(first, at, keys, groups.value.of(words, at, keys))

    return repeated_spans(docs.select("doc_id", "text"), windows, length, Keep.FIRST_TEXT)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the spans found for the text, in lists of lists (null: none)."""
    found = spans.groupBy(F.col("doc_id").alias("_id")).agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    return docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove the words of passages that a text with a smaller ``doc_id`` has too.

    Words are runs without white space, compared byte by byte (through 64-bit hashes).
    Passages are judged on the texts as given, so a passage stays in the text with the
    smallest id, as often as it comes there.  Null and empty texts have no words; rows
    with one ``doc_id`` count as one text, and rows without one lose nothing.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words left, joined by
    single spaces.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_passages(docs.where("doc_id is not null"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_words, n_removed, left = [], [], []
            for text, starts, ends in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if starts:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, np.minimum(starts, len(words)), 1)
                    np.add.at(edge, np.minimum(ends, len(words)), -1)
                    stay = np.cumsum(edge[:-1]) == 0
                    words = [w for w, s in zip(words, stay.tolist()) if s]
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return with_spans(docs, spans).mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of the words left."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
