"""Repetition rules: how much of a text lies in n-grams and lines that it repeats."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import Texts, covered, map_texts, mix, ngram_hashes, repeated, sums, window_starts

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's word characters that may lie in repeated units.

    ``ngram_chars`` maps an n-gram length to its limit; ``line_chars`` is the limit
    for lines equal to an earlier line.
    """

    ngram_chars: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    line_chars: float = 0.20
    min_words: int = 50
    max_repeat_word_percent: int = 50


def repetition_coverage(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Measure each text's repetition and judge it by ``limits``; one row per input row.

    Words are runs without white space, lines are cut at line feeds, and both are
    compared inside their own text only, by 64-bit rolling hashes.  A null, empty or
    blank text has zero in every count and fails for having too few words.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in repeated 3-word windows), ``dup_line_chars`` and
    ``dup_ngram_chars`` (the largest share over its limit's n-gram length, 0 to 1),
    ``base_failed`` (too short or mostly repeated 3-word windows) and ``kept``.
    """
    lengths = sorted(limits.ngram_chars)

    def measure(part: pa.RecordBatch) -> list[pa.Array]:
        texts = Texts(part.column("text"))
        starts, ends, first = texts.words()
        n_words = np.diff(first)
        characters = np.concatenate(([0], np.cumsum((texts.bytes & 0xC0) != 0x80, dtype=np.int64)))
        chars = characters[ends] - characters[starts]
        word_chars = sums(chars, first)
        symbols = np.searchsorted(np.flatnonzero(_SYMBOL[texts.bytes]), texts.bounds)

        # Lines: the later copies of a line, among the lines that hold a word.
        line_starts, line_ends, first_line = texts.lines()
        line_words = np.searchsorted(starts, np.concatenate((line_starts, texts.bounds[-1:])))
        filled = np.flatnonzero(np.diff(line_words))
        line_text = np.repeat(np.arange(len(texts)), np.diff(first_line))[filled]
        keys = texts.hashes(line_starts[filled], line_ends[filled]) ^ mix(line_text.astype(np.uint64))
        later = np.ones(len(filled), dtype=bool)
        later[np.unique(keys, return_index=True)[1]] = False
        later_text = line_text[later]
        running = np.concatenate(([0], np.cumsum(chars)))
        size = running[line_words[filled[later] + 1]] - running[line_words[filled[later]]]
        n_dup_lines = np.bincount(later_text, minlength=len(texts))
        dup_line_chars = np.bincount(later_text, weights=size, minlength=len(texts))

        # N-grams: a repeated n-gram begins with a repeated shorter one, so each length
        # only looks at the starts that the one before it left.
        words = texts.hashes(starts, ends)
        word_text = np.repeat(np.arange(len(texts)), n_words)
        last = np.repeat(first[1:], n_words)
        at, shares = window_starts(first, 3), np.zeros(len(texts))
        over = np.zeros(len(texts), dtype=bool)
        repeat_words = np.zeros(len(texts), dtype=np.int64)
        for n in (3, *lengths):
            at = at[last[at] - at >= n]
            at = at[repeated(ngram_hashes(words, at, n) ^ mix(word_text[at].astype(np.uint64)))]
            inside = covered(at, n, len(words))
            if n == 3:
                repeat_words = sums(inside, first)
            if n in limits.ngram_chars:
                share = sums(np.where(inside, chars, 0), first) / np.maximum(word_chars, 1)
                shares = np.maximum(shares, share)
                over |= share > limits.ngram_chars[n]

        failed = (n_words < limits.min_words) | (100 * repeat_words > limits.max_repeat_word_percent * n_words)
        line_share = dup_line_chars / np.maximum(word_chars, 1)
        kept = ~failed & ~over & (line_share <= limits.line_chars)
        counts = (n_words, word_chars, np.diff(symbols), n_dup_lines, repeat_words)
        return [*(pa.array(c, pa.int64()) for c in counts), pa.array(line_share), pa.array(shares),
                pa.array(failed), pa.array(kept)]

    if lengths and lengths[0] < 3:
        raise ValueError("n-gram lengths start at 3")
    return map_texts(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                           "dup_line_chars double, dup_ngram_chars double, base_failed boolean, kept boolean", measure)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repetition_coverage(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("dup_line_chars", 6).alias("dup_line_chars"), F.round("dup_ngram_chars", 6).alias("dup_ngram_chars"))
