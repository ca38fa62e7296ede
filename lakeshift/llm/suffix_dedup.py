"""Remove long byte strings that occur more than once in a corpus.

A string of ``length`` bytes at one place has an earlier copy if, with all suffixes in
order, the nearest one from an earlier place shares ``length`` bytes with it.  Only that
threshold matters, so suffixes are put in order by a hash of their first ``length`` bytes,
and only where a copy is possible: each string is filed under the least hash among its
short substrings, which every copy shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.repeats import Keep, Windows, repeated_spans
from lakeshift.llm.textarrays import Texts, mix, slices
from lakeshift.session import shared_dir

_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_GROUP_WINDOWS = 2_000_000


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` (8 or more) bytes that begin at each byte, by doubling."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    out, width = _BYTE[data], 1
    while width < length:
        step = min(width, length - width)  # the last two halves may overlap
        out = out[:-step] * np.uint64(pow(_BASE, width, 1 << 64)) + out[step:]
        width += step
        if width == 8:
            out = mix(out)
    return out


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring strings that share their anchor, the short substring of least hash.

    An anchor has a third of the strings' length: shorter ones recur more often where no
    whole string does, longer ones make more runs.
    Returns ``anchor`` (its hash), ``region`` (hash of all bytes of the run), ``doc_id``,
    ``start`` (byte) and ``strings`` (how many begin in the run).
    """
    id_type, anchor = docs.schema["doc_id"].dataType.simpleString(), length // 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1 << 20):
            texts = Texts(part.column("text"))
            short = _string_hashes(texts.bytes, anchor)
            if len(texts.bytes) <= length:
                continue
            least = _sliding_minimum(short, length - anchor + 1)
            turn = np.ones(len(least), dtype=bool)
            turn[1:] = (least[1:] != least[:-1]) | (short[: len(least) - 1] == least[:-1])
            turn[texts.bounds[:-1][texts.bounds[:-1] < len(turn)]] = True
            starts = np.flatnonzero(turn)
            text = np.searchsorted(texts.bounds, starts, side="right") - 1
            last = np.minimum(np.append(starts[1:], len(least)) - 1, texts.bounds[text + 1] - 1 - length)
            fits = starts <= last
            starts, last, text = starts[fits], last[fits], text[fits]
            raw, digest = memoryview(texts.bytes), xxhash.xxh3_64_intdigest
            region = np.array([digest(raw[a : b + length]) for a, b in zip(starts.tolist(), last.tolist())], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[starts].view(np.int64)), pa.array(region.view(np.int64)),
                 part.column("doc_id").take(pa.array(text)), pa.array((starts - texts.bounds[text]).astype(np.int32)),
                 pa.array((last - starts + 1).astype(np.int32))], ["anchor", "region", "doc_id", "start", "strings"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"anchor long, region long, doc_id {id_type}, start int, strings int")


def _marked_runs(docs: DataFrame, length: int, keep: Keep) -> DataFrame:
    """Runs that have a copy as a whole, and runs whose strings must be compared one by one, by text."""
    runs = anchored_runs(docs, length)  # a row for each 130 bytes or so: cheaper to find twice than to store
    place = F.struct("doc_id", "start")
    kinds = runs.groupBy("anchor", "region").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("runs")).where("runs > 1")
    kinds = kinds.join(shared.select("anchor", "kinds"), "anchor")
    first = place == F.col("first")
    whole = (F.col("copies") > 1) & (F.lit(keep is Keep.NONE) | ~first)
    # Among equal runs, the first stands for all when strings are compared.
    single = (F.col("kinds") > 1) & first
    return (runs.join(kinds, ["anchor", "region"]).select("doc_id", "start", "strings", whole.alias("whole"), single.alias("single"))
            .where("whole or single").groupBy(F.col("doc_id").alias("_id"))
            .agg(F.collect_list(F.struct("start", "strings", "whole", "single")).alias("runs")))


def _flat_runs(part: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row number and fields of every run in a slice."""
    runs = part.column("runs")
    counts = np.array([0 if r is None else r for r in pc.list_value_length(runs).to_pylist()], dtype=np.int64)
    flat = runs.flatten()
    return np.repeat(np.arange(len(counts)), counts), {
        f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}


def remove_repeated_strings(docs: DataFrame, length: int = 400, keep: Keep = Keep.FIRST) -> DataFrame:
    """Remove each byte inside a string of ``length`` UTF-8 bytes that occurs elsewhere too.

    ``Keep.FIRST`` leaves the copy that comes first by ``doc_id`` and position;
    ``Keep.NONE`` removes every copy.  Strings lie within one text, may overlap, and are
    judged on the texts as given.  Null, empty and short texts lose nothing; rows with one
    ``doc_id`` count as one text, and rows without one lose nothing.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the bytes left, which may begin or end inside a character.
    """
    if length < 24:
        raise ValueError("length must be 24 at least")
    shared_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked_runs = _marked_runs(docs.where("doc_id is not null"), length, keep).checkpoint()  # a few bytes a run
    single = F.filter("runs", lambda r: r["single"])
    total = marked_runs.agg(F.sum(F.aggregate(single, F.lit(0).cast("long"), lambda n, r: n + r["strings"]))).first()[0] or 0
    groups = np.uint64(total // _GROUP_WINDOWS + 1)
    marked = docs.select("doc_id", "text").join(marked_runs, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def windows(part: pa.RecordBatch) -> Windows:
        text, runs = _flat_runs(part)
        texts = Texts(part.column("text"))
        some = runs["single"].astype(bool)
        starts, n = texts.bounds[text[some]] + runs["start"][some], runs["strings"][some].astype(np.int64)
        at = np.sort(np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum()))
        keys = mix(_string_hashes(texts.bytes, length)[at]) if len(at) else np.zeros(0, dtype=np.uint64)
        return Windows(texts.bounds, at, keys, (keys % groups).astype(np.int64))

    spans = repeated_spans(marked, windows, length, keep).groupBy(F.col("doc_id").alias("_id")).agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            text, runs = _flat_runs(part)
            whole = runs["whole"].astype(bool)
            begin = texts.bounds[text[whole]] + runs["start"][whole]
            edge = np.zeros(len(texts.bytes) + 1, dtype=np.int32)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + runs["strings"][whole] - 1 + length, -1)
            for column, step in (("starts", 1), ("ends", -1)):
                found = part.column(column)
                n = [0 if x is None else x for x in pc.list_value_length(found).to_pylist()]
                np.add.at(edge, np.repeat(texts.bounds[:-1], n) + found.flatten().to_numpy(zero_copy_only=False), step)
            gone = np.cumsum(edge[:-1]) > 0
            head = gone & ~np.concatenate(([False], gone[:-1]))
            bounds = texts.bounds
            n_gone, n_heads = (np.concatenate(([0], np.cumsum(x, dtype=np.int64))) for x in (gone, head))
            stay = ~gone
            stay[bounds[1:] - 1] = False  # the line feeds that Texts adds
            kept = texts.bytes[stay]
            ends = np.concatenate(([0], np.cumsum(stay, dtype=np.int64)))[bounds]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds) - 1), pa.array(np.diff(n_gone[bounds])), pa.array(np.diff(n_heads[bounds])),
                 pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(kept)])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document with all copies gone, and a digest of the bytes left."""
    found = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"), keep=Keep.NONE)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
