"""Remove passages of three lines or more that an earlier text, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import Texts, covered, ngram_hashes, slices, window_starts


def _filled_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line that holds a word, and each text's first one."""
    starts, ends, _ = texts.lines()
    words, _, _ = texts.words()
    held = np.diff(np.searchsorted(words, np.append(starts, texts.bounds[-1]))) > 0
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(starts, texts.bounds)


def line_windows(docs: DataFrame, lines: int = 3) -> DataFrame:
    """Every run of ``lines`` consecutive lines with a word: ``key`` (hash), ``doc_id`` and ``line``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            starts, ends, first = _filled_lines(texts)
            at = window_starts(first, lines)
            text = np.searchsorted(first, at, side="right") - 1
            keys = ngram_hashes(texts.hashes(starts, ends), at, lines)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(text)),
                 pa.array((at - first[text]).astype(np.int32))], ["key", "doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"key long, doc_id {id_type}, line int")


def remove_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """Remove each run of ``lines`` lines that occurs earlier, by smaller ``doc_id`` and then by line.

    Lines count if they hold a word, and are equal if their bytes are (by a 64-bit hash).
    Runs are judged on the texts as given; what overlapping runs cover goes as one
    passage, with its blank lines.  A text that loses every line with a word is dropped.
    Null, empty and shorter texts stay as they are, and so do rows without a ``doc_id``.
    Rows with one ``doc_id`` count as one text.  Keeps the columns of ``docs``.
    """
    windows = line_windows(docs.where("doc_id is not null"), lines)
    place = F.struct("doc_id", "line")
    first = windows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = (windows.join(first.select("key", "first"), "key").where(place != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))  # no more than the text has lines
             .select(F.col("doc_id").alias("_later_doc_id"), F.col("lines").alias("_later_lines")))
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = part.column("_later_lines").to_pylist()
            values, keep = part.column("text").to_pylist(), [True] * part.num_rows
            for i, at in enumerate(found):
                if at and values[i] is not None:
                    texts = Texts(pa.array([values[i]]))
                    starts, ends, _ = _filled_lines(texts)
                    gone = covered(np.array([a for a in at if a < len(starts)], dtype=np.int64), lines, len(starts))
                    keep[i] = not gone.all()
                    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                    raw, rest, done = texts.bytes.tobytes(), [], 0
                    for a, b in zip(turns[0::2], turns[1::2]):
                        rest.append(raw[done : starts[a]])
                        done = ends[b - 1] + 1
                    values[i] = b"".join([*rest, raw[done:-1]]).decode()
            columns = [pa.array(values, part.column("text").type) if f.name == "text" else part.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, schema.names).filter(pa.array(keep))

    return docs.join(later, docs["doc_id"] == later["_later_doc_id"], "left").drop("_later_doc_id").mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that keeps a line of its own, with the rest of its text."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
