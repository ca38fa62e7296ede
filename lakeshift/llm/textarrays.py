"""Numpy views of a batch of texts: words, lines and hashes without a Python loop per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes that separate words: space and the controls tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_LONG_WORD = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Texts:
    """The UTF-8 bytes of a batch of texts, each followed by one line feed; null reads as empty."""

    def __init__(self, column: pa.Array):
        filled = pc.fill_null(column.cast(pa.large_string()), "")
        ended = pc.binary_join_element_wise(filled, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
        _, offsets, data = ended.buffers()
        bounds = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
        self.bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        #: Start of each text, and the end of the last.
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of the first word of each text."""
        space = SPACE[self.bytes]
        turns = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            turns = np.concatenate(([0], turns))
        starts, ends = turns[0::2], turns[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (without its line feed), and each text's first line."""
        ends = np.flatnonzero(self.bytes == 0x0A)
        starts = np.concatenate(([0], ends[:-1] + 1))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes in every batch."""
        padded = np.concatenate((self.bytes, np.zeros(8, np.uint8)))
        eights = np.ndarray((len(self.bytes) + 1,), np.dtype("<u8"), padded, strides=(1,))
        size = ends - starts
        out = mix(size.astype(np.uint64) + _STEP)
        rest = np.flatnonzero((size > 0) & (size <= _LONG_WORD))
        at = starts[rest]
        left = size[rest]
        while len(rest):
            out[rest] = mix((out[rest] ^ (eights[at] & _MASKS[np.minimum(left, 8)])) + _STEP)
            more = left > 8
            rest, at, left = rest[more], at[more] + 8, left[more] - 8
        for i in np.flatnonzero(size > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.bytes[starts[i] : ends[i]])
        return out


def ngram_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive word hashes that begin at each position of ``at``."""
    out = words[at]
    for j in range(1, n):
        out *= _STEP
        out += words[at + j]
    return mix(out)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions at which a run of ``n`` symbols fits inside its own text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= n)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    out = np.zeros(len(keys), dtype=bool)
    if len(twice):
        top = np.uint64(48)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[twice >> top] = True
        some = np.flatnonzero(maybe[keys >> top])
        place = np.minimum(np.searchsorted(twice, keys[some]), len(twice) - 1)
        out[some[twice[place] == keys[some]]] = True
    return out


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mark the ``length`` positions from each start on, over ``total`` positions."""
    edge = np.zeros(total + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + length, total), -1)
    return np.cumsum(edge[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text, given each text's first position and the end."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return running[first[1:]] - running[first[:-1]]


def map_texts(docs: DataFrame, columns: str, fn: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Run ``fn`` over slices of the texts; it returns one value a text for each of ``columns`` (DDL)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, {columns}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *fn(part)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
