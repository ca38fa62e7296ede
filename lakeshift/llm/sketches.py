"""Count-min tables: a summary of 64-bit keys, bounded in size, that every task can hold.

A key's count is never estimated too low.  Tasks count their own keys, Spark adds the
counts up by segments of the table, and one bit a cell reaches the driver: whether its
count is at least the number asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.textarrays import mix

_ROWS = 2
_SEGMENT = 1 << 16
_BLOCK_KEYS = 1 << 20
#: 2 x 2^27 cells of one bit are 32 MB, the most that is ever broadcast.
_MAX_BITS = 27


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(keys + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2**64)) >> np.uint64(64 - bits)


class KeyTable:
    """Keys counted often enough, and now and then a key that was not."""

    def __init__(self, planes: np.ndarray, bits: int):
        self.planes, self.bits = planes, bits

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """False only where a key's true count is below the number asked for."""
        found = np.ones(len(keys), dtype=bool)
        for row in range(_ROWS):
            cell = _cells(keys, row, self.bits)
            found &= (self.planes[row][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found


def _first_column(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch.column(0).to_numpy().view(np.uint64)


def count_keys(rows: DataFrame, times: int, expected: int,
               keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]] = _first_column) -> KeyTable:
    """The keys that occur at least ``times`` times.

    Keys are the first column, of type long without nulls, or what ``keys_of`` makes of a batch.

    The table has about eight cells for each of the ``expected`` keys, up to 32 MB in all.
    Beyond that it lets more rare keys pass, so use it only to leave work out.
    """
    bits = int(np.clip(np.ceil(np.log2(8 * max(expected, 1))), 16, _MAX_BITS))

    def tally(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        block = np.concatenate(held)
        for row in range(_ROWS):
            cell = np.sort(_cells(block, row, bits))
            cell = cell[np.concatenate((np.ones(min(times, len(cell)), dtype=bool), cell[times:] != cell[:-times]))]
            segment = (cell // _SEGMENT).astype(np.int64)
            offset = (cell % _SEGMENT).astype(np.uint16)
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(segment)) + 1, [len(cell)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array((segment[cuts[:-1]] * _ROWS + row).astype(np.int32)),
                 pa.array([offset[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["segment", "cells"])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= _BLOCK_KEYS:
                    yield from tally(held)
                    held, n = [], 0
        if n:
            yield from tally(held)

    def add(segment: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SEGMENT, dtype=np.int64)
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                counts += np.bincount(np.frombuffer(cells, np.uint16), minlength=_SEGMENT)
        full = np.packbits(counts >= times, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([segment[0].as_py()], pa.int32()), pa.array([full])], ["segment", "full"])

    found = (rows.mapInArrow(local, "segment int, cells binary")
             .groupBy("segment").applyInArrow(add, "segment int, full binary"))
    planes = np.zeros((_ROWS, (1 << bits) // 8), dtype=np.uint8)
    for segment, full in found.collect():  # bounded by the size of the table
        at = segment // _ROWS * (_SEGMENT // 8)
        planes[segment % _ROWS, at : at + _SEGMENT // 8] = np.frombuffer(full, np.uint8)
    return KeyTable(planes, bits)


def surely_rare(spark: SparkSession, table: KeyTable) -> Callable[[str], Column]:
    """A column function: whether the table proves that a key occurs less often than asked for."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def rare(keys: pa.Array) -> pa.Array:
        return pa.array(~shared.value.may_have(keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return rare
