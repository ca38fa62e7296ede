"""Group near-duplicate texts by the distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.components import connected_components
from lakeshift.llm.textarrays import map_texts
from lakeshift.session import shared_dir

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_LANES = np.uint64(0x0001000100010001)
_LANE_LIMIT = 65_535
_TILE = 256


def _shingles(text: str | None, size: int) -> list[bytes]:
    words = (text or "").encode().translate(_LOWER).split()
    joined = b" ".join(words)
    if len(words) <= size:
        return [joined] if words else []
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    return [joined[a : b - 1] for a, b in zip(starts, starts[size:])]


def _majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the bits set in more than half of its hashes.

    Bits are counted 16 places apart, four to a 64-bit sum, in runs short enough for them.
    """
    sizes = np.diff(first)
    runs = np.maximum(1, -(-sizes // _LANE_LIMIT))
    owner = np.repeat(np.arange(len(sizes)), runs)
    run = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = first[:-1][owner] + run * _LANE_LIMIT
    empty = sizes[owner] == 0
    out = np.zeros(len(sizes), dtype=np.uint64)
    hashes = np.append(hashes, np.uint64(0))  # where empty texts at the end begin
    for shift in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        for lane in range(4):
            count = ((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64)
            total = np.bincount(owner, weights=np.where(empty, 0, count), minlength=len(sizes))
            out |= (2 * total > sizes).astype(np.uint64) << np.uint64(shift + 16 * lane)
    return out


def simhash(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """A 64-bit fingerprint of each text's word shingles: ``doc_id`` and ``fingerprint``.

    Words are runs without white space, with A-Z in lower case.  Each shingle counts as
    often as it comes, by its XXH64 with seed 42; a bit is set if more than half of the
    hashes have it.  A text of fewer words is one shingle; without words (or null) it is 0.
    """
    def fingerprints(part: pa.RecordBatch) -> list[pa.Array]:
        found = [_shingles(text, shingle) for text in part.column("text").to_pylist()]
        digest = xxhash.xxh64_digest
        hashes = np.frombuffer(b"".join([digest(s, 42) for each in found for s in each]), ">u8").astype(np.uint64)
        first = np.concatenate(([0], np.cumsum([len(each) for each in found])))
        return [pa.array(_majorities(hashes, first).view(np.int64))]

    return map_texts(docs, "fingerprint long", fingerprints)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut only between cells."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if len(columns[0]):
            cut = np.searchsorted(columns[0], columns[0][-1])
            if cut:
                yield [c[:cut] for c in columns]
            held = [c[cut:] for c in columns]
    if held is not None and len(held[0]):
        yield held


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the linked rows; each row's parent becomes the first row of its set."""
    while True:
        high, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        apart = high != low
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (above := parent[parent]).tobytes() != parent.tobytes():
            parent = above


def _tile_links(cell: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by cell and number of set bits, the first row each is linked with, directly or not.

    Tiles of 256 rows are compared whole; a pair of tiles is skipped once the numbers of
    set bits differ by more than ``radius``, since the distance is at least as large.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    parent, held, n_held = np.arange(len(prints)), [], 0
    for i in range(0, len(prints), _TILE):
        last = min(i + _TILE, len(prints)) - 1
        for j in range(i, len(prints), _TILE):
            if j > i and (cell[j] != cell[last] or ones[j] - ones[last] > radius):
                break
            rows, others = slice(i, i + _TILE), slice(j, j + _TILE)
            near = np.bitwise_count(prints[rows, None] ^ prints[None, others]) <= radius
            near &= cell[rows, None] == cell[None, others]
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            new = (a < b) & (parent[a] != parent[b])
            held.append((a[new], b[new]))
            n_held += int(new.sum())
            if n_held > 200_000:
                parent, held, n_held = _joined(parent, *map(np.concatenate, zip(*held))), [], 0
    return _joined(parent, *map(np.concatenate, zip(*held))) if held else parent


def near_duplicate_groups(prints: DataFrame, radius: int = 3, blocks: int | None = None,
                          cell_rows: int = 16_384) -> DataFrame:
    """Components of texts whose fingerprints differ in ``radius`` bits or fewer, directly or by steps.

    Equal fingerprints are compared once.  Two fingerprints within ``radius`` bits agree in
    at least ``blocks - radius`` of ``blocks`` parts (default ``radius + 2``), so only those
    that agree in some choice of parts are compared, and none is missed.  Those of one
    choice form a cell; a cell of more than ``cell_rows`` is dealt out as pairs of smaller
    sets, so a large group of near copies is spread over many tasks.

    ``prints`` has ``doc_id`` and ``fingerprint``; returns both and ``component_id``, the
    smallest ``doc_id`` of the component.
    """
    blocks = blocks or radius + 2
    if not radius < blocks <= 64:
        raise ValueError("blocks must be more than radius, and 64 at most")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edge = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edge[i + 1]) - (1 << edge[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = distinct.select("fingerprint", "node", F.explode(cells).alias("cell"))
    large = keyed.groupBy("cell").count().where(F.col("count") > cell_rows)
    sets = F.coalesce(F.ceil(F.col("count") / cell_rows), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("sets"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sets") - 1),
                        lambda other: F.xxhash64("cell", F.least("own", other), F.greatest("own", other)))
    dealt = (keyed.join(large, "cell", "left").withColumn("sets", sets).withColumn("own", own)
             .select(F.explode(pairs).alias("cell"), "fingerprint", "node"))
    id_type = prints.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, prints, node in _whole_cells(batches):
            parent = _tile_links(cell, prints.view(np.uint64), radius)
            linked = np.flatnonzero(parent != np.arange(len(parent)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[parent[linked]])], ["a", "b"])

    links = (dealt.repartition("cell").sortWithinPartitions("cell", F.bit_count("fingerprint"))
             .mapInArrow(compare, f"a {id_type}, b {id_type}"))
    groups = distinct.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every text; see ``simhash`` and ``near_duplicate_groups``."""
    shared_dir(docs.sparkSession)
    return near_duplicate_groups(simhash(docs, shingle).checkpoint(), radius)


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep the text with the smallest ``doc_id`` of each near-duplicate group, and rows without an id."""
    others = near_duplicates(docs.where("doc_id is not null"), shingle, radius).where("doc_id != component_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
