"""Find windows of text that occur more than once in a corpus, given a hash of each window.

Tasks work on blocks of whole texts.  A block settles repeats among its own texts and
sends one copy of each window to the group its window belongs to; groups settle repeats
between blocks and send back positions.  A window that a third of all texts share thus
costs its group one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshift.llm.textarrays import repeated, slices

_BLOCK_BYTES = 16 << 20


class Keep(Enum):
    """Which copies of a repeated window stay."""

    FIRST_TEXT = "all copies in the text with the smallest doc_id"
    FIRST = "the copy that comes first by doc_id and position"
    NONE = "no copy"


class Windows(NamedTuple):
    """Windows of some texts: the first position of each text and the end, then, for each
    window, its position, hash and group."""

    first: np.ndarray
    at: np.ndarray
    keys: np.ndarray
    groups: np.ndarray


def pack_ints(values: np.ndarray) -> bytes:
    """Small numbers in a byte each; 255 stands for 255 and more to come."""
    more, rest = np.divmod(values.astype(np.int64), 255)
    ends = np.cumsum(more + 1) - 1
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 255, dtype=np.uint8)
    out[ends] = rest
    return out.tobytes()


def unpack_ints(data: bytes) -> np.ndarray:
    read = np.frombuffer(data, np.uint8)
    return np.diff(np.cumsum(read, dtype=np.int64)[read < 255], prepend=0)


def _steps(at: np.ndarray) -> bytes:
    return pack_ints(np.diff(at, prepend=0))


def _settled(keys: np.ndarray, rank: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
    """Which windows go, and which have to stand for their copies elsewhere.

    ``rank`` orders the texts; windows come in order of position within each text.
    """
    gone, stands = np.zeros(len(keys), dtype=bool), np.ones(len(keys), dtype=bool)
    some = np.flatnonzero(repeated(keys))
    some = some[np.lexsort((some, rank[some], keys[some]))]
    if len(some):
        head = np.concatenate(([True], keys[some[1:]] != keys[some[:-1]]))
        least = rank[some[head]][np.cumsum(head) - 1]
        if keep is Keep.FIRST_TEXT:
            gone[some] = rank[some] > least
            stands[some] = ~gone[some]
        else:
            gone[some] = ~head | (keep is Keep.NONE)
            stands[some] = head
    return gone, stands


def repeated_spans(docs: DataFrame, windows: Callable[[pa.RecordBatch], Windows], length: int, keep: Keep) -> DataFrame:
    """Spans of each text covered by repeated windows of ``length`` positions.

    ``windows`` computes a slice's windows; equal hashes mean equal windows, and equal
    windows must get the same group.  Returns ``doc_id``, ``starts`` and ``ends`` (merged,
    in order) for the texts that have any.  Rows with one ``doc_id`` may come as several rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = StructType.fromDDL(f"part long, block long, keys binary, steps binary, ids array<{id_type}>, counts binary")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            held.append((part.column("doc_id"), windows(part)))
            size += part.nbytes
            if size >= _BLOCK_BYTES:
                yield from rows(held)
                held, size = [], 0
        if held:
            yield from rows(held)

    def rows(held: list[tuple[pa.Array, Windows]]) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays([i for i, _ in held])
        offsets = np.cumsum([0, *(w.first[-1] for _, w in held)])
        first = np.concatenate([w.first[:-1] + o for (_, w), o in zip(held, offsets)])
        at = np.concatenate([w.at + o for (_, w), o in zip(held, offsets)])
        keys, groups = (np.concatenate([w[i] for _, w in held]) for i in (2, 3))
        held.clear()
        text = np.searchsorted(first, at, side="right") - 1
        rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        gone, stands = _settled(keys, rank[text], keep)
        # The same texts give the same name when a lost task runs again.
        block = xxhash.xxh3_64_intdigest(repr(ids.to_pylist()).encode()) >> 1
        out = [(-1 - block % 1024, block, None, _steps(at[gone]), ids.to_pylist(), pack_ints(np.diff(first, prepend=0)))]
        order = np.flatnonzero(stands)
        order = order[np.argsort(groups[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            some = order[a:b]
            owners, counts = np.unique(text[some], return_counts=True)
            out.append((int(groups[some[0]]), block, keys[some].tobytes(), _steps(at[some]),
                        ids.take(pa.array(owners)).to_pylist(), pack_ints(counts)))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(ids.type), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], sent.names)

    def settle(group: pa.Table) -> pa.Table:
        """Positions that repeat a window of another block; what blocks settled passes through."""
        if group.column("part")[0].as_py() < 0:
            return group.select(["block", "steps", "ids", "counts"])
        blocks = group.column("block").to_pylist()
        keys = [np.frombuffer(k, np.uint64) for k in group.column("keys").to_pylist()]
        ids = pa.concat_arrays([c.flatten() for c in group.column("ids").chunks]).to_numpy(zero_copy_only=False)
        rank = np.unique(ids, return_inverse=True)[1]
        counts = np.concatenate([unpack_ints(c) for c in group.column("counts").to_pylist()])
        gone, _ = _settled(np.concatenate(keys), np.repeat(rank, counts), keep)
        bounds = np.cumsum([0, *map(len, keys)])
        steps = [_steps(np.cumsum(unpack_ints(s))[gone[a:b]])
                 for s, a, b in zip(group.column("steps").to_pylist(), bounds, bounds[1:])]
        none = [None] * len(blocks)
        return pa.table([pa.array(c, group.schema.field(n).type) for c, n in
                         ((blocks, "block"), (steps, "steps"), (none, "ids"), (none, "counts"))],
                        names=["block", "steps", "ids", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        """Spans by text, from everything that came back to a block."""
        texts = group.filter(group.column("ids").is_valid()).slice(0, 1)
        ids = texts.column("ids").combine_chunks().flatten()
        first = np.cumsum(unpack_ints(texts.column("counts")[0].as_py()))
        at = np.unique(np.concatenate([np.cumsum(unpack_ints(s)) for s in group.column("steps").to_pylist()]))
        text = np.searchsorted(first, at, side="right") - 1
        # A span ends where the next window begins beyond it, or in another text.
        new = np.ones(len(at), dtype=bool)
        new[1:] = (at[1:] > at[:-1] + length) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(at))[: len(heads)] - 1
        owner = text[heads]
        own, begin = np.unique(owner, return_index=True)
        offsets = pa.array(np.append(begin, len(heads)), pa.int32())
        starts, ends = at[heads] - first[owner], at[tails] + length - first[owner]
        return pa.table([ids.take(pa.array(own)), pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int32())),
                         pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32()))], names=["doc_id", "starts", "ends"])

    back = f"block long, steps binary, ids array<{id_type}>, counts binary"
    return (docs.mapInArrow(send, sent).groupBy("part").applyInArrow(settle, back)
            .groupBy("block").applyInArrow(merge, f"doc_id {id_type}, starts array<int>, ends array<int>"))
