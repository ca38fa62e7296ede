"""A wavelet matrix: a sequence of numbers as bit-planes that can be searched as they lie.

Plane k holds bit k of every number, from the highest bit down.  After each plane the
numbers with a 0 move before those with a 1, each in their old order, so the numbers that
share their leading bits lie together.  Ones counted at every 512th place let ``rank`` look
at one small stretch of a plane, whatever the length of the sequence.
"""

from __future__ import annotations

import numpy as np

_STRETCH = 512


class WaveletMatrix:
    """Numbers from 0 to 2^bits - 1, in about ``bits`` bits each."""

    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        #: ``planes[k]`` has eight places a byte; ``ones[k][i]`` counts the ones before place 512 * i.
        self.n, self.planes, self.ones = n, planes, ones
        self.bits = len(planes)
        self.zeros = [n - int(total) for total in ones[:, -1]] if self.bits else []

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """Build the planes of ``values``, an array of unsigned integers."""
        n, stretches = len(values), -(-len(values) // _STRETCH)
        planes = np.zeros((bits, stretches * _STRETCH // 8), dtype=np.uint8)
        ones = np.zeros((bits, stretches + 1), dtype=np.uint32)
        for k in range(bits):
            bit = values & values.dtype.type(1 << (bits - 1 - k)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[k, : len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[k]).reshape(-1, _STRETCH // 8).sum(axis=1, dtype=np.uint32), out=ones[k, 1:])
            values = np.concatenate((values.compress(~bit), values.compress(bit)))
        return cls(n, planes, ones)

    def __len__(self) -> int:
        return self.n

    def _rank(self, k: int, at: int) -> int:
        """Ones of plane ``k`` before place ``at``."""
        stretch = at // _STRETCH
        first, end = stretch * _STRETCH // 8, at // 8
        count = int(self.ones[k, stretch]) + int(np.bitwise_count(self.planes[k, first:end]).sum())
        return count + (int(self.planes[k, end]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else count

    def _place(self, k: int, bit: int, nth: int) -> int:
        """Place in plane ``k`` of the ``nth`` (from 0) one or zero."""
        starts = self.ones[k].astype(np.int64)
        if not bit:
            starts = np.arange(len(starts), dtype=np.int64) * _STRETCH - starts
        stretch = int(np.searchsorted(starts, nth, side="right")) - 1
        first = stretch * _STRETCH // 8
        found = np.unpackbits(self.planes[k, first : first + _STRETCH // 8], bitorder="little") == bit
        return stretch * _STRETCH + int(np.flatnonzero(found)[nth - starts[stretch]])

    def __getitem__(self, at: int) -> int:
        """The number at a place."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for k in range(self.bits):
            before = self._rank(k, at)
            bit = int(self.planes[k, at // 8]) >> at % 8 & 1
            at = self.zeros[k] + before if bit else at - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` between two places lie after the last plane."""
        if value >> self.bits:
            return 0, 0
        for k in range(self.bits):
            a, b = self._rank(k, start), self._rank(k, end)
            if value >> (self.bits - 1 - k) & 1:
                start, end = self.zeros[k] + a, self.zeros[k] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` up to, not including, ``end``."""
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def find(self, value: int, nth: int = 0) -> int:
        """Place of the ``nth`` occurrence of ``value``, counted from 0; -1 if there are fewer."""
        start, end = self._range(value, 0, self.n)
        if not 0 <= nth < end - start:
            return -1
        at = start + nth
        for k in reversed(range(self.bits)):
            bit = value >> (self.bits - 1 - k) & 1
            at = self._place(k, bit, at - self.zeros[k] if bit else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, dtype=np.uint16 if self.bits <= 16 else np.uint32)
        for k in reversed(range(self.bits)):
            bit = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            moved, out = out, np.empty_like(out)
            out[np.flatnonzero(~bit)] = moved[: self.zeros[k]]
            out[np.flatnonzero(bit)] = moved[self.zeros[k] :] | out.dtype.type(1 << (self.bits - 1 - k))
        return out
