"""A wavelet matrix: a sequence of small integers stored as one bit-plane per
binary digit, with counts of ones that answer access, rank and select."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512


@dataclass
class WaveletMatrix:
    """``planes`` holds the packed bits, highest digit first; in each plane the
    sequence is ordered by the digits above it, zeros before ones. ``zeros`` is
    each plane's number of zeros, ``ones`` the ones before every block of
    BLOCK_BITS bits."""

    length: int
    planes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """From non-negative integers below 2^32; an empty sequence is allowed."""
        values = np.asarray(values)
        top = int(values.max()) if values.size else 0
        digits = max(1, top.bit_length())
        values = values.astype(np.uint16 if digits <= 16 else np.uint32)
        width = -(-max(1, len(values)) // BLOCK_BITS) * BLOCK_BITS // 8
        planes = np.zeros((digits, width), np.uint8)
        zeros = np.zeros(digits, np.int64)
        for row in range(digits):
            bits = (values >> (digits - 1 - row) & 1).astype(bool)
            packed = np.packbits(bits)
            planes[row, :len(packed)] = packed
            low = np.compress(~bits, values)
            zeros[row] = len(low)
            values = np.concatenate([low, np.compress(bits, values)])
        return cls(len(values), planes, zeros, cls._block_ones(planes))

    @staticmethod
    def _block_ones(planes: np.ndarray) -> np.ndarray:
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(
            len(planes), -1, BLOCK_BITS // 64).sum(axis=2, dtype=np.int64)
        return np.concatenate([np.zeros((len(planes), 1), np.int64),
                               counts.cumsum(axis=1)], axis=1)

    def _ones_before(self, row: int, position: int) -> int:
        block, rest = divmod(position, BLOCK_BITS)
        start = block * BLOCK_BITS // 8
        part = np.unpackbits(self.planes[row, start:start + -(-rest // 8)])[:rest]
        return int(self.ones[row, block]) + int(part.sum())

    def access(self, position: int) -> int:
        """The value at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for row in range(len(self.planes)):
            bit = self.planes[row, position >> 3] >> (7 - (position & 7)) & 1
            before = self._ones_before(row, position)
            position = int(self.zeros[row]) + before if bit else position - before
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` among the first ``end`` values lie
        after the last plane."""
        start, digits = 0, len(self.planes)
        if value < 0 or value >> digits:
            return 0, 0
        for row in range(digits):
            first, last = self._ones_before(row, start), self._ones_before(row, end)
            if value >> (digits - 1 - row) & 1:
                start, end = int(self.zeros[row]) + first, int(self.zeros[row]) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs, before position ``end`` if given."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def find(self, value: int, occurrence: int) -> int:
        """The position of a value's n-th occurrence, counted from 0."""
        start, stop = self._range(value, self.length)
        if not 0 <= occurrence < stop - start:
            raise IndexError(occurrence)
        position = start + occurrence
        for row in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - row) & 1
            nth = position - int(self.zeros[row]) if one else position
            position = self._select(row, one, nth)
        return position

    def _select(self, row: int, bit: int, nth: int) -> int:
        """The position of a plane's n-th one or zero."""
        before = self.ones[row]
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[row, start:start + BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        digits = len(self.planes)
        values = np.zeros(self.length, np.uint16 if digits <= 16 else np.uint32)
        for row in reversed(range(digits)):
            bits = np.unpackbits(self.planes[row], count=self.length).view(bool)
            zeros = int(self.zeros[row])
            values[zeros:] |= values.dtype.type(1 << (digits - 1 - row))
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:]
            values = above
        return values

    def to_bytes(self) -> tuple[int, bytes, bytes]:
        """Length, zeros and planes; the block counts are rebuilt on reading."""
        return self.length, self.zeros.tobytes(), self.planes.tobytes()

    @classmethod
    def from_bytes(cls, length: int, zeros: bytes, planes: bytes) -> WaveletMatrix:
        counts = np.frombuffer(zeros, np.int64)
        bits = np.frombuffer(planes, np.uint8).reshape(len(counts), -1)
        return cls(length, bits, counts, cls._block_ones(bits))
