"""A wavelet matrix: a sequence of numbers kept as bit planes that can be searched without unpacking it.

Plane by plane, from the highest bit down, the sequence is split stably into
numbers with a 0 and numbers with a 1.  Counting the ones before a place (rank)
leads down from a place to its number, and finding the k-th one (select) leads
back up from a number to its places.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class WaveletMatrix:
    """``length`` numbers as ``planes``: one row of 64-bit words per bit, highest bit first."""

    def __init__(self, length: int, planes: np.ndarray):
        self.length, self.planes = length, planes
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def of(cls, numbers: np.ndarray) -> WaveletMatrix:
        """Build the planes of an array of numbers that are not negative."""
        top = int(numbers.max()).bit_length() if len(numbers) else 0
        rest = numbers.astype(np.uint16 if top <= 16 else np.uint32)
        split = np.empty_like(rest)
        planes = np.zeros((max(top, 1), len(rest) // 64 + 1), np.uint64)
        for row, bit in enumerate(range(len(planes) - 1, -1, -1)):
            ones = rest & rest.dtype.type(1 << bit) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[row].view(np.uint8)[:len(packed)] = packed
            zeros = len(rest) - np.count_nonzero(ones)
            np.compress(~ones, rest, out=split[:zeros])
            np.compress(ones, rest, out=split[zeros:])
            rest, split = split, rest
        return cls(len(rest), planes)

    @classmethod
    def from_bytes(cls, length: int, data: bytes) -> WaveletMatrix:
        return cls(length, np.frombuffer(data, np.uint64).reshape(-1, length // 64 + 1))

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    def rank(self, row: int, at: np.ndarray) -> np.ndarray:
        """Ones in a plane before each place."""
        word = at >> 6
        below = (ONE << (at & 63).astype(np.uint64)) - ONE
        return self.before[row, word] + np.bitwise_count(self.planes[row, word] & below)

    def select(self, row: int, bit: int, k: np.ndarray) -> np.ndarray:
        """Place of the ``k``-th (from 0) ``bit`` in a plane."""
        before = self.before[row] if bit else np.arange(self.before.shape[1]) * 64 - self.before[row]
        word = np.searchsorted(before, k, side="right") - 1
        bits = self.planes[row, word] if bit else ~self.planes[row, word]
        left, at = k - before[word], np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = (ONE << (at + step).astype(np.uint64)) - ONE
            at += step * (np.bitwise_count(bits & below) <= left)
        return word * 64 + at

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for row in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[row].view(np.uint8), count=self.length, bitorder="little").astype(bool)
            merged, zeros = np.empty_like(out), self.zeros[row]
            np.place(merged, ~ones, out[:zeros])
            np.place(merged, ones, out[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - row)))
            out = merged
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        places, out = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for row in range(len(self.planes)):
            ones = self.rank(row, places)
            set_here = self.rank(row, places + 1) > ones
            places = np.where(set_here, self.zeros[row] + ones, places - ones)
            out = out << 1 | set_here
        return out

    def _range(self, number: int) -> tuple[int, int]:
        """Where the last plane keeps the copies of a number."""
        if number < 0 or number >> len(self.planes):
            return 0, 0
        span = np.array([0, self.length])
        for row in range(len(self.planes)):
            ones = self.rank(row, span)
            span = self.zeros[row] + ones if number >> (len(self.planes) - 1 - row) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, number: int) -> int:
        """How often a number occurs."""
        first, last = self._range(number)
        return last - first

    def places(self, number: int) -> np.ndarray:
        """Every place of a number, ascending."""
        at = np.arange(*self._range(number))
        for row in range(len(self.planes) - 1, -1, -1):
            bit = number >> (len(self.planes) - 1 - row) & 1
            at = self.select(row, bit, at - self.zeros[row] if bit else at)
        return at
