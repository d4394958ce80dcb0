"""Elias-Fano coding of ascending integers: about 2 + log2(range / count) bits for each."""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE = 256  # one in so many upper parts has its bit position stored
_HEAD = "<qqqB"


class EliasFano:
    """Ascending 64-bit integers, each found without decoding those before it.

    The low bits of each value are stored as they are. The high bits are a row of ones, one for
    each value, with a zero wherever the high part grows by one; the i-th one gives them back.
    """

    def __init__(self, count: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.base, self.low_bits = count, base, low_bits
        self._low, self._high, self._samples = low, high, samples

    def __len__(self) -> int:
        return self.count

    @classmethod
    def encode(cls, values) -> EliasFano:
        """Encode ascending integers; equal neighbours are allowed."""
        values = np.asarray(values, np.int64)
        if len(values) and np.any(values[1:] < values[:-1]):
            raise ValueError("values must ascend")
        base = int(values[0]) if len(values) else 0
        span = int(values[-1]) - base if len(values) else 0
        low_bits = max(0, (span // max(len(values), 1)).bit_length() - 1)
        offsets = values.astype(np.uint64) - np.uint64(base % 2**64)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((offsets[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        bits[ones] = 1
        return cls(len(values), base, low_bits, low, np.packbits(bits, bitorder="little"), ones[::_SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self._samples[i // _SAMPLE])
        left = i % _SAMPLE + 1  # ones to pass, the sampled one included
        byte = at // 8
        counts = np.bitwise_count(self._high[byte : byte + 64])
        counts[0] = int(self._high[byte] >> (at % 8)).bit_count()
        while (passed := int(counts.sum())) < left:
            left -= passed
            byte += len(counts)
            counts = np.bitwise_count(self._high[byte : byte + 64])
        sums = np.cumsum(counts, dtype=np.int64)
        k = int(np.searchsorted(sums, left))
        left -= int(sums[k - 1]) if k else 0
        bits = np.flatnonzero(np.unpackbits(self._high[byte + k : byte + k + 1], bitorder="little"))
        if byte + k == at // 8:
            bits = bits[bits >= at % 8]
        one = (byte + k) * 8 + int(bits[left - 1])
        first = i * self.low_bits
        window = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        low = (window >> (first % 8)) & ((1 << self.low_bits) - 1)
        return self.base + ((one - i) << self.low_bits) + low

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self._low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high + low + np.uint64(self.base % 2**64)).view(np.int64)

    def to_bytes(self) -> bytes:
        head = struct.pack(_HEAD, self.count, self.base, len(self._high), self.low_bits)
        return head + self._low.tobytes() + self._high.tobytes() + self._samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, high_size, low_bits = struct.unpack_from(_HEAD, data)
        low_size = (count * low_bits + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEAD))
        low, high, samples = np.split(body, [low_size, low_size + high_size])
        return cls(count, base, low_bits, low, high, samples.view("<u4") if len(samples) else samples)
