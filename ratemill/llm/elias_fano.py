"""Elias-Fano encoding of non-decreasing sequences (Vigna, "Quasi-succinct indices", WSDM 2013).

For n values up to u, the low log2(u / n) bits are stored verbatim. The high bits of the i-th value
are encoded by the position of the i-th set bit in a bit vector. This takes about 2 + log2(u / n)
bits per value.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Value count, low bits per value and bit vector block count. Little-endian, like all the arrays.
_HEADER_FORMAT = "<IBI"
_BLOCK_BYTES = 32
_COUNT_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    `ones_before` is the index used by `select`: the number of set bits before each block of `high`.
    """

    count: int
    low_bits: int
    ones_before: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must never fall")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        num_blocks = -(-((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES))
        high = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
        high.flat[
            (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = high.sum(axis=1)
        return cls(
            count,
            low_bits,
            (np.cumsum(popcounts) - popcounts).astype(_COUNT_TYPE),
            np.packbits(high, axis=1, bitorder="little"),
            np.packbits(low, bitorder="little"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, low_bits, num_blocks = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        ones_before = np.frombuffer(
            stream.read(num_blocks * _COUNT_TYPE.itemsize), _COUNT_TYPE
        )
        high = np.frombuffer(stream.read(num_blocks * _BLOCK_BYTES), np.uint8)
        low = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        return cls(
            count, low_bits, ones_before, high.reshape(num_blocks, _BLOCK_BYTES), low
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.high))
        return header + b"".join(
            part.tobytes() for part in (self.ones_before, self.high, self.low)
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        bit_offsets = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self.select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        ) | low

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector positions of the set bits with the given 0-based `ranks`."""
        block_idx = np.searchsorted(self.ones_before, ranks, "right") - 1
        byte_idx, ranks_in_byte = _locate_ranks(
            np.bitwise_count(self.high[block_idx]), ranks - self.ones_before[block_idx]
        )
        bits = np.unpackbits(
            self.high[block_idx, byte_idx][:, None], axis=1, bitorder="little"
        )
        return (
            8 * (_BLOCK_BYTES * block_idx + byte_idx)
            + _locate_ranks(bits, ranks_in_byte)[0]
        )


def _locate_ranks(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the column holding the set bit of that rank and its rank in that column."""
    is_before_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_target.sum(axis=1), ranks - (popcounts * is_before_target).sum(
        axis=1, dtype=np.int64
    )
