"""Elias-Fano encoding of a non-decreasing sequence, as in Vigna, "Quasi-Succinct Indices" (WSDM 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits are bit-packed. The high parts are stored in
unary: value ``i`` sets bit ``high + i``. This takes at most ``2 + ceil(log2(u / n))`` bits per value.
Reading value ``i`` is a select query for the ``i``-th set bit, which scans from a sampled position.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SELECT_SAMPLE_INTERVAL = 256

# Header fields: value count, low bits per value, and size of the high bit vector in bytes.
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence of up to a billion unsigned 64-bit values."""

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(
            np.uint8
        ) & 1
        set_bit_positions = (values >> np.uint64(low_bits)).astype(
            np.int64
        ) + np.arange(count)
        highs = np.zeros(set_bit_positions.max(initial=-1) + 1, np.uint8)
        highs[set_bit_positions] = 1
        return cls(
            count,
            low_bits,
            set_bit_positions[::SELECT_SAMPLE_INTERVAL].astype("<u4"),
            _pack_bits(lows),
            _pack_bits(highs),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        sample_bytes = 4 * -(-count // SELECT_SAMPLE_INTERVAL)
        samples, lows, highs = np.split(body, [sample_bytes, len(body) - high_bytes])
        return cls(count, low_bits, samples.view("<u4"), lows, highs)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return high << np.uint64(self.low_bits) | low

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits ranked ``[start, stop)``, scanning only between the enclosing samples."""
        start_sample = start // SELECT_SAMPLE_INTERVAL
        stop_sample = -(-stop // SELECT_SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        base_rank = start_sample * SELECT_SAMPLE_INTERVAL
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                start - base_rank : stop - base_rank
            ]
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
