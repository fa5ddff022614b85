"""Elias-Fano encoding of non-decreasing integers, with random access by rank.

Each of n values below u is split into its low log2(u / n) bits, stored verbatim, and its high
bits, stored as unary-coded gaps: about 2 + log2(u / n) bits per value. Sampling the position of
every 256th value in the high bits lets ``select`` decode any value with a short scan.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_STEP = 256

# Header fields: value count, number of low bits per value.
_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_TYPE = np.dtype("<u4")


def encode(values: np.ndarray) -> bytes:
    """Encode sorted, unsigned ``values`` as header, select samples, low bits, unary high bits."""
    values = values.astype("<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs values that never decrease")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)
    all_bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        count, 64
    )
    set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    unary = np.zeros((max_value >> low_bits) + count, bool)
    unary[set_bits] = True
    parts = (
        np.append(set_bits[::SAMPLE_STEP], len(unary)).astype(_SAMPLE_TYPE),
        np.packbits(all_bits[:, :low_bits], bitorder="little"),
        np.packbits(unary, bitorder="little"),
    )
    return struct.pack(_HEADER, count, low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Random-access reader for the output of ``encode`` that avoids decoding it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = struct.unpack_from(_HEADER, encoded)
        n_samples = -(-self._count // SAMPLE_STEP) + 1
        self._samples = np.frombuffer(encoded, _SAMPLE_TYPE, n_samples, _HEADER_BYTES)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._low, self._unary = np.split(bits, [-(-self._count * self._low_bits // 8)])

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values with ranks from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"ranks {start} to {stop} of {self._count} values")
        sample, offset = divmod(start, SAMPLE_STEP)
        first_bit = int(self._samples[sample])
        end_bit = int(self._samples[-(-stop // SAMPLE_STEP)])
        set_bits = first_bit + np.flatnonzero(
            _unpack_bit_range(self._unary, first_bit, end_bit)
        )
        high = (
            set_bits[offset : offset + stop - start] - np.arange(start, stop)
        ).astype(np.uint64)
        width = self._low_bits
        low = _unpack_bit_range(self._low, start * width, stop * width).reshape(
            stop - start, width
        )
        return (high << np.uint64(width)) | (
            low @ (1 << np.arange(width, dtype=np.uint64))
        )


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
