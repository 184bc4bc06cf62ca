"""Golomb-Rice codes of sorted fingerprints, as numpy arrays."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code distinct ascending unsigned 64-bit integers.

    Each gap is split at a power of two near the mean gap: quotients are stored in unary,
    remainders in a fixed width, in two separate runs of bits.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(int(values[-1]) // n).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = np.array([n, len(unary), width], "<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.reshape(-1)).tobytes()


def decode(coded: bytes) -> np.ndarray:
    if not coded:
        return np.zeros(0, np.uint64)
    n, bits, width = np.frombuffer(coded, "<u8", 3).tolist()
    cut = 24 + -(-bits // 8)
    unary = np.unpackbits(np.frombuffer(coded, np.uint8, cut - 24, 24), count=bits)
    gaps = (np.diff(np.flatnonzero(unary), prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    if width:
        rest = np.unpackbits(np.frombuffer(coded, np.uint8, -1, cut), count=n * width).reshape(n, width)
        for i in range(width):
            gaps |= rest[:, i].astype(np.uint64) << np.uint64(i)
    return np.cumsum(gaps, dtype=np.uint64)
