"""Patched frame-of-reference blocks: a compact, seekable form of integer ids.

Ids are cut into blocks of 256. Each block stores its minimum and, for every id, the
distance to it in as many bits as a chosen percentile of the distances needs. Larger
distances are outliers: their high bits go to an exception list. The start of every
block is indexed, so any run of ids is read without decoding what lies before it.

Layout of a segment, little-endian: magic ``PFR1``; uint32 number of ids, of blocks and
of exceptions; per block uint32 minimum, uint8 width, and uint32 starts of its packed
words and of its exceptions; then the exceptions' positions (uint8) and high bits
(uint32); then the packed 64-bit words.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFR1"
BLOCK = 256
#: Share of a block's distances that must fit its width.
PERCENTILE = 0.95
_LANES = BLOCK // 64


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """The segment holding ``ids`` (unsigned 32-bit integers); may be empty."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    full = np.empty(blocks * BLOCK, "<u4")
    full[:n] = ids
    full[n:] = ids[-1] if n else 0
    full = full.reshape(blocks, BLOCK)
    lowest = full.min(axis=1) if blocks else np.zeros(0, "<u4")
    far = full - lowest[:, None]
    rank = min(BLOCK - 1, int(np.ceil(percentile * BLOCK)) - 1)
    widths = _bit_lengths(np.partition(far, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    high = far >> np.minimum(widths, 31)[:, None]
    high[widths == 32] = 0
    which, place = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * _LANES)])
    words = np.zeros(starts[-1], "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        low = (far[rows] & np.uint32((1 << width) - 1)).astype(np.uint64).reshape(-1, 64)
        packed = np.zeros((len(low), width), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            packed[:, word] |= low[:, i] << np.uint64(shift)
            if shift + width > 64:
                packed[:, word + 1] |= low[:, i] >> np.uint64(64 - shift)
        words[starts[rows][:, None] + np.arange(width * _LANES)] = packed.reshape(len(rows), -1)
    misses = np.searchsorted(which, np.arange(blocks))
    return b"".join([
        MAGIC, np.array([n, blocks, len(which)], "<u4").tobytes(),
        lowest.astype("<u4").tobytes(), widths.tobytes(), starts[:-1].astype("<u4").tobytes(), misses.astype("<u4").tobytes(),
        place.astype(np.uint8).tobytes(), high[which, place].astype("<u4").tobytes(), words.tobytes(),
    ])


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the blocks that hold them are decoded."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of packed ids")
    n, blocks, outliers = np.frombuffer(segment, "<u4", 3, 4).tolist()
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, "<u4")
    at, parts = 16, []
    for kind, count in (("<u4", blocks), ("u1", blocks), ("<u4", blocks), ("<u4", blocks), ("u1", outliers), ("<u4", outliers)):
        parts.append(np.frombuffer(segment, kind, count, at))
        at += parts[-1].nbytes
    lowest, widths, starts, misses, place, high = parts
    words = np.frombuffer(segment, "<u8", (len(segment) - at) // 8, at)
    first, last = start // BLOCK, -(-stop // BLOCK)
    far = np.zeros((last - first, BLOCK), np.uint32)
    own = widths[first:last]
    for width in np.unique(own[own > 0]).tolist():
        rows = np.flatnonzero(own == width)
        packed = words[starts[first + rows].astype(np.int64)[:, None] + np.arange(width * _LANES)].reshape(-1, width)
        low, mask = np.empty((len(packed), 64), np.uint32), np.uint64((1 << width) - 1)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            value = packed[:, word] >> np.uint64(shift)
            if shift + width > 64:
                value |= packed[:, word + 1] << np.uint64(64 - shift)
            low[:, i] = value & mask
        far[rows] = low.reshape(len(rows), BLOCK)
    a, b = int(misses[first]), int(misses[last]) if last < blocks else outliers
    if b > a:
        edges = np.append(misses[first:last], b).astype(np.int64)
        which = np.repeat(np.arange(last - first), np.diff(edges))
        far[which, place[a:b]] |= high[a:b] << own[which]
    far += lowest[first:last, None]
    return far.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]
