"""Counting quotient filters: exact, compact counters of packed keys that merge in sorted order.

A key of ``size`` bits is permuted by an invertible mixing function, so that its leading bits are spread evenly. They
are the quotient, of which only the run lengths are stored; the rest is the remainder, which is stored
in full. No two keys share a counter, and every key can be restored.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15


def permute(keys: np.ndarray, size: int) -> np.ndarray:
    """Mix the bits of unsigned keys of an even number of bits; ``restore`` undoes it."""
    return _mixed(keys, size, _FACTOR)


def restore(mixed: np.ndarray, size: int) -> np.ndarray:
    """The keys that ``permute`` has mixed."""
    return _mixed(mixed, size, pow(_FACTOR, -1, 1 << size))


def _mixed(keys: np.ndarray, size: int, factor: int) -> np.ndarray:
    half, all_bits = np.uint64(size // 2), np.uint64((1 << size) - 1)
    for _ in range(2):
        keys = (keys ^ (keys >> half)) * np.uint64(factor % (1 << size)) & all_bits
    return keys ^ (keys >> half)


def counted(mixed: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted keys in order, with how often each occurs or with the sum of its ``counts``."""
    if not len(mixed):
        return mixed, np.zeros(0, np.int64)
    if counts is None:
        mixed = np.sort(mixed)
    else:
        order = np.argsort(mixed, kind="stable")
        mixed, counts = mixed[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], mixed[1:] != mixed[:-1]]))
    sums = np.diff(np.append(starts, len(mixed))) if counts is None else np.add.reduceat(counts, starts)
    return mixed[starts], sums


def pack(mixed: np.ndarray, counts: np.ndarray, size: int, shared: int = 0) -> bytes:
    """Store sorted distinct permuted keys, whose first ``shared`` bits are the same, with their counts."""
    bits = min(size - shared, max(0, len(mixed).bit_length() - 2))
    width = -(-(size - shared - bits) // 8)
    tail = mixed & np.uint64((1 << (size - shared)) - 1)
    runs = np.bincount((tail >> np.uint64(size - shared - bits)).astype(np.int64), minlength=1 << bits)
    runs = runs.astype(np.uint8 if runs.max() < 256 else "<u4")
    remainders = (tail & np.uint64((1 << (size - shared - bits)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    large = counts[counts >= 255]
    head = np.array([len(mixed), bits, width, len(large), runs.itemsize], "<i8")
    return b"".join(part.tobytes() for part in (
        head, large.astype("<i8"), runs, np.minimum(counts, 255).astype(np.uint8), remainders))


def unpack(data: bytes, size: int, prefix: int = 0, shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts that ``pack`` has stored; ``prefix`` is the value of their shared bits."""
    n, bits, width, many, run_bytes = (int(v) for v in np.frombuffer(data, "<i8", 5))
    place = 40
    large = np.frombuffer(data, "<i8", many, place)
    place += 8 * many
    runs = np.frombuffer(data, f"<u{run_bytes}", 1 << bits, place)
    place += run_bytes << bits
    counts = np.frombuffer(data, np.uint8, n, place).astype(np.int64)
    counts[counts == 255] = large
    keys = np.zeros((n, 8), np.uint8)
    keys[:, :width] = np.frombuffer(data, np.uint8, n * width, place + n).reshape(n, width)
    keys = keys.view("<u8").ravel().astype(np.uint64)
    keys |= np.repeat(np.arange(1 << bits, dtype=np.uint64), runs) << np.uint64(size - shared - bits)
    return keys | np.uint64(prefix << (size - shared)), counts
