"""Word hashes of many texts at once, with numpy.

A word is a run of bytes other than the six ASCII white-space bytes; A-Z count as
a-z. Its 64-bit hash is a polynomial over random numbers that stand for its bytes,
so all words of a batch come from a few passes over the joined bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20_240_601)
_CODES = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
BYTES_AT_ONCE = 1 << 22


def batches(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into lists of about ``BYTES_AT_ONCE``: the first text's position, then the texts in UTF-8."""
    start, held, size = 0, [], 0
    for at, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield start, held
            start, held, size = at + 1, [], 0
    if held:
        yield start, held


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes from ``first`` up to ``end``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[first]) * powers(_INVERSE, len(data))[first])


def word_edges(texts: list[bytes], data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends in ``data``, the joined texts with one line end after each,
    and the number of words of each text."""
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    first, end = edges[0::2], edges[1::2]
    limits = np.cumsum([0] + [len(t) + 1 for t in texts])
    return first, end, np.diff(np.searchsorted(first, limits))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, the byte where each begins in the joined texts
    (one line end after each text), and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    first, end, counts = word_edges(texts, data)
    return run_hashes(data, first, end), first, counts


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; with fewer words, one hash of them all; without words, none."""
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - size + 1)
    out = np.full(runs, min(size, len(hashes)), np.uint64)
    for at in range(min(size, len(hashes))):
        out = mix(out * np.uint64(_BASE) + hashes[at:at + runs])
    return out
