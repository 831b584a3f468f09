"""Word and window hashes of whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
#: Odd numbers, one for each place in a window; a window of more words starts over.
PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHIFT = np.uint64(29)

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
#: Bytes of text that are hashed at once; a longer text is still taken whole.
CHUNK = 400_000
#: Bytes whose hashes are summed at once.
PIECE = 1 << 16


def byte_values(gaps: bytes, fold: bool = False) -> np.ndarray:
    """A random number per byte, 0 for those that part words; with ``fold``, A-Z count as a-z."""
    values = _VALUES.copy()
    if fold:
        values[65:91] = values[97:123]
    values[list(gaps)] = 0
    return values


@dataclass
class Words:
    """The words of several texts: hashes, byte places in ``data``, and where each text's words begin."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether all of them lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for i in range(min(size, n)):
            out[: n - i] += self.hashes[i:] * PLACES[i % 64]
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return mix(out), np.arange(n) + size <= last


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _SHIFT) * _BASE
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: list[str | None], values: np.ndarray) -> Words:
    """Hash every word: a polynomial over its bytes, the same wherever the word stands."""
    raw = [(t or "").encode() for t in texts]
    data = b"\n".join(raw) + b"\n"
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    codes = np.frombuffer(data, np.uint8)
    change = np.flatnonzero(np.diff((values != 0)[codes], prepend=False, append=False))
    starts, ends = change[::2], change[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    # Words are hashed piece by piece, so a very long text needs little more memory than its words.
    cuts = np.unique(np.searchsorted(starts, [*range(0, len(data), PIECE), len(data)]))
    pieces = [(a, b, starts[a], ends[b - 1]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    longest = max((end - start for _, _, start, end in pieces), default=1)
    up, down = _powers(_BASE, longest), _powers(_UNBASE, longest)
    for a, b, start, end in pieces:
        at = starts[a:b] - start
        hashes[a:b] = mix(np.add.reduceat(values[codes[start:end]] * up[: end - start], at) * down[at])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, begins))


def chunks(texts: list[str | None], size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` characters together."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def release_memory() -> None:
    """Give memory that Arrow no longer uses back to the system; workers stay alive between stages."""
    pa.default_memory_pool().release_unused()
