"""Word hashes and shingle sets of whole texts, many texts at a time.

Words are runs of bytes other than the ASCII space characters, with A to Z in lower case.
Hashes are 64 bits wide, so two different shingles are taken for equal about once in 10^19
comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_CODES[SPACES] = 0
STEP = np.uint64(0x9E3779B97F4A7C15)
SHIFT, FIRST, SECOND = np.uint64(33), np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
# Texts are hashed in groups of about this many bytes, which bounds the memory.
GROUP_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of MurmurHash3)."""
    x = x ^ (x >> SHIFT)
    x *= FIRST
    x ^= x >> SHIFT
    x *= SECOND
    x ^= x >> SHIFT
    return x


def powers(n: int) -> np.ndarray:
    """``STEP`` to the powers 0 to ``n - 1``, modulo 2^64."""
    out = np.full(n, STEP, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _group_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    edges = np.cumsum([len(t) + 1 for t in texts])[:-1]
    if not len(starts):
        yield from (np.zeros(0, np.uint64) for _ in texts)
        return
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], sizes)
    hashes = np.add.reduceat(BYTE_CODES[data[starts[0]:]] * powers(int(sizes.max()))[place], starts - starts[0])
    yield from np.split(mix(hashes), np.searchsorted(starts, edges))


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; a null text has none."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield from _group_hashes(group)
            group, size = [], 0
    if group:
        yield from _group_hashes(group)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words in order; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total *= STEP
        total += words[k:len(words) - width + 1 + k]
    return mix(total)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-gram hashes, ascending."""
    hashes = np.sort(ngram_hashes(words, n))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes
