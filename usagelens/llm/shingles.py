"""Sets of word shingles and b-bit MinHash signatures, computed in numpy over whole Arrow columns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time, so that memory doesn't depend on the batch; one longer text is taken whole.
CHUNK_BYTES = 2 << 20
#: Text bytes whose 64-bit hash terms are held at a time, also within one long text.
PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER[_SPACE] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer chunk comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b)])) for b in (_BASE, _INVERSE))
        return self.up, self.down


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct 64-bit hashes of ``width`` lower-cased words in a row; a shorter text is one shingle."""
    texts = pa.array(texts.fill_null("")) if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    powers, first = _Powers(), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield from _chunk_sets(raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first], powers, width)
        first = last


def _word_hashes(raw: np.ndarray, starts: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash for every word, wherever in ``raw`` it starts; white space adds nothing to the word before it."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    firsts = np.unique(np.searchsorted(starts, np.arange(0, len(raw), PIECE_BYTES)))
    firsts = firsts[firsts < len(starts)]
    for lo, hi in zip(firsts, np.append(firsts[1:], len(starts))):
        begin, end = starts[lo], starts[hi] if hi < len(starts) else len(raw)
        up, down = powers.upto(end - begin)
        own = starts[lo:hi] - begin
        hashes[lo:hi] = mixed(np.add.reduceat(_LOWER[raw[begin:end]] * up[:end - begin], own) * down[own])
    return hashes


def _joined(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive word hashes, which depends on their order."""
    count = max(0, len(word_hashes) - width + 1)
    joined = word_hashes[:count]
    for k in range(1, width):
        joined = mixed(joined * np.uint64(3) + (word_hashes[k:k + count] ^ _BASE))
    return joined


def _chunk_sets(raw: np.ndarray, ends: np.ndarray, powers: _Powers, width: int) -> Iterator[np.ndarray]:
    solid = ~_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = ends[:-1][ends[:-1] < len(raw)]
    begins[inner] |= solid[inner]
    starts = np.flatnonzero(begins)
    if len(starts):
        word = _word_hashes(raw, starts, powers)
        shingle = _joined(word, width)
    bounds = np.searchsorted(starts, ends)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            yield np.unique(shingle[lo:hi - width + 1])
        elif hi > lo:
            yield mixed(_joined(word[lo:hi], hi - lo) + np.uint64(1))
        else:
            yield np.zeros(0, dtype=np.uint64)


def signatures(sets: list[np.ndarray], n_symbols: int, seed: int = 7) -> np.ndarray:
    """One row of 8-bit MinHash symbols for every non-empty set."""
    factors = np.random.default_rng(seed).integers(1, 1 << 32, size=(2, n_symbols), dtype=np.uint32) | np.uint32(1)
    out = np.empty((len(sets), n_symbols), dtype=np.uint8)
    if sets:
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
        for k in range(n_symbols):
            smallest = np.minimum.reduceat(values * factors[0, k] + factors[1, k], starts)
            out[:, k] = (smallest * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
