"""Hashes of word shingles for many texts at once, and MinHash signatures over them.

Words are runs of bytes other than blank and \\t \\n \\v \\f \\r; only A-Z is
lower-cased. A text with fewer words than a shingle has one shingle: its
whole word sequence. A text without words has none.
"""

import numpy as np
import pyarrow as pa

from openrank.llm.batches import flat_bytes

_random = np.random.RandomState(20240301)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.randint(1, 2**63, 256, np.int64).astype(np.uint64) | np.uint64(1)
_BYTE[_BLANK] = 0
_EXACT = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.randint(1, 2**63, 64, np.int64).astype(np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and each text's offsets into them; with ``exact``, A-Z is not lower-cased."""
    data, offsets = flat_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    hashes = np.add.reduceat((_EXACT if exact else _BYTE)[data[starts[0] :]] * powers[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each shingle of ``size`` words, repeats included, and each text's offsets into them."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.append(0, np.cumsum(shingles))
    if not len(words):
        return words, starts
    at = np.repeat(offsets[:-1] - starts[:-1], shingles) + np.arange(starts[-1])
    end = np.repeat(offsets[1:], shingles)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < end
        hashes += np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(k + 1)) * _PLACE[k % 64]
        hashes = mix(hashes) if k == size - 1 else hashes
    return hashes, starts


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the offsets into them."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else hashes), np.append(0, np.cumsum(sizes))


def minhash(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """For each text, the least value of its shingles under ``count`` universal hash permutations.

    Returns 16 bits of each minimum, one row per text; rows of texts without
    shingles are 0 and mean nothing.
    """
    draw = np.random.RandomState(7)
    out = np.zeros((len(offsets) - 1, count), np.uint16)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if not len(full):
        return out
    small, starts = (hashes >> np.uint64(32)).astype(np.uint32), offsets[:-1][full]
    for k in range(count):
        a, b = (np.uint32(x) for x in draw.randint(0, 2**32, 2, np.uint64))
        least = np.minimum.reduceat(small * (a | np.uint32(1)) + b, starts)
        out[full, k] = (mix(least.astype(np.uint64)) >> np.uint64(40)).astype(np.uint16)
    return out
