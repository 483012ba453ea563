"""Shingle sets as sorted arrays of 64-bit hashes. A-Z is lower-cased, and words are split on ASCII whitespace."""

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LENGTH_BITS = 6


def word_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct hashes of all ``width``-word shingles. A text with fewer words is a single shingle.

    The high bits encode the shingle length so that longer shingles, which tend to be rarer, sort first.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    word_lengths = np.fromiter(map(len, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    lengths = word_lengths[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ hashes >> 31) * _MULTIPLIERS[0] + word_hashes[
            offset : offset + n_shingles
        ]
        lengths = lengths + word_lengths[offset : offset + n_shingles]
    inverted_lengths = ~np.minimum(lengths, 2**_LENGTH_BITS - 1)
    return distinct(inverted_lengths << (64 - _LENGTH_BITS) | hashes >> _LENGTH_BITS)


def byte_shingles(text: bytes, width: int) -> np.ndarray:
    """Collapse whitespace and return uniformly distributed hashes of all ``width``-byte shingles, in text order.

    ``width`` must be at least 8. A text shorter than ``width`` is a single shingle; a text without words has none.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return np.empty(0, np.uint64)
    padded = normalized.ljust(width)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes += np.ndarray(len(hashes), "<u8", padded, offset, strides=(1,))
        for multiplier in _MULTIPLIERS:
            hashes ^= hashes >> 31
            hashes *= multiplier
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
