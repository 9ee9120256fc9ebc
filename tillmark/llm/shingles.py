"""Represent texts as sets of hashed word shingles (word n-grams).

Each shingle is a 64-bit hash. For two texts of a million words each, the probability of a hash
collision between their shingles is about one in twenty million.
"""

import string
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WIDTH = 5

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def split_words(text: bytes) -> list[bytes]:
    """Split text into words on ASCII whitespace and punctuation."""
    return text.translate(_PUNCTUATION_TO_SPACE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: Sequence[bytes], width: int = SHINGLE_WIDTH) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles.

    Input shorter than ``width`` yields a single shingle, and empty input yields none.
    """
    if not words:
        return np.empty(0, np.int64)
    hashes = hash_words(words)
    width = min(width, len(hashes))
    num_shingles = len(hashes) - width + 1
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingles *= ODD_MULTIPLIER
        shingles += hashes[offset : offset + num_shingles]
    return distinct(shingles.view(np.int64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of consecutive equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
