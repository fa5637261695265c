"""Hashes of words and runs of words, computed inside tasks."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit numbers under which every bit depends on all others."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def split_words(text: str | None) -> list[bytes]:
    """The runs of characters between ASCII white space, with A-Z in lower case. Null has none."""
    return (text or "").encode().lower().split()


def hash_words(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def polynomial_coefficients(count: int, base: np.uint64 = GOLDEN_GAMMA) -> np.ndarray:
    """The coefficients of a polynomial hash."""
    return np.full(count, base).cumprod()


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every run of `length` consecutive hashes, in order; none if there are fewer."""
    return (
        np.correlate(hashes, polynomial_coefficients(length))
        if 0 < length <= len(hashes)
        else hashes[:0]
    )
