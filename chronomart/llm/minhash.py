"""b-bit MinHash signatures over word shingles, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.llm.batches import slice_batches
from chronomart.llm.hashing import (
    GOLDEN_GAMMA,
    hash_ngrams,
    mix64,
    hash_words,
    split_words,
)

SLICE_BYTES = 1 << 20
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) settings and operations for text similarity search.

    Each text is represented by its set of `shingle_words`-word shingles; a shorter text forms a single shingle.
    Texts are similar if their Jaccard similarity is at least `min_percent`. `miss_rate` is the false negative
    rate of LSH banding, or of the similarity estimate, for a pair at the threshold; it drops sharply above it.
    """

    min_percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-6
    hashes: int = 256
    bits: int = 2
    band_rows: int = 4

    def __post_init__(self):
        if not 0 < self.min_percent < 100:
            raise ValueError("The threshold must lie between 0 and 100 percent.")
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "Signatures keep 1, 2, 4 or 8 bits per hash and must fill whole 64-bit words."
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError(
                f"This miss rate needs {self.bands} bands: use more hashes or fewer rows per band."
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to meet `miss_rate` for a pair at the threshold."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.min_percent / 100) ** self.band_rows))
        )

    @property
    def least_estimate(self) -> float:
        """The estimate cutoff that meets `miss_rate` for a pair at the threshold, derived from the binomial tail."""
        p_collision, trials = 2.0**-self.bits, self.hashes
        p_match = p_collision + (1 - p_collision) * self.min_percent / 100
        pmf = (
            math.comb(trials, k) * p_match**k * (1 - p_match) ** (trials - k)
            for k in range(trials + 1)
        )
        min_matches = sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf))
        return ((min_matches - 0.5) / trials - p_collision) / (1 - p_collision)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set `size`, the LSH keys (`bands`) and the `packed` low bits of the minima."""

        @F.arrow_udf("size long, bands array<long>, packed array<long>")
        def minhash_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches, SLICE_BYTES):
                yield self._sketches(texts.to_pylist())

        return minhash_sketches(text)

    def shingle_hashes(self, text: str | None) -> np.ndarray:
        """Return the sorted, deduplicated shingle hashes of a text."""
        word_hashes = hash_words(text)
        sorted_hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two packed signatures, correcting for random collisions."""
        low_bit_mask = int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))
        mismatch_counts = []
        for word_index in range(self.hashes * self.bits // 64):
            diff_bits = left[word_index].bitwiseXOR(right[word_index])
            for shift in (shift for shift in (4, 2, 1) if shift < self.bits):
                diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            mismatch_counts.append(F.bit_count(diff_bits.bitwiseAND(low_bit_mask)))
        return 1 - sum(mismatch_counts) / (self.hashes * (1 - 2.0**-self.bits))

    def suffices(self, overlap, left_size, right_size):
        """Return whether the overlap and set sizes meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def confirms(self, left: Column | str, right: Column | str) -> Column:
        """Return whether two texts meet the Jaccard threshold, comparing exact shingles rather than hashes."""

        @F.arrow_udf("boolean")
        def exactly_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = (
                (self._shingle_set(a.as_py()), self._shingle_set(b.as_py()))
                for a, b in zip(left_texts, right_texts)
            )
            return pa.array(
                [
                    bool(a) and self.suffices(len(a & b), len(a), len(b))
                    for a, b in pairs
                ],
                pa.bool_(),
            )

        return exactly_similar(left, right)

    def _shingle_set(self, text: str | None) -> set[tuple[bytes, ...]]:
        words = split_words(text)
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def _sketches(self, texts: list[str | None]) -> pa.StructArray:
        salts = np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = mix64(salts).astype(np.uint32) | 1
        minima = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        sizes = []
        for signature, shingles in zip(minima, map(self.shingle_hashes, texts)):
            sizes.append(len(shingles))
            odd_hashes = (shingles >> 32 | 1).astype(np.uint32)
            for start in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (
                        odd_hashes[start : start + SHINGLE_BATCH_SIZE, None]
                        * multipliers
                    ).min(0),
                    out=signature,
                )
        # Rehash the minima: a product's low bits depend only on the shingle's low bits, for every multiplier.
        minima = mix64(minima + salts)
        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, self.band_rows
        )
        bit_fields = (minima % 2**self.bits).reshape(len(texts), -1, 64 // self.bits)
        packed = (bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(2)
        columns = [
            pa.array(sizes, pa.int64()),
            _rows_as_lists(banded.sum(2)),
            _rows_as_lists(packed),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "bands", "packed"])


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
