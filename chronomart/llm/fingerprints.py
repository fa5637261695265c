"""Compute document fingerprints by consistent weighted sampling, using only DataFrame functions.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
The probability that two fingerprints match at a given sample equals the generalised Jaccard similarity
of the texts: the sum of per-term minimum weights divided by the sum of per-term maximum weights.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.columns import or_empty, words

# Hexadecimal digits per sample. Unrelated samples collide with probability 1/65,536.
SAMPLE_DIGITS = 4


def log_frequency(count: Column) -> Column:
    """Return a sublinear term frequency weight, so that common words do not dominate the similarity."""
    return 1 + F.log(count)


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    weight: Callable[[Column], Column] = log_frequency,
) -> DataFrame:
    """Return each document's `keys` and a `fingerprint` of its `text`: `samples` groups of four hex digits.

    Terms are words, and `weight` maps a term count to a positive number. The fingerprint depends only on
    the text. A text with no words is treated as a single term, and null text as empty. Rows are
    deduplicated by keys and text, with null treated as a regular key value. Other columns are ignored.

    Terms are counted within each row, and the minima are partially aggregated before the only shuffle.
    """
    terms = _compute_term_weights(
        docs.select(F.struct(*keys).alias("keys"), or_empty("text").alias("text")),
        weight,
    )
    sample_columns = [f"sample_{sample}" for sample in range(samples)]
    minima = [
        F.min(_exponential_variate(sample)).alias(name)
        for sample, name in enumerate(sample_columns)
    ]
    sampled = terms.groupBy("keys", "content").agg(*minima)
    # The minimum variate is a continuous function of the selected term and its level, so it identifies both.
    sample_hashes = [
        F.xxhash64(name).bitwiseAND(16**SAMPLE_DIGITS - 1) for name in sample_columns
    ]
    fingerprint = F.lower(
        F.concat(*[F.lpad(F.hex(value), SAMPLE_DIGITS, "0") for value in sample_hashes])
    )
    return sampled.select("keys.*", fingerprint.alias("fingerprint"))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_DIGITS))
    matches = F.filter(
        starts,
        lambda i: F.substring(left, i, SAMPLE_DIGITS)
        == F.substring(right, i, SAMPLE_DIGITS),
    )
    return F.size(matches) / F.size(starts)


def _compute_term_weights(
    texts: DataFrame, weight: Callable[[Column], Column]
) -> DataFrame:
    """Return the weight of each distinct `term` per text, counting terms by run-length encoding the sorted hashes."""
    term_hashes = F.transform(words("text"), lambda term: F.xxhash64(term))
    hashed = texts.select(
        "keys",
        F.xxhash64("text").alias("content"),
        F.sort_array(term_hashes).alias("terms"),
    )
    hashed = hashed.withColumn(
        "terms",
        F.when(F.size("terms") > 0, F.col("terms")).otherwise(F.array("content")),
    )
    terms = F.col("terms")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(terms)),
        lambda end: ~terms[end - 1].eqNullSafe(F.get(terms, end)),
    )
    # An inner explode would make Spark recompute the runs to filter out empty arrays.
    runs = hashed.withColumn("ends", run_ends).select(
        "*", F.posexplode_outer("ends").alias("run", "end")
    )
    count = F.col("end") - F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0))
    term = terms[F.col("end") - 1]
    return runs.select(
        "keys",
        "content",
        term.alias("term"),
        weight(count).cast("double").alias("weight"),
    )


def _exponential_variate(sample_index: int) -> Column:
    """Return an exponential variate with the term's weight as its rate. The term with the minimum is sampled.

    Each term's weight is quantised on a random geometric grid with a Gamma(2, 1) log step and a uniform offset.
    The result is a second Gamma(2, 1) variate divided by the next grid point above the weight, so it is
    constant for all weights between two adjacent grid points.
    """
    lower, inv_upper = _uniform_pair(2 * sample_index)
    gamma = -F.log(operator.mul(*_uniform_pair(2 * sample_index + 1)))
    # The grid points around 1 are `lower` and 1 / `inv_upper`. Most weights fall between them and skip the logarithm.
    weight, ratio = F.col("weight"), lower * inv_upper
    level = F.floor(F.log(lower / weight) / F.log(ratio))
    scale = F.when((weight >= lower) & (weight * inv_upper < 1), 1.0).otherwise(
        F.pow(ratio, level)
    )
    return (gamma * inv_upper * scale).cast("float")


def _uniform_pair(seed: int) -> tuple[Column, Column]:
    """Return two uniform variates in the open interval (0, 1), determined only by the term and `seed`."""
    bits = F.xxhash64(F.col("term").bitwiseXOR(seed))
    return (bits.bitwiseAND(2**32 - 1) + 0.5) * 2.0**-32, (
        F.shiftrightunsigned(bits, 32) + 0.5
    ) * 2.0**-32
