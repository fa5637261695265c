"""Large-to-small joins optimised for skewed keys or low match rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.functions.times import is_effective_at

# Maximum size, in 64-bit words, of the Bloom filter that `split_by_candidate_keys` broadcasts, regardless of key count.
SIEVE_WORDS = 2**19


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` using null-safe equality so that Spark can split skewed partitions.

    Adaptive query execution broadcasts a small dimension and otherwise splits skewed partitions
    across tasks, but only if both sides come directly from a shuffle. A dimension just grouped by
    the join key would reuse its partitioning, leaving a hot key in one task. Null-safe equality
    partitions by different expressions than the grouping, so it always forces that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, timestamp_column: str
) -> DataFrame:
    """Left join each fact to the version of its `key` effective at `timestamp_column`, with nulls if none matches.

    `versions` must have `load_date` and `load_end_date`, which are dropped. A key has at most one version
    per extract, which bounds the comparisons per fact regardless of how many facts share the key.
    """
    return join_dimension(
        facts, versions, key, "left", is_effective_at(F.col(timestamp_column))
    ).drop("load_date", "load_end_date")


def residual_null_safe_eq(left: str, right: str) -> Column:
    """Build a null-safe equality that Spark treats as a residual predicate, so only the other keys partition the join.

    All rows that share those keys are compared pairwise, so one side must have few rows per key.
    """
    return F.col(left).between(F.col(right), F.col(right)) | (
        F.isnull(left) & F.isnull(right)
    )


def repartition_by_hash_key(
    rows: DataFrame, key: str, *other_hashes: str, tasks: int | None = None
) -> DataFrame:
    """Repartition `rows` by `key` for joins and aggregations, shuffling hashes as binary. Assumes few rows per key."""
    hash_columns = [key, *other_hashes]
    packed_df = rows.withColumns({name: packed(name) for name in hash_columns})
    repartitioned_df = (
        packed_df.repartition(tasks, unpacked(key))
        if tasks
        else packed_df.repartition(unpacked(key))
    )
    return repartitioned_df.withColumns({name: unpacked(name) for name in hash_columns})


def anti_join_on_hash_key(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the `rows` whose hash `key` is not in `existing_df`."""
    return rows.join(
        existing_df.select(packed(key).alias("stored_key")),
        packed(key) == F.col("stored_key"),
        "left_anti",
    )


def split_by_candidate_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches of `lookup_df` on `keys`.

    Key types must match on both sides. Each lookup key sets two bits in a bounded-size Bloom filter, so more
    keys mean more false positives for the subsequent exact join, but there are never false negatives.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 12), {SIEVE_WORDS})")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    may_match = F.col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(may_match).select(rows.columns), joined_df.filter(
        ~may_match
    ).select(rows.columns)


def prefiltered_semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join `rows` to `lookup_df`, using a Bloom filter so that only candidate matches are shuffled."""
    return split_by_candidate_keys(rows, lookup_df, keys)[0].join(
        lookup_df.select(*keys), list(keys), "left_semi"
    )


def prefiltered_anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `rows` to `lookup_df`, using a Bloom filter so that only candidate matches are shuffled."""
    candidate_df, unmatched_df = split_by_candidate_keys(rows, lookup_df, keys)
    return unmatched_df.unionByName(
        candidate_df.join(lookup_df.select(*keys), list(keys), "left_anti")
    )
