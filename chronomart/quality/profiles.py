"""Single-pass extract profiling using fixed-size sketches, without shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.model import Entity
from chronomart.sources.schemas import EXTRACTED_AT, Field

# Each HyperLogLog sketch has at most 2 ** 14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch of this size has a count error below 0.2% of the total rows. With the
# threshold below, it reports every value with a frequency of at least 1% and none under 0.5%.
MAX_TRACKED_VALUES = 3_000
HEAVY_HITTER_THRESHOLD = 0.0075

# Per-task sketches are merged into this many groups, whose estimates are then summed.
MERGE_GROUPS = 256


def column_profiles(entity: Entity, rows: DataFrame) -> DataFrame:
    """Profile each column of each extract.

    Row, null and empty-string counts are exact. Per-extract and cumulative distinct counts are approximate.
    """

    def build_profile(field: Field) -> Column:
        value = F.col(field.name)
        # Hash first to give all columns one input type and to count empty strings, which the sketch would skip.
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "" if field.type == "string" else F.lit(False)).alias(
                "empty_count"
            ),
            F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )

    profiles_df = rows.groupBy(EXTRACTED_AT).agg(
        F.array(*map(build_profile, entity.source.fields)).alias("profiles")
    )
    cumulative_window = Window.partitionBy("column_name").orderBy(EXTRACTED_AT)
    estimates = {
        "distinct_values": F.hll_sketch_estimate("sketch"),
        "distinct_so_far": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(cumulative_window)
        ),
    }
    return (
        profiles_df.select(EXTRACTED_AT, F.inline_outer("profiles"))
        .withColumns(estimates)
        .drop("sketch")
    )


def find_heavy_hitters(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's most frequent values with estimated row counts. All `columns` must have the same type."""
    top_k_df = rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).agg(
        *[
            F.expr(
                f"approx_top_k({name}, {MAX_TRACKED_VALUES}, {MAX_TRACKED_VALUES})"
            ).alias(name)
            for name in columns
        ]
    )
    frequent_items_df = top_k_df.unpivot(
        [], list(columns), "column_name", "items"
    ).select("column_name", F.inline("items"))
    estimates_df = frequent_items_df.groupBy(
        "column_name", F.col("item").alias("key_value")
    ).agg(F.sum("count").alias("estimated_rows"))
    with_total_df = estimates_df.withColumn(
        "total_rows", rows.select(F.count("*")).scalar()
    )
    return with_total_df.filter(
        F.col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * F.col("total_rows")
    )
