"""Per-key timelines of consecutive validity periods. Each key has few rows: at most three per extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.frames import union_by_name


def drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by `load_date` and every row whose `value_columns` differ from the previous row."""
    values = F.struct(*value_columns)
    is_duplicate = values.eqNullSafe(
        F.lag(values).over(Window.partitionBy(*keys).orderBy("load_date"))
    )
    return (
        df.withColumn("repeats", is_duplicate).filter(~F.col("repeats")).drop("repeats")
    )


def build_merged_timeline(
    versions: DataFrame, deletions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build one row for each timestamp at which a key got a new version, was deleted or was restored.

    Each row is valid from `valid_from` to `valid_to` (null for the key's last row). It holds a `version`
    struct of the given `columns` (null before the first version) and an `is_deleted` flag.
    """
    deletion_events = F.array(
        F.struct(
            F.col("load_date").alias("valid_from"), F.lit(True).alias("is_deleted")
        ),
        F.struct(
            F.col("load_end_date").alias("valid_from"), F.lit(False).alias("is_deleted")
        ),
    )
    events = union_by_name(
        [
            versions.select(
                key,
                F.col("load_date").alias("valid_from"),
                F.struct(*columns).alias("version"),
            ),
            deletions.select(key, F.inline(deletion_events)).filter(
                F.col("valid_from").isNotNull()
            ),
        ]
    )
    time_window = Window.partitionBy(key).orderBy("valid_from")
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = events.select(
        key,
        "valid_from",
        F.lead("valid_from").over(time_window).alias("valid_to"),
        F.last("version", ignorenulls=True).over(cumulative_window).alias("version"),
        F.coalesce(
            F.last("is_deleted", ignorenulls=True).over(cumulative_window), F.lit(False)
        ).alias("is_deleted"),
    )
    # Drop zero-length periods: when two events share a timestamp, only the second row reflects both.
    return states.filter(~F.col("valid_to").eqNullSafe(F.col("valid_from")))
