"""Point-in-time (PIT) tables: pointers to the latest satellite rows for each key as of each day.

The key-by-day grid is far larger than the satellites, so it is never joined or shuffled.
Pointers are computed only for the days on which they change, and the resulting date spans
are exploded into daily rows after the last shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.times import date_range
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import repartition_by_hash_key


class Grid(NamedTuple):
    """The date range of a PIT table and, optionally, the number of tasks to distribute its keys across."""

    first_date: Column
    last_date: Column
    tasks: int | None = None


def get_date_bounds(*satellites: DataFrame) -> DataFrame:
    """Return one row with the min and max load dates as `first_date` and `last_date`, or nulls for empty input."""
    days = union_by_name(
        satellite.select(F.col("load_date").cast("date").alias("day"))
        for satellite in satellites
    )
    return days.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))


def build_pointer_spans(
    keys: DataFrame, key: str, satellites: Mapping[str, DataFrame], grid: Grid
) -> DataFrame:
    """Build each key's date spans, from `first_date` to `last_date`, in which all pointers are constant.

    `satellites` maps pointer column names to satellites. Each pointer holds its satellite's latest
    `load_date` as of the days in the span, or null if there is none yet.
    """
    change_events = [
        satellite.select(
            key,
            F.col("load_date").cast("date").alias("first_date"),
            F.col("load_date").alias(pointer),
        )
        for pointer, satellite in satellites.items()
    ]
    return build_spans_from_events(
        union_by_name(
            [keys.select(key, grid.first_date.alias("first_date")), *change_events]
        ),
        key,
        grid,
    )


def build_spans_from_events(events: DataFrame, key: str, grid: Grid) -> DataFrame:
    """Build the same spans as `build_pointer_spans` from change events.

    Each event has a key, a `first_date` and the pointers that take effect on that date; other pointers are null.
    """
    pointers = events.drop(key, "first_date").columns
    repartitioned = repartition_by_hash_key(events, key, tasks=grid.tasks)
    daily_changes = repartitioned.groupBy(key, "first_date").agg(
        *[F.max(pointer).alias(pointer) for pointer in pointers]
    )
    date_window = Window.partitionBy(key).orderBy("first_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_changes.select(
        key,
        "first_date",
        F.coalesce(
            F.date_sub(F.lead("first_date").over(date_window), 1), grid.last_date
        ).alias("last_date"),
        *[
            F.max(pointer).over(cumulative_window).alias(pointer)
            for pointer in pointers
        ],
    )


def explode_spans_to_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `snapshot_date`."""
    days = date_range(F.col("first_date"), F.col("last_date"))
    return spans.withColumn("snapshot_date", F.explode(days)).drop(
        "first_date", "last_date"
    )


def get_latest_pit_rows(pit: DataFrame, key: str, pointer: str) -> DataFrame:
    """Return each key's latest PIT row with a non-null `pointer`.

    Pointers never decrease over time, so that row holds the maximum of every column.
    """
    non_null_rows = pit.filter(F.col(pointer).isNotNull())
    return non_null_rows.groupBy(key).agg(
        *[F.max(name).alias(name) for name in pit.columns if name != key]
    )
