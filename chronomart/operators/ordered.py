"""Distributed running totals, lag and lead for sequences too large for one task.

Spark evaluates each window partition in a single task. These operators instead range-partition
the rows into slices of similar size and apply the window within each slice. A summary of one
or two rows per slice propagates values across slice boundaries.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.frames import from_records
from chronomart.storage.scratch import materialise

SLICE_COLUMN = "slice"


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` and add a `slice` number that is non-decreasing in `order_by` order.

    Range boundaries are sampled, so materialise the result to ensure all consumers see the same slices.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of `sorted_array` less than `value` using binary search. Return 0 for a null value."""
    exponents = F.sequence(F.length(F.bin(F.size(sorted_array))) - 1, F.lit(0))

    def search_step(count: Column, exponent: Column) -> Column:
        candidate_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, candidate_count - 1) < value, candidate_count
        ).otherwise(count)

    return F.aggregate(exponents, F.lit(0), search_step)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each non-null expression in `totals`.

    `order_by` must not have ties. Totals are computed per group, and `groups` must have low cardinality.
    """
    sliced = materialise(with_range_slices(df, [*groups, *order_by]), "slices")
    partition_columns = [*groups, SLICE_COLUMN]
    slice_totals = sliced.groupBy(partition_columns).agg(
        *[F.sum(value).alias(f"{name}_before") for name, value in totals.items()]
    )
    totals_by_group: dict[tuple, dict] = defaultdict(
        lambda: {f"{name}_before": 0 for name in totals}
    )
    offsets = []
    for row in sorted(slice_totals.collect(), key=lambda row: row[SLICE_COLUMN]):
        previous_totals = totals_by_group[row[: len(groups)]]
        offsets.append({**row.asDict(), **previous_totals})
        previous_totals.update(
            {name: total + row[name] for name, total in previous_totals.items()}
        )
    offsets_df = F.broadcast(
        from_records(df.sparkSession, offsets, slice_totals.schema.toDDL())
    )
    cumulative_window = (
        Window.partitionBy(partition_columns)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (F.col(f"{name}_before") + F.sum(value).over(cumulative_window)).alias(name)
        for name, value in totals.items()
    ]
    return sliced.join(offsets_df, partition_columns).select(
        *df.columns, *running_totals
    )


def with_lag(
    sliced: DataFrame, key: str, position: str, value: Column, name: str
) -> DataFrame:
    """Add the non-null `value` of the key's previous row as `name`. Input must be sliced by key and position."""
    return _with_adjacent_value(sliced, key, position, value, name, F.lag)


def with_lead(
    sliced: DataFrame, key: str, position: str, value: Column, name: str
) -> DataFrame:
    """Add the non-null `value` of the key's next row as `name`. Input must be sliced by key and position."""
    return _with_adjacent_value(sliced, key, position, value, name, F.lead)


def _with_adjacent_value(
    sliced: DataFrame,
    key: str,
    position: str,
    value: Column,
    name: str,
    window_func: Callable[[Column], Column],
) -> DataFrame:
    """Apply lag or lead within each slice, then fill in the values that cross slice boundaries.

    Adjacent rows in different slices are both boundary rows, so each slice's first and last rows are sufficient.
    """
    row = F.struct(key, position, value.alias("value"))
    boundary_rows = sliced.groupBy(SLICE_COLUMN).agg(
        F.array_distinct(F.array(F.min(row), F.max(row))).alias("ends")
    )
    cross_slice_value = window_func(F.col("value")).over(
        Window.partitionBy(key).orderBy(position)
    )
    boundary_lookup = F.broadcast(
        boundary_rows.select(F.inline("ends")).select(
            key, position, cross_slice_value.alias("across")
        )
    )
    windowed = sliced.withColumn(
        name,
        window_func(value).over(
            Window.partitionBy(SLICE_COLUMN, key).orderBy(position)
        ),
    )
    joined = windowed.join(boundary_lookup, [key, position], "left")
    return joined.withColumn(name, F.coalesce(name, "across")).drop("across")
