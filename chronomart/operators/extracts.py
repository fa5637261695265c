"""Prepare full extracts for loading: derive their schedule and deduplicate by key.

Duplicate rows and key conflicts are always removed by aggregation, which combines them map-side
before the shuffle. Each key then has at most one row per extract, so downstream per-key windows
and arrays stay small regardless of input skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chronomart.functions.hashing import hash_diff, hub_hash_key, normalised_key
from chronomart.model import Entity
from chronomart.sources.schemas import EXTRACTED_AT


def get_extract_schedule(df: DataFrame) -> Column:
    """Return the sorted array of a table's extract timestamps as a scalar subquery."""
    return df.select(F.sort_array(F.collect_set(EXTRACTED_AT))).scalar()


def get_next_extract_time(schedule: Column, extracted_at: Column) -> Column:
    """Return the timestamp after `extracted_at` in `schedule`, or null for the last extract."""
    return F.get(schedule, F.array_position(schedule, extracted_at).cast("int"))


def get_previous_extract_time(schedule: Column, extracted_at: Column) -> Column:
    """Return the timestamp before `extracted_at` in `schedule`, or null for the first extract."""
    return F.get(schedule, F.array_position(schedule, extracted_at).cast("int") - 2)


def slice_schedule(schedule: Column, start_time: Column, end_time: Column) -> Column:
    """Return the entries of `schedule` in [`start_time`, `end_time`). A null `end_time` means no upper bound."""
    start_index = F.array_position(schedule, start_time).cast("int")
    end_index = F.coalesce(
        F.array_position(schedule, end_time).cast("int"), F.size(schedule) + 1
    )
    return F.slice(schedule, start_index, end_index - start_index)


def get_latest_extract(df: DataFrame) -> DataFrame:
    """Return the rows of a table's latest extract."""
    return df.filter(F.col(EXTRACTED_AT) == df.select(F.max(EXTRACTED_AT)).scalar())


def is_canonical_key(df: DataFrame, key_column: str) -> bool:
    """Return whether equal hash keys imply equal column values, as they do for integer types."""
    return isinstance(df.schema[key_column].dataType, IntegralType)


def get_grouping_key(df: DataFrame, key_column: str) -> Column:
    """Return the cheapest expression that yields the same groups as the hash key, so hashing can be deferred."""
    key = F.col(key_column)
    return key if is_canonical_key(df, key_column) else normalised_key(key)


def deduplicate_by_business_key(entity: Entity, df: DataFrame) -> DataFrame:
    """Return one row per business key and extract, keeping the row with the lowest source ID."""
    if not entity.has_technical_id:
        return df.distinct()
    min_id_row = F.min_by(F.struct(*entity.source.field_names), entity.source.id_column)
    grouped = df.groupBy(get_grouping_key(df, entity.hub.key_column), EXTRACTED_AT).agg(
        min_id_row.alias("holder")
    )
    return grouped.select("holder.*", EXTRACTED_AT)


def with_hash_key(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the entity's hash key, computed from its business key column."""
    return df.withColumn(entity.hash_key, hub_hash_key(F.col(entity.hub.key_column)))


def with_hashes(entity: Entity, df: DataFrame) -> DataFrame:
    """Add the hash key and `hash_diff` to source rows."""
    return with_hash_key(entity, df).withColumn(
        "hash_diff", hash_diff(entity.attributes)
    )


def get_distinct_states(
    entity: Entity, df: DataFrame, schedule: Column | None = None
) -> DataFrame:
    """Return the distinct row states of each key with their hashes, partitioned by hash key.

    `extracted_at` is the first extract containing the state and `last_seen_at` is the last. Most rows are
    unchanged between extracts, so deduplicating first avoids most of the hashing. If `schedule` is given,
    each state has one row per block of 64 extracts, with a presence bitmask that `deliveries` decodes.
    """
    records = deduplicate_by_business_key(entity, df) if entity.has_technical_id else df
    group_columns = list(entity.source.field_names)
    aggregations = [
        F.min(EXTRACTED_AT).alias(EXTRACTED_AT),
        F.max(EXTRACTED_AT).alias("last_seen_at"),
    ]
    if schedule is not None:
        records = records.withColumn(
            "extract_number",
            F.array_position(schedule, F.col(EXTRACTED_AT)).cast("int") - 1,
        )
        group_columns.append(
            F.expr("extract_number - extract_number % 64 AS first_bit")
        )
        aggregations.append(
            F.expr("bit_or(shiftleft(1L, extract_number % 64)) AS delivery_bits")
        )
    states = records.groupBy(*group_columns).agg(*aggregations)
    return with_hashes(
        entity, states.repartition(hub_hash_key(F.col(entity.hub.key_column)))
    )


def deliveries(schedule: Column) -> Column:
    """Decode the bitmask of a `get_distinct_states` row into the timestamps of the extracts that contained it."""
    block_timestamps = F.slice(schedule, F.col("first_bit") + 1, 64)
    return F.filter(
        block_timestamps, lambda _, index: F.getbit("delivery_bits", index) == 1
    )
