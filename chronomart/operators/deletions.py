"""Deletion satellites: the periods in which a known key was missing from its table's extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key
from chronomart.model import DELETE_DETECTOR_SUFFIX, Entity
from chronomart.operators.extracts import get_grouping_key, get_next_extract_time
from chronomart.sources.schemas import EXTRACTED_AT


def build_deletion_periods(
    entity: Entity, source_df: DataFrame, schedule: Column
) -> DataFrame:
    """Build the deletion satellite from the extracts in `source_df`, taken at the timestamps in `schedule`."""
    return _find_absence_periods(
        entity,
        _collect_key_presence(entity, source_df),
        schedule,
        first_expected_at=F.lit(None),
    )


def deletion_changes(
    entity: Entity,
    source_df: DataFrame,
    schedule: Column,
    known_keys: DataFrame,
    open_periods: DataFrame,
) -> DataFrame:
    """Return incremental changes to an existing deletion satellite: new periods and newly closed ones.

    A known key is expected from the first new extract, or from the start of its open deletion period.
    """
    key = entity.hash_key
    expected_keys = known_keys.join(open_periods, key, "left").select(
        key, F.coalesce("load_date", schedule[0]).alias("due_at")
    )
    presence = (
        _collect_key_presence(entity, source_df)
        .join(expected_keys, key, "full")
        .withColumn("seen_at", F.coalesce("seen_at", F.array()))
    )
    periods = _find_absence_periods(
        entity, presence, schedule, first_expected_at=F.col("due_at")
    )
    return periods.filter(
        (F.col("load_date") >= schedule[0]) | F.col("load_end_date").isNotNull()
    )


def _collect_key_presence(entity: Entity, source_df: DataFrame) -> DataFrame:
    """Return each hash key with `seen_at`, the sorted timestamps of the extracts that contain it."""
    grouped = source_df.groupBy(
        get_grouping_key(source_df, entity.hub.key_column).alias("identity")
    )
    presence = grouped.agg(F.sort_array(F.collect_set(EXTRACTED_AT)).alias("seen_at"))
    return presence.select(
        hub_hash_key(F.col("identity")).alias(entity.hash_key), "seen_at"
    )


def _find_absence_periods(
    entity: Entity, presence: DataFrame, schedule: Column, first_expected_at: Column
) -> DataFrame:
    """Return a deletion period for each gap in a key's presence, left open if the key never reappears.

    A key that appears in one extract is expected in the next.
    """
    occurrences = presence.select(
        "*",
        F.posexplode(F.array_prepend("seen_at", None)).alias("step", "last_seen_at"),
    )
    expected_at = F.when(F.col("step") == 0, first_expected_at).otherwise(
        get_next_extract_time(schedule, F.col("last_seen_at"))
    )
    candidate_periods = occurrences.select(
        entity.hash_key,
        expected_at.alias("load_date"),
        F.get("seen_at", "step").alias("load_end_date"),
    )
    return candidate_periods.filter(
        F.col("load_date").isNotNull()
        & ~F.col("load_end_date").eqNullSafe(F.col("load_date"))
    ).select(
        "*",
        F.lit(entity.hub.record_source + DELETE_DETECTOR_SUFFIX).alias("record_source"),
        F.lit(True).alias("is_deleted"),
        F.col("load_date").alias("inserted_at"),
    )
