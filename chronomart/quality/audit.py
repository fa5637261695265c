"""Audit trails for changes between extracts and versions, including changes the satellites did not record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.times import SECONDS_PER_HOUR, hours_between, seconds_between
from chronomart.model import Entity
from chronomart.operators.extracts import (
    deduplicate_by_business_key,
    get_next_extract_time,
    get_previous_extract_time,
    get_extract_schedule,
    with_hashes,
)
from chronomart.operators.timelines import drop_consecutive_duplicates
from chronomart.sources.schemas import EXTRACTED_AT


def extract_differences(entity: Entity, rows: DataFrame) -> DataFrame:
    """Diff consecutive full extracts into a change log of 'insert', 'update', 'delete' and 'touch' events.

    A 'touch' means that only `updated_at` changed.
    """
    source_id, *compared_columns = [
        name for name in entity.source.field_names if name != "updated_at"
    ]
    extract_window = Window.partitionBy(source_id).orderBy(EXTRACTED_AT)
    extracted_at = F.col(EXTRACTED_AT)

    def has_changed(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.lag(name).over(extract_window))

    row_diffs = rows.distinct().select(
        F.col(source_id).alias("source_id"),
        EXTRACTED_AT,
        F.lag(EXTRACTED_AT).over(extract_window).alias("seen_before_at"),
        F.lead(EXTRACTED_AT).over(extract_window).alias("seen_next_at"),
        F.concat_ws(
            ",", *[F.when(has_changed(name), name) for name in compared_columns]
        ).alias("differing"),
        has_changed("updated_at").alias("is_restamped"),
    )
    schedule = get_extract_schedule(rows)
    in_previous_extract = F.coalesce(
        F.col("seen_before_at") == get_previous_extract_time(schedule, extracted_at),
        F.lit(False),
    )
    is_update = in_previous_extract & (F.col("differing") != "")
    upsert_event = F.struct(
        extracted_at,
        F.when(~in_previous_extract, "insert")
        .when(is_update, "update")
        .when(F.col("is_restamped"), "touch")
        .alias("change"),
        F.when(is_update, F.col("differing")).alias("changed_columns"),
    )
    next_extract_time = get_next_extract_time(schedule, extracted_at)
    delete_event = F.struct(
        next_extract_time.alias(EXTRACTED_AT),
        F.when(~F.col("seen_next_at").eqNullSafe(next_extract_time), "delete").alias(
            "change"
        ),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    events = row_diffs.select(
        "source_id", F.array(upsert_event, delete_event).alias("changes")
    )
    return events.select("source_id", F.inline_outer("changes")).filter(
        F.col("change").isNotNull()
    )


def find_attribute_changes(entity: Entity, versions: DataFrame) -> DataFrame:
    """Return one row per attribute change between consecutive `Vault.versions`, with the old value's start time."""
    string_columns = [
        F.col(name).cast("string").alias(name) for name in entity.attributes
    ]
    unpivoted = versions.unpivot(
        [entity.hash_key, entity.hub.business_key, "load_date"],
        string_columns,
        "attribute",
        "value",
    )
    partition_columns = [entity.hash_key, "attribute"]
    time_window = Window.partitionBy(partition_columns).orderBy("load_date")
    changes = drop_consecutive_duplicates(
        unpivoted, partition_columns, ["value"]
    ).select(
        F.col(entity.hub.business_key).alias(entity.hub.key_column),
        F.col("load_date").alias("changed_at"),
        "attribute",
        F.lag("value").over(time_window).alias("old_value"),
        F.col("value").alias("new_value"),
        F.lag("load_date").over(time_window).alias("old_since"),
    )
    return changes.filter(F.col("old_since").isNotNull())


def find_unrecorded_changes(
    entity: Entity, rows: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the source rows whose attributes changed without producing a version, with the reason.

    The reason is 'same_hash' if the change did not affect `hash_diff`, 'revert' if an earlier version has
    the same values, and otherwise 'same_stamp', meaning a version already had the row's `updated_at`.
    """
    key = entity.hash_key
    values = F.struct(*entity.attributes)
    extract_window = Window.partitionBy(key).orderBy(EXTRACTED_AT)
    lagged = with_hashes(entity, deduplicate_by_business_key(entity, rows)).withColumns(
        {
            "values_before": F.lag(values).over(extract_window),
            "hash_before": F.lag("hash_diff").over(extract_window),
        }
    )
    changed = lagged.filter(values != F.col("values_before"))
    joined = changed.join(
        versions.select(key, "hash_diff", "inserted_at"), [key, "hash_diff"], "left"
    )
    reason = (
        F.when(F.col("hash_diff") == F.col("hash_before"), "same_hash")
        .when(F.col("inserted_at") < F.col(EXTRACTED_AT), "revert")
        .otherwise("same_stamp")
    )
    unrecorded = joined.filter(~F.col("inserted_at").eqNullSafe(F.col(EXTRACTED_AT)))
    return unrecorded.select(
        entity.source.id_column, EXTRACTED_AT, "hash_diff", reason.alias("reason")
    )


def find_late_versions(entity: Entity, versions: DataFrame) -> DataFrame:
    """Return late-arriving versions (dated before one already stored) and the stored version each one shortened."""
    load_date = F.col("load_date")
    load_window = Window.partitionBy(entity.hash_key).orderBy("inserted_at")
    previous_loads_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    versions_with_history = versions.withColumn(
        "stored", F.collect_list(load_date).over(previous_loads_window)
    )
    latest_stored_date = F.array_max("stored")
    return versions_with_history.filter(load_date < latest_stored_date).select(
        entity.hash_key,
        "load_date",
        "inserted_at",
        latest_stored_date.alias("newest_load_date"),
        F.array_max(
            F.filter("stored", lambda stored_date: stored_date < load_date)
        ).alias("cut_load_date"),
        hours_between(load_date, latest_stored_date).alias("hours_behind"),
    )


def compute_load_latency(versions: DataFrame, schedule: Column) -> DataFrame:
    """Compute latency metrics for each load from the age of its versions on arrival.

    Backdated versions should have appeared in the previous extract; future-dated versions indicate clock skew.
    """
    load_date = F.col("load_date")
    inserted_at = F.col("inserted_at")
    latencies = versions.select(
        inserted_at.alias(EXTRACTED_AT),
        seconds_between(load_date, inserted_at).alias("age"),
        (load_date <= get_previous_extract_time(schedule, inserted_at)).alias(
            "is_backdated"
        ),
    )
    return latencies.groupBy(EXTRACTED_AT).agg(
        F.count("*").alias("version_count"),
        F.count_if("is_backdated").alias("backdated_versions"),
        F.count_if(F.col("age") < 0).alias("future_versions"),
        (F.sum("age").cast("double") / F.count("*") / SECONDS_PER_HOUR).alias(
            "avg_age_hours"
        ),
        (F.max("age").cast("double") / SECONDS_PER_HOUR).alias("max_age_hours"),
    )
