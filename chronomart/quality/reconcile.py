"""Reconciliation of the vault and the change log against the source extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.vocabulary import is_delete
from chronomart.model import Entity
from chronomart.operators.extracts import (
    deduplicate_by_business_key,
    slice_schedule,
    with_hashes,
)
from chronomart.sources.schemas import EXTRACTED_AT, ORDER_STATE_COLUMNS


def reconcile_vault_with_extract(
    entity: Entity, versions_df: DataFrame, extract_df: DataFrame
) -> DataFrame:
    """Find keys whose extract row differs from their current vault version.

    `matching_load_date` identifies the latest earlier version that matches the row, if any.
    """
    hash_key = entity.hash_key
    source_df = with_hashes(
        entity, deduplicate_by_business_key(entity, extract_df)
    ).select(
        hash_key,
        F.col("hash_diff").alias("source_hash_diff"),
        F.col("updated_at").alias("source_updated_at"),
    )
    comparison_df = (
        source_df.join(versions_df, hash_key)
        .groupBy(source_df.columns)
        .agg(
            F.max_by("hash_diff", "load_date").alias("vault_hash_diff"),
            F.max("load_date").alias("vault_load_date"),
            F.max(
                F.when(
                    F.col("hash_diff") == F.col("source_hash_diff"), F.col("load_date")
                )
            ).alias("matching_load_date"),
        )
    )
    return comparison_df.filter(
        F.col("source_hash_diff") != F.col("vault_hash_diff")
    ).select(
        hash_key,
        "source_hash_diff",
        "vault_hash_diff",
        "source_updated_at",
        "vault_load_date",
        "matching_load_date",
    )


def reconcile_log_with_extracts(
    changes_df: DataFrame, orders_df: DataFrame, schedule: Column
) -> DataFrame:
    """Replay the change log to each timestamp in `schedule` and find orders that differ from that extract."""
    extracted_df = orders_df.select(
        "order_id", EXTRACTED_AT, *ORDER_STATE_COLUMNS
    ).distinct()
    extracted_df = extracted_df.select(
        "order_id", EXTRACTED_AT, F.struct(*ORDER_STATE_COLUMNS).alias("extracted")
    )
    comparison_df = _replay_change_log(changes_df, schedule).join(
        extracted_df, ["order_id", EXTRACTED_AT], "full"
    )
    log_state = F.col("logged")
    extract_state = F.col("extracted")
    finding = (
        F.when(extract_state.isNull(), "only_in_log")
        .when(log_state.isNull(), "only_in_extract")
        .otherwise("different")
    )
    mismatches_df = comparison_df.filter(~log_state.eqNullSafe(extract_state))
    return mismatches_df.select(
        "order_id", EXTRACTED_AT, finding.alias("finding"), "change_id"
    )


def _replay_change_log(changes_df: DataFrame, schedule: Column) -> DataFrame:
    """Return each order's latest `change_id` and `logged` state (null after a delete) as of each scheduled time.

    Changes are pre-aggregated to one per order and extract, so window partitions stay small even for hot keys.
    """
    first_visible_at = F.array_min(
        F.filter(schedule, lambda time: time >= F.col("changed_at"))
    )
    log_entry = F.struct(
        "change_id",
        F.when(~is_delete(), F.struct(*ORDER_STATE_COLUMNS)).alias("logged"),
    )
    latest_per_extract_df = (
        changes_df.filter(F.col("changed_at") <= F.array_max(schedule))
        .groupBy("order_id", first_visible_at.alias("visible_from"))
        .agg(F.max_by(log_entry, "change_id").alias("entry"))
    )
    order_window = Window.partitionBy("order_id").orderBy("visible_from")
    intervals_df = latest_per_extract_df.withColumns(
        {
            "entry": F.max("entry").over(order_window),
            "visible_to": F.lead("visible_from").over(order_window),
        }
    )
    extract_times = slice_schedule(schedule, F.col("visible_from"), F.col("visible_to"))
    return intervals_df.select(
        "order_id", F.explode(extract_times).alias(EXTRACTED_AT), "entry.*"
    )
