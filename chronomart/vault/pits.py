"""Maintain the stored point-in-time (PIT) tables by full rebuild or incremental merge."""

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import Entity
from chronomart.operators.pit import (
    Grid,
    get_date_bounds,
    explode_spans_to_days,
    build_pointer_spans,
)
from chronomart.running import Counts, run_concurrently
from chronomart.storage.scratch import MAX_OPEN_FILES, materialise
from chronomart.storage.store import Snapshot, Transaction
from chronomart.vault.progress import Progress
from chronomart.vault.views import StoredVault

# Target bounds on the number of daily rows written per task.
MIN_ROWS_PER_TASK = 300_000
MAX_ROWS_PER_TASK = 100_000_000
# A task sorts its rows when month partitions exceed the open file limit; keep that sort in memory.
MAX_SORTED_ROWS_PER_TASK = 2_000_000


def is_pit_stale(snapshot: Snapshot, entity: Entity) -> bool:
    """Return whether the entity's PIT table covers different extracts than its hub and satellites."""
    progress = Progress(snapshot)
    return progress.loaded(entity.pit_table) != _get_fully_loaded_times(
        progress, entity
    )


def rebuild_pit(transaction: Transaction, entity: Entity) -> Counts:
    """Rebuild and overwrite the entity's PIT table from the transaction's hub and satellites."""
    vault = StoredVault(transaction)
    spans_df = vault.pit_spans(entity, _build_pit_grid(vault, entity))
    counts = transaction.replace(entity.pit_table, explode_spans_to_days(spans_df))
    _mark_up_to_date(transaction, entity)
    return counts


def compute_pit_changes(snapshot: Snapshot, entity: Entity) -> DataFrame:
    """Return the rows to upsert into the entity's PIT table, with `action` set to 'insert' or 'update'."""
    loaded_times = Progress(snapshot).loaded(entity.pit_table)
    spans_df = _find_changed_spans(
        StoredVault(snapshot),
        entity,
        loaded_times[-1] if loaded_times else datetime.min,
    )
    return explode_spans_to_days(materialise(spans_df, "pit-changes"))


def merge_pit_changes(
    transaction: Transaction, entity: Entity, changes_df: DataFrame
) -> Counts:
    """Upsert the output of `compute_pit_changes` if the table is stale. Only months with updates are rewritten."""
    if not is_pit_stale(transaction, entity):
        return {"updated": 0, "inserted": 0}
    update_counts = transaction.merge(
        entity.pit_table, changes_df.filter(F.col("action") == "update")
    )
    insert_counts = transaction.append(
        entity.pit_table, changes_df.filter(F.col("action") == "insert")
    )
    _mark_up_to_date(transaction, entity)
    return {"updated": update_counts["rows"], "inserted": insert_counts["rows"]}


def _find_changed_spans(
    vault: StoredVault, entity: Entity, watermark: datetime
) -> DataFrame:
    """Return the date spans that are missing or outdated in a PIT table loaded up to `watermark`.

    Old and new pointers are computed together from the satellites; the stored PIT table is not read.
    """
    is_old = F.col("inserted_at") <= timestamp_literal(watermark)
    hub = vault.hub(entity)
    details = vault.details(entity)
    deletions = vault.deletions(entity)
    old_keys = hub.filter(is_old)
    old_details = details.filter(is_old)
    old_deletions = deletions.filter(is_old)
    grid = _build_pit_grid(vault, entity)
    old_start, old_end = map(
        _date_literal, get_date_bounds(old_details, old_deletions).first()
    )
    pointer_sources = {
        entity.details_pointer: details,
        entity.deletions_pointer: deletions,
        "old_details": old_details,
        "old_deletions": old_deletions,
        "old_rows_began": old_keys.withColumn("load_date", old_start),
        "old_rows_ended": old_keys.filter(old_end < grid.last_date).withColumn(
            "load_date", F.date_add(old_end, 1)
        ),
    }
    spans_df = build_pointer_spans(hub, entity.hash_key, pointer_sources, grid)
    is_stored = F.col("old_rows_began").isNotNull() & F.col("old_rows_ended").isNull()
    details_unchanged = F.col(entity.details_pointer).eqNullSafe(F.col("old_details"))
    deletion_unchanged = F.col(entity.deletions_pointer).eqNullSafe(
        F.col("old_deletions")
    )
    return spans_df.filter(
        ~(is_stored & details_unchanged & deletion_unchanged)
    ).select(
        entity.hash_key,
        "first_date",
        "last_date",
        F.when(is_stored, "update").otherwise("insert").alias("action"),
        entity.details_pointer,
        entity.deletions_pointer,
    )


def _build_pit_grid(vault: StoredVault, entity: Entity) -> Grid:
    """Build the PIT grid, sizing tasks by daily output rows because AQE would see only the few input spans."""
    spark = vault.snapshot.spark
    stats = run_concurrently(
        spark,
        {"calendar": vault.calendar(entity).first, "keys": vault.hub(entity).count},
    )
    start, end = stats["calendar"]
    num_rows = stats["keys"] * ((end - start).days + 1) if start else 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    num_months = (
        (end.year - start.year) * 12 + end.month - start.month + 1 if start else 0
    )
    max_task_rows = (
        MAX_ROWS_PER_TASK if num_months < MAX_OPEN_FILES else MAX_SORTED_ROWS_PER_TASK
    )
    return Grid(
        _date_literal(start),
        _date_literal(end),
        max(1, parallelism, math.ceil(num_rows / max_task_rows)),
    )


def _date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


def _get_fully_loaded_times(progress: Progress, entity: Entity) -> list[datetime]:
    return sorted(
        set(progress.loaded(entity.hub.table))
        & set(progress.loaded(entity.details_table))
    )


def _mark_up_to_date(transaction: Transaction, entity: Entity) -> None:
    progress = Progress(transaction)
    progress.record(entity.pit_table, _get_fully_loaded_times(progress, entity))
