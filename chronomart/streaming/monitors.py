"""Monitoring jobs for the order change log: hourly activity and overdue order alerts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE
from chronomart.functions.times import hour_start, hours, timestamp_literal
from chronomart.functions.vocabulary import (
    CANCELLED,
    DELIVERED,
    INSERT,
    SHIPPED,
    is_delete,
)
from chronomart.operators.frames import union_by_name
from chronomart.running import run_concurrently
from chronomart.sources.schemas import ORDER_CHANGES, TIMESTAMP
from chronomart.storage.scratch import temporarily
from chronomart.storage.store import Partitioning, Snapshot, Table, Transaction
from chronomart.streaming.job import StreamJob
from chronomart.streaming.revisions import RevisedTable, build_id_range_filter

ALLOWED_LATENESS_HOURS = 24
DEADLINE_HOURS = 120
SETTLING_STATUSES = (SHIPPED, DELIVERED, CANCELLED)

HOURLY_ACTIVITY = Table(
    "hourly_order_activity",
    {
        "window_start": TIMESTAMP,
        "change_kind": "string",
        "status": "string",
        "change_count": "bigint",
        "amount": TOTAL_TYPE,
    },
    ("window_start", "change_kind", "status"),
)
LATE_CHANGES = Table("late_order_changes", ORDER_CHANGES.columns, ("change_id",))

# Duplicates share the same arrival time, so deduplication reads only the month partitions present in the batch.
ARRIVAL_MONTH_PARTITIONING = Partitioning(
    "arrival_month", "date", "trunc(date(received_at), 'month')"
)
COUNTED_CHANGES = Table(
    "counted_order_changes",
    {"change_id": "bigint", "received_at": TIMESTAMP},
    ("change_id",),
    ARRIVAL_MONTH_PARTITIONING,
)

_DEADLINE_COLUMNS = {
    "order_id": "bigint",
    "placed_at": TIMESTAMP,
    "due_at": TIMESTAMP,
    "settled_at": TIMESTAMP,
}
DEADLINES = RevisedTable(Table("order_deadlines", _DEADLINE_COLUMNS, ("order_id",)))
ALERTS = RevisedTable(Table("overdue_orders", _DEADLINE_COLUMNS, ("order_id",)))


class HourlyActivity(StreamJob):
    """Counts changes per event-time hour, routing those that arrive over a day late to a separate table.

    Lateness compares each change's `received_at` with its `changed_at` instead of using a watermark,
    so the counts do not depend on batch boundaries.
    """

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        months = [
            month
            for (month,) in batch.selectExpr(ARRIVAL_MONTH_PARTITIONING.expression)
            .distinct()
            .collect()
        ]
        processed = transaction.read(COUNTED_CHANGES, months)
        is_late = F.col("received_at") > F.col("changed_at") + hours(
            ALLOWED_LATENESS_HOURS
        )
        with temporarily(
            batch.distinct().join(processed, "change_id", "left_anti"), "changes"
        ) as new_changes:
            totals = _merge_hourly_counts(
                transaction.read(HOURLY_ACTIVITY), new_changes.filter(~is_late)
            )
            writes = {
                HOURLY_ACTIVITY: partial(transaction.replace, HOURLY_ACTIVITY, totals),
                LATE_CHANGES: partial(
                    transaction.append, LATE_CHANGES, new_changes.filter(is_late)
                ),
                COUNTED_CHANGES: partial(
                    transaction.append, COUNTED_CHANGES, new_changes
                ),
            }
            run_concurrently(self.spark, writes)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(HOURLY_ACTIVITY)


class OverdueOrders(StreamJob):
    """Maintains an alert for each order that was not settled by its deadline.

    Deadlines are compared with a high watermark, the latest `changed_at` seen so far. Each batch re-evaluates
    its own orders, whose alerts it may retract or update, and those whose deadline the watermark just passed.
    """

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        previous_watermark = datetime.fromisoformat(
            transaction.properties.get("clock", datetime.min.isoformat())
        )
        watermark = max(
            previous_watermark,
            batch.agg(F.max("changed_at")).first()[0] or datetime.min,
        )
        transaction.properties["clock"] = watermark.isoformat()

        changed_at = F.col("changed_at")
        due_at = F.col("due_at")
        settled_at = F.col("settled_at")
        updates = batch.select(
            "order_id",
            F.when(F.col("change_kind") == INSERT, changed_at).alias("placed_at"),
            F.when(
                is_delete() | F.col("status").isin(*SETTLING_STATUSES), changed_at
            ).alias("settled_at"),
        )
        is_newly_due = (due_at >= timestamp_literal(previous_watermark)) & (
            due_at < timestamp_literal(watermark)
        )
        order_ids = (
            union_by_name(
                [updates, transaction.read(DEADLINES.stored).filter(is_newly_due)]
            )
            .select("order_id")
            .distinct()
        )
        old_state = DEADLINES.read(transaction, build_id_range_filter(order_ids)).join(
            order_ids, "order_id", "left_semi"
        )
        new_state = (
            union_by_name([old_state, updates])
            .groupBy("order_id")
            .agg(
                F.min("placed_at").alias("placed_at"),
                (F.min("placed_at") + hours(DEADLINE_HOURS)).alias("due_at"),
                F.min("settled_at").alias("settled_at"),
            )
        )

        def get_overdue(deadlines: DataFrame, as_of: datetime) -> DataFrame:
            return deadlines.filter(
                (due_at < timestamp_literal(as_of))
                & (settled_at.isNull() | (settled_at > due_at))
            )

        writes = {
            DEADLINES: partial(DEADLINES.revise, transaction, old_state, new_state),
            ALERTS: partial(
                ALERTS.revise,
                transaction,
                get_overdue(old_state, previous_watermark),
                get_overdue(new_state, watermark),
            ),
        }
        run_concurrently(self.spark, writes)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return ALERTS.read(snapshot)


def _merge_hourly_counts(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `changes` to the hourly counts and amounts in `activity`."""
    deltas = changes.select(
        hour_start(F.col("changed_at")).alias("window_start"),
        "change_kind",
        "status",
        F.lit(1).alias("change_count"),
        F.col("total_amount").alias("amount"),
    )
    by_hour = union_by_name([activity, deltas]).groupBy(*HOURLY_ACTIVITY.key)
    return by_hour.agg(
        F.sum("change_count").alias("change_count"), F.sum("amount").alias("amount")
    )
