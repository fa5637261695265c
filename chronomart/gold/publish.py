"""Publish the star schema tables atomically and register them as temporary views."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.gold import reports, star
from chronomart.operators.frames import union_by_name
from chronomart.running import Counts, RunLog
from chronomart.storage.store import Snapshot, Table, TableStore, Transaction
from chronomart.vault.views import Vault

REVENUE_REPORT = "rpt_revenue_by_tier_and_category"
DURATIONS_REPORT = "rpt_order_status_durations"
TIER_HISTORY_REPORT = "rpt_customer_tier_history"

_REPORT_ORDERING = {
    REVENUE_REPORT: reports.highest_revenue_first,
    DURATIONS_REPORT: reports.by_status,
    TIER_HISTORY_REPORT: reports.by_customer_and_step,
}

logger = logging.getLogger(__name__)


def publish_gold(vault: Vault, store: TableStore, now: datetime) -> Snapshot:
    """Build all seven gold tables from `vault` as of `now` and atomically replace the published ones.

    Reports on the star schema read its newly written tables instead of recomputing them from the vault.
    """
    transaction = store.begin(from_empty=True)

    def read_table(name: str) -> DataFrame:
        return transaction.read(transaction.tables[name])

    base_builders = {
        "dim_customer": lambda: star.dim_customer(vault),
        "dim_product": lambda: star.dim_product(vault),
        "fact_orders": lambda: star.fact_orders(vault),
        "fact_order_status_timeline": lambda: star.fact_order_status_timeline(
            vault, now
        ),
        TIER_HISTORY_REPORT: lambda: reports.build_customer_tier_history(vault, now),
    }
    derived_builders = {
        REVENUE_REPORT: lambda: reports.build_revenue_by_tier_and_category(
            read_table("fact_orders"),
            read_table("dim_customer"),
            read_table("dim_product"),
        ),
        DURATIONS_REPORT: lambda: reports.build_order_status_durations(
            read_table("fact_order_status_timeline")
        ),
    }
    run_log = RunLog(store.spark, transaction.properties)
    for step, builders in {
        "publish_star": base_builders,
        "publish_reports": derived_builders,
    }.items():
        run_log.step(
            step,
            {
                name: partial(_write, transaction, name, build)
                for name, build in builders.items()
            },
        )
    transaction.properties.update(now=now.isoformat(), refresh_seconds=run_log.seconds)
    logger.info("The star schema was refreshed in %.1f s", run_log.seconds)
    snapshot = transaction.commit()
    register_views(snapshot)
    return snapshot


def register_views(snapshot: Snapshot) -> None:
    """Create or replace a temporary view for each published table."""
    for name in snapshot.tables:
        read_gold_object(snapshot, name).createOrReplaceTempView(name)


def read_gold_object(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a published table. Reports are sorted in display order."""
    df = snapshot.read(snapshot.tables[name])
    return _REPORT_ORDERING[name](df) if name in _REPORT_ORDERING else df


def count_published_rows(snapshot: Snapshot) -> DataFrame:
    """Return each published table's row count, plus its soft-deleted row count if it has `is_deleted`."""

    def count_rows(table: Table) -> DataFrame:
        deleted_count = (
            F.count_if("is_deleted")
            if "is_deleted" in table.columns
            else F.lit(None).cast("bigint")
        )
        return snapshot.read(table).agg(
            F.lit(table.name).alias("view_name"),
            F.count("*").alias("row_count"),
            deleted_count.alias("deleted_rows"),
        )

    return union_by_name(count_rows(table) for table in snapshot.tables.values())


def _write(
    transaction: Transaction, name: str, build: Callable[[], DataFrame]
) -> Counts:
    df = build()
    return transaction.append(Table(name, dict(df.dtypes)), df)
