"""Entry points for the incremental jobs, each run by replaying the tables in a source directory.

A job stores its inbox, checkpoint and tables in `job_dir`, which defaults to the shared scratch space.
"""

from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from chronomart.model import CUSTOMER, ENTITIES, ORDER, PRODUCT
from chronomart.sources.reader import Extracts, read_source
from chronomart.sources.schemas import EXTRACTED_AT, ORDER_CHANGES
from chronomart.storage.scratch import new_scratch_path
from chronomart.storage.store import open_store
from chronomart.streaming.current_orders import (
    RevenueByTier,
    get_current_orders,
    merge_weekly,
)
from chronomart.streaming.extracts import LinkStream, VaultStream
from chronomart.streaming.job import StreamJob
from chronomart.streaming.monitors import HourlyActivity, OverdueOrders
from chronomart.streaming.order_history import OrderHub, OrderVersions
from chronomart.streaming.replay import DEFAULT_NUM_BATCHES, ReplayFeed, replay

Job = TypeVar("Job", bound=StreamJob)


def upsert_current_orders(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the current orders table in weekly batches."""
    store = open_store(spark, job_dir, "current-orders")
    merge_weekly(store, read_source(spark, source_dir, ORDER_CHANGES))
    return get_current_orders(store.snapshot())


def stream_load_vault(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Load the vault incrementally as extracts arrive, and return each key's counts and current state."""
    job = _create_job(VaultStream, spark, job_dir, whole_extracts=True)
    extracts = Extracts.read(spark, source_dir)
    replay(
        job,
        [
            ReplayFeed(entity.source, extracts[entity], EXTRACTED_AT)
            for entity in ENTITIES
        ],
    )
    job.flush()
    return job.current()


def stream_links(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Build link rows by joining the order stream with the faster product stream."""
    job = _create_job(LinkStream, spark, job_dir)
    extracts = Extracts.read(spark, source_dir, ORDER, PRODUCT)
    order_feed = ReplayFeed(ORDER.source, extracts[ORDER], EXTRACTED_AT)
    replay(
        job,
        [
            order_feed,
            ReplayFeed(
                PRODUCT.source, extracts[PRODUCT], EXTRACTED_AT, DEFAULT_NUM_BATCHES - 1
            ),
        ],
    )
    return job.current()


def stream_order_hub(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Insert each order into a hub when it first appears in the change stream."""
    return _run_on_change_log(_create_job(OrderHub, spark, job_dir), source_dir)


def stream_order_versions(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain an end-dated order satellite from the change stream, correcting it for late-arriving changes."""
    return _run_on_change_log(_create_job(OrderVersions, spark, job_dir), source_dir)


def stream_hourly_order_activity(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Count order changes per event-time hour, separating out those that arrive more than a day late."""
    return _run_on_change_log(_create_job(HourlyActivity, spark, job_dir), source_dir)


def stream_overdue_orders(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each order that is not shipped, delivered, cancelled or deleted within five days."""
    return _run_on_change_log(_create_job(OverdueOrders, spark, job_dir), source_dir)


def stream_revenue_by_tier(
    spark: SparkSession, source_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain revenue by tier and category, retracting amounts when orders are updated, cancelled or deleted."""
    extracts = Extracts.read(spark, source_dir, CUSTOMER, PRODUCT)
    job = _create_job(
        RevenueByTier,
        spark,
        job_dir,
        customers=extracts[CUSTOMER],
        products=extracts[PRODUCT],
    )
    return _run_on_change_log(job, source_dir)


def _create_job(
    kind: type[Job], spark: SparkSession, job_dir: str | None, **options: Any
) -> Job:
    job_dir = job_dir or new_scratch_path(spark, "stream")
    return kind(spark, f"{job_dir}/inbox", job_dir, **options)


def _run_on_change_log(job: StreamJob, source_dir: str) -> DataFrame:
    replay(
        job,
        [
            ReplayFeed(
                ORDER_CHANGES,
                read_source(job.spark, source_dir, ORDER_CHANGES),
                "received_at",
            )
        ],
    )
    return job.current()
