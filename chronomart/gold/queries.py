"""Queries that build the gold tables from all extracts in a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart import settings
from chronomart.gold import reports, star
from chronomart.gold.mart import get_mart_keys, synchronise
from chronomart.gold.publish import publish_gold, count_published_rows
from chronomart.model import CUSTOMER, ORDER, PRODUCT
from chronomart.sources.reader import Extracts
from chronomart.storage.store import open_store
from chronomart.vault.loader import load_extracts, open_or_build_vault
from chronomart.vault.views import ReplayedVault


def refresh_gold(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    gold_dir: str | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Publish the seven gold tables without modifying the stored vault, and return their row counts."""
    vault = open_or_build_vault(spark, source_dir, vault_dir)
    return count_published_rows(
        publish_gold(vault, open_store(spark, gold_dir, "gold"), now)
    )


def sync_star_mart(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    first_before: datetime = settings.FIRST_SYNC_BEFORE,
) -> DataFrame:
    """Seed an empty mart from the extracts before `first_before`, sync it with all extracts and return its keys."""
    vault_store = open_store(spark, None, "vault")
    mart_store = open_store(spark, mart_dir, "mart")
    extracts = Extracts.read(spark, source_dir)
    if mart_store.snapshot().number == 0:
        synchronise(
            load_extracts(vault_store, extracts.before(first_before)), mart_store
        )
    return get_mart_keys(synchronise(load_extracts(vault_store, extracts), mart_store))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's current version with soft-delete flags."""
    return star.dim_customer(ReplayedVault.read(spark, source_dir, CUSTOMER))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product code's current version with soft-delete flags."""
    return star.dim_product(ReplayedVault.read(spark, source_dir, PRODUCT))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order link with the order's current measures and soft-delete flags."""
    return star.fact_orders(ReplayedVault.read(spark, source_dir, ORDER, PRODUCT))


def fact_order_status_timeline(
    spark: SparkSession, source_dir: str, now: datetime = settings.NOW
) -> DataFrame:
    """Return every order version with its start, end, duration, state and step number."""
    return star.fact_order_status_timeline(
        ReplayedVault.read(spark, source_dir, ORDER, PRODUCT), now
    )


def rpt_revenue_by_tier_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders, units, revenue and average order value by customer tier, category and product name."""
    vault = ReplayedVault.read(spark, source_dir)
    tables = star.fact_orders(vault), star.dim_customer(vault), star.dim_product(vault)
    return reports.highest_revenue_first(
        reports.build_revenue_by_tier_and_category(*tables)
    )


def rpt_order_status_durations(
    spark: SparkSession, source_dir: str, now: datetime = settings.NOW
) -> DataFrame:
    """Return the hours that orders spend in each status and state."""
    return reports.by_status(
        reports.build_order_status_durations(
            fact_order_status_timeline(spark, source_dir, now)
        )
    )


def rpt_customer_tier_history(
    spark: SparkSession, source_dir: str, now: datetime = settings.NOW
) -> DataFrame:
    """Return each customer's tier history with the previous tier, change direction and days in tier."""
    vault = ReplayedVault.read(spark, source_dir, CUSTOMER)
    return reports.by_customer_and_step(reports.build_customer_tier_history(vault, now))
