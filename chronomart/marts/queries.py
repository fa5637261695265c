"""Mart queries over all extracts in a source directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart import settings
from chronomart.gold.star import dim_customer, dim_product
from chronomart.marts import as_of, buyers, customers, orders, products, revenue
from chronomart.model import CUSTOMER, ORDER, PRODUCT
from chronomart.operators.extracts import get_latest_extract
from chronomart.sources.reader import read_source
from chronomart.storage.scratch import materialise
from chronomart.storage.store import open_store
from chronomart.vault.views import ReplayedVault


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer's versions and deletion periods into one contiguous timeline."""
    return as_of.build_dimension_history(
        ReplayedVault.read(spark, source_dir, CUSTOMER), CUSTOMER
    )


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each product code's versions and deletion periods into one contiguous timeline."""
    return as_of.build_dimension_history(
        ReplayedVault.read(spark, source_dir, PRODUCT), PRODUCT
    )


def dim_customer_as_of(
    spark: SparkSession, source_dir: str, as_of_date: date = settings.AS_OF_DAY
) -> DataFrame:
    """Return the customer dimension as of the end of `as_of_date`."""
    return as_of.get_customers_as_of(
        ReplayedVault.read(spark, source_dir, CUSTOMER), as_of_date
    )


def fact_orders_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order fact with the tier, country, category and list price as of order time."""
    return as_of.build_facts_at_order_time(ReplayedVault.read(spark, source_dir))


def bridge_orders(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table of effective order, customer and product versions per link and load date."""
    vault = ReplayedVault.read(spark, source_dir)
    return as_of.store_bridge(
        open_store(spark, mart_dir, "bridge"), vault, _get_load_dates(vault)
    ).read(as_of.BRIDGE)


def rpt_revenue_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by tier and category as of each load date."""
    vault = ReplayedVault.read(spark, source_dir)
    return as_of.compute_revenue_as_of(vault, _get_load_dates(vault))


def rpt_revenue_as_published(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by tier and category as published after each load, ignoring data that arrived later."""
    vault = ReplayedVault.read(spark, source_dir)
    return as_of.compute_revenue_as_published(vault, vault.extracts.times())


def fact_orders_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order that is neither deleted nor cancelled, using its current link."""
    return orders.live_orders(ReplayedVault.read(spark, source_dir, ORDER, PRODUCT))


def order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each order was placed, shipped, delivered and cancelled, and the hours between milestones."""
    return orders.build_milestones(ReplayedVault.read(spark, source_dir, ORDER))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transitions between different order statuses and the time elapsed before each."""
    return orders.compute_status_transitions(
        ReplayedVault.read(spark, source_dir, ORDER)
    )


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order count and value per status and day."""
    return orders.compute_daily_backlog(ReplayedVault.read(spark, source_dir, ORDER))


def approx_status_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order version duration per status, in hours."""
    return orders.estimate_status_duration_quantiles(
        ReplayedVault.read(spark, source_dir, ORDER)
    )


def tier_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer tier transitions between consecutive month ends."""
    return customers.compute_tier_migration(
        ReplayedVault.read(spark, source_dir, CUSTOMER)
    )


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all current customers ranked by spend, with their current tier."""
    vault = ReplayedVault.read(spark, source_dir)
    return customers.compute_customer_value(
        dim_customer(vault), orders.live_orders(vault)
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly cohorts of first-time buyers and their activity in subsequent weeks."""
    return customers.build_weekly_cohorts(fact_orders_live(spark, source_dir))


def customer_rolling_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each live order with its customer's order count and spend over the trailing 30 days."""
    return customers.compute_rolling_spend(
        materialise(fact_orders_live(spark, source_dir).drop("product_key"), "orders")
    )


def product_monthly_price(
    spark: SparkSession, source_dir: str, now: datetime = settings.NOW
) -> DataFrame:
    """Return each product's opening, closing, min, max and time-weighted list price per month."""
    return products.compute_monthly_prices(
        ReplayedVault.read(spark, source_dir, PRODUCT), now
    )


def price_changes_while_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each list price change with the product's pending orders at that time."""
    return products.find_price_changes_while_pending(
        ReplayedVault.read(spark, source_dir, ORDER, PRODUCT)
    )


def top_products_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products by revenue for each customer tier and product category."""
    vault = ReplayedVault.read(spark, source_dir)
    return products.rank_best_sellers(
        orders.live_orders(vault), dim_customer(vault), dim_product(vault)
    )


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and distinct buyers by month, country and category, with all subtotals."""
    vault = ReplayedVault.read(spark, source_dir)
    return revenue.build_revenue_cube(
        orders.live_orders(vault), dim_customer(vault), dim_product(vault)
    )


def revenue_report_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much reported revenue comes from superseded links, deleted rows and other currencies."""
    return revenue.report_breakdown(ReplayedVault.read(spark, source_dir))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change in each month's source-reported revenue between consecutive extracts."""
    return revenue.compute_restatements(read_source(spark, source_dir, ORDER.source))


def approx_buyers(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches for the latest order extract and use them to estimate distinct buyers at four grains."""
    transaction = open_store(spark, mart_dir, "buyers").begin()
    latest_extract = get_latest_extract(read_source(spark, source_dir, ORDER.source))
    transaction.replace(
        buyers.BUYER_SKETCHES, buyers.build_buyer_sketches(latest_extract)
    )
    return buyers.estimate_distinct_buyers(
        transaction.commit().read(buyers.BUYER_SKETCHES)
    )


def _get_load_dates(vault: ReplayedVault) -> list[date]:
    return sorted({extracted_at.date() for extracted_at in vault.extracts.times(ORDER)})
