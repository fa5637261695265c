"""The three standard reports and their sort orders."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import money_sum, rounded_mean
from chronomart.functions.times import days_between, timestamp_literal
from chronomart.functions.vocabulary import TIERS, is_uncancelled, tier_rank
from chronomart.gold.star import COMPLETED, FINAL, IN_PROGRESS, deletion_flags
from chronomart.model import CUSTOMER
from chronomart.operators.joins import join_dimension
from chronomart.vault.views import Vault


def get_revenue_rows(
    facts_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Inner join non-cancelled facts to both dimensions, adding them as `customer` and `product` structs."""
    joined_df = join_dimension(
        facts_df.filter(is_uncancelled()),
        customers_df.select("customer_key", F.struct("*").alias("customer")),
        "customer_key",
    )
    return join_dimension(
        joined_df,
        products_df.select("product_key", F.struct("*").alias("product")),
        "product_key",
    )


def build_revenue_by_tier_and_category(
    facts_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by current tier, category and product name. Currencies are not converted."""
    grouped = get_revenue_rows(facts_df, customers_df, products_df).groupBy(
        F.col("customer.tier").alias("customer_tier"),
        F.col("product.category").alias("product_category"),
        F.col("product.product_name").alias("product_name"),
    )
    totals_df = grouped.agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        money_sum("total_amount").alias("total_revenue_usd"),
    )
    return totals_df.withColumn(
        "avg_order_value",
        rounded_mean(F.col("total_revenue_usd"), F.col("total_orders")),
    )


def build_order_status_durations(timeline_df: DataFrame) -> DataFrame:
    """Aggregate the hours that orders spend in each status and state, excluding rows with a null duration."""
    state = F.col("status_state")
    durations_df = timeline_df.filter(F.col("duration_hours").isNotNull())
    return durations_df.groupBy("status", "status_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        rounded_mean(F.sum("duration_hours"), F.count("*")).alias(
            "avg_hours_in_status"
        ),
        F.min("duration_hours").alias("min_hours"),
        F.max("duration_hours").alias("max_hours"),
        F.count_if(state == IN_PROGRESS).alias("currently_in_progress"),
        F.count_if(state == FINAL).alias("reached_final"),
        F.count_if(state == COMPLETED).alias("transitioned_out"),
    )


def build_customer_tier_history(vault: Vault, now: datetime) -> DataFrame:
    """Return one numbered step per customer version with a ranked tier, including the change direction."""
    customer_window = Window.partitionBy(CUSTOMER.hash_key)
    step_window = customer_window.orderBy("load_date")
    versions_df = vault.versions(CUSTOMER).filter(F.col("tier").isin(*TIERS))
    rank_diff = tier_rank(F.col("tier")) - tier_rank(F.col("previous_tier"))
    direction = (
        F.when(rank_diff > 0, "upgrade")
        .when(rank_diff < 0, "downgrade")
        .when(rank_diff == 0, "lateral")
        .otherwise("initial")
    )
    start = F.col("load_date")
    end = F.col("load_end_date")
    return versions_df.withColumn(
        "previous_tier", F.lag("tier").over(step_window)
    ).select(
        F.col(CUSTOMER.hub.business_key).alias("customer_id"),
        "full_name",
        F.row_number().over(step_window).cast("bigint").alias("tier_step"),
        "previous_tier",
        F.col("tier").alias("current_tier"),
        direction.alias("change_direction"),
        start.alias("tier_start"),
        end.alias("tier_end"),
        days_between(start, F.coalesce(end, timestamp_literal(now))).alias(
            "days_in_tier"
        ),
        end.isNull().alias("is_current_tier"),
        F.count("*").over(customer_window).alias("total_tier_changes"),
        *deletion_flags(),
    )


def highest_revenue_first(report_df: DataFrame) -> DataFrame:
    """Sort the revenue report by revenue, descending."""
    return report_df.orderBy(F.desc("total_revenue_usd"))


def by_status(report_df: DataFrame) -> DataFrame:
    """Sort the durations report by status (nulls last), then by state."""
    return report_df.orderBy(F.asc_nulls_last("status"), "status_state")


def by_customer_and_step(report_df: DataFrame) -> DataFrame:
    """Sort the tier history by customer and step. Customer IDs are strings, so '10' sorts before '2'."""
    return report_df.orderBy("customer_id", "tier_step")
