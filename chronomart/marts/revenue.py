"""Revenue marts: a cube, a breakdown of overstatement in the standard report, and source restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE, money_or_zero, money_sum
from chronomart.functions.times import month_start
from chronomart.functions.vocabulary import is_uncancelled
from chronomart.gold import star
from chronomart.gold.reports import get_revenue_rows
from chronomart.model import ORDER_LINK
from chronomart.operators.extracts import slice_schedule, get_extract_schedule
from chronomart.operators.joins import join_dimension
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.vault.views import Vault


def build_revenue_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers, units and revenue for every combination of month, country and category.

    `rolled_up` is the grouping ID: bit values 4, 2 and 1 mark month, country and category as rolled up.
    """
    orders_with_category = join_dimension(
        orders, products.select("product_key", "category"), "product_key", "left"
    )
    month = month_start(F.col("order_date")).alias("order_month")
    buyer_totals = orders_with_category.groupBy("customer_key", month, "category").agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    totals_with_country = join_dimension(
        buyer_totals,
        customers.select("customer_key", "country"),
        "customer_key",
        "left",
    )
    dimensions = ["order_month", "country", "category"]
    cube = totals_with_country.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("order_count").alias("order_count"),
        F.count_distinct("customer_key").alias("buyers"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    return cube.select(
        "rolled_up", *dimensions, "order_count", "buyers", "units", "revenue"
    )


def report_breakdown(vault: Vault) -> DataFrame:
    """Break down the standard revenue report's total by currency and each row's first matching data quality issue."""
    current_links = vault.current_links().select(
        F.col(ORDER_LINK.hash_key).alias("order_key"), F.lit(True).alias("in_force")
    )
    facts = star.fact_orders(vault).join(current_links, "order_key", "left")
    cause = (
        F.when(F.col("in_force").isNull(), "superseded_link")
        .when(F.col("is_deleted"), "deleted_order")
        .when(F.col("customer.is_deleted"), "deleted_customer")
        .when(F.col("product.is_deleted"), "deleted_product")
        .otherwise("sound")
    )
    revenue_rows = get_revenue_rows(
        facts, star.dim_customer(vault), star.dim_product(vault)
    )
    return revenue_rows.groupBy(
        cause.alias("cause"), F.col("product.currency").alias("currency")
    ).agg(F.count("*").alias("fact_rows"), money_sum("total_amount").alias("amount"))


def compute_restatements(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue for each extract of `orders`, and its change from the previous extract."""
    order_amounts = orders.select(
        "order_id",
        EXTRACTED_AT,
        "order_date",
        "total_amount",
        is_uncancelled().alias("counts"),
    )
    monthly_totals = (
        order_amounts.distinct()
        .groupBy(month_start(F.col("order_date")).alias("order_month"), EXTRACTED_AT)
        .agg(
            F.count_if("counts").alias("order_count"),
            F.sum(F.when(F.col("counts"), F.col("total_amount"))).alias("revenue"),
        )
    )
    month_window = Window.partitionBy("order_month").orderBy(EXTRACTED_AT)
    intervals = monthly_totals.withColumns(
        {
            "stated_at": F.col(EXTRACTED_AT),
            "next_at": F.lead(EXTRACTED_AT).over(month_window),
        }
    )
    covered_extracts = slice_schedule(
        get_extract_schedule(orders), F.col("stated_at"), F.col("next_at")
    )
    is_reported = F.col(EXTRACTED_AT) == F.col("stated_at")
    gap_filled = (
        intervals.withColumn("covered", covered_extracts)
        .withColumn(EXTRACTED_AT, F.explode("covered"))
        .select(
            "order_month",
            EXTRACTED_AT,
            F.when(is_reported, F.col("order_count")).otherwise(0).alias("order_count"),
            money_or_zero(F.when(is_reported, F.col("revenue"))).alias("revenue"),
        )
    )
    revenue_change = F.col("revenue") - F.lag("revenue", default=0).over(month_window)
    return gap_filled.withColumn("revenue_change", revenue_change.cast(TOTAL_TYPE))
