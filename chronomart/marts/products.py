"""Product marts: price history, pending orders affected by price changes, and best sellers."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE, money_sum
from chronomart.functions.times import (
    is_effective_at,
    month_start,
    month_range,
    seconds_between,
    timestamp_literal,
)
from chronomart.functions.vocabulary import PENDING
from chronomart.model import ORDER, PRODUCT
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise
from chronomart.vault.views import Vault

NUM_BEST_SELLERS = 5


def compute_monthly_prices(vault: Vault, now: datetime) -> DataFrame:
    """Compute opening, closing, min, max and time-weighted list prices per product, currency and month up to `now`."""
    start = F.col("load_date")
    end = F.least("load_end_date", timestamp_literal(now))
    months = month_range(month_start(start), month_start(end))
    seconds_in_month = seconds_between(
        F.greatest(start, F.col("month_start").cast("timestamp_ntz")),
        F.least(end, F.add_months("month_start", 1).cast("timestamp_ntz")),
    )
    price_intervals = (
        vault.details(PRODUCT)
        .withColumn("month_start", F.explode(months))
        .withColumn("seconds", seconds_in_month)
        .filter(F.col("seconds") > 0)
    )
    price = F.col("unit_price")
    seconds = F.col("seconds")
    return price_intervals.groupBy(
        F.col(PRODUCT.hash_key).alias("product_key"), "currency", "month_start"
    ).agg(
        F.min_by(price, start).alias("opening_price"),
        F.max_by(price, start).alias("closing_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (F.sum(price * seconds).cast("double") / F.sum(seconds).cast("double")).alias(
            "avg_price"
        ),
    )


def find_price_changes_while_pending(vault: Vault) -> DataFrame:
    """Return each list price change with the product's pending orders at that time and the effect of repricing them."""
    previous_price = F.lag("unit_price").over(
        Window.partitionBy(PRODUCT.hash_key).orderBy("load_date")
    )
    price_history = vault.details(PRODUCT).select(
        F.col(PRODUCT.hash_key).alias("product_key"),
        F.col("load_date").alias("changed_at"),
        previous_price.alias("old_price"),
        F.col("unit_price").alias("new_price"),
    )
    changes = price_history.filter(F.col("old_price") != F.col("new_price"))

    product_keys = F.array_distinct(F.collect_list(PRODUCT.hash_key))
    order_products = (
        vault.links().groupBy(ORDER.hash_key).agg(product_keys.alias("product_keys"))
    )
    pending_orders = (
        vault.details(ORDER)
        .filter(F.col("status") == PENDING)
        .join(order_products, ORDER.hash_key)
    )
    pending_periods = pending_orders.select(
        F.explode("product_keys").alias("product_key"),
        "load_date",
        "load_end_date",
        "quantity",
    )
    change_key = ["product_key", "changed_at"]
    affected_orders = join_dimension(
        pending_periods,
        changes.select(change_key),
        "product_key",
        condition=is_effective_at(F.col("changed_at")),
    )
    pending_totals = affected_orders.groupBy(change_key).agg(
        F.count("*").alias("pending_orders"), F.sum("quantity").alias("pending_units")
    )

    price_effect = F.col("pending_units") * (F.col("new_price") - F.col("old_price"))
    changes_with_totals = changes.join(pending_totals, change_key, "left").fillna(
        0, ["pending_orders", "pending_units"]
    )
    return changes_with_totals.withColumn("price_effect", price_effect.cast(TOTAL_TYPE))


def rank_best_sellers(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    top_n: int = NUM_BEST_SELLERS,
) -> DataFrame:
    """Return the `top_n` products by revenue for each customer tier and product category.

    Spark applies the limit within each task before the window shuffle, so a large group does not cause skew.
    """
    tiers = customers.select("customer_key", F.col("tier").alias("customer_tier"))
    sales = (
        join_dimension(orders, tiers, "customer_key")
        .groupBy("customer_tier", "product_key")
        .agg(
            F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue")
        )
    )
    product_attributes = products.selectExpr(
        "product_key", "product_code", "product_name", "category AS product_category"
    )
    enriched_sales = materialise(
        join_dimension(sales, product_attributes, "product_key"), "sales"
    )
    group_columns = ["customer_tier", "product_category"]
    revenue_rank = F.row_number().over(
        Window.partitionBy(group_columns).orderBy(F.desc("revenue"), "product_key")
    )
    top_products = enriched_sales.withColumn("position", revenue_rank).filter(
        F.col("position") <= top_n
    )
    group_totals = enriched_sales.groupBy(group_columns).agg(
        money_sum("revenue").alias("group_revenue")
    )
    return join_dimension(top_products, group_totals, group_columns).select(
        *group_columns,
        "position",
        "product_key",
        "product_code",
        "product_name",
        "units",
        "revenue",
        "group_revenue"
    )
