"""Customer marts: tier migration, customer value, cohorts and rolling spend.

Orders can be heavily skewed towards a single customer, so they are pre-aggregated by customer and
day or week before window functions are applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE, money_or_zero, money_sum
from chronomart.functions.times import month_start, month_range, week_start
from chronomart.functions.vocabulary import tier_rank
from chronomart.model import CUSTOMER
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import with_running_totals
from chronomart.vault.views import Vault

TRAILING_DAYS = 30


def compute_tier_migration(vault: Vault) -> DataFrame:
    """Count customers by tier transition between consecutive month ends."""
    history_window = Window.partitionBy(CUSTOMER.hash_key).orderBy("load_date")
    start_month = month_start(F.col("load_date"))
    end_month = month_start(F.col("load_end_date"))
    month_end_versions = vault.details(CUSTOMER).filter(
        ~end_month.eqNullSafe(start_month)
    )
    tier_periods = month_end_versions.select(
        start_month.alias("began"),
        end_month.alias("ended"),
        F.lag("tier").over(history_window).alias("tier_before"),
        F.col("tier").alias("to_tier"),
        (F.row_number().over(history_window) == 1).alias("is_first"),
    )
    period_counts = tier_periods.groupBy(tier_periods.columns).count()

    last_month = month_start(vault.calendar(CUSTOMER).select("last_date").scalar())
    bounded_periods = period_counts.withColumn(
        "until", F.coalesce(F.add_months("ended", -1), last_month)
    )
    monthly = bounded_periods.withColumn(
        "month_start", F.explode(month_range(F.col("began"), F.col("until")))
    )
    is_start_month = F.col("month_start") == F.col("began")
    from_tier = F.when(is_start_month, F.col("tier_before")).otherwise(F.col("to_tier"))
    rank_delta = tier_rank(F.col("to_tier")) - tier_rank(from_tier)
    movement = (
        F.when(is_start_month & F.col("is_first"), "new")
        .when(from_tier.eqNullSafe(F.col("to_tier")), "same")
        .when(rank_delta > 0, "upgrade")
        .when(rank_delta < 0, "downgrade")
        .otherwise("unranked")
    )
    grouped = monthly.groupBy(
        "month_start",
        from_tier.alias("from_tier"),
        "to_tier",
        movement.alias("movement"),
    )
    return grouped.agg(F.sum("count").alias("customers"))


def compute_customer_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank non-deleted `customers` by revenue from their live `orders` and add the cumulative revenue."""
    order_totals = orders.groupBy("customer_key").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_revenue = (
        customers.filter(~F.col("is_deleted"))
        .join(order_totals, "customer_key", "left")
        .select(
            "customer_key",
            "customer_id",
            "tier",
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            money_or_zero("revenue").alias("revenue"),
            "first_order_date",
            "last_order_date",
        )
    )
    running_totals = {"position": F.lit(1), "cumulative_revenue": F.col("revenue")}
    ranked = with_running_totals(
        customer_revenue, [F.desc("revenue"), "customer_key"], running_totals
    )
    return ranked.withColumn(
        "cumulative_revenue", F.col("cumulative_revenue").cast(TOTAL_TYPE)
    )


def build_weekly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly active customers, order counts and revenue for cohorts defined by first order week."""
    weekly_totals = orders.groupBy(
        "customer_key", week_start(F.col("order_date")).alias("week")
    ).agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    with_cohort = weekly_totals.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_key"))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = with_cohort.groupBy("cohort_week", weeks_since.alias("weeks_since")).agg(
        F.count("*").alias("active_customers"),
        F.sum("order_count").alias("order_count"),
        money_sum("revenue").alias("revenue"),
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        "revenue",
    )


def compute_rolling_spend(orders: DataFrame) -> DataFrame:
    """Return each order with its customer's order count and spend over the 30 days ending on the order date."""
    daily_keys = ["customer_key", "order_date"]
    daily_totals = orders.groupBy(daily_keys).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spend")
    )
    daily_window = Window.partitionBy("customer_key").orderBy("day_number")
    trailing_window = daily_window.rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    rolling_totals = daily_totals.withColumn(
        "day_number", F.unix_date("order_date")
    ).select(
        *daily_keys,
        F.sum("orders").over(trailing_window).alias("orders_30d"),
        F.sum("spend").over(trailing_window).cast(TOTAL_TYPE).alias("spend_30d"),
        (F.col("day_number") - F.lag("day_number").over(daily_window)).alias(
            "days_since_previous"
        ),
    )
    return join_dimension(
        orders.select("order_id", *daily_keys), rolling_totals, daily_keys
    )
