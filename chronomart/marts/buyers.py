"""Distinct buyer counts from stored HyperLogLog sketches, which roll up without rescanning the orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import week_start
from chronomart.functions.vocabulary import is_uncancelled
from chronomart.storage.store import Table

# A sketch has at most 2 ** 14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14

# Rollup levels, indexed by grouping id.
LEVELS = ("product_week", "product", "week", "total")

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {"product_id": "bigint", "week_start": "date", "sketch": "binary"},
    ("product_id", "week_start"),
)


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the customers with an uncancelled order, per product and week."""
    grouped = orders.filter(is_uncancelled()).groupBy(
        "product_id", week_start(F.col("order_date")).alias("week_start")
    )
    return grouped.agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and week, per product, per week and in total."""
    estimates = sketches.cube("product_id", "week_start").agg(
        F.grouping_id().cast("int").alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    return estimates.select(
        F.lit(list(LEVELS))[F.col("level")].alias("level"),
        "product_id",
        "week_start",
        "buyers",
    )
