"""Order lifecycle marts: live orders, status transitions and daily backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE
from chronomart.functions.times import SECONDS_PER_HOUR, hours_between, seconds_between
from chronomart.functions.vocabulary import (
    CANCELLED,
    DELIVERED,
    SHIPPED,
    is_uncancelled,
)
from chronomart.gold.star import dimension_keys
from chronomart.model import ORDER
from chronomart.operators.joins import join_dimension
from chronomart.operators.pit import explode_spans_to_days
from chronomart.operators.timelines import (
    build_merged_timeline,
    drop_consecutive_duplicates,
)
from chronomart.vault.views import Vault

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def live_orders(vault: Vault) -> DataFrame:
    """Return an additive order fact: one row per non-deleted, uncancelled order, joined to its current link."""
    active_orders = vault.current(ORDER).filter(
        F.col("deleted_at").isNull() & is_uncancelled()
    )
    return active_orders.join(vault.current_links(), ORDER.hash_key).select(
        F.col(ORDER.hub.business_key).alias("order_id"),
        *dimension_keys(),
        "order_date",
        "quantity",
        "total_amount",
        "status",
    )


def build_milestones(vault: Vault) -> DataFrame:
    """Return when each order was placed and first seen shipped, delivered and cancelled, with lead times in hours."""

    def first_status_timestamp(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("load_date"))).alias(
            f"{status}_at"
        )

    milestones = (
        vault.details(ORDER)
        .groupBy(ORDER.hash_key)
        .agg(
            *map(first_status_timestamp, (SHIPPED, DELIVERED, CANCELLED)),
            F.max_by("status", "load_date").alias("current_status"),
        )
    )
    orders = vault.hub(ORDER).withColumnsRenamed(
        {ORDER.hub.business_key: "order_id", "load_date": "placed_at"}
    )
    return orders.join(milestones, ORDER.hash_key).select(
        "order_id",
        "placed_at",
        "shipped_at",
        "delivered_at",
        "cancelled_at",
        hours_between(F.col("placed_at"), F.col("shipped_at")).alias("hours_to_ship"),
        hours_between(F.col("shipped_at"), F.col("delivered_at")).alias(
            "hours_in_transit"
        ),
        "current_status",
    )


def build_status_spells(vault: Vault) -> DataFrame:
    """Return each continuous period an order spent in `from_status`, with the next status and the duration.

    `to_status` and `seconds` are both null for an order's current period.
    """
    history_window = Window.partitionBy(ORDER.hash_key).orderBy("load_date")
    return drop_consecutive_duplicates(
        vault.details(ORDER), [ORDER.hash_key], ["status"]
    ).select(
        ORDER.hash_key,
        F.col("status").alias("from_status"),
        F.lead("status").over(history_window).alias("to_status"),
        seconds_between(
            F.col("load_date"), F.lead("load_date").over(history_window)
        ).alias("seconds"),
    )


def compute_status_transitions(vault: Vault) -> DataFrame:
    """Compute each transition's count, share of all transitions from its source status, and average hours taken."""
    transitions = build_status_spells(vault).filter(F.col("seconds").isNotNull())
    transition_stats = transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.count_distinct(ORDER.hash_key).alias("order_count"),
        F.sum("seconds").cast("double").alias("seconds"),
    )
    outgoing_counts = transitions.groupBy("from_status").agg(
        F.count("*").alias("departures")
    )
    return join_dimension(transition_stats, outgoing_counts, "from_status").select(
        "from_status",
        "to_status",
        "transitions",
        "order_count",
        (F.col("transitions") / F.col("departures")).alias("share"),
        (F.col("seconds") / F.col("transitions") / SECONDS_PER_HOUR).alias("avg_hours"),
    )


def compute_daily_backlog(vault: Vault) -> DataFrame:
    """Compute the end-of-day count, units and amount of non-deleted orders in each status.

    An order is added on the day it enters a state and subtracted on the day it leaves, so the cost
    scales with the number of versions rather than with orders multiplied by days.
    """
    timeline = build_merged_timeline(
        vault.details(ORDER),
        vault.deletions(ORDER),
        ORDER.hash_key,
        ["status", "quantity", "total_amount"],
    )
    boundary_events = F.array(
        F.struct(
            F.col("valid_from").cast("date").alias("first_date"),
            F.lit(1).cast("bigint").alias("sign"),
        ),
        F.struct(
            F.col("valid_to").cast("date").alias("first_date"),
            F.lit(-1).cast("bigint").alias("sign"),
        ),
    )
    active_periods = timeline.filter(
        F.col("version").isNotNull() & ~F.col("is_deleted")
    )
    sign = F.col("sign")
    daily_deltas = (
        active_periods.select("version.*", F.inline(boundary_events))
        .filter(F.col("first_date").isNotNull())
        .groupBy("status", "first_date")
        .agg(
            F.sum(sign).alias("order_count"),
            F.sum(sign * F.col("quantity")).alias("units"),
            F.sum(
                F.when(sign > 0, F.col("total_amount")).otherwise(
                    -F.col("total_amount")
                )
            ).alias("amount"),
        )
    )
    daily_window = Window.partitionBy("status").orderBy("first_date")
    calendar_end = vault.calendar(ORDER).select("last_date").scalar()
    running_totals = daily_deltas.select(
        "status",
        "first_date",
        F.coalesce(
            F.date_sub(F.lead("first_date").over(daily_window), 1), calendar_end
        ).alias("last_date"),
        F.sum("order_count").over(daily_window).alias("order_count"),
        F.sum("units").over(daily_window).alias("units"),
        F.sum("amount").over(daily_window).cast(TOTAL_TYPE).alias("amount"),
    )
    non_empty_spans = running_totals.filter(F.col("order_count") > 0)
    return explode_spans_to_days(non_empty_spans).select(
        "snapshot_date", "status", "order_count", "units", "amount"
    )


def estimate_status_duration_quantiles(vault: Vault) -> DataFrame:
    """Estimate the p50, p90 and p99 duration in hours of closed order versions, by status."""
    closed_versions = vault.details(ORDER).filter(F.col("load_end_date").isNotNull())
    hours = hours_between(F.col("load_date"), F.col("load_end_date"))
    percentiles = (50, 90, 99)
    estimates = closed_versions.groupBy("status").agg(
        F.count("*").alias("version_count"),
        F.percentile_approx(
            hours, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(f"p{percent}_hours")
        for index, percent in enumerate(percentiles)
    ]
    return estimates.select("status", "version_count", *quantile_cols)
