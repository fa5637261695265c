"""Point-in-time views of the warehouse.

The vault is bitemporal. `load_date` is the valid time: when something became true in the source, even for
late-arriving data. `inserted_at` is the system time: when the warehouse recorded it.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE
from chronomart.functions.times import (
    date_array,
    is_effective_at,
    timestamp_array,
    timestamp_literal,
)
from chronomart.functions.vocabulary import CANCELLED
from chronomart.gold.star import deletion_flags, fact_orders
from chronomart.model import CUSTOMER, ORDER, ORDER_LINK, PRODUCT, Entity
from chronomart.operators.joins import join_dimension, join_as_of
from chronomart.operators.ordered import count_below
from chronomart.operators.timelines import build_merged_timeline
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.store import Partitioning, Snapshot, Table, TableStore
from chronomart.vault.views import Vault

_LINKED_ENTITIES = (ORDER, CUSTOMER, PRODUCT)
_REVENUE_ATTRIBUTES = {
    ORDER: ("status", "quantity", "total_amount"),
    CUSTOMER: ("tier",),
    PRODUCT: ("category",),
}

# SQL expressions for when a link or version takes effect, in valid time and system time respectively.
_VALID_FROM = "CAST(load_date AS date)"
_RECORDED_AT = "inserted_at"

BRIDGE = Table(
    "bridge_orders",
    {
        ORDER_LINK.hash_key: "string",
        "snapshot_date": "date",
        **{f"{entity.name}_ldts": TIMESTAMP for entity in _LINKED_ENTITIES},
    },
    (ORDER_LINK.hash_key, "snapshot_date"),
    Partitioning("snapshot_date", "date", "snapshot_date", follows_key=True),
)


def build_dimension_history(vault: Vault, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per key and period of unchanged attributes and deletion flag."""
    timeline = build_merged_timeline(
        vault.details(entity),
        vault.deletions(entity),
        entity.hash_key,
        entity.attributes,
    )
    return timeline.select(
        F.col(entity.hash_key).alias(f"{entity.name}_key"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "version.*",
        "is_deleted",
    )


def get_customers_as_of(vault: Vault, as_of_date: date) -> DataFrame:
    """Return the customer versions effective at the end of `as_of_date`, with their deletion status at that time."""
    key = CUSTOMER.hash_key
    is_effective = is_effective_at(
        timestamp_literal(datetime.combine(as_of_date, time.max))
    )
    deletions = (
        vault.deletions(CUSTOMER)
        .filter(is_effective)
        .select(key, F.col("load_date").alias("deleted_at"))
    )
    versions = vault.versions(CUSTOMER).filter(is_effective).drop("deleted_at")
    return versions.join(deletions, key, "left").select(
        F.col(key).alias("customer_key"),
        F.col(CUSTOMER.hub.business_key).alias("customer_id"),
        F.col("load_date").alias("version_start"),
        *CUSTOMER.attributes,
        *deletion_flags(),
    )


def build_facts_at_order_time(vault: Vault) -> DataFrame:
    """Join each order fact to its customer and product as of order time, with nulls if no version existed yet."""

    def select_versions(entity: Entity, *attributes: str) -> DataFrame:
        key_exprs = (
            f"{entity.hash_key} AS {entity.name}_key",
            f"load_date AS {entity.name}_ldts",
        )
        return vault.details(entity).selectExpr(
            "load_date", "load_end_date", *key_exprs, *attributes
        )

    facts = fact_orders(vault).selectExpr(
        "order_key",
        "order_id",
        "order_loaded_at AS ordered_at",
        "total_amount",
        "customer_key",
        "product_key",
    )
    facts = join_as_of(
        facts,
        select_versions(CUSTOMER, "tier", "country"),
        "customer_key",
        "ordered_at",
    )
    facts = join_as_of(
        facts,
        select_versions(PRODUCT, "category", "unit_price AS list_price"),
        "product_key",
        "ordered_at",
    )
    return facts.drop("customer_key", "product_key")


def build_bridge_rows(vault: Vault, snapshot_dates: Iterable[date]) -> DataFrame:
    """Return the three effective versions' load timestamps per link and snapshot date, from the link's start.

    Each key has few load timestamps, so they are joined as one array before the links are exploded
    by date, which avoids shuffling the large result. Orders are joined last because their keys
    are evenly distributed, which prevents skew in the tasks that explode the rows.
    """
    links = vault.links()
    for entity in reversed(_LINKED_ENTITIES):
        load_dates = (
            vault.details(entity)
            .groupBy(entity.hash_key)
            .agg(F.collect_list("load_date").alias(entity.name))
        )
        links = join_dimension(links, load_dates, entity.hash_key, "left")

    def build_pit_struct(day: Column) -> Column:
        candidates = {
            entity.name: F.filter(entity.name, lambda start: start.cast("date") <= day)
            for entity in _LINKED_ENTITIES
        }
        return F.struct(
            day.alias("snapshot_date"),
            *[
                F.array_max(candidates[name]).alias(f"{name}_ldts")
                for name in candidates
            ],
        )

    link_dates = F.filter(
        date_array(snapshot_dates), lambda day: day >= F.expr(_VALID_FROM)
    )
    return links.select(
        ORDER_LINK.hash_key, F.inline(F.transform(link_dates, build_pit_struct))
    )


def store_bridge(
    store: TableStore, vault: Vault, snapshot_dates: Sequence[date]
) -> Snapshot:
    """Overwrite the bridge partitions for `snapshot_dates`, leaving other partitions unchanged."""
    transaction = store.begin()
    transaction.replace(
        BRIDGE, build_bridge_rows(vault, snapshot_dates), snapshot_dates
    )
    return transaction.commit()


def compute_revenue_as_of(vault: Vault, snapshot_dates: Iterable[date]) -> DataFrame:
    """Compute revenue by tier and category on each snapshot date, using valid time for all three entities."""
    return _compute_revenue_over_time(
        vault, date_array(snapshot_dates), _VALID_FROM
    ).withColumnRenamed("moment", "snapshot_date")


def compute_revenue_as_published(
    vault: Vault, load_times: Iterable[datetime]
) -> DataFrame:
    """Compute revenue by tier and category exactly as the standard report showed it after each of `load_times`."""
    return _compute_revenue_over_time(
        vault, timestamp_array(load_times), _RECORDED_AT
    ).withColumnRenamed("moment", EXTRACTED_AT)


def _compute_revenue_over_time(
    vault: Vault, as_of_times: Column, effective_from_sql: str
) -> DataFrame:
    """Compute totals at each `moment` as running sums, adding a link at period start and subtracting it at the end.

    The cost scales with the number of changes rather than with links multiplied by as-of times.
    """
    group_cols = ["customer_tier", "product_category"]
    measures = {
        "total_orders": "1",
        "total_units_sold": "bigint(quantity)",
        "total_revenue": "total_amount",
    }
    boundaries = (
        _build_link_periods(vault, as_of_times, effective_from_sql)
        .filter(F.col("status") != CANCELLED)
        .selectExpr(
            "*",
            "tier AS customer_tier",
            "category AS product_category",
            "stack(2, first, 1, after, -1) AS (index, sign)",
        )
    )
    deltas = boundaries.groupBy(*group_cols, "index").agg(
        *[
            F.expr(f"sum(sign * {measure})").alias(name)
            for name, measure in measures.items()
        ]
    )
    running_window = Window.partitionBy(group_cols).orderBy("index")
    totals = deltas.withColumns(
        {
            "after": F.lead("index").over(running_window),
            **{name: F.sum(name).over(running_window) for name in measures},
        }
    )
    as_of_time = F.explode(
        F.slice(as_of_times, F.col("index") + 1, F.col("after") - F.col("index"))
    )
    snapshots = totals.filter(F.col("total_orders") > 0).select(
        as_of_time.alias("moment"), *group_cols, *measures
    )
    return snapshots.withColumn(
        "total_revenue", F.col("total_revenue").cast(TOTAL_TYPE)
    )


def _build_link_periods(
    vault: Vault, as_of_times: Column, effective_from_sql: str
) -> DataFrame:
    """Return each link's attributes per effective period, as an index range [`first`, `after`) into `as_of_times`."""
    start_index = count_below(as_of_times, F.expr(effective_from_sql))
    end_index = F.size(as_of_times)
    periods = vault.links().select(
        *ORDER_LINK.hub_keys, start_index.alias("first"), end_index.alias("after")
    )
    for entity in reversed(_LINKED_ENTITIES):
        key = entity.hash_key
        # A version expires at the first as-of time when any version with a later `load_date` takes effect.
        later_window = (
            Window.partitionBy(key)
            .orderBy(F.desc("load_date"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        versions = vault.details(entity).withColumn("begins", start_index)
        version_end = F.coalesce(F.min("begins").over(later_window), end_index).alias(
            "ends"
        )
        overlap = {
            "first": F.greatest("first", "begins"),
            "after": F.least("after", "ends"),
        }
        version_periods = versions.select(
            key, "begins", version_end, *_REVENUE_ATTRIBUTES[entity]
        )
        periods = join_dimension(
            periods, version_periods, key, condition=overlap["first"] < overlap["after"]
        )
        periods = periods.withColumns(overlap).drop("begins", "ends")
    return periods
