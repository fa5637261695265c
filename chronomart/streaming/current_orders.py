"""Current order state and live revenue totals, maintained from the order change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.amounts import TOTAL_TYPE, money_or_zero
from chronomart.functions.times import week_start
from chronomart.functions.vocabulary import is_delete, is_uncancelled
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.running import run_concurrently
from chronomart.sources.schemas import EXTRACTED_AT, ORDER_CHANGES, ORDER_STATE_COLUMNS
from chronomart.storage.folder import Folder
from chronomart.storage.scratch import get_scratch_root
from chronomart.storage.store import Snapshot, Table, TableStore, Transaction
from chronomart.streaming.job import StreamJob
from chronomart.streaming.replay import split_into_folders
from chronomart.streaming.revisions import RevisedTable, build_id_range_filter

_CHANGE_COLUMNS = ("change_id", "change_kind", "changed_at", *ORDER_STATE_COLUMNS)

# Deletes are retained as tombstones so that an older, late-arriving change cannot recreate the order.
LATEST_CHANGES = RevisedTable(
    Table(
        "latest_order_changes",
        ORDER_CHANGES.types_of("order_id", *_CHANGE_COLUMNS),
        ("order_id",),
    )
)

CUSTOMER_TIERS = Table(
    "customer_tiers", {"customer_id": "bigint", "customer_tier": "string"}
)
PRODUCT_CATEGORIES = Table(
    "product_categories", {"product_id": "bigint", "product_category": "string"}
)
REVENUE_TOTALS = Table(
    "revenue_by_tier",
    {
        "customer_tier": "string",
        "product_category": "string",
        "total_orders": "bigint",
        "total_units_sold": "bigint",
        "total_revenue": TOTAL_TYPE,
    },
    ("customer_tier", "product_category"),
)


def get_latest_changes(*change_dfs: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` for each order across the given DataFrames."""
    changes = union_by_name(
        df.selectExpr(*LATEST_CHANGES.table.columns) for df in change_dfs
    )
    latest = changes.groupBy("order_id").agg(
        F.max_by(F.struct(*_CHANGE_COLUMNS), "change_id").alias("latest")
    )
    return latest.select("order_id", "latest.*")


def merge_changes(transaction: Transaction, batch: DataFrame) -> None:
    """Merge inserts, updates and deletes into the stored state. The merge is idempotent and order-independent."""
    old_state = _get_stored_changes(transaction, batch)
    LATEST_CHANGES.revise(transaction, old_state, get_latest_changes(old_state, batch))


def merge_weekly(store: TableStore, changes: DataFrame) -> None:
    """Merge a change log chronologically, with one commit per arrival week."""
    scratch = Folder(store.spark, get_scratch_root(store.spark))
    for week_folder in split_into_folders(
        changes, F.unix_date(week_start(F.col("received_at"))), scratch
    ):
        transaction = store.begin()
        merge_changes(
            transaction,
            store.spark.read.schema(changes.schema).parquet(
                scratch.path_of(week_folder)
            ),
        )
        transaction.commit()
        scratch.remove(week_folder)


def get_current_orders(snapshot: Snapshot) -> DataFrame:
    """Return the latest state of each order, excluding deleted orders."""
    return LATEST_CHANGES.read(snapshot).filter(~is_delete()).drop("change_kind")


class RevenueByTier(StreamJob):
    """Maintains revenue by tier and category. Each batch retracts its orders' old values and adds the new ones.

    Tiers and categories are frozen at the first batch, so an amount is always retracted from its original group.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        job_dir: str,
        customers: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, inbox_dir, job_dir)
        self._groupings = {
            CUSTOMER_TIERS: customers.groupBy("customer_id").agg(
                F.max_by("tier", EXTRACTED_AT).alias("customer_tier")
            ),
            PRODUCT_CATEGORIES: products.groupBy("product_id").agg(
                F.max_by("category", EXTRACTED_AT).alias("product_category")
            ),
        }

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        missing = {
            table: df
            for table, df in self._groupings.items()
            if table.name not in transaction.tables
        }
        run_concurrently(
            self.spark,
            {
                table: partial(transaction.append, table, df)
                for table, df in missing.items()
            },
        )

        old_state = _get_stored_changes(transaction, batch)
        new_state = get_latest_changes(old_state, batch)
        signed_orders = union_by_name(
            [
                old_state.withColumn("sign", F.lit(-1)),
                new_state.withColumn("sign", F.lit(1)),
            ]
        )
        totals = _apply_revenue_deltas(
            transaction, signed_orders.filter(~is_delete() & is_uncancelled())
        )
        writes = {
            REVENUE_TOTALS: partial(transaction.replace, REVENUE_TOTALS, totals),
            LATEST_CHANGES: partial(
                LATEST_CHANGES.revise, transaction, old_state, new_state
            ),
        }
        run_concurrently(self.spark, writes)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(REVENUE_TOTALS)


def _get_stored_changes(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return the latest stored change for each order in `batch`."""
    candidates = LATEST_CHANGES.read(snapshot, build_id_range_filter(batch))
    return candidates.join(batch.select("order_id").distinct(), "order_id", "left_semi")


def _apply_revenue_deltas(snapshot: Snapshot, signed_orders: DataFrame) -> DataFrame:
    """Return the stored totals after adding orders with `sign` 1 and subtracting those with `sign` -1."""
    with_tier = join_dimension(
        signed_orders, snapshot.read(CUSTOMER_TIERS), "customer_id"
    )
    sign = F.col("sign")
    deltas = join_dimension(
        with_tier, snapshot.read(PRODUCT_CATEGORIES), "product_id"
    ).select(
        *REVENUE_TOTALS.key,
        sign.alias("total_orders"),
        (sign * F.col("quantity").cast("bigint")).alias("total_units_sold"),
        (sign * F.col("total_amount")).alias("total_revenue"),
    )
    totals = (
        union_by_name([snapshot.read(REVENUE_TOTALS), deltas])
        .groupBy(*REVENUE_TOTALS.key)
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.coalesce(F.sum("total_units_sold"), F.lit(0)).alias("total_units_sold"),
            money_or_zero(F.sum("total_revenue")).alias("total_revenue"),
        )
    )
    return totals.filter(F.col("total_orders") > 0)
