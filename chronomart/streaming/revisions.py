"""Merge-on-read tables of per-order state, updated by every batch at a cost proportional to the batch size.

A batch appends only the rows it changes, and readers select the latest revision per key. Files are sorted by
order id, so Parquet data skipping applies when a batch looks up its own orders.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.frames import union_by_name
from chronomart.storage.store import Partitioning, Snapshot, Table, Transaction

MAX_ID_RANGES = 32

# Tiered compaction: every 16th revision compacts the last 16, every 256th the last 256, and so on. A table's
# folder count and write amplification therefore grow logarithmically with the number of batches.
MERGED_AT_ONCE = 16


def build_id_range_filter(batch_df: DataFrame) -> Column:
    """Build an `order_id` range predicate that covers all orders in `batch_df` and can be pushed down to Parquet."""
    bounds = batch_df.select(F.array(F.min("order_id"), F.max("order_id"))).scalar()
    buckets = batch_df.groupBy(
        F.width_bucket("order_id", bounds[0], bounds[1], MAX_ID_RANGES)
    )
    ranges = buckets.agg(
        F.min("order_id").alias("low"), F.max("order_id").alias("high")
    ).collect()
    return F.expr(
        " OR ".join(f"order_id BETWEEN {row.low}L AND {row.high}L" for row in ranges)
        or "false"
    )


@dataclass(frozen=True)
class RevisedTable:
    """A table with an `order_id` column, stored as numbered revisions. A key's `order_id` never changes."""

    table: Table

    @cached_property
    def stored(self) -> Table:
        """The physical table, holding every revision of every row and tombstones for deleted rows."""
        columns = {**self.table.columns, "is_present": "boolean", "revision": "bigint"}
        return Table(
            self.table.name,
            columns,
            self.table.key,
            Partitioning("revision", "bigint", "revision"),
        )

    def read(self, snapshot: Snapshot, orders: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the `order_id` predicate `orders`."""
        df = snapshot.read(self.stored)
        return (
            self._newest(df if orders is None else df.filter(orders))
            .filter("is_present")
            .drop("is_present")
        )

    def revise(
        self, transaction: Transaction, before: DataFrame, after: DataFrame
    ) -> None:
        """Replace the current rows `before` with `after`, writing only the rows that differ."""
        revisions = transaction.properties.setdefault("revisions", {})
        revision = revisions[self.table.name] = revisions.get(self.table.name, 0) + 1
        tagged_dfs = [
            self.table.conform(df).withColumn("side", F.lit(side))
            for side, df in enumerate([before, after])
        ]
        row = F.struct(*self.table.columns)
        side = F.col("side")
        paired = union_by_name(tagged_dfs).groupBy(*self.table.key)
        paired = paired.agg(
            F.max(F.when(side == 0, row)).alias("old"),
            F.max(F.when(side == 1, row)).alias("new"),
        )
        changes_df = paired.filter("NOT old <=> new").selectExpr(
            "nvl(new, old) AS row", "new IS NOT NULL AS is_present"
        )
        transaction.append(
            self.stored,
            _with_revision(changes_df.select("row.*", "is_present"), revision),
        )
        self._compact(transaction, revision)

    def _compact(self, transaction: Transaction, number: int) -> None:
        num_revisions = 1
        while number % (num_revisions * MERGED_AT_ONCE) == 0:
            num_revisions *= MERGED_AT_ONCE
        if num_revisions > 1:
            to_compact = [
                rev
                for rev in transaction.partitions(self.stored)
                if int(rev) > number - num_revisions
            ]
            latest_df = self._newest(transaction.read(self.stored, to_compact))
            # Retain tombstones as long as an older revision may still contain the deleted row.
            compacted_df = (
                latest_df.filter("is_present") if num_revisions == number else latest_df
            )
            transaction.replace(
                self.stored, _with_revision(compacted_df, number), to_compact
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.table.columns, "is_present"), "revision")
        return (
            rows.groupBy(*self.table.key)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )


def _with_revision(rows: DataFrame, number: int) -> DataFrame:
    return rows.withColumn("revision", F.lit(number)).sortWithinPartitions(
        "revision", "order_id"
    )
