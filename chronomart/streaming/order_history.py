"""An order hub and satellite loaded from the change log instead of from extracts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hash_diff
from chronomart.functions.vocabulary import is_delete
from chronomart.model import ORDER
from chronomart.operators.frames import union_by_name
from chronomart.operators.hubs import build_new_hub_rows
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import with_range_slices, with_lead, with_lag
from chronomart.running import run_concurrently
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.scratch import temporarily
from chronomart.storage.store import Snapshot, Table, Transaction
from chronomart.streaming.job import StreamJob
from chronomart.streaming.revisions import RevisedTable, build_id_range_filter

LOGGED_ORDER_HUB = replace(ORDER.hub, record_source="src.order_changes")
ORDER_HUB = replace(
    LOGGED_ORDER_HUB.table,
    columns={**LOGGED_ORDER_HUB.table.columns, "order_id": "bigint"},
)

_POSITION_COLUMNS = {
    "order_id": "bigint",
    "change_id": "bigint",
    "load_date": TIMESTAMP,
}
_PAYLOAD_COLUMNS = {"hash_diff": "string", "status": "string", "is_deleted": "boolean"}

# No-op changes are stored too: one can become a version if an earlier change arrives late.
SEEN_CHANGES = Table(
    "seen_order_changes", {**_POSITION_COLUMNS, **_PAYLOAD_COLUMNS}, ("change_id",)
)
ORDER_VERSIONS = RevisedTable(
    Table(
        "sat_order_changes",
        {**_POSITION_COLUMNS, "load_end_date": TIMESTAMP, **_PAYLOAD_COLUMNS},
        ("change_id",),
    )
)


class OrderHub(StreamJob):
    """Appends each order to the hub the first time it appears in the change log."""

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        staged = batch.withColumnsRenamed(
            {"received_at": EXTRACTED_AT, "changed_at": "created_at"}
        )
        new_rows = build_new_hub_rows(
            LOGGED_ORDER_HUB,
            staged,
            transaction.read(ORDER_HUB).filter(build_id_range_filter(batch)),
        )
        with_order_id = new_rows.withColumn(
            "order_id", F.col(ORDER.hub.business_key).cast("bigint")
        )
        transaction.append(ORDER_HUB, with_order_id.sortWithinPartitions("order_id"))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(ORDER_HUB).drop("inserted_at", "order_id")


class OrderVersions(StreamJob):
    """Maintains an end-dated satellite, rebuilding the history of each order in a batch to handle late changes.

    Histories are range-partitioned to avoid skew, so even one very long history is spread across many tasks.
    """

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        incoming = batch.select(
            "order_id",
            "change_id",
            F.col("changed_at").alias("load_date"),
            F.when(~is_delete(), hash_diff(ORDER.attributes)).alias("hash_diff"),
            F.when(~is_delete(), F.col("status")).alias("status"),
            is_delete().alias("is_deleted"),
        )
        order_ids = batch.select("order_id").distinct()
        id_filter = build_id_range_filter(batch)
        stored = join_dimension(
            transaction.read(SEEN_CHANGES).filter(id_filter),
            order_ids,
            "order_id",
            "left_semi",
        )
        old_versions = join_dimension(
            ORDER_VERSIONS.read(transaction, id_filter),
            order_ids,
            "order_id",
            "left_semi",
        )
        flagged = union_by_name(
            [
                stored.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
            ]
        )
        deduplicated = flagged.groupBy(*SEEN_CHANGES.columns).agg(
            F.every("is_new").alias("is_new")
        )
        with temporarily(
            with_range_slices(deduplicated, ["order_id", "change_id"]), "histories"
        ) as histories:
            new_changes = histories.filter("is_new").sortWithinPartitions("order_id")
            writes = {
                SEEN_CHANGES: partial(transaction.append, SEEN_CHANGES, new_changes),
                ORDER_VERSIONS: partial(
                    ORDER_VERSIONS.revise,
                    transaction,
                    old_versions,
                    _build_versions(histories),
                ),
            }
            run_concurrently(self.spark, writes)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return ORDER_VERSIONS.read(snapshot)


def _build_versions(histories: DataFrame) -> DataFrame:
    """Return the changes whose hash diff differs from the previous change, with end dates.

    `histories` must contain each order's complete history, sliced by `with_range_slices`.
    """
    payload = F.struct("hash_diff")
    with_previous = with_lag(
        histories, "order_id", "change_id", payload, "content_before"
    )
    versions = with_previous.filter(~payload.eqNullSafe(F.col("content_before")))
    return with_lead(
        versions, "order_id", "change_id", F.col("load_date"), "load_end_date"
    )
