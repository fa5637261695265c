"""Streaming vault loads. Each table's extracts arrive in time order, but tables advance independently."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import ENTITIES, ORDER, ORDER_LINK, PRODUCT, Entity
from chronomart.operators.frames import union_entities, union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.operators.links import (
    PRODUCT_JOIN_KEYS,
    build_link_rows,
    get_product_codes,
)
from chronomart.running import run_concurrently
from chronomart.sources.landing import LandedExtracts, landing_table
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT, ORDERS, PRODUCTS
from chronomart.storage.store import Snapshot, Table, Transaction
from chronomart.streaming.job import StreamJob, get_source_rows
from chronomart.streaming.revisions import build_id_range_filter
from chronomart.vault.loader import ALL_STEPS_MERGING_PITS, run_steps
from chronomart.vault.progress import Progress
from chronomart.vault.views import StoredVault

BUFFERED_ORDERS = Table(
    "waiting_orders",
    ORDERS.types_of("order_id", "customer_id", "created_at", *PRODUCT_JOIN_KEYS),
)
BUFFERED_PRODUCTS = Table(
    "waiting_products", PRODUCTS.types_of(*PRODUCT_JOIN_KEYS, "product_code")
)
# Includes `order_id` so that a batch can skip links outside its id range.
STREAMED_LINKS = replace(
    ORDER_LINK.table, columns={**ORDER_LINK.table.columns, "order_id": "bigint"}
)


class VaultStream(StreamJob):
    """Appends incoming rows to landing tables and runs all vault load steps for each complete extract.

    A partial extract would look like a mass deletion. Unless `whole_extracts` guarantees that batches contain
    only whole extracts, an extract is complete only once a later one arrives for the same table.
    An idle source blocks only the links that depend on it.
    """

    sources = tuple(entity.source for entity in ENTITIES)

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        job_dir: str,
        read_options: Mapping[str, str] | None = None,
        whole_extracts: bool = False,
    ):
        super().__init__(spark, inbox_dir, job_dir, read_options)
        self._whole_extracts = whole_extracts

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        incoming = {
            landing_table(entity): get_source_rows(batch, entity.source)
            for entity in ENTITIES
        }
        run_concurrently(
            self.spark,
            {
                table: partial(transaction.append, table, df)
                for table, df in incoming.items()
            },
        )
        landed = LandedExtracts(transaction)
        watermarks = {
            entity: max(landed.times(entity), default=datetime.min)
            for entity in ENTITIES
        }
        complete = LandedExtracts(
            transaction,
            lambda entity, time: self._whole_extracts or time < watermarks[entity],
        )
        _load_pending(transaction, complete)

    def flush(self) -> None:
        """Treat all landed extracts as complete and load them. Call only while the stream is stopped."""
        transaction = self.store.begin()
        _load_pending(transaction, LandedExtracts(transaction))
        transaction.commit()

    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the version count, deletion count and current state of each hub key."""
        vault = StoredVault(snapshot)

        def get_satellite_history(entity: Entity) -> DataFrame:
            columns = [entity.hash_key, "load_date", "load_end_date"]
            return union_by_name(
                [
                    vault.details(entity).select(*columns, "hash_diff"),
                    vault.deletions(entity).select(columns),
                ]
            )

        is_version = F.col("hash_diff").isNotNull()
        is_current = F.col("load_end_date").isNull()
        return (
            union_entities(ENTITIES, get_satellite_history)
            .groupBy("entity", "hub_hk")
            .agg(
                F.count_if(is_version).alias("version_count"),
                F.count_if(~is_version).alias("deletion_count"),
                F.max(F.when(is_version & is_current, F.col("load_date"))).alias(
                    "current_load_date"
                ),
                F.max(F.when(is_current, F.col("hash_diff"))).alias(
                    "current_hash_diff"
                ),
                F.max(F.when(~is_version & is_current, F.col("load_date"))).alias(
                    "deleted_at"
                ),
            )
        )


class LinkStream(StreamJob):
    """Builds links by joining order and product rows from the same extract, regardless of arrival order.

    Rows are buffered in a table until the other stream's high watermark passes their extract time,
    after which no match can arrive.
    """

    sources = (ORDERS, PRODUCTS)

    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        incoming = Extracts(
            {
                entity: get_source_rows(batch, entity.source)
                for entity in (ORDER, PRODUCT)
            }
        )
        watermarks = transaction.properties.setdefault("reached", {})
        watermark_filters = {}
        for entity in incoming.entities:
            previous_watermark = datetime.fromisoformat(
                watermarks.get(entity.name, datetime.min.isoformat())
            )
            watermark = max([previous_watermark, *incoming.times(entity)])
            watermarks[entity.name] = watermark.isoformat()
            watermark_filters[entity] = F.col(EXTRACTED_AT) >= timestamp_literal(
                watermark
            )

        orders = union_by_name(
            [
                transaction.read(BUFFERED_ORDERS),
                BUFFERED_ORDERS.conform(incoming[ORDER]),
            ]
        )
        codes = get_product_codes(
            union_by_name([transaction.read(BUFFERED_PRODUCTS), incoming[PRODUCT]])
        )
        existing_links = transaction.read(STREAMED_LINKS).filter(
            build_id_range_filter(orders)
        )
        links = build_link_rows(
            ORDER_LINK, join_dimension(orders, codes, PRODUCT_JOIN_KEYS), "order_id"
        )
        new_links = links.join(
            existing_links, ORDER_LINK.hash_key, "left_anti"
        ).sortWithinPartitions("order_id")
        unmatched = join_dimension(
            orders.filter(watermark_filters[PRODUCT]),
            codes,
            PRODUCT_JOIN_KEYS,
            "left_anti",
        )
        writes = {
            STREAMED_LINKS: partial(transaction.append, STREAMED_LINKS, new_links),
            BUFFERED_ORDERS: partial(transaction.replace, BUFFERED_ORDERS, unmatched),
            BUFFERED_PRODUCTS: partial(
                transaction.replace,
                BUFFERED_PRODUCTS,
                codes.filter(watermark_filters[ORDER]),
            ),
        }
        run_concurrently(self.spark, writes)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(STREAMED_LINKS).select(
            ORDER_LINK.hash_key, *ORDER_LINK.hub_keys
        )


def _load_pending(transaction: Transaction, extracts: Extracts) -> None:
    progress = Progress(transaction)
    if any(
        progress.pending(entity.hub.table, extracts.times(entity))
        for entity in ENTITIES
    ):
        run_steps(transaction, extracts, ALL_STEPS_MERGING_PITS)
