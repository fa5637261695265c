"""Metadata-driven hub and link loads for additional sources, defined by their table and key columns."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import Hub, Link
from chronomart.operators.hubs import build_new_hub_rows
from chronomart.operators.links import build_new_link_rows
from chronomart.running import RunLog
from chronomart.sources.schemas import EXTRACTED_AT, Field, SourceTable
from chronomart.storage.store import Snapshot, TableStore
from chronomart.vault.quarantine import QUARANTINE, row_as_json


@dataclass(frozen=True)
class LinkSource:
    """A source table whose rows relate business keys; `keys` maps each hub name to its business key column."""

    table_name: str
    keys: dict[str, Field]
    record_source: str

    @property
    def source(self) -> SourceTable:
        return SourceTable(self.table_name, tuple(self.keys.values()))

    @property
    def link(self) -> Link:
        hubs = tuple(
            Hub(name, field.name, self.record_source)
            for name, field in self.keys.items()
        )
        return Link("_".join(self.keys), "link_hk", hubs, self.record_source)


LINE_ITEMS = LinkSource(
    "lineitem",
    {
        "order": Field("l_orderkey", "bigint"),
        "part": Field("l_partkey", "bigint"),
        "supplier": Field("l_suppkey", "bigint"),
    },
    "src.lineitem",
)


def load_link_source(
    store: TableStore, link_source: LinkSource, df: DataFrame, load_time: datetime
) -> Snapshot:
    """Append the new hub keys and links in `df`, dated `load_time`. Rows with a null key are quarantined."""
    transaction = store.begin()
    link = link_source.link
    key_columns = link_source.source.field_names
    has_all_keys = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_columns))
    staged_df = df.withColumns(
        dict.fromkeys([EXTRACTED_AT, "created_at"], timestamp_literal(load_time))
    )
    valid_df = staged_df.filter(has_all_keys)
    rejected_df = staged_df.filter(~has_all_keys).select(
        F.lit(link_source.table_name).alias("entity"),
        EXTRACTED_AT,
        F.lit("null_key").alias("reason"),
        F.lit(None).alias("hub_hk"),
        row_as_json(df.columns).alias("source_row"),
    )
    inserts = {
        link.table: build_new_link_rows(link, valid_df, transaction.read(link.table)),
        **{
            hub.table: build_new_hub_rows(hub, valid_df, transaction.read(hub.table))
            for hub in link.hubs
        },
        QUARANTINE: rejected_df.distinct().join(
            transaction.read(QUARANTINE), ["entity", "source_row"], "left_anti"
        ),
    }
    actions = {
        table.name: partial(transaction.append, table, new_df)
        for table, new_df in inserts.items()
    }
    RunLog(store.spark, transaction.properties).step("load_link_source", actions)
    return transaction.commit()
