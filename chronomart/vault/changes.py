"""Diff the hub, satellite and link rows between two snapshots of a stored vault."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.model import ENTITIES, ORDER_LINK
from chronomart.operators.frames import union_by_name
from chronomart.storage.store import Snapshot, Table

HISTORY_TABLES = (
    *(
        table
        for entity in ENTITIES
        for table in (entity.hub.table, entity.details_table, entity.deletions_table)
    ),
    ORDER_LINK.table,
)
ROW_KEY = ["table_name", "hash_key", "load_date"]
_HASH_COLUMNS = {"hash_diff", *ORDER_LINK.hub_keys}


def diff_vault_rows(earlier: Snapshot, later: Snapshot) -> DataFrame:
    """Return each changed row's key, its `action` ('insert', 'remove' or 'update') and its end date in `later`.

    The comparison ignores `inserted_at`. Folders shared by both snapshots are not read.
    """
    before, after = F.col("before"), F.col("after")
    joined_df = _rows(earlier.beyond(later), "before").join(
        _rows(later.beyond(earlier), "after"), ROW_KEY, "full"
    )
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "remove")
        .otherwise("update")
    )
    changes_df = joined_df.filter(~before.eqNullSafe(after)).withColumn(
        "hash_key", unpacked("hash_key")
    )
    return changes_df.select(*ROW_KEY, action.alias("action"), "after.load_end_date")


def _rows(snapshot: Snapshot, state_alias: str) -> DataFrame:
    def read_normalized(table: Table) -> DataFrame:
        end_date = (
            F.col("load_end_date")
            if "load_end_date" in table.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        value_columns = sorted(
            set(table.columns)
            - {*table.key, "load_date", "load_end_date", "inserted_at"}
        )
        values = F.struct(
            *[packed(col) if col in _HASH_COLUMNS else col for col in value_columns]
        ).alias(table.name)
        key_columns = (
            F.lit(table.name).alias("table_name"),
            packed(table.key[0]).alias("hash_key"),
            "load_date",
        )
        return snapshot.read(table).select(
            *key_columns, end_date.alias("load_end_date"), values
        )

    state = F.struct("load_end_date", *[table.name for table in HISTORY_TABLES])
    return union_by_name(map(read_normalized, HISTORY_TABLES)).select(
        *ROW_KEY, state.alias(state_alias)
    )
