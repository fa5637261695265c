"""Repair data derived from the stored hubs and satellites: end dates and point-in-time (PIT) tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.model import ENTITIES
from chronomart.operators.frames import union_by_name
from chronomart.operators.tallies import DAYS, monthly_tallies
from chronomart.running import map_concurrently
from chronomart.sources.reader import Extracts
from chronomart.storage.scratch import materialise
from chronomart.storage.store import Snapshot, Table, TableStore
from chronomart.vault.loader import REPAIR_STEPS, load_extracts


def repair(store: TableStore) -> DataFrame:
    """Recompute all end dates and PIT tables in a single commit and return the repaired keys.

    For each table and key, the result counts missing rows, surplus (duplicate or unexpected) rows,
    and rows with incorrect values. No extracts are read.
    """
    original = store.snapshot()
    repaired = load_extracts(store, Extracts({}, {}), REPAIR_STEPS).snapshot
    tables = [
        table
        for entity in ENTITIES
        for table in (entity.details_table, entity.pit_table)
    ]
    counts = map_concurrently(
        store.spark,
        tables,
        lambda table: _count_repaired_rows(
            table, original.beyond(repaired), repaired.beyond(original)
        ),
    )
    return union_by_name(counts.values())


def _count_repaired_rows(
    table: Table, original: Snapshot, repaired: Snapshot
) -> DataFrame:
    """Count missing, surplus and wrong rows per key by diffing the two snapshots.

    Identical rows cancel out. An added and a removed row with the same key and timestamp count as one wrong row.
    """
    key, time_col = table.key
    signed_df = union_by_name(
        [
            original.read(table).withColumn("sign", F.lit(-1)),
            repaired.read(table).withColumn("sign", F.lit(1)),
        ]
    )
    if time_col == "snapshot_date":
        diff_df = monthly_tallies(signed_df, lambda df: materialise(df, "damage"))
        period_col, delta_exprs = "month", [f"tally[{day}]" for day in DAYS]
    else:
        grouped = signed_df.withColumns(
            {name: packed(name) for name in (key, "hash_diff")}
        ).groupBy(*table.columns)
        diff_df = (
            grouped.agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
            .withColumn(key, unpacked(key))
        )
        period_col, delta_exprs = time_col, ["gain"]

    def build_sum_expr(template: str) -> str:
        return " + ".join(map(template.format, delta_exprs))

    period_counts = diff_df.groupBy(key, period_col).agg(
        F.expr(f"sum({build_sum_expr('greatest({}, 0)')}) AS added"),
        F.expr(f"{build_sum_expr('greatest(sum({}), 0)')} AS missing"),
        F.expr(f"{build_sum_expr('greatest(-sum({}), 0)')} AS surplus"),
    )
    key_counts = period_counts.groupBy(F.col(key).alias("hub_hk")).agg(
        F.sum("missing").alias("missing_rows"),
        F.sum("surplus").alias("surplus_rows"),
        F.sum(F.col("added") - F.col("missing")).alias("wrong_rows"),
    )
    return key_counts.select(F.lit(table.name).alias("table_name"), "*")
