"""Recovery drill that verifies, on real data and storage, that an interrupted load can be restarted."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.model import VAULT_TABLES
from chronomart.operators.frames import from_records, union_by_name
from chronomart.sources.reader import Extracts
from chronomart.storage.scratch import new_scratch_path
from chronomart.storage.store import Snapshot, TableStore
from chronomart.vault.loader import ALL_STEPS, VaultLoad, load_extracts


class InjectedLoadFailure(RuntimeError):
    """Raised by the recovery drill to simulate a load failure."""


def load_vault_restart(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Fail the latest extract's load after the satellite step, restart it, then rerun it.

    Returns the row count visible to readers in each vault table after each of the three attempts. Every
    attempt and every reader reopens the store, so only persisted state carries over.
    """
    vault_dir = vault_dir or new_scratch_path(spark, "vault")
    extracts = Extracts.read(spark, source_dir)
    earlier_extracts = extracts.only(extracts.times()[:-1])
    latest_extract = extracts.only(extracts.times()[-1:])
    failure_index = ALL_STEPS.index(VaultLoad.load_satellites) + 1
    snapshots = {}

    load_extracts(TableStore(spark, vault_dir), earlier_extracts)
    with suppress(InjectedLoadFailure):
        load_extracts(
            TableStore(spark, vault_dir),
            latest_extract,
            [*ALL_STEPS[:failure_index], _inject_failure, *ALL_STEPS[failure_index:]],
        )
    snapshots["rows_after_stop"] = TableStore(spark, vault_dir).snapshot()
    for event in ("rows_after_restart", "rows_after_rerun"):
        load_extracts(TableStore(spark, vault_dir), latest_extract)
        snapshots[event] = TableStore(spark, vault_dir).snapshot()
    return _count_table_rows(spark, snapshots)


def _inject_failure(load: VaultLoad) -> None:
    raise InjectedLoadFailure(
        f"stopped after {[step['step'] for step in load.log.steps]}"
    )


def _count_table_rows(spark: SparkSession, snapshots: dict[str, Snapshot]) -> DataFrame:
    """Return one row per vault table, with its row count in each snapshot."""
    table_names = from_records(
        spark,
        [{"table_name": table.name} for table in VAULT_TABLES],
        "table_name string",
    )
    tagged_dfs = [
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"'{event}' AS event"
        )
        for event, snapshot in snapshots.items()
        for table in VAULT_TABLES
    ]
    counts = [F.count_if(F.col("event") == event).alias(event) for event in snapshots]
    return union_by_name([table_names, *tagged_dfs]).groupBy("table_name").agg(*counts)
