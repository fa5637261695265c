"""Roll back committed loads using only the stored vault, either permanently or to backfill a missed extract."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import ENTITIES, ORDER_LINK
from chronomart.operators.joins import prefiltered_semi_join
from chronomart.operators.satellites import (
    compute_end_date_corrections,
    apply_end_date_corrections,
)
from chronomart.running import map_concurrently
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.scratch import temporarily
from chronomart.storage.store import Table, TableStore, Transaction
from chronomart.vault.counts import LOAD_COUNTS
from chronomart.vault.loader import run_steps
from chronomart.vault.pits import rebuild_pit
from chronomart.vault.progress import OutOfOrderExtract, Progress
from chronomart.vault.quarantine import QUARANTINE
from chronomart.vault.records import REJECTED_RECORDS
from chronomart.vault.strict import LOAD_VERDICTS
from chronomart.vault.views import StoredVault


def roll_back(store: TableStore, target: datetime) -> StoredVault:
    """Roll back all extracts taken after `target` in a single commit.

    Rows are deleted based on the load that inserted them, so backdated versions from those extracts are deleted too.
    Directories unaffected by the rolled-back loads are left as is, and the extracts can be reloaded.
    """
    transaction = store.begin()
    _undo_loads(transaction, target)
    map_concurrently(store.spark, ENTITIES, partial(rebuild_pit, transaction))
    return StoredVault(transaction.commit())


def backfill(store: TableStore, extracts: Extracts) -> StoredVault:
    """Load any `extracts` missing from the vault in a single commit, even if later ones are already loaded.

    Loads from the earliest missing extract onwards are rolled back and replayed, so `extracts` must include
    those too. Earlier loads are preserved. This is a no-op if nothing is missing.
    """
    transaction = store.begin()
    loaded_times = {
        entity: set(StoredVault(transaction).loads(entity)) for entity in ENTITIES
    }
    pending = [
        time
        for entity in ENTITIES
        for time in set(extracts.times(entity)) - loaded_times[entity]
    ]
    if not pending:
        return StoredVault(store.snapshot())
    unavailable = [
        time
        for entity in ENTITIES
        for time in loaded_times[entity] - set(extracts.times(entity))
    ]
    if unavailable and max(unavailable) >= min(pending):
        raise OutOfOrderExtract(
            f"The extract of {min(pending)} can only be taken in along with that of {max(unavailable)}"
        )
    _undo_loads(transaction, min(pending) - datetime.resolution)
    run_steps(transaction, extracts)
    return StoredVault(transaction.commit())


def _undo_loads(transaction: Transaction, target: datetime) -> None:
    """Revert the changes made by loads after `target`, except in the point-in-time tables."""
    cutoff = timestamp_literal(target)
    undo_handlers = {
        ORDER_LINK.table: _drop_rows,
        ORDER_LINK.effectivity_table: _drop_and_recompute_end_dates,
        QUARANTINE: partial(_drop_rows, loaded_at=EXTRACTED_AT),
        LOAD_COUNTS: partial(_drop_rows, loaded_at=EXTRACTED_AT),
        REJECTED_RECORDS: partial(_drop_rows, loaded_at=EXTRACTED_AT),
        LOAD_VERDICTS: partial(_drop_rows, loaded_at=EXTRACTED_AT),
    }
    for entity in ENTITIES:
        undo_handlers[entity.hub.table] = _drop_rows
        undo_handlers[entity.details_table] = _drop_and_recompute_end_dates
        undo_handlers[entity.deletions_table] = _drop_and_reopen_deletions
    map_concurrently(
        transaction.spark,
        undo_handlers,
        lambda table: undo_handlers[table](transaction, table, cutoff),
    )
    Progress(transaction).forget_after(target)


def _drop_rows(
    transaction: Transaction,
    table: Table,
    cutoff: Column,
    loaded_at: str = "inserted_at",
) -> None:
    transaction.delete(table, F.col(loaded_at) > cutoff)


def _drop_and_reopen_deletions(
    transaction: Transaction, table: Table, cutoff: Column
) -> None:
    """Drop deletion periods inserted after `cutoff` and reopen those closed after it.

    A period is closed by the load in which its key reappears, so its end date identifies that load.
    """
    is_rolled_back = F.col("inserted_at") > cutoff
    end_date = F.col("load_end_date")
    transaction.rewrite(
        table,
        lambda df: df.filter(is_rolled_back | (end_date > cutoff)),
        lambda df: df.filter(~is_rolled_back).withColumn(
            "load_end_date", F.when(end_date <= cutoff, end_date)
        ),
    )


def _drop_and_recompute_end_dates(
    transaction: Transaction, table: Table, cutoff: Column
) -> None:
    """Drop versions inserted after `cutoff` and recompute end dates for the affected keys.

    A version's end date comes from its successor, which may have been dropped.
    """
    key = table.key[0]
    is_rolled_back = F.col("inserted_at") > cutoff
    stored_df = transaction.read(table)
    retained_df = prefiltered_semi_join(
        stored_df.filter(~is_rolled_back), stored_df.filter(is_rolled_back), [key]
    )
    with temporarily(
        compute_end_date_corrections(retained_df, key), "end-dates"
    ) as corrections_df:
        transaction.rewrite(
            table,
            lambda df: df.filter(is_rolled_back).unionByName(
                prefiltered_semi_join(df, corrections_df, table.key)
            ),
            lambda df: apply_end_date_corrections(
                df.filter(~is_rolled_back), corrections_df, key
            ),
        )
