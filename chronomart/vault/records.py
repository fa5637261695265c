"""Load intake records between full extracts. Keys absent from the batch are not treated as deleted."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import ORDER, PRODUCT, Entity
from chronomart.operators.extracts import get_latest_extract, with_hash_key
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.running import map_concurrently
from chronomart.sources.intake import (
    ACCEPTED,
    CUSTOMER_INTAKE,
    ORDER_INTAKE,
    PRODUCT_INTAKE,
    IntakeRules,
    validate_records,
)
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT, INTAKE_RECORDS, TIMESTAMP
from chronomart.storage.scratch import workspace
from chronomart.storage.store import Table, TableStore
from chronomart.vault.loader import KEY_HISTORY_STEPS, VaultLoad, run_steps
from chronomart.vault.progress import Progress
from chronomart.vault.views import StoredVault

UNKNOWN_ENTITY = "unknown_entity"

REJECTED_RECORDS = Table(
    "refused_records",
    {**INTAKE_RECORDS.columns, "verdict": "string", EXTRACTED_AT: TIMESTAMP},
    ("record_id",),
)


class PartialLoad(VaultLoad):
    """A load of a subset of rows. It never opens deletion periods, but closes open ones for keys in the batch."""

    def deletion_changes(
        self, entity: Entity, df: DataFrame, schedule: Column, vault_before: StoredVault
    ) -> DataFrame:
        batch_keys = with_hash_key(entity, df).select(entity.hash_key).distinct()
        restored_df = vault_before.open_rows(entity.deletions_table).join(
            batch_keys, entity.hash_key, "left_semi"
        )
        return restored_df.withColumn("load_end_date", schedule[0])


def load_records(
    store: TableStore, intake_df: DataFrame, extracts: Extracts, now: datetime
) -> StoredVault:
    """Validate `intake_df` against the latest `extracts`, load accepted records at `now`, and quarantine the rest.

    Runs in a single commit and is idempotent for a given `now`.
    """
    transaction = store.begin()
    loaded_at = timestamp_literal(now)
    progress = Progress(transaction)
    if not progress.pending(REJECTED_RECORDS, [now]):
        return StoredVault(store.snapshot())
    latest_dfs = {
        entity: get_latest_extract(extracts[entity]) for entity in extracts.entities
    }

    with workspace(store.spark, "records") as materialise:

        def validate(rules: IntakeRules) -> DataFrame:
            return materialise(
                validate_records(
                    rules,
                    intake_df.filter(F.col("entity") == rules.entity.name),
                    latest_dfs,
                )
            )

        validated_dfs = map_concurrently(
            store.spark, (CUSTOMER_INTAKE, PRODUCT_INTAKE, ORDER_INTAKE), validate
        )
        is_accepted = F.col("verdict") == ACCEPTED
        accepted = {
            rules.entity: df.filter(is_accepted).select(
                *rules.accepted_table.columns, loaded_at.alias(EXTRACTED_AT)
            )
            for rules, df in validated_dfs.items()
        }
        link_extracts = Extracts(
            {
                ORDER: accepted[ORDER],
                PRODUCT: latest_dfs[PRODUCT].withColumn(EXTRACTED_AT, loaded_at),
            }
        )
        final_steps = (
            VaultLoad.rebuild_pits,
            partial(VaultLoad.load_links, extracts=link_extracts),
            VaultLoad.record_counts,
        )
        run_steps(
            transaction,
            Extracts(accepted),
            [*KEY_HISTORY_STEPS, *final_steps],
            PartialLoad,
        )

        verdicts_df = union_by_name(
            df.select("record_id", "verdict") for df in validated_dfs.values()
        )
        annotated_df = join_dimension(
            intake_df, verdicts_df, "record_id", "left"
        ).fillna(UNKNOWN_ENTITY, "verdict")
        rejected_df = annotated_df.filter(~is_accepted).distinct()
        transaction.append(
            REJECTED_RECORDS, rejected_df.withColumn(EXTRACTED_AT, loaded_at)
        )
    progress.record(REJECTED_RECORDS, [now])
    return StoredVault(transaction.commit())
