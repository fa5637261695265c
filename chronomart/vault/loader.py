"""Load extracts into the stored vault incrementally.

A load reads only the stored vault and the unprocessed extracts. A nightly extract and a multi-year
backfill both take a single pass, with the same result as loading each extract sequentially.
All steps write to one transaction, so the load is atomic for readers.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_array
from chronomart.model import (
    ENTITIES,
    OPEN_PARTITION,
    ORDER,
    ORDER_LINK,
    PRODUCT,
    Entity,
)
from chronomart.operators.deletions import deletion_changes, build_deletion_periods
from chronomart.operators.extracts import get_distinct_states
from chronomart.operators.frames import from_records, union_by_name
from chronomart.operators.hubs import find_key_conflict_rows, build_new_hub_rows
from chronomart.operators.joins import repartition_by_hash_key, prefiltered_semi_join
from chronomart.operators.links import (
    compute_effectivity_changes,
    build_effectivity_rows,
    build_new_links_from_effectivity,
    with_product_code,
)
from chronomart.operators.satellites import (
    find_version_conflicts_per_extract,
    compute_end_date_corrections,
    build_extended_histories,
    build_new_versions,
    find_new_states,
    apply_end_date_corrections,
)
from chronomart.running import BackgroundActions, Counts, RunLog, map_concurrently
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.store import Table, TableStore, Transaction, open_store
from chronomart.vault.counts import LOAD_COUNTS, compute_load_counts
from chronomart.vault.evolution import adjust_pre_migration_timestamps
from chronomart.vault.pits import (
    is_pit_stale,
    merge_pit_changes,
    compute_pit_changes,
    rebuild_pit,
)
from chronomart.vault.progress import Progress
from chronomart.vault.quarantine import QUARANTINE, VERSION_CONFLICT, to_quarantine_rows
from chronomart.vault.views import StoredVault

# Target minimum and maximum number of satellite or link rows written per task.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000


class VaultLoad:
    """The steps of a single load. Each step is idempotent and can run independently.

    Work that no later step depends on runs in the background until `resources` is closed.
    """

    def __init__(
        self, transaction: Transaction, extracts: Extracts, resources: ExitStack
    ):
        # Entity definitions from the extracts override those in the standard model.
        entities = {
            entity.name: entity for entity in (*ENTITIES, *extracts.entities)
        }.values()
        transaction.declare(
            [
                *(table for entity in entities for table in entity.tables),
                ORDER_LINK.table,
            ]
        )
        self.transaction = transaction
        self.extracts = extracts
        self._offered = {entity: extracts.times(entity) for entity in entities}
        self.vault = StoredVault(transaction)
        self.progress = Progress(transaction)
        self.log = RunLog(transaction.spark, transaction.properties)
        self._caches = resources.enter_context(ExitStack())
        self._background = resources.enter_context(BackgroundActions(transaction.spark))
        self._loaded_times: set[datetime] = set()
        self._freshly_closed: set[Entity] = set()
        self._unclosed_chains: dict[Entity, DataFrame] = {}

    def load_hubs(self) -> None:
        """Append new business keys; quarantine rows with a duplicate key or a variant spelling of one."""
        pending = self._pending(lambda entity: entity.hub.table)

        def append_keys(entity: Entity) -> Counts:
            new_df = build_new_hub_rows(
                entity.hub,
                pending[entity][entity],
                self.vault.hub(entity),
                [entity.source.id_column],
            )
            return self.transaction.append(entity.hub.table, new_df)

        def get_key_conflicts(entity: Entity) -> DataFrame:
            conflicts_df = find_key_conflict_rows(
                entity, pending[entity][entity], self.vault.hub(entity)
            )
            return to_quarantine_rows(entity, conflicts_df, F.col("reason"))

        self.log.step(
            "load_hubs",
            {entity.hub.table.name: partial(append_keys, entity) for entity in pending},
        )
        self._quarantine(
            "quarantine_keys",
            [entity for entity in pending if entity.has_technical_id],
            get_key_conflicts,
        )

    def load_satellites(self) -> None:
        """Append new versions, open and close deletion periods; quarantine changes with a conflicting timestamp."""
        pending = self._pending(lambda entity: entity.details_table)
        before = StoredVault(self.transaction.so_far())
        new_states: dict[Entity, DataFrame] = {}
        inserted: dict[Entity, DataFrame] = {}
        extract_times = {
            entity: timestamp_array(extracts.times(entity))
            for entity, extracts in pending.items()
        }

        def append_versions(entity: Entity) -> Counts:
            table = entity.details_table
            df = adjust_pre_migration_timestamps(
                before.snapshot, entity, pending[entity][entity]
            )
            states_df = get_distinct_states(entity, df, extract_times[entity])
            new_states[entity] = self._cached(
                find_new_states(entity, states_df, before.details(entity))
            )
            versions_df = build_new_versions(entity, new_states[entity]).coalesce(
                _estimate_num_tasks(new_states[entity])
            )
            counts = self.transaction.append(table, versions_df)
            inserted[entity] = self.transaction.beyond(before.snapshot).read(table)
            if before.snapshot.is_empty(table):
                self.progress.record_closed(entity)
                self._freshly_closed.add(entity)
            elif self.progress.unclosed(entity) == pending[entity].times(entity):
                self._unclosed_chains[entity] = build_extended_histories(
                    entity, new_states[entity], inserted[entity]
                )
            return counts

        def merge_deletions(entity: Entity) -> Counts:
            times = extract_times[entity]
            changes_df = self.deletion_changes(
                entity, pending[entity][entity], times, before
            )
            metrics = {
                "deleted": F.count_if(F.col("load_date") >= times[0]),
                "restored": F.count("load_end_date"),
            }
            return self.transaction.merge(entity.deletions_table, changes_df, **metrics)

        def get_version_conflicts(entity: Entity) -> DataFrame:
            conflicts_df = find_version_conflicts_per_extract(
                entity, new_states[entity], inserted[entity], extract_times[entity]
            )
            return to_quarantine_rows(entity, conflicts_df, F.lit(VERSION_CONFLICT))

        version_actions = {
            entity.details_table.name: partial(append_versions, entity)
            for entity in pending
        }
        deletion_actions = {
            entity.deletions_table.name: partial(merge_deletions, entity)
            for entity in pending
        }
        self.log.step("load_satellites", version_actions | deletion_actions)
        self._quarantine("quarantine_clashes", list(pending), get_version_conflicts)

    def deletion_changes(
        self, entity: Entity, df: DataFrame, extract_times: Column, before: StoredVault
    ) -> DataFrame:
        """Return the deletion periods opened or closed by the full extracts taken at `extract_times`."""
        if before.snapshot.is_empty(entity.details_table):
            return build_deletion_periods(entity, df, extract_times)
        open_keys_df = before.open_rows(entity.details_table).select(entity.hash_key)
        known_keys_df = repartition_by_hash_key(
            open_keys_df, entity.hash_key
        ).distinct()
        return deletion_changes(
            entity,
            df,
            extract_times,
            known_keys_df,
            before.open_rows(entity.deletions_table),
        )

    def close_versions(self) -> None:
        """Update the end dates affected by appended versions, including late arrivals that split an interval.

        Appended versions are already end-dated relative to each other, so an initial load needs no updates.
        """
        entities = [
            entity for entity in self._entities() if self.progress.unclosed(entity)
        ]
        self._close(
            {
                entity: self._unclosed_chains.get(entity, self.vault.details(entity))
                for entity in entities
            }
        )

    def close_all_versions(self) -> None:
        """Recompute all end dates, which also repairs incorrect ones that an incremental load would not revisit."""
        entities = [
            entity for entity in self._entities() if entity not in self._freshly_closed
        ]
        self._close({entity: self.vault.details(entity) for entity in entities})

    def load_links(self, extracts: Extracts | None = None) -> None:
        """Append the new order, customer and product combinations in `extracts`, and track their effectivity."""
        link_table = ORDER_LINK.table
        effectivity_table = ORDER_LINK.effectivity_table
        extracts = extracts or self.extracts
        times = self._claim(
            link_table, set(extracts.times(ORDER)) & set(extracts.times(PRODUCT))
        )
        if not times:
            self.log.step("load_links", {})
            return
        pending = extracts.only(times)
        effectivity_df = build_effectivity_rows(
            ORDER_LINK,
            with_product_code(pending[ORDER], pending[PRODUCT]),
            self._cached_in_few_tasks,
        )

        def append_links() -> Counts:
            return self.transaction.append(
                link_table,
                build_new_links_from_effectivity(
                    ORDER_LINK, effectivity_df, self.vault.links()
                ),
            )

        def merge_effectivity() -> Counts:
            if self.transaction.is_empty(effectivity_table):
                return self.transaction.append(effectivity_table, effectivity_df)
            changes_df = compute_effectivity_changes(
                ORDER_LINK, effectivity_df, self.vault.open_rows(effectivity_table)
            )
            return self.transaction.merge(effectivity_table, changes_df)

        self._in_background(
            "load_link_effectivity", {effectivity_table.name: merge_effectivity}
        )
        self.log.step("load_links", {link_table.name: append_links})

    def rebuild_pits(self) -> None:
        """Rebuild each point-in-time table that is stale relative to its hub and satellites."""
        self._rebuild(self._stale())

    def rebuild_all_pits(self) -> None:
        """Rebuild all point-in-time tables unconditionally."""
        self._rebuild(self._offered)

    def refresh_pits(self) -> None:
        """Produce the same tables as `rebuild_pits` by merging only the changes, which suits long date ranges."""

        def refresh(entity: Entity) -> Counts:
            return merge_pit_changes(
                self.transaction, entity, compute_pit_changes(self.transaction, entity)
            )

        actions = {
            entity.pit_table.name: partial(refresh, entity) for entity in self._stale()
        }
        self._in_background("refresh_pits", actions)

    def record_counts(self) -> None:
        """Store row counts and the run duration for each extract in this load and any not yet counted."""
        load_times = {
            entity: self.progress.loaded(entity.details_table)
            for entity in self._entities()
        }
        uncounted = {time for times in load_times.values() for time in times} - set(
            self.progress.loaded(LOAD_COUNTS)
        )
        pending_times = uncounted | self._loaded_times
        if load_times and pending_times:
            is_pending = F.array_contains(
                timestamp_array(pending_times), F.col(EXTRACTED_AT)
            )
            counts = (
                compute_load_counts(self.vault, load_times, min(pending_times))
                .filter(is_pending)
                .collect()
            )
            self._background.wait()
            records = [
                {**row.asDict(), "run_seconds": self.log.seconds} for row in counts
            ]
            new_df = from_records(self.transaction.spark, records, LOAD_COUNTS.ddl)
            unchanged_df = self.transaction.read(LOAD_COUNTS).filter(~is_pending)
            self.transaction.replace(
                LOAD_COUNTS, union_by_name([unchanged_df, new_df]).coalesce(1)
            )
            self.progress.record(LOAD_COUNTS, pending_times)

    def _close(self, histories: Mapping[Entity, DataFrame]) -> None:
        """Correct the stored end dates within `histories`, which must hold the complete history of each key."""

        def close_entity_versions(entity: Entity) -> Counts:
            table, num_updated = entity.details_table, 0
            if entity in histories:
                corrections_df = self._cached_in_few_tasks(
                    compute_end_date_corrections(histories[entity], entity.hash_key)
                )
                num_updated = self._set_end_dates(table, corrections_df)
                self.progress.record_closed(entity)
            closed_df = self.transaction.read(
                table, self.transaction.partitions(table) - {OPEN_PARTITION}
            )
            return {"updated": num_updated, "closed": closed_df.count()}

        actions = {
            entity.details_table.name: partial(close_entity_versions, entity)
            for entity in self._entities()
        }
        self.log.step("close_versions", actions)

    def _set_end_dates(self, table: Table, corrections_df: DataFrame) -> int:
        """Apply end date corrections and return their count. Partitions are pruned by each row's old end date."""
        partition_counts = dict(
            corrections_df.groupBy(F.expr(table.partitioning.expression))
            .count()
            .collect()
        )
        self.transaction.rewrite(
            table,
            lambda df: prefiltered_semi_join(df, corrections_df, table.key),
            lambda df: apply_end_date_corrections(df, corrections_df, table.key[0]),
            partition_counts,
        )
        return sum(partition_counts.values())

    def _rebuild(self, entities: Iterable[Entity]) -> None:
        actions = {
            entity.pit_table.name: partial(rebuild_pit, self.transaction, entity)
            for entity in entities
        }
        self._in_background("rebuild_pits", actions)

    def _cached(self, df: DataFrame) -> DataFrame:
        """Persist `df` for the rest of the load. Lineage is preserved, so it can be recomputed after executor loss."""
        self._caches.callback(df.persist().unpersist)
        return df

    def _cached_in_few_tasks(self, df: DataFrame) -> DataFrame:
        return df.coalesce(_estimate_num_tasks(self._cached(df)))

    def _pending(self, get_table: Callable[[Entity], Table]) -> dict[Entity, Extracts]:
        """Claim and return the extracts not yet loaded into each entity's table, omitting entities with none."""
        claimed = {
            entity: self._claim(get_table(entity), times)
            for entity, times in self._offered.items()
        }
        return {
            entity: self.extracts.only(times)
            for entity, times in claimed.items()
            if times
        }

    def _claim(
        self, table: Table, available_times: Iterable[datetime]
    ) -> list[datetime]:
        """Return the `available_times` not yet loaded into `table`, and mark them as loaded in the transaction."""
        pending_times = self.progress.pending(table, available_times)
        self.progress.record(table, pending_times)
        self._loaded_times.update(pending_times)
        return pending_times

    def _entities(self) -> list[Entity]:
        return [
            entity
            for entity in self._offered
            if not self.transaction.is_empty(entity.details_table)
        ]

    def _stale(self) -> list[Entity]:
        return [
            entity for entity in self._offered if is_pit_stale(self.transaction, entity)
        ]

    def _in_background(
        self, step: str, actions: Mapping[str, Callable[[], Counts]]
    ) -> None:
        self._background.submit(partial(self.log.step, step, actions))

    def _quarantine(
        self,
        step: str,
        entities: Sequence[Entity],
        get_rejected: Callable[[Entity], DataFrame],
    ) -> None:
        def append_rejected() -> Counts:
            return self.transaction.append(
                QUARANTINE, union_by_name(map(get_rejected, entities))
            )

        if entities:
            self._in_background(step, {QUARANTINE.name: append_rejected})


def _estimate_num_tasks(cached_df: DataFrame) -> int:
    """Estimate the task count for a cached DataFrame, since AQE does not coalesce cached partitions."""
    num_rows = cached_df.count()
    parallelism = min(
        cached_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / MIN_ROWS_PER_TASK),
    )
    return max(1, parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK))


Step = Callable[[VaultLoad], None]


def make_parallel_step(*branches: tuple[Step, ...]) -> Step:
    """Build a step that runs `branches` concurrently, executing the steps within each branch in order."""

    def run_branch(load: VaultLoad, branch: tuple[Step, ...]) -> None:
        for step in branch:
            step(load)

    return lambda load: map_concurrently(
        load.transaction.spark, branches, partial(run_branch, load)
    )


SATELLITE_STEPS = (VaultLoad.load_satellites, VaultLoad.close_versions)
_PRE_PIT_STEPS = (VaultLoad.load_hubs, *SATELLITE_STEPS)
_POST_PIT_STEPS = (VaultLoad.load_links, VaultLoad.record_counts)

# The complete load: hubs, satellites, end-dating and links in sequence, with the point-in-time tables
# rebuilt or merged in the background while the links are loaded.
ALL_STEPS = (*_PRE_PIT_STEPS, VaultLoad.rebuild_pits, *_POST_PIT_STEPS)
ALL_STEPS_MERGING_PITS = (*_PRE_PIT_STEPS, VaultLoad.refresh_pits, *_POST_PIT_STEPS)

# Only the steps that the point-in-time tables require. Hash keys are computed rather than looked up,
# so hubs and satellites can load in parallel.
KEY_HISTORY_STEPS = (make_parallel_step((VaultLoad.load_hubs,), SATELLITE_STEPS),)
PIT_STEPS = (*KEY_HISTORY_STEPS, VaultLoad.rebuild_all_pits)

# Recompute everything derived from the stored hub and satellite rows.
REPAIR_STEPS = (VaultLoad.close_all_versions, VaultLoad.rebuild_all_pits)


def run_steps(
    transaction: Transaction,
    extracts: Extracts,
    steps: Sequence[Step] = ALL_STEPS,
    load_cls: type[VaultLoad] = VaultLoad,
) -> None:
    """Run `steps` for the extracts not yet loaded into the vault. Nothing is visible until the caller commits."""
    with ExitStack() as resources:
        load = load_cls(transaction, extracts, resources)
        for step in steps:
            step(load)


def load_extracts(
    store: TableStore,
    extracts: Extracts,
    steps: Sequence[Step] = ALL_STEPS,
    full_refresh: bool = False,
) -> StoredVault:
    """Run `steps`, commit, and return the resulting vault. With `full_refresh`, overwrite the store's contents."""
    transaction = store.begin(full_refresh)
    run_steps(transaction, extracts, steps)
    return StoredVault(transaction.commit())


def load_folder(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None,
    steps: Sequence[Step] = ALL_STEPS,
) -> StoredVault:
    """Load the extracts in `source_dir` into `vault_dir`, or into a new vault in the shared scratch space."""
    return load_extracts(
        open_store(spark, vault_dir, "vault"), Extracts.read(spark, source_dir), steps
    )


def open_or_build_vault(
    spark: SparkSession, source_dir: str, vault_dir: str | None
) -> StoredVault:
    """Open the vault in `vault_dir` as is, or build a new one from `source_dir` if `vault_dir` is None."""
    if vault_dir is None:
        return load_folder(spark, source_dir, None)
    vault = StoredVault.open(spark, vault_dir)
    if vault.snapshot.number == 0:
        raise FileNotFoundError(f"{vault_dir} holds no vault; load one first.")
    return vault
