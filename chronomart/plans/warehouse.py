"""A three-layer warehouse under one directory: landed extracts, the vault and the star schema."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chronomart import settings
from chronomart.gold.publish import (
    REVENUE_REPORT,
    read_gold_object,
    publish_gold,
    register_views,
)
from chronomart.model import CUSTOMER, ENTITIES
from chronomart.sources.landing import LandedExtracts, land_extracts
from chronomart.sources.reader import Extracts
from chronomart.storage.scratch import new_scratch_path
from chronomart.storage.store import Snapshot, TableStore
from chronomart.vault.erasure import (
    erase_customers,
    erase_landed_rows,
    mask_erased_values,
)
from chronomart.vault.loader import ALL_STEPS, Step, load_extracts
from chronomart.vault.rollback import backfill
from chronomart.vault.strict import load_strictly
from chronomart.vault.views import StoredVault


class Warehouse:
    """Holds the table stores of the three layers and orchestrates the loads between them."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.source_store = TableStore(spark, f"{warehouse_dir}/source")
        self.vault_store = TableStore(spark, f"{warehouse_dir}/vault")
        self.gold_store = TableStore(spark, f"{warehouse_dir}/gold")
        self.findings_store = TableStore(spark, f"{warehouse_dir}/findings")

    def run(
        self,
        source_dir: str,
        now: datetime,
        steps: Sequence[Step] = ALL_STEPS,
        from_empty: bool = False,
    ) -> Snapshot:
        """Land and load the new extracts in `source_dir`, then publish the star schema.

        All source schemas are validated before anything is written. `from_empty` forces a full refresh:
        existing state is ignored, including the list of erased customers, and every layer is overwritten.
        """
        load_extracts(
            self.vault_store, self.land(source_dir, from_empty), steps, from_empty
        )
        return self.refresh_gold(now)

    def land(
        self, source_dir: str, from_empty: bool = False, again: bool = False
    ) -> Extracts:
        """Write the extracts in `source_dir` to the source layer and return the landed copies of all of them.

        Extracts that are already both landed and loaded are skipped unless `again` is set.
        The values of erased customers are masked in either case.
        """
        incoming = Extracts.read(self.spark, source_dir)
        landed = LandedExtracts(self.source_store.snapshot())
        vault = StoredVault(self.vault_store.snapshot(0 if from_empty else None))
        pending_rows, pending_times = {}, {}
        for entity in ENTITIES:
            processed_times = (
                set() if again else set(landed.times(entity)) & set(vault.loads(entity))
            )
            pending_times[entity] = [
                time for time in incoming.times(entity) if time not in processed_times
            ]
            pending_rows[entity] = incoming.only(pending_times[entity])[entity]
        pending_rows[CUSTOMER] = mask_erased_values(pending_rows[CUSTOMER], vault)
        land_extracts(
            self.source_store, Extracts(pending_rows, pending_times), from_empty
        )
        return LandedExtracts(self.source_store.snapshot()).only(incoming.times())

    def load_strictly(self, source_dir: str) -> DataFrame:
        """Land the extracts in `source_dir`, load those without key violations, and return all validation results."""
        return load_strictly(self.vault_store, self.land(source_dir))

    def refresh_gold(self, now: datetime) -> Snapshot:
        """Publish the star schema from the current vault snapshot."""
        return publish_gold(self.vault(), self.gold_store, now)

    def backfill(self, source_dir: str, now: datetime) -> Snapshot:
        """Land the extracts in `source_dir`, backfill them into the loaded history, and publish the star schema."""
        incoming_times = self.land(source_dir).times()
        vault = self.vault()
        loaded_times = [time for entity in ENTITIES for time in vault.loads(entity)]
        backfill(
            self.vault_store,
            LandedExtracts(self.source_store.snapshot()).only(
                [*incoming_times, *loaded_times]
            ),
        )
        return self.refresh_gold(now)

    def erase(self, deleted_before: datetime, now: datetime) -> list[str]:
        """Erase customers from all three layers if they were deleted before `deleted_before` and not restored since.

        Returns the superseded folders from earlier runs, which the storage owner must still delete.
        """
        folders_to_delete = erase_customers(self.vault_store, deleted_before)
        folders_to_delete += erase_landed_rows(self.source_store, self.vault())
        self.refresh_gold(now)
        return folders_to_delete + self.gold_store.purge()

    def superseded_folders(self) -> list[str]:
        """Return the paths of folders no longer referenced by any layer."""
        return [
            store.root.path_of(folder)
            for store in self._layers()
            for folder in store.superseded_folders()
        ]

    def vault(self) -> StoredVault:
        return StoredVault(self.vault_store.snapshot())

    def gold(self, name: str) -> DataFrame:
        """Read a published dimension, fact or report by name."""
        return read_gold_object(self.gold_store.snapshot(), name)

    def register_views(self) -> None:
        """Register the current snapshot of every table in the three layers as a session view."""
        for store in self._layers():
            register_views(store.snapshot())

    def last_steps(self) -> list[dict[str, Any]]:
        """Return the start time, end time and row counts of each step in each layer's latest run."""
        return [
            step
            for store in self._layers()
            for step in store.snapshot().properties.get("steps", [])
        ]

    def _layers(self) -> tuple[TableStore, ...]:
        return self.source_store, self.vault_store, self.gold_store


def run_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Build a warehouse from scratch using the extracts in `source_dir` and return its revenue report."""
    warehouse = Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))
    return read_gold_object(
        warehouse.run(source_dir, now, from_empty=True), REVENUE_REPORT
    )
