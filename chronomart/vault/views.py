"""The vault as its readers see it, either stored or computed on the fly from extracts.

Marts and checks are written against `Vault` and give the same rows over both.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_array
from chronomart.model import OPEN_PARTITION, ORDER, ORDER_LINK, PRODUCT, Entity
from chronomart.operators.deletions import build_deletion_periods
from chronomart.operators.extracts import (
    deliveries,
    get_distinct_states,
    get_next_extract_time,
    get_extract_schedule,
)
from chronomart.operators.hubs import build_hub_rows
from chronomart.operators.joins import repartition_by_hash_key
from chronomart.operators.links import (
    get_latest_links,
    build_link_rows,
    build_effectivity_rows,
    with_product_code,
)
from chronomart.operators.pit import (
    Grid,
    get_date_bounds,
    build_pointer_spans,
    build_spans_from_events,
)
from chronomart.operators.satellites import collect_versions, explode_versions
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.scratch import materialise
from chronomart.storage.store import Snapshot, Table, TableStore
from chronomart.vault.progress import Progress


class Vault(ABC):
    """Hubs, satellites and links as DataFrames with the columns that `chronomart.model` declares."""

    @abstractmethod
    def hub(self, entity: Entity) -> DataFrame:
        """One row per business key."""

    @abstractmethod
    def details(self, entity: Entity) -> DataFrame:
        """One row per version of a key's attributes."""

    @abstractmethod
    def deletions(self, entity: Entity) -> DataFrame:
        """One row per period in which a key was missing from its source."""

    @abstractmethod
    def links(self) -> DataFrame:
        """One row per combination of order, customer and product."""

    @abstractmethod
    def link_effectivity(self) -> DataFrame:
        """One row per period in which a link was the one in force for its order."""

    @abstractmethod
    def current_links(self) -> DataFrame:
        """The link key and hub keys of the link now in force for each order."""

    @abstractmethod
    def versions(self, entity: Entity) -> DataFrame:
        """`details` with the key's business key and `deleted_at`, the start of its open deletion."""

    @abstractmethod
    def current(self, entity: Entity) -> DataFrame:
        """The row of `versions` that has no end: one per key."""

    @abstractmethod
    def loads(self, entity: Entity) -> list[datetime]:
        """The times of the extracts that the entity's history comes from."""

    def calendar(self, entity: Entity) -> DataFrame:
        """One row with the `first_date` and `last_date` that the entity's point-in-time table covers."""
        return get_date_bounds(self.details(entity), self.deletions(entity))


class StoredVault(Vault):
    """The vault in one snapshot of a store. Later commits do not affect it."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    @classmethod
    def open(cls, spark: SparkSession, vault_dir: str) -> StoredVault:
        return cls(TableStore(spark, vault_dir).snapshot())

    def hub(self, entity: Entity) -> DataFrame:
        return self.snapshot.read(entity.hub.table)

    def details(self, entity: Entity) -> DataFrame:
        return self.snapshot.read(entity.details_table)

    def deletions(self, entity: Entity) -> DataFrame:
        return self.snapshot.read(entity.deletions_table)

    def links(self) -> DataFrame:
        return self.snapshot.read(ORDER_LINK.table)

    def link_effectivity(self) -> DataFrame:
        return self.snapshot.read(ORDER_LINK.effectivity_table)

    def current_links(self) -> DataFrame:
        return self.open_rows(ORDER_LINK.effectivity_table).select(
            ORDER_LINK.hash_key, *ORDER_LINK.hub_keys
        )

    def versions(self, entity: Entity) -> DataFrame:
        return self._with_key_state(entity, self.details(entity))

    def current(self, entity: Entity) -> DataFrame:
        return self._with_key_state(entity, self.open_rows(entity.details_table))

    def loads(self, entity: Entity) -> list[datetime]:
        return Progress(self.snapshot).loaded(entity.details_table)

    def pit_spans(self, entity: Entity, grid: Grid) -> DataFrame:
        """What the point-in-time table over `grid` should hold, with one row per span of days."""
        satellites = {
            entity.details_pointer: self.details(entity),
            entity.deletions_pointer: self.deletions(entity),
        }
        return build_pointer_spans(self.hub(entity), entity.hash_key, satellites, grid)

    def pit(self, entity: Entity) -> DataFrame:
        """One row per key and calendar day."""
        return self.snapshot.read(entity.pit_table)

    def open_rows(self, satellite: Table) -> DataFrame:
        """The rows of a satellite that have no end. Only their own partition is read."""
        return self.snapshot.read(satellite, [OPEN_PARTITION])

    def _with_key_state(self, entity: Entity, versions: DataFrame) -> DataFrame:
        key = entity.hash_key
        deleted = self.open_rows(entity.deletions_table).select(
            key, F.col("load_date").alias("deleted_at")
        )
        business_keys = repartition_by_hash_key(
            self.hub(entity).select(key, entity.hub.business_key), key
        )
        return (
            repartition_by_hash_key(versions, key)
            .join(business_keys, key)
            .join(deleted, key, "left")
        )


def _planned_once(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build a view's plan once per vault. No data is cached."""

    @wraps(method)
    def planned(vault: ReplayedVault, *arguments: Entity) -> DataFrame:
        key = (method.__name__, *arguments)
        if key not in vault.plans:
            vault.plans[key] = method(vault, *arguments)
        return vault.plans[key]

    return planned


class ReplayedVault(Vault):
    """The vault that loading `extracts` would give, as lazy plans. No vault table is stored.

    It suits one-off questions and audits, since a query computes only the tables it reads.
    """

    def __init__(self, extracts: Extracts):
        self.extracts = extracts
        self.plans: dict[tuple, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, *entities: Entity
    ) -> ReplayedVault:
        return cls(Extracts.read(spark, source_dir, *entities))

    @_planned_once
    def hub(self, entity: Entity) -> DataFrame:
        return build_hub_rows(
            entity.hub, self.extracts[entity], [entity.source.id_column]
        )

    @_planned_once
    def details(self, entity: Entity) -> DataFrame:
        return explode_versions(entity, self._histories(entity))

    @_planned_once
    def deletions(self, entity: Entity) -> DataFrame:
        return build_deletion_periods(
            entity, self.extracts[entity], get_extract_schedule(self.extracts[entity])
        )

    @_planned_once
    def links(self) -> DataFrame:
        return build_link_rows(ORDER_LINK, self._coded_orders())

    def link_effectivity(self) -> DataFrame:
        return build_effectivity_rows(ORDER_LINK, self._coded_orders()).select(
            *ORDER_LINK.effectivity_table.columns
        )

    def current_links(self) -> DataFrame:
        return get_latest_links(ORDER_LINK, self._coded_orders())

    def versions(self, entity: Entity) -> DataFrame:
        return explode_versions(
            entity, self._histories(entity), entity.hub.business_key, "deleted_at"
        )

    def current(self, entity: Entity) -> DataFrame:
        latest = (
            self._histories(entity)
            .withColumn("latest", F.array_max("versions"))
            .select("*", "latest.*")
        )
        constants = {
            "load_end_date": F.lit(None).cast("timestamp_ntz"),
            "record_source": F.lit(entity.hub.record_source),
        }
        columns = [*entity.details_table.columns, entity.hub.business_key, "deleted_at"]
        return latest.withColumns(constants).select(columns)

    def loads(self, entity: Entity) -> list[datetime]:
        return self.extracts.times(entity)

    def pit_spans(self, entity: Entity) -> DataFrame:
        """The point-in-time table with one row per span of days.

        One pass over the source leaves a row per key with the starts of its versions and deletions. The keys,
        both pointers and the calendar all come from those rows.
        """
        key = entity.hash_key
        schedule = timestamp_array(self.loads(entity))
        seen = (
            get_distinct_states(entity, self.extracts[entity], schedule)
            .groupBy(key)
            .agg(
                collect_versions(entity)["load_date"].alias("versions"),
                F.flatten(F.collect_list(deliveries(schedule))).alias("seen_at"),
            )
        )
        expected_at = F.array_compact(
            F.transform("seen_at", lambda time: get_next_extract_time(schedule, time))
        )
        starts = materialise(
            seen.select(
                key, "versions", F.array_except(expected_at, "seen_at").alias("gaps")
            ),
            "keys",
        )

        days = F.concat("versions", "gaps").cast("array<date>")
        calendar = starts.select(
            F.array(F.min(F.array_min(days)), F.max(F.array_max(days)))
        ).scalar()
        moments = F.posexplode(
            F.array_append(F.concat("versions", "gaps"), None)
        ).alias("index", "moment")
        moment = F.col("moment")
        is_version = F.col("index") < F.size("versions")
        events = starts.select("*", moments).select(
            key,
            F.coalesce(moment.cast("date"), calendar[0]).alias("first_date"),
            F.when(is_version, moment).alias(entity.details_pointer),
            F.when(~is_version, moment).alias(entity.deletions_pointer),
        )
        return build_spans_from_events(events, key, Grid(calendar[0], calendar[1]))

    @_planned_once
    def _histories(self, entity: Entity) -> DataFrame:
        """One row per key with all that is known about it, which spares the joins of the stored vault."""
        rows = self.extracts[entity]
        grouped = get_distinct_states(entity, rows).groupBy(entity.hash_key)
        histories = grouped.agg(
            F.min_by(entity.hub.key_column, EXTRACTED_AT)
            .cast("string")
            .alias(entity.hub.business_key),
            collect_versions(entity).alias("versions"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        return histories.withColumn(
            "deleted_at",
            get_next_extract_time(get_extract_schedule(rows), F.col("last_seen_at")),
        )

    @_planned_once
    def _coded_orders(self) -> DataFrame:
        return with_product_code(self.extracts[ORDER], self.extracts[PRODUCT])
