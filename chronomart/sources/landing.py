"""Landing zone that stores each extract once, deduplicated, in its own partition."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chronomart.model import ENTITIES, Entity
from chronomart.operators.frames import union_entities
from chronomart.running import Counts, RunLog
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.store import Partitioning, Snapshot, Table, TableStore

# Partition values are formatted like 2024-03-10T023005.551372.
EXTRACT_PARTITIONING = Partitioning(
    "extract", "string", f"translate(CAST({EXTRACTED_AT} AS string), ' :', 'T')"
)

# Each task may write one file per extract. Above this many extracts, rebalance first to limit the file count.
MAX_FILES_PER_TASK = 16


def landing_table(entity: Entity) -> Table:
    """Return the landing table definition for an entity's source table."""
    source = entity.source
    return Table(
        source.name,
        source.columns,
        (source.id_column, EXTRACTED_AT),
        EXTRACT_PARTITIONING,
    )


def land_extracts(
    store: TableStore, extracts: Extracts, from_empty: bool = False
) -> Snapshot:
    """Deduplicate each extract and overwrite its partition, leaving other partitions unchanged.

    The returned snapshot contains only the data written by this call.
    """
    previous_snapshot = store.snapshot()
    transaction = store.begin(from_empty)

    def land_entity(entity: Entity) -> Counts:
        deduplicated_df = extracts[entity].distinct()
        if len(extracts.times(entity)) > MAX_FILES_PER_TASK:
            deduplicated_df = deduplicated_df.hint("rebalance", EXTRACTED_AT)
        return transaction.replace_own_partitions(
            landing_table(entity), deduplicated_df
        )

    writes = {
        entity.source.name: partial(land_entity, entity)
        for entity in extracts.entities
        if extracts.times(entity)
    }
    transaction.declare(map(landing_table, ENTITIES))
    RunLog(store.spark, transaction.properties).step("land_extracts", writes)
    return transaction.commit().beyond(previous_snapshot)


class LandedExtracts(Extracts):
    """Extracts in a landing zone. Timestamps come from partition values, and `only` prunes partitions."""

    def __init__(
        self,
        snapshot: Snapshot,
        extract_filter: Callable[[Entity, datetime], bool] = lambda entity, time: True,
    ):
        self._landed = snapshot
        self._labels: dict[Entity, dict[datetime, str]] = {}
        for entity in ENTITIES:
            partitions_by_time = {
                datetime.fromisoformat(label): label
                for label in snapshot.partitions(landing_table(entity))
            }
            self._labels[entity] = {
                time: label
                for time, label in partitions_by_time.items()
                if extract_filter(entity, time)
            }
        super().__init__(
            {}, {entity: list(labels) for entity, labels in self._labels.items()}
        )

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._landed.read(landing_table(entity), self._labels[entity].values())

    @property
    def entities(self) -> list[Entity]:
        return list(ENTITIES)

    def only(self, times: Iterable[datetime]) -> Extracts:
        selected_times = set(times)
        return LandedExtracts(
            self._landed,
            lambda entity, time: time in selected_times
            and time in self._labels[entity],
        )


def build_landing_report(
    source_extracts: Extracts, landed_extracts: Extracts
) -> DataFrame:
    """Report each source extract's row count alongside statistics for its landed copy."""

    def group_by_extract(extracts: Extracts) -> GroupedData:
        timestamps_df = union_entities(
            source_extracts.entities,
            lambda entity: extracts[entity].select(EXTRACTED_AT, "updated_at"),
        )
        return timestamps_df.groupBy("entity", EXTRACTED_AT)

    landed_stats_df = group_by_extract(landed_extracts).agg(
        F.count("*").alias("stored_rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_if(F.col("updated_at") > F.col(EXTRACTED_AT)).alias("future_rows"),
    )
    return (
        group_by_extract(source_extracts)
        .agg(F.count("*").alias("delivered_rows"))
        .join(landed_stats_df, ["entity", EXTRACTED_AT])
    )
