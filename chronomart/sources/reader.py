"""Source table readers that enforce the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import ENTITIES, Entity
from chronomart.operators.frames import union_entities
from chronomart.running import map_concurrently
from chronomart.sources.schemas import EXTRACTED_AT, SourceTable


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def read_source(spark: SparkSession, source_dir: str, table: SourceTable) -> DataFrame:
    """Read the declared columns from `<source_dir>/<table>.parquet`, which may be a file or a directory.

    The Parquet schema is validated first, since Spark would silently fill a missing column with nulls.
    """
    path = f"{source_dir}/{table.name}.parquet"
    actual_types = dict(spark.read.parquet(path).dtypes)
    schema_errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if schema_errors:
        raise SchemaMismatch(f"{table.name}: {'; '.join(schema_errors)}")
    return spark.read.schema(table.ddl).parquet(path)


class Extracts:
    """Raw full extracts of source tables, keyed by entity. Rows are not deduplicated."""

    def __init__(
        self,
        rows: Mapping[Entity, DataFrame],
        times: Mapping[Entity, list[datetime]] | None = None,
    ):
        self._rows = dict(rows)
        self._times = times

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, *entities: Entity) -> Extracts:
        """Read all extracts for the given entities (default: all) from a source directory."""
        return cls(
            map_concurrently(
                spark,
                entities or ENTITIES,
                lambda entity: read_source(spark, source_dir, entity.source),
            )
        )

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._rows[entity]

    @property
    def entities(self) -> list[Entity]:
        return list(self._rows)

    def times(self, *entities: Entity) -> list[datetime]:
        """Return the sorted extract timestamps, one per load, for the given entities (default: all)."""
        if self._times is None:
            timestamp_rows = (
                union_entities(
                    self.entities, lambda entity: self[entity].select(EXTRACTED_AT)
                )
                .distinct()
                .collect()
            )
            self._times = {
                entity: [
                    row[EXTRACTED_AT]
                    for row in timestamp_rows
                    if row.entity == entity.name
                ]
                for entity in self.entities
            }
        return sorted(
            {
                time
                for entity in entities or self.entities
                for time in self._times.get(entity, [])
            }
        )

    def before(self, cutoff: datetime) -> Extracts:
        """Return the extracts taken before `cutoff`."""
        return self.only(time for time in self.times() if time < cutoff)

    def only(self, times: Iterable[datetime]) -> Extracts:
        """Return the extracts taken at the given timestamps."""
        selected_times = set(times)
        if selected_times.issuperset(self.times()):
            return self
        is_selected = F.col(EXTRACTED_AT).isin(
            [timestamp_literal(time) for time in sorted(selected_times)]
        )
        return Extracts(
            {entity: df.filter(is_selected) for entity, df in self._rows.items()},
            {
                entity: [time for time in self.times(entity) if time in selected_times]
                for entity in self.entities
            },
        )
