"""Schema evolution: add attributes to a details satellite that already contains history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hash_diff
from chronomart.functions.times import timestamp_array, timestamp_literal
from chronomart.model import Entity
from chronomart.operators.extracts import with_hash_key
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import count_below
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.store import Snapshot, TableStore
from chronomart.vault.progress import Progress

# Store property recording, per satellite, the time of the last extract loaded before each migration.
_MIGRATIONS_PROPERTY = "migrations"


def migrate_satellite(store: TableStore, entity: Entity) -> None:
    """Add the attributes newly declared by `entity` to its stored satellite in a single commit.

    Existing versions get nulls in the new columns and a `hash_diff` recomputed over all attributes. No version
    is added, removed or re-dated, and no extract is read. This is a no-op if the schema is already up to date.
    """
    transaction = store.begin()
    table = entity.details_table
    stored_columns = transaction.tables.get(table.name, table).columns
    if dropped := stored_columns.items() - table.columns.items():
        raise ValueError(
            f"A migration only adds attributes, but {table.name} would lose {sorted(dropped)}."
        )
    if stored_columns != table.columns:
        migrated_df = transaction.read(table).withColumn(
            "hash_diff", hash_diff(entity.attributes)
        )
        transaction.redefine(table, migrated_df)
        last_loaded = max(Progress(transaction).loaded(table), default=datetime.min)
        transaction.properties.setdefault(_MIGRATIONS_PROPERTY, {}).setdefault(
            table.name, []
        ).append(last_loaded.isoformat())
        transaction.commit()


def schema_version(snapshot: Snapshot, entity: Entity) -> Column:
    """Return the 1-based schema version under which each satellite row was first stored."""
    return (
        count_below(
            timestamp_array(_get_migration_times(snapshot, entity)),
            F.col("inserted_at"),
        )
        + 1
    )


def adjust_pre_migration_timestamps(
    snapshot: Snapshot, entity: Entity, df: DataFrame
) -> DataFrame:
    """Set `updated_at` to the extract time in source rows where it matches a pre-migration version's load date.

    Otherwise an unchanged row would conflict with that version on every load and never populate the new attribute.
    """
    migration_times = _get_migration_times(snapshot, entity)
    if not migration_times:
        return df
    old_df = snapshot.read(entity.details_table).filter(
        F.col("inserted_at") <= timestamp_literal(migration_times[-1])
    )
    old_keys_df = old_df.select(
        entity.hash_key,
        F.col("load_date").alias("updated_at"),
        F.lit(True).alias("is_taken"),
    )
    flagged_df = join_dimension(
        with_hash_key(entity, df), old_keys_df, [entity.hash_key, "updated_at"], "left"
    )
    updated_at = F.when(F.col("is_taken"), F.col(EXTRACTED_AT)).otherwise(
        F.col("updated_at")
    )
    return flagged_df.withColumn("updated_at", updated_at).select(df.columns)


def _get_migration_times(snapshot: Snapshot, entity: Entity) -> list[datetime]:
    iso_times = snapshot.properties.get(_MIGRATIONS_PROPERTY, {}).get(
        entity.details_table.name, []
    )
    return [datetime.fromisoformat(time) for time in iso_times]
