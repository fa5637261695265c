"""Quarantine table that retains rejected source rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.model import Entity
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.store import Table

VERSION_CONFLICT = "version_clash"

QUARANTINE = Table(
    "quarantine",
    {
        "entity": "string",
        EXTRACTED_AT: TIMESTAMP,
        "reason": "string",
        "hub_hk": "string",
        "source_row": "string",
    },
)


def row_as_json(columns: Sequence[str]) -> Column:
    """Serialise the given columns to a JSON object, preserving nulls and microsecond precision."""
    options = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    }
    return F.to_json(F.struct(*columns), options)


def to_quarantine_rows(
    entity: Entity, df: DataFrame, reason: Column, *passthrough_columns: str
) -> DataFrame:
    """Project source rows to the quarantine schema plus `passthrough_columns`. `df` must include the hash key."""
    return df.select(
        F.lit(entity.name).alias("entity"),
        EXTRACTED_AT,
        reason.alias("reason"),
        F.col(entity.hash_key).alias("hub_hk"),
        row_as_json(entity.source.field_names).alias("source_row"),
        *passthrough_columns,
    )
