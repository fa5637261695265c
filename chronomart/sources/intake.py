"""Record ingestion with validation of source table constraints, which Parquet cannot enforce.

Each record's `verdict` is the first validation status that applies: 'malformed', 'bad_value',
'missing', 'unknown_reference', 'duplicate', or otherwise 'accepted'.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.parsing import (
    parse_json_members,
    extract_raw_values,
    parse_typed_value,
)
from chronomart.model import CUSTOMER, ORDER, PRODUCT, Entity
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.running import RunLog
from chronomart.sources.schemas import INTAKE_RECORDS, SourceTable
from chronomart.storage.scratch import materialise
from chronomart.storage.store import Snapshot, Table, TableStore

ACCEPTED = "accepted"


@dataclass(frozen=True)
class IntakeRules:
    """An entity's table-level constraints: unique keys and foreign keys to parent entities."""

    entity: Entity
    unique_columns: tuple[str, ...]
    parents: tuple[Entity, ...] = ()

    @property
    def verdicts_table(self) -> Table:
        columns = {
            "record_id": "bigint",
            "verdict": "string",
            **self.accepted_table.columns,
        }
        return Table(f"{self.entity.name}_verdicts", columns, ("record_id",))

    @property
    def accepted_table(self) -> Table:
        source = self.entity.source
        columns = {field.name: field.type for field in source.fields}
        return Table(f"{self.entity.name}_accepted", columns, (source.id_column,))

    @property
    def quarantine_table(self) -> Table:
        return Table(
            f"{self.entity.name}_quarantine",
            {**INTAKE_RECORDS.columns, "verdict": "string"},
            ("record_id",),
        )


CUSTOMER_INTAKE = IntakeRules(CUSTOMER, ("customer_id",))
PRODUCT_INTAKE = IntakeRules(PRODUCT, ("product_id", "product_code"))
ORDER_INTAKE = IntakeRules(ORDER, ("order_id",), parents=(CUSTOMER, PRODUCT))


def ingest_records(
    store: TableStore,
    rules: IntakeRules,
    records_df: DataFrame,
    existing_dfs: Mapping[Entity, DataFrame],
) -> Snapshot:
    """Validate the entity's records and overwrite its verdicts, accepted and quarantine tables.

    `existing_dfs` holds the current rows of the entity and its parents.
    """
    transaction = store.begin()
    incoming_df = records_df.filter(F.col("entity") == rules.entity.name)
    transaction.replace(
        rules.verdicts_table, validate_records(rules, incoming_df, existing_dfs)
    )
    validated_df = transaction.read(rules.verdicts_table)
    is_accepted = F.col("verdict") == ACCEPTED
    rejected_df = validated_df.filter(~is_accepted).select("record_id", "verdict")
    outputs = {
        rules.accepted_table: validated_df.filter(is_accepted),
        rules.quarantine_table: join_dimension(
            incoming_df, rejected_df, "record_id"
        ).distinct(),
    }
    writes = {
        table.name: partial(transaction.replace, table, df)
        for table, df in outputs.items()
    }
    RunLog(store.spark, transaction.properties).step("take_in", writes)
    return transaction.commit()


def validate_records(
    rules: IntakeRules, records_df: DataFrame, existing_dfs: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return one row per record with its `verdict` and, if accepted, its typed values."""
    source = rules.entity.source
    parsed_df = materialise(parse_records(source, records_df).distinct(), "intake")
    candidates_df = parsed_df.filter(F.col("verdict").isNull())
    for parent in rules.parents:
        foreign_key = parent.source.id_column
        parent_keys_df = (
            existing_dfs[parent]
            .select(foreign_key)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        verdict = F.when(F.col("is_known"), F.col("verdict")).otherwise(
            "unknown_reference"
        )
        candidates_df = (
            join_dimension(candidates_df, parent_keys_df, foreign_key, "left")
            .withColumn("verdict", verdict)
            .drop("is_known")
        )

    eligible_df = candidates_df.filter(F.col("verdict").isNull())
    for column in rules.unique_columns:
        first_records_df = _get_first_record_per_value(
            column, eligible_df, existing_dfs[rules.entity]
        )
        verdict = F.coalesce(
            "verdict",
            F.when(~F.col("holder").eqNullSafe(F.col("record_id")), "duplicate"),
        )
        candidates_df = (
            join_dimension(candidates_df, first_records_df, column, "left")
            .withColumn("verdict", verdict)
            .drop("holder")
        )

    validated_df = union_by_name(
        [parsed_df.filter(F.col("verdict").isNotNull()), candidates_df]
    )
    value_columns = [
        F.when(F.col("verdict").isNull(), F.col(name)).alias(name)
        for name in source.field_names
    ]
    return validated_df.select(
        "record_id",
        F.coalesce("verdict", F.lit(ACCEPTED)).alias("verdict"),
        *value_columns,
    )


def parse_records(source: SourceTable, records_df: DataFrame) -> DataFrame:
    """Parse records into typed columns with defaults applied. `verdict` is null if schema validation passes.

    Defaults apply only to absent fields, not to explicit nulls.
    """

    def get_field_position(name: str) -> Column:
        return F.array_position("names", name).cast("int")

    raw_df = _parse_payload_fields(records_df).withColumns(
        {
            f"{name}_text": F.get("texts", get_field_position(name) - 1)
            for name in source.field_names
        }
    )
    typed_df = raw_df.withColumns(
        {
            field.name: F.when(
                get_field_position(field.name) == 0, F.expr(field.default or "NULL")
            ).otherwise(
                parse_typed_value(
                    F.col(f"{field.name}_text"), field.type, field.max_length
                )
            )
            for field in source.fields
        }
    )
    has_bad_value = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in source.field_names
    )
    has_missing_value = " OR ".join(
        f"{field.name} IS NULL" for field in source.fields if field.required
    )
    verdict = (
        F.when(F.col("names").isNull(), "malformed")
        .when(F.expr(has_bad_value), "bad_value")
        .when(F.expr(has_missing_value), "missing")
    )
    return typed_df.select("record_id", verdict.alias("verdict"), *source.field_names)


def _parse_payload_fields(records_df: DataFrame) -> DataFrame:
    """Parse JSON payloads into the parallel arrays `names` and `texts`.

    Both are reversed so that the last occurrence of a duplicate key takes precedence.
    """
    payload = F.col("payload")
    members = F.col("members")
    field_names = F.reverse(F.map_keys(members))
    raw_values = F.reverse(extract_raw_values(payload, members))
    parsed_df = records_df.withColumn("members", parse_json_members(payload))
    return parsed_df.select(
        "record_id",
        "received_at",
        field_names.alias("names"),
        raw_values.alias("texts"),
    )


def _get_first_record_per_value(
    column: str, candidates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the lowest `record_id` for each value of a unique column that is not already in `existing_df`."""
    first_records_df = candidates_df.groupBy(column).agg(
        F.min("record_id").alias("holder")
    )
    return first_records_df.join(
        existing_df.select(column).distinct(), column, "left_anti"
    )
