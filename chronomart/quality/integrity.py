"""Post-load integrity checks for the vault, needed because Parquet does not enforce constraints.

The daily tables are far too large to shuffle for a check. Instead, a single aggregation per table
finds the hash keys with violations, and only those keys' rows are checked individually.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.model import ENTITIES, VAULT_TABLES, Entity
from chronomart.operators.frames import from_records, union_by_name
from chronomart.operators.joins import join_dimension, residual_null_safe_eq
from chronomart.operators.pit import get_latest_pit_rows
from chronomart.running import map_concurrently
from chronomart.storage.scratch import temporarily
from chronomart.storage.store import Snapshot, Table, TableStore, Transaction
from chronomart.vault.quarantine import row_as_json
from chronomart.vault.views import StoredVault

DUPLICATE_KEY = "repeated_key"
DUPLICATE_BUSINESS_KEY = "repeated_business_key"
NULL_VALUE = "null_value"
ORPHAN = "orphan"

# `subject` is the duplicated value for the two uniqueness rules, and the row's key for the others.
VIOLATIONS = Table(
    "integrity_violations",
    dict.fromkeys(["table_name", "rule", "subject", "stored_row"], "string"),
)

_HUBS = [entity.hub for entity in ENTITIES]
_REQUIRED_COLUMNS = {
    "load_date",
    "snapshot_date",
    "record_source",
    "hash_diff",
    "is_deleted",
}.union(*((hub.hash_key, hub.business_key) for hub in _HUBS))
_DAYS_PER_BITMAP = 64


def check_integrity(vault: Snapshot, findings_store: TableStore) -> DataFrame:
    """Write the rows of `vault` that violate a rule to `findings_store` and return the counts per table."""
    transaction = findings_store.begin(from_empty=True)
    row_counts = map_concurrently(
        vault.spark, VAULT_TABLES, lambda table: _check_table(vault, table, transaction)
    )
    violations = transaction.commit().read(VIOLATIONS)

    records = [
        {"table_name": table.name, "size": row_count}
        for table, row_count in row_counts.items()
    ]
    row_counts_df = from_records(vault.spark, records, "table_name string, size bigint")
    rule = F.col("rule")
    is_hub = F.col("table_name").isin([hub.table.name for hub in _HUBS])

    def count_duplicated_values(rule_name: str) -> Column:
        return F.count_distinct(F.when(rule == rule_name, F.col("subject")))

    return (
        union_by_name([row_counts_df, violations])
        .groupBy("table_name")
        .agg(
            F.max("size").alias("row_count"),
            count_duplicated_values(DUPLICATE_KEY).alias("repeated_keys"),
            F.when(is_hub, count_duplicated_values(DUPLICATE_BUSINESS_KEY)).alias(
                "repeated_business_keys"
            ),
            F.count_if(rule == NULL_VALUE).alias("null_rows"),
            F.count_if(rule == ORPHAN).alias("orphan_rows"),
        )
    )


def check_pit_consistency(vault: StoredVault, entity: Entity) -> DataFrame:
    """Compare each key's latest point-in-time row with the current state shown in the star schema.

    `is_stale` is true if the row is missing or its pointers do not match the open version and deletion.
    All joins are partitioned by the key alone to avoid reshuffling the latest rows.
    """
    key = entity.hash_key
    version_pointer = entity.details_pointer
    deletion_pointer = entity.deletions_pointer
    deletion_periods = (
        vault.deletions(entity)
        .select(key, "load_date", "load_end_date")
        .toDF("owner", "start", "restored_at")
    )
    join_condition = (
        (F.col(key) == F.col("owner"))
        & F.isnotnull("start")
        & residual_null_safe_eq(deletion_pointer, "start")
    )
    latest = get_latest_pit_rows(vault.pit(entity), key, version_pointer).join(
        deletion_periods, join_condition, "left"
    )
    open_deletion = F.when(F.col("restored_at").isNull(), F.col(deletion_pointer))
    is_consistent = F.col(version_pointer).eqNullSafe(
        F.col("load_date")
    ) & open_deletion.eqNullSafe(F.col("deleted_at"))
    joined = vault.current(entity).join(latest, key, "left")
    return joined.select(
        key,
        "snapshot_date",
        F.col(version_pointer).alias("details_ldts"),
        F.col(deletion_pointer).alias("deleted_ldts"),
        open_deletion.isNotNull().alias("is_deleted"),
        (~is_consistent).alias("is_stale"),
    )


def _check_table(vault: Snapshot, table: Table, transaction: Transaction) -> int:
    """Append invalid rows to `transaction`, once per violated rule, and return the table's row count."""
    df = vault.read(table)
    violations_by_rule = {
        DUPLICATE_BUSINESS_KEY: (
            _find_duplicates(df, [hub.business_key]),
            [hub.business_key],
        )
        for hub in _HUBS
        if hub.table is table
    }
    with temporarily(_find_violating_keys(vault, table), "suspects") as violating_keys:
        if not violating_keys.isEmpty():
            candidates = join_dimension(df, violating_keys, table.key[0], "left_semi")
            violations_by_rule[DUPLICATE_KEY] = (
                _find_duplicates(candidates, table.key),
                table.key,
            )
            violations_by_rule[NULL_VALUE] = (
                candidates.filter(_build_null_check_sql(table)),
                table.key,
            )
            violations_by_rule[ORPHAN] = (
                _flag_orphans(vault, table, candidates).filter("is_orphan"),
                table.key,
            )
        violation_dfs = [
            invalid_rows.select(
                F.lit(table.name),
                F.lit(rule),
                row_as_json(subject_columns),
                row_as_json(df.columns),
            )
            for rule, (invalid_rows, subject_columns) in violations_by_rule.items()
        ]
        if violation_dfs:
            transaction.append(
                VIOLATIONS,
                union_by_name(
                    violation_df.toDF(*VIOLATIONS.columns)
                    for violation_df in violation_dfs
                ),
            )
    return df.count()


def _find_violating_keys(vault: Snapshot, table: Table) -> DataFrame:
    """Return the hash keys with a duplicate key, a null in a required column or a missing hub row.

    Each key's daily rows are aggregated into date bitmaps; more rows than set bits indicates a duplicate.
    """
    hash_key, *group_columns = table.key
    distinct_count_sql = "1"
    if group_columns == ["snapshot_date"]:
        group_columns = [
            F.expr(f"floor(unix_date(snapshot_date) / {_DAYS_PER_BITMAP})")
        ]
        distinct_count_sql = f"bit_count(bit_or(shiftleft(1L, pmod(unix_date(snapshot_date), {_DAYS_PER_BITMAP}))))"
    foreign_keys = [
        hub.hash_key
        for hub in _HUBS
        if hub.hash_key in table.columns and hub.hash_key != hash_key
    ]
    grouped = vault.read(table).groupBy(hash_key, *group_columns)
    summary = grouped.agg(
        F.expr(
            f"count(*) > {distinct_count_sql} OR some({_build_null_check_sql(table)})"
        ).alias("is_faulty"),
        *[F.max(key).alias(key) for key in foreign_keys],
    )
    return (
        _flag_orphans(vault, table, summary)
        .filter("is_faulty OR is_orphan")
        .select(hash_key)
    )


def _build_null_check_sql(table: Table) -> str:
    return " OR ".join(
        f"{name} IS NULL"
        for name in table.columns
        if name in _REQUIRED_COLUMNS or name in table.key
    )


def _flag_orphans(vault: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Add an `is_orphan` flag that is true for rows referencing a key missing from its hub."""
    hubs = {
        hub.hash_key: hub
        for hub in _HUBS
        if hub.hash_key in table.columns and hub.table is not table
    }
    flagged = df.withColumns(
        {"is_orphan": F.lit(False), **{key: packed(key) for key in hubs}}
    )
    for key, hub in hubs.items():
        hub_keys = (
            vault.read(hub.table)
            .select(packed(key).alias(key))
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        is_orphan = F.expr(f"is_orphan OR ({key} IS NOT NULL AND is_known IS NULL)")
        flagged = (
            join_dimension(flagged, hub_keys, key, "left")
            .withColumn("is_orphan", is_orphan)
            .drop("is_known")
        )
    return flagged.withColumns({key: unpacked(key) for key in hubs})


def _find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows whose values in `columns` occur more than once."""
    return join_dimension(
        df,
        df.groupBy(*columns).count().filter(F.col("count") > 1),
        columns,
        "left_semi",
    )
