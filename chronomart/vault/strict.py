"""All-or-nothing loading: an extract that violates a key or link constraint of the vault is rejected in full.

The default load quarantines invalid rows and continues. This one behaves like a database with
enforced constraints.

Whether a row is a violation depends on which earlier extracts were accepted. One pass over the data finds
the few candidate violations, each with the short key history needed to evaluate it. The extracts
are then validated in order using only those candidates, and the accepted ones are loaded together.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key, packed, unpacked
from chronomart.functions.times import timestamp_array, timestamp_literal
from chronomart.model import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from chronomart.operators.extracts import (
    deduplicate_by_business_key,
    get_grouping_key,
    with_hash_key,
    with_hashes,
)
from chronomart.operators.frames import from_records, union_by_name
from chronomart.operators.hubs import find_conflicting_keys
from chronomart.operators.joins import join_dimension, split_by_candidate_keys
from chronomart.operators.links import with_product_code
from chronomart.running import run_concurrently
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.scratch import materialise, temporarily
from chronomart.storage.store import Table, TableStore
from chronomart.vault.loader import run_steps
from chronomart.vault.progress import OutOfOrderExtract, Progress
from chronomart.vault.quarantine import QUARANTINE, VERSION_CONFLICT, to_quarantine_rows
from chronomart.vault.views import StoredVault

CODE_COLLISION = "code_collision"
ORPHAN_ORDER = "orphan_order"

LOAD_VERDICTS = Table(
    "load_verdicts",
    {
        EXTRACTED_AT: TIMESTAMP,
        "code_collisions": "bigint",
        "version_clashes": "bigint",
        "orphan_orders": "bigint",
        "committed": "boolean",
        "versions_stored": "bigint",
    },
    (EXTRACTED_AT,),
)


def load_strictly(store: TableStore, extracts: Extracts) -> DataFrame:
    """Validate each extract newer than the vault, load the valid ones, and return all stored validation results.

    The invalid rows of rejected extracts are quarantined. A rejected extract can be corrected and
    resubmitted until a later one has been loaded.
    """
    transaction = store.begin()
    vault = StoredVault(transaction)
    progress = Progress(transaction)
    times = _get_times_to_validate(progress, extracts.times())
    if not times:
        return transaction.read(LOAD_VERDICTS)

    with temporarily(
        _find_candidate_violations(vault, extracts.only(times)), "suspects"
    ) as candidates:
        results, accepted_times = _validate_extracts(candidates, times)
        is_outdated = F.array_contains(timestamp_array(times), F.col(EXTRACTED_AT))
        transaction.delete(QUARANTINE, is_outdated)
        transaction.append(QUARANTINE, candidates.filter(_is_violation(accepted_times)))
    run_steps(transaction, extracts.only(accepted_times))

    versions = union_by_name(
        vault.details(entity).select("inserted_at") for entity in ENTITIES
    )
    versions_by_load = versions.groupBy("inserted_at").count().collect()
    for result in results:
        result["versions_stored"] = sum(
            count for time, count in versions_by_load if time <= result[EXTRACTED_AT]
        )
    transaction.merge(
        LOAD_VERDICTS, from_records(store.spark, results, LOAD_VERDICTS.ddl)
    )
    progress.record(LOAD_VERDICTS, times)
    return transaction.commit().read(LOAD_VERDICTS)


def _get_times_to_validate(
    progress: Progress, extract_times: Sequence[datetime]
) -> list[datetime]:
    loaded = {time for entity in ENTITIES for time in progress.loaded(entity.hub.table)}
    watermark = max(loaded, default=datetime.min)
    processed = loaded.union(progress.loaded(LOAD_VERDICTS))
    if out_of_order := [
        time for time in extract_times if time < watermark and time not in processed
    ]:
        raise OutOfOrderExtract(
            f"The vault is loaded up to {watermark}, which is after {out_of_order[0]}"
        )
    return [time for time in extract_times if time > watermark]


def _validate_extracts(
    candidates: DataFrame, times: Sequence[datetime]
) -> tuple[list[dict[str, Any]], list[datetime]]:
    """Return the validation result for each extract in `times`, and the times of the accepted extracts."""
    results, accepted_times = [], []
    for time in times:
        extract_candidates = candidates.filter(
            F.col(EXTRACTED_AT) == timestamp_literal(time)
        )
        counts = _count_violations(
            extract_candidates.filter(_is_violation(accepted_times))
        )
        if not any(counts.values()):
            accepted_times.append(time)
        results.append(
            {EXTRACTED_AT: time, **counts, "committed": time in accepted_times}
        )
    return results, accepted_times


def _find_candidate_violations(vault: StoredVault, extracts: Extracts) -> DataFrame:
    """Return the rows that could be violations, depending on which extracts are accepted, as quarantine rows.

    Each has its own `value` and `stamp`, and the `history` of the entries it may conflict with.
    Candidate keys are found first, using as few columns as possible, to avoid shuffling valid rows in full.
    """
    checks = {
        **{
            entity.name: partial(
                _find_version_conflict_candidates, vault, entity, extracts[entity]
            )
            for entity in ENTITIES
        },
        CODE_COLLISION: partial(
            _find_collision_candidates, vault, PRODUCT, extracts[PRODUCT]
        ),
        ORPHAN_ORDER: partial(_find_orphan_candidates, vault, extracts),
    }
    return union_by_name(
        run_concurrently(vault.snapshot.spark, checks).values()
    ).distinct()


def _is_violation(accepted_times: Sequence[datetime]) -> Column:
    """Return whether a candidate is a violation, assuming the earlier extracts in `accepted_times` are loaded."""

    def is_in_vault(entry: Column) -> Column:
        is_accepted = F.array_contains(timestamp_array(accepted_times), entry["at"]) & (
            entry["at"] < F.col(EXTRACTED_AT)
        )
        return entry["at"].isNull() | is_accepted

    history = F.filter("history", is_in_vault)
    value = F.col("value")

    def is_version_at_timestamp(entry: Column, index: Column) -> Column:
        # Accepted extracts have no version conflicts, so exactly the first entry with each hash became a version.
        return (entry["stamp"] == F.col("stamp")) & (
            F.array_position(history["value"], entry["value"]) == index + 1
        )

    is_conflict = ~F.array_contains(history["value"], value) & (
        F.size(F.filter(history, is_version_at_timestamp)) > 0
    )
    is_collision = F.col("is_shared") | F.exists(
        history, lambda entry: entry["value"] != value
    )
    is_orphan = F.get(history, 0).isNull()
    reason = F.col("reason")
    return (
        F.when(reason == VERSION_CONFLICT, is_conflict)
        .when(reason == CODE_COLLISION, is_collision)
        .otherwise(is_orphan)
    )


def _count_violations(violations: DataFrame) -> dict[str, int]:
    """Count violations by reason: distinct keys for code collisions, rows for the others."""
    reason = F.col("reason")
    counts = violations.select(
        F.count_distinct(F.when(reason == CODE_COLLISION, F.col("hub_hk"))).alias(
            "code_collisions"
        ),
        F.count_if(reason == VERSION_CONFLICT).alias("version_clashes"),
        F.count_if(reason == ORPHAN_ORDER).alias("orphan_orders"),
    )
    return counts.first().asDict()


def _histories(
    entity: Entity, stored: DataFrame, deduplicated: DataFrame, value_column: str
) -> DataFrame:
    """Build each key's `history`: `stored` values and timestamps, then those of its deduplicated row in each extract."""
    key = entity.hash_key
    incoming = deduplicated.selectExpr(
        key,
        f"{EXTRACTED_AT} AS at",
        f"string({value_column}) AS value",
        "updated_at AS stamp",
    )
    entries = F.collect_list(F.struct("at", "value", "stamp"))
    return (
        union_by_name([stored.toDF(key, "value", "stamp"), incoming])
        .groupBy(key)
        .agg(F.sort_array(entries).alias("history"))
    )


def _null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `keys` with null-safe equality, pre-filtering to reduce the shuffle."""
    return join_dimension(
        split_by_candidate_keys(rows, keys, keys.columns)[0],
        keys,
        keys.columns,
        "left_semi",
    )


def _build_key_variant_histories(
    vault: StoredVault, entity: Entity, rows: DataFrame, keys: DataFrame
) -> DataFrame:
    stored = _null_safe_semi_join(
        vault.hub(entity).select(entity.hash_key, entity.hub.business_key, "load_date"),
        keys,
    )
    deduplicated = deduplicate_by_business_key(
        entity, _null_safe_semi_join(with_hash_key(entity, rows), keys)
    )
    return _histories(
        entity, stored, with_hash_key(entity, deduplicated), entity.hub.key_column
    )


def _find_version_conflict_keys(
    entity: Entity, rows: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the hash keys where a row has the same timestamp as another row or stored version but different values."""
    key = entity.hash_key
    key_column = entity.hub.key_column
    states = rows.select(key_column, *entity.attributes, "updated_at").distinct()
    state_counts = states.groupBy(
        get_grouping_key(rows, key_column).alias("identity"), "updated_at"
    ).count()
    source_conflicts = state_counts.filter(F.col("count") > 1).select(
        hub_hash_key(F.col("identity")).alias(key)
    )

    def select_packed(
        hashed: DataFrame, timestamp_column: str, hash_alias: str
    ) -> DataFrame:
        return hashed.select(packed(key), timestamp_column, packed("hash_diff")).toDF(
            key, "stamp", hash_alias
        )

    incoming = select_packed(with_hashes(entity, states), "updated_at", "value")
    stored = select_packed(versions, "load_date", "rival")
    stored_conflicts = join_dimension(
        incoming, stored, [key, "stamp"], "left_semi", F.col("value") != F.col("rival")
    )
    return source_conflicts.union(stored_conflicts.select(unpacked(key)))


def _find_version_conflict_candidates(
    vault: StoredVault, entity: Entity, all_rows: DataFrame
) -> DataFrame:
    """Return rows whose key and timestamp also occur with other values. Histories are built only for those few keys."""
    key = entity.hash_key
    versions = vault.details(entity).select(key, "hash_diff", "load_date")
    keys = materialise(
        _find_version_conflict_keys(entity, all_rows, versions), "contested-keys"
    )

    rows = _null_safe_semi_join(with_hash_key(entity, all_rows), keys)
    stored = _null_safe_semi_join(versions, keys)
    histories = _histories(
        entity,
        stored,
        with_hashes(entity, deduplicate_by_business_key(entity, rows)),
        "hash_diff",
    )
    incoming = with_hashes(entity, rows).withColumns(
        {"value": F.col("hash_diff"), "stamp": F.col("updated_at")}
    )
    has_conflict = F.expr(
        "exists(history, entry -> entry.stamp = stamp AND entry.value != value)"
    )
    candidates = join_dimension(incoming, histories, key).filter(has_conflict)
    return to_quarantine_rows(
        entity, candidates, F.lit(VERSION_CONFLICT), "value", "stamp", "history"
    )


def _find_collision_candidates(
    vault: StoredVault, entity: Entity, rows: DataFrame
) -> DataFrame:
    """Return rows whose business key is shared by several source ids in their extract or has another spelling."""
    key = entity.hash_key
    source_id = entity.source.id_column
    keys = materialise(
        find_conflicting_keys(entity, rows, vault.hub(entity)), "contested-keys"
    )
    incoming = _null_safe_semi_join(with_hash_key(entity, rows), keys).withColumn(
        "value", F.col(entity.hub.key_column)
    )
    shared_flags = incoming.groupBy(key, EXTRACTED_AT).agg(
        (F.min(source_id) < F.max(source_id)).alias("is_shared")
    )
    enriched = join_dimension(
        incoming,
        shared_flags.join(_build_key_variant_histories(vault, entity, rows, keys), key),
        [key, EXTRACTED_AT],
    )
    candidates = enriched.filter(
        F.col("is_shared")
        | F.exists("history", lambda entry: entry["value"] != F.col("value"))
    )
    return to_quarantine_rows(
        entity, candidates, F.lit(CODE_COLLISION), "value", "is_shared", "history"
    )


def _find_orphan_candidates(vault: StoredVault, extracts: Extracts) -> DataFrame:
    """Return the orders that would create a link to a customer missing from the same extract."""
    grouping_columns = ["customer_id", EXTRACTED_AT]
    key = CUSTOMER.hash_key
    customer_refs = union_by_name(
        extracts[entity].select(
            *grouping_columns, F.lit(entity is CUSTOMER).alias("is_held")
        )
        for entity in (ORDER, CUSTOMER)
    )
    presence = customer_refs.groupBy(grouping_columns).agg(
        F.bool_or("is_held").alias("is_held")
    )
    missing = materialise(
        presence.filter("NOT is_held").select(grouping_columns), "missing-customers"
    )

    unmatched = with_product_code(
        _null_safe_semi_join(extracts[ORDER], missing), extracts[PRODUCT]
    )
    keyed = with_hash_key(ORDER, with_hash_key(CUSTOMER, unmatched))
    histories = _build_key_variant_histories(
        vault,
        CUSTOMER,
        extracts[CUSTOMER],
        with_hash_key(CUSTOMER, missing).select(key),
    )
    return to_quarantine_rows(
        ORDER,
        join_dimension(keyed, histories, key, "left"),
        F.lit(ORPHAN_ORDER),
        "history",
    )
