"""Change detection and end-dating for details satellites.

A source row becomes a version unless its key already has one with the same `hash_diff` or the same
`load_date`. This depends on which earlier rows were accepted, so each key's candidates (at most
one per extract) are processed in arrival order. Any number of extracts can therefore be loaded in
one pass, with the same result as loading them sequentially.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.model import Entity
from chronomart.operators.extracts import (
    deliveries,
    deduplicate_by_business_key,
    with_hashes,
)
from chronomart.operators.joins import repartition_by_hash_key, split_by_candidate_keys
from chronomart.sources.schemas import EXTRACTED_AT

ChangePredicate = Callable[[Column, Column], Column]


def equals_any_version(versions: Column, candidate: Column) -> Column:
    """Check whether `candidate` has the `hash_diff` of any version. This default predicate ignores reverts."""
    return F.array_contains(versions["hash_diff"], candidate["hash_diff"])


def equals_current_version(versions: Column, candidate: Column) -> Column:
    """Check whether `candidate` has the `hash_diff` of the latest version by `load_date`, so reverts are recorded."""
    return F.array_max(versions)["hash_diff"].eqNullSafe(candidate["hash_diff"])


def collect_versions(
    entity: Entity, is_unchanged: ChangePredicate = equals_any_version
) -> Column:
    """Aggregate one key's hashed rows into an array of version structs, with `load_date` as the first field."""
    payload_columns = ("hash_diff", *entity.attributes)
    version = F.struct(
        F.col("updated_at").alias("load_date"),
        *payload_columns,
        F.col(EXTRACTED_AT).alias("inserted_at"),
    )
    candidates = F.sort_array(
        F.collect_list(F.struct(EXTRACTED_AT, version.alias("version")))
    )["version"]

    def append_if_new(versions: Column, candidate: Column) -> Column:
        load_date_exists = F.array_contains(
            versions["load_date"], candidate["load_date"]
        )
        is_rejected = load_date_exists | is_unchanged(versions, candidate)
        return F.when(is_rejected, versions).otherwise(
            F.array_append(versions, candidate)
        )

    column_types = entity.details_table.columns
    fields_ddl = ", ".join(
        f"{name}: {column_types[name]}"
        for name in ("load_date", *payload_columns, "inserted_at")
    )
    return F.aggregate(
        candidates, F.array().cast(f"array<struct<{fields_ddl}>>"), append_if_new
    )


def with_end_dates(df: DataFrame, key: str) -> DataFrame:
    """Set each row's `load_end_date` to the key's next `load_date`, regardless of arrival order."""
    return df.withColumn(
        "load_end_date",
        F.lead("load_date").over(Window.partitionBy(key).orderBy("load_date")),
    )


def explode_versions(
    entity: Entity, histories: DataFrame, *extra_columns: str
) -> DataFrame:
    """Explode each key's `versions` array into satellite rows, retaining `extra_columns`."""
    versions = histories.select(
        entity.hash_key, *extra_columns, F.inline_outer("versions")
    )
    end_dated = with_end_dates(versions, entity.hash_key).withColumn(
        "record_source", F.lit(entity.hub.record_source)
    )
    return end_dated.select(*entity.details_table.columns, *extra_columns)


def build_satellite_rows(
    entity: Entity,
    hashed_rows: DataFrame,
    is_unchanged: ChangePredicate = equals_any_version,
) -> DataFrame:
    """Build the versions for an empty satellite from hashed source rows (at most one per key and extract)."""
    histories = hashed_rows.groupBy(entity.hash_key).agg(
        collect_versions(entity, is_unchanged).alias("versions")
    )
    return explode_versions(entity, histories)


def build_satellite_rows_with_reverts(entity: Entity, df: DataFrame) -> DataFrame:
    """Build a satellite from all extracts in `df`, recording reverts: A, B, A yields three versions instead of two.

    A row rejected in one extract may be accepted in a later one, so every delivery is evaluated.
    """
    return build_satellite_rows(
        entity,
        with_hashes(entity, deduplicate_by_business_key(entity, df)),
        equals_current_version,
    )


def find_new_states(
    entity: Entity, hashed_rows: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    """Return the rows whose `hash_diff` matches no existing version of their key, each with that key's `history`.

    A load reads the stored satellite only here; new versions, conflicts and end dates derive from the result.
    """
    history = F.collect_list(F.struct("load_date", "load_end_date", "hash_diff"))
    versions = repartition_by_hash_key(existing_versions, entity.hash_key, "hash_diff")
    joined = hashed_rows.join(
        versions.groupBy(entity.hash_key).agg(history.alias("history")),
        entity.hash_key,
        "left",
    )
    return joined.filter(_not_in_array(F.col("hash_diff"), F.col("history.hash_diff")))


def build_new_versions(entity: Entity, new_states: DataFrame) -> DataFrame:
    """Build the versions to insert from the output of `find_new_states`. End dates ignore existing versions."""
    return build_satellite_rows(
        entity,
        new_states.filter(
            _not_in_array(F.col("updated_at"), F.col("history.load_date"))
        ),
    )


def find_version_conflicts_per_extract(
    entity: Entity, new_states: DataFrame, new_versions: DataFrame, schedule: Column
) -> DataFrame:
    """Return each rejected row of `new_states`, once per extract that delivered it before its values were inserted.

    A row can only have been rejected if it shares its timestamp with a stored version or another row of its key.
    """
    key = entity.hash_key
    updated_at = F.col("updated_at")
    has_duplicate_timestamp = (
        F.count("*").over(Window.partitionBy(key, updated_at)) > 1
    ) | ~_not_in_array(updated_at, F.col("history.load_date"))
    candidates = (
        new_states.withColumn("is_shared", has_duplicate_timestamp)
        .filter("is_shared")
        .drop("is_shared")
    )
    insert_times = split_by_candidate_keys(new_versions, candidates, [key])[0].select(
        key, "hash_diff", F.col("inserted_at").alias("stored_at")
    )
    is_rejected = F.col("stored_at").isNull() | (
        F.col(EXTRACTED_AT) < F.col("stored_at")
    )
    rejected = candidates.join(insert_times, [key, "hash_diff"], "left").filter(
        is_rejected
    )
    return rejected.withColumn(EXTRACTED_AT, F.explode(deliveries(schedule))).filter(
        is_rejected
    )


def build_extended_histories(
    entity: Entity, new_states: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the load dates and uncorrected end dates of all existing and new versions of the keys in `new_states`."""
    key = entity.hash_key
    existing_versions = (
        new_states.select(key, "history")
        .dropDuplicates([key])
        .select(key, F.inline("history"))
        .drop("hash_diff")
    )
    return existing_versions.unionByName(new_versions.select(existing_versions.columns))


def find_version_conflict_rows(
    entity: Entity, hashed_rows: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the source rows rejected because a version with different values already had their `updated_at`.

    `versions` is the satellite after loading `hashed_rows`. All other rows had their values stored as of their extract.
    """
    same_key = F.col(f"row.{entity.hash_key}") == F.col(f"version.{entity.hash_key}")
    same_values = F.col("row.hash_diff") == F.col("version.hash_diff")
    stored_as_of_extract = F.col("version.inserted_at") <= F.col(f"row.{EXTRACTED_AT}")
    return hashed_rows.alias("row").join(
        versions.alias("version"),
        same_key & same_values & stored_as_of_extract,
        "left_anti",
    )


def compute_end_date_corrections(versions: DataFrame, key: str) -> DataFrame:
    """Return the versions with a stale `load_end_date`, with the corrected value in `right_end`.

    `versions` must contain the full history of each key.
    """
    expected_end_date = F.lead("load_date").over(
        Window.partitionBy(key).orderBy("load_date")
    )
    end_dated = repartition_by_hash_key(versions, key).select(
        key, "load_date", "load_end_date", expected_end_date.alias("right_end")
    )
    return end_dated.filter(~F.col("load_end_date").eqNullSafe(F.col("right_end")))


def apply_end_date_corrections(
    versions: DataFrame, corrections: DataFrame, key: str
) -> DataFrame:
    """Apply the output of `compute_end_date_corrections` to `versions` without shuffling the unaffected majority."""
    join_keys = [key, "load_date"]
    candidates, unaffected = split_by_candidate_keys(versions, corrections, join_keys)
    correction_lookup = corrections.select(
        *join_keys, F.struct("right_end").alias("correction")
    )
    end_date = F.when(F.col("correction").isNull(), F.col("load_end_date")).otherwise(
        F.col("correction.right_end")
    )
    return unaffected.unionByName(
        candidates.join(correction_lookup, join_keys, "left")
        .withColumn("load_end_date", end_date)
        .drop("correction")
    )


def _not_in_array(value: Column, values: Column) -> Column:
    return ~F.coalesce(F.array_contains(values, value), F.lit(False))
