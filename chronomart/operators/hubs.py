"""Hub rows: one per business key, taken from its first occurrence."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key
from chronomart.model import Entity, Hub
from chronomart.operators.extracts import (
    is_canonical_key,
    get_grouping_key,
    with_hash_key,
)
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import (
    anti_join_on_hash_key,
    join_dimension,
    split_by_candidate_keys,
)
from chronomart.sources.schemas import EXTRACTED_AT


def build_hub_rows(
    hub: Hub, source_df: DataFrame, tiebreak_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one hub row per key in `source_df`, taking the raw key and load date from its earliest extract.

    If that extract has several raw variants of the key, the first row ordered by `tiebreak_columns` is used.
    """
    key = hub.key_column
    sort_key = (
        F.col(EXTRACTED_AT)
        if is_canonical_key(source_df, key)
        else F.struct(EXTRACTED_AT, *tiebreak_columns, key)
    )
    first_seen = source_df.groupBy(
        get_grouping_key(source_df, key).alias("identity")
    ).agg(
        F.min_by(key, sort_key).cast("string").alias(hub.business_key),
        F.min_by("created_at", sort_key).alias("load_date"),
        F.min(EXTRACTED_AT).alias("inserted_at"),
    )
    return first_seen.select(
        hub_hash_key(F.col("identity")).alias(hub.hash_key),
        hub.business_key,
        "load_date",
        F.lit(hub.record_source).alias("record_source"),
        "inserted_at",
    )


def build_new_hub_rows(
    hub: Hub,
    source_df: DataFrame,
    existing_df: DataFrame,
    tiebreak_columns: Sequence[str] = (),
) -> DataFrame:
    """Build hub rows for the keys in `source_df` that are not yet in `existing_df`."""
    return anti_join_on_hash_key(
        build_hub_rows(hub, source_df, tiebreak_columns), existing_df, hub.hash_key
    )


def build_multi_source_hub_rows(
    hub: Hub, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one hub row per key across `sources`, which maps record sources to tables, primary source first.

    Precedence is by earliest extract, then order in `sources`, then earliest `created_at`.
    `details_arrived_at` is when the key first appeared in the primary source.
    """
    occurrences = union_by_name(
        source_df.select(
            hub.key_column, EXTRACTED_AT, "created_at", F.lit(priority).alias("rank")
        )
        for priority, source_df in enumerate(sources.values())
    )
    grouped = occurrences.groupBy(
        get_grouping_key(occurrences, hub.key_column).alias("identity")
    ).agg(
        F.min(F.struct(EXTRACTED_AT, "rank", "created_at", hub.key_column)).alias(
            "first"
        ),
        F.min(F.when(F.col("rank") == 0, F.col(EXTRACTED_AT))).alias(
            "details_arrived_at"
        ),
    )
    first_seen = F.col("first")
    return grouped.select(
        hub_hash_key(F.col("identity")).alias(hub.hash_key),
        first_seen[hub.key_column].cast("string").alias(hub.business_key),
        first_seen["created_at"].alias("load_date"),
        F.lit(list(sources))[first_seen["rank"]].alias("record_source"),
        first_seen[EXTRACTED_AT].alias("first_seen_at"),
        "details_arrived_at",
    )


def find_conflicting_keys(
    entity: Entity, source_df: DataFrame, hub_df: DataFrame
) -> DataFrame:
    """Return hash keys with multiple IDs in `source_df`, or multiple raw keys across `source_df` and `hub_df`."""
    key = entity.hash_key
    source_id = entity.source.id_column
    business_key = entity.hub.business_key
    id_key_pairs = with_hash_key(
        entity, source_df.select(source_id, entity.hub.key_column).distinct()
    )
    source_keys = id_key_pairs.select(
        key, source_id, F.col(entity.hub.key_column).cast("string").alias(business_key)
    )
    has_conflict = (F.min(source_id) < F.max(source_id)) | (
        F.min(business_key) < F.max(business_key)
    )
    by_key = union_by_name([source_keys, hub_df.select(key, business_key)]).groupBy(key)
    return (
        by_key.agg(has_conflict.alias("is_contested"))
        .filter("is_contested")
        .select(key)
    )


def find_key_conflict_rows(
    entity: Entity, source_df: DataFrame, hub_df: DataFrame
) -> DataFrame:
    """Return source rows whose business key conflicts with `hub_df`, with their hash key and a `reason`.

    The reason is 'shared_key' if a row with a lower ID has the key in the same extract, otherwise
    'other_spelling' if the raw key differs from the hub's. Rows are prefiltered using `find_conflicting_keys`.
    """
    key = entity.hash_key
    source_id = entity.source.id_column
    raw_key = F.col(entity.hub.key_column)
    candidates = split_by_candidate_keys(
        with_hash_key(entity, source_df),
        find_conflicting_keys(entity, source_df, hub_df),
        [key],
    )[0]
    min_ids = candidates.groupBy(key, EXTRACTED_AT).agg(
        F.min(source_id).alias("holder_id")
    )
    expected = min_ids.join(hub_df.select(key, entity.hub.business_key), key)
    reason = F.when(F.col(source_id) != F.col("holder_id"), "shared_key").when(
        raw_key != F.col(entity.hub.business_key), "other_spelling"
    )
    classified = join_dimension(candidates, expected, [key, EXTRACTED_AT]).select(
        *candidates.columns, reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull()).distinct()
