"""Data quality checks for the assumptions that loads make about source extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key
from chronomart.model import BUSINESS_KEY_LENGTH, Entity
from chronomart.operators.extracts import (
    deduplicate_by_business_key,
    get_grouping_key,
    get_next_extract_time,
    get_extract_schedule,
    with_hashes,
)
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.operators.satellites import find_version_conflict_rows
from chronomart.sources.schemas import EXTRACTED_AT


def repeated_keys(entity: Entity, rows: DataFrame) -> DataFrame:
    """Find duplicate IDs and business keys within each extract. `distinct_rows` = 1 indicates a redelivered row."""
    row_counts_df = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    key_columns = dict.fromkeys([entity.source.id_column, entity.hub.key_column])
    key_counts_df = union_by_name(
        row_counts_df.groupBy(
            F.lit(name).alias("column_name"),
            EXTRACTED_AT,
            F.col(name).alias("key_value"),
        )
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("key_value", F.col("key_value").cast("string"))
        for name in key_columns
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def find_business_key_variants(entity: Entity, rows: DataFrame) -> DataFrame:
    """Find business key variants that share a hash key, and flag the one retained in the hub."""
    key_column = entity.hub.key_column
    id_column = entity.source.id_column
    variants_df = rows.groupBy(key_column).agg(
        F.min(F.struct(EXTRACTED_AT, id_column)).alias("arrival"),
        F.max(EXTRACTED_AT).alias("last_extracted_at"),
        F.count_distinct(id_column).alias(f"{id_column}s"),
    )
    hashed_df = variants_df.withColumn(entity.hash_key, hub_hash_key(F.col(key_column)))
    key_stats_df = hashed_df.groupBy(entity.hash_key).agg(
        F.min("arrival").alias("first_arrival"), F.count("*").alias("spellings")
    )
    return join_dimension(
        hashed_df, key_stats_df.filter(F.col("spellings") > 1), entity.hash_key
    ).select(
        entity.hash_key,
        key_column,
        F.col("arrival")[EXTRACTED_AT].alias("first_extracted_at"),
        "last_extracted_at",
        f"{id_column}s",
        (F.col("arrival") == F.col("first_arrival")).alias("kept_in_hub"),
    )


def find_version_conflicts(
    entity: Entity, rows: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Find rows in each extract that reuse the timestamp of a version in `versions_df` with different values."""
    hash_key = entity.hash_key
    conflicts_df = find_version_conflict_rows(
        entity,
        with_hashes(entity, deduplicate_by_business_key(entity, rows)),
        versions_df,
    ).select(
        hash_key,
        EXTRACTED_AT,
        F.col("updated_at").alias("load_date"),
        F.col("hash_diff").alias("rejected_hash_diff"),
    )
    return conflicts_df.join(versions_df, [hash_key, "load_date"]).select(
        hash_key,
        EXTRACTED_AT,
        "load_date",
        F.col("hash_diff").alias("stored_hash_diff"),
        "rejected_hash_diff",
    )


def find_orphan_orders(
    orders_df: DataFrame, parent: Entity, parent_df: DataFrame
) -> DataFrame:
    """Find orders whose `parent` is missing from the same extract, and report if it appears earlier, later or never."""
    parent_id = F.col(parent.source.id_column).alias("parent_id")
    extracted_at = F.col(EXTRACTED_AT)
    parent_times_df = parent_df.groupBy(parent_id).agg(
        F.collect_set(EXTRACTED_AT).alias("seen_at")
    )
    joined_df = join_dimension(
        orders_df.select("order_id", EXTRACTED_AT, parent_id),
        parent_times_df,
        "parent_id",
        "left",
    )
    finding = (
        F.when(F.col("seen_at").isNull(), "never_seen")
        .when(F.array_min("seen_at") < extracted_at, "seen_before")
        .otherwise("arrives_later")
    )
    orphans_df = joined_df.filter(
        F.col("seen_at").isNull() | ~F.array_contains("seen_at", extracted_at)
    )
    return orphans_df.select(
        "order_id",
        EXTRACTED_AT,
        F.lit(parent.name).alias("parent"),
        "parent_id",
        finding.alias("finding"),
        F.array_min(F.filter("seen_at", lambda seen_at: seen_at > extracted_at)).alias(
            "next_seen_at"
        ),
    ).distinct()


def overlong_values(entity: Entity, rows: DataFrame) -> DataFrame:
    """Find strings that exceed their vault column's declared length, measured in code points."""
    max_lengths = {
        field.name: (
            BUSINESS_KEY_LENGTH
            if field.name == entity.hub.key_column
            else field.max_length
        )
        for field in entity.source.fields
        if field.max_length
    }
    length_structs = [
        F.expr(
            f"struct('{name}' AS column_name, {limit} AS declared_length, length({name}) AS actual_length)"
        )
        for name, limit in max_lengths.items()
    ]
    invalid_df = rows.filter(
        " OR ".join(f"length({name}) > {limit}" for name, limit in max_lengths.items())
    )
    source_id = F.col(entity.source.id_column).alias("source_id")
    lengths_df = invalid_df.select(
        source_id, EXTRACTED_AT, F.inline(F.array(*length_structs))
    )
    return lengths_df.filter(
        F.col("actual_length") > F.col("declared_length")
    ).distinct()


def compute_deletion_rates(
    entity: Entity, rows: DataFrame, deletions_df: DataFrame
) -> DataFrame:
    """For each extract after the first, compute the fraction of the previous extract's keys that are missing.

    A high deletion rate where most keys later reappear indicates a truncated extract.
    """
    key_counts_df = rows.groupBy(EXTRACTED_AT).agg(
        F.count_distinct(get_grouping_key(rows, entity.hub.key_column)).alias("keys")
    )
    deletion_counts_df = deletions_df.groupBy(
        F.col("load_date").alias(EXTRACTED_AT)
    ).agg(
        F.count("*").alias("vanished_keys"),
        F.count("load_end_date").alias("returned_keys"),
    )
    previous_counts_df = key_counts_df.select(
        get_next_extract_time(get_extract_schedule(rows), F.col(EXTRACTED_AT)).alias(
            EXTRACTED_AT
        ),
        F.col("keys").alias("previous_keys"),
    )
    counts_df = (
        previous_counts_df.dropna()
        .join(deletion_counts_df, EXTRACTED_AT, "left")
        .fillna(0)
    )
    return counts_df.withColumn(
        "vanished_share", F.col("vanished_keys") / F.col("previous_keys")
    )
