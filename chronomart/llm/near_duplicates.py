"""Detect near-duplicate documents with b-bit MinHash and verify them against their full shingle sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.columns import (
    document_key,
    or_empty,
    unique_column_name,
    text_hash_key,
    with_lookup_columns,
)
from chronomart.llm.minhash import MinHash
from chronomart.llm.similarity import cluster_similar_texts


def with_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` columns to `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in a connected component of similar documents, and `kept` is true if it
    equals the document's own id. A null, empty or blank text has no shingles and forms its own group. All rows
    are preserved and evaluated on their own text, even with duplicate ids. Null ids sort last, so they are
    marked as kept only if every id in the group is null. Existing columns with the same names are overwritten.
    """

    def build_group_columns(match: Column) -> dict[str, Column]:
        component = F.when(match["size"] > 0, match["first"]["doc_id"]).otherwise(
            F.col("doc_id")
        )
        return {
            "n_shingles": match["size"],
            "component_id": component,
            "kept": component.eqNullSafe(F.col("doc_id")),
        }

    return with_lookup_columns(
        docs,
        text_hash_key("text"),
        _cluster_documents(docs, minhash),
        build_group_columns,
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per `with_duplicate_groups` group, choosing the smallest id and preserving the columns."""
    key = unique_column_name(docs, "key")
    is_canonical = unique_column_name(docs, "is_first")
    canonical_keys = (
        _cluster_documents(docs, minhash)
        .select(F.col("first").alias(key))
        .distinct()
        .withColumn(is_canonical, F.lit(True))
    )
    deduplicated = docs.withColumn(key, document_key()).dropDuplicates([key])
    is_blank = ~or_empty("text").rlike(r"\S")
    return (
        deduplicated.join(canonical_keys, key, "left")
        .filter(F.col(is_canonical) | is_blank)
        .drop(key, is_canonical)
    )


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    return cluster_similar_texts(
        docs.select(document_key().alias("origin"), "text"), minhash
    )
