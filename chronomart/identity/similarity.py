"""Fuzzy matching on names and contact details to find candidate same-as links between accounts.

Two strings are similar if they are equal after deleting at most one character from each, which covers
one insertion, deletion, substitution or transposition. Two accounts match if their names, in original
or sorted word order, are similar and so are their emails or phones. Accounts that share a name blocking
key and a contact blocking key all match one another, so each is paired only with the lowest ID in the
block. No match is missed: any two matching accounts are transitively connected by the candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.identity.contacts import normalise_name, sort_name_words, with_contacts
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise

# Deleting one character from each string gives an edit distance of at most two.
MAX_EDIT_DISTANCE = 2


def find_similar_accounts(customers_df: DataFrame) -> DataFrame:
    """Return the best match for each candidate pair, linking an account to one with a lower ID.

    `score` is one minus the length-normalised edit distance over name and contact, so a typo in a short
    name is penalised more. `is_exact` flags pairs that match on both without edits or word reordering.
    """
    versions_df = customers_df.select(
        "customer_id", "full_name", "email", "phone"
    ).distinct()
    normalised_df = with_contacts(
        versions_df.withColumn("written", normalise_name(F.col("full_name")))
    )
    valid_df = normalised_df.filter(
        F.col("contact").isNotNull() & (F.col("written") != "")
    )
    names = F.explode(F.array("written", sort_name_words(F.col("written")))).alias(
        "name"
    )
    records_df = materialise(
        valid_df.select(
            "customer_id", "written", names, "channel", "contact"
        ).distinct(),
        "accounts",
    )

    keyed_df = records_df
    for column in ("name", "contact"):
        keyed_df = join_dimension(
            keyed_df, _build_blocking_keys(records_df, column), column
        )
    keyed_df = materialise(keyed_df, "account-keys")
    block_cols = ["channel", "name_key", "contact_key"]
    min_id_df = keyed_df.groupBy(block_cols).agg(
        F.min(F.struct("customer_id", "name", "contact", "written")).alias("other")
    )
    pairs_df = join_dimension(keyed_df, min_id_df, block_cols).filter(
        F.col("other.customer_id") < F.col("customer_id")
    )

    distances = {
        column: F.levenshtein(column, f"other.{column}", MAX_EDIT_DISTANCE)
        for column in ("name", "contact")
    }
    total_length = sum(
        F.greatest(F.length(column), F.length(f"other.{column}"))
        for column in distances
    )
    evidence = F.struct(
        (
            (F.col("written") == F.col("other.written")) & (distances["contact"] == 0)
        ).alias("is_exact"),
        (1 - sum(distances.values()) / total_length).alias("score"),
        F.col("channel").alias("matched_on"),
        *[distance.alias(f"{column}_edits") for column, distance in distances.items()],
    )
    grouped = pairs_df.groupBy(
        "customer_id", F.col("other.customer_id").alias("same_as_customer_id")
    )
    return grouped.agg(F.max(evidence).alias("evidence")).select(
        "customer_id", "same_as_customer_id", "evidence.*"
    )


def _build_blocking_keys(records_df: DataFrame, column: str) -> DataFrame:
    """Build blocking keys by hashing each distinct value of `column` and its shared single-deletion variants.

    Unshared variants cannot produce a match, and pruning them leaves most values with a single key.
    """
    key = f"{column}_key"
    value = F.col(column)
    pos = F.col("dropped_at")
    positions = F.sequence(F.lit(0), F.length(value))
    # Deleting either of two identical adjacent characters produces the same variant.
    is_distinct_variant = (pos <= 1) | (
        F.substring(value, pos, 1) != F.substring(value, pos - 1, 1)
    )
    variants_df = (
        records_df.select(column)
        .distinct()
        .withColumn("dropped_at", F.explode(positions))
        .filter(is_distinct_variant)
        .withColumn(
            key,
            F.xxhash64(
                F.when(pos == 0, value).otherwise(F.overlay(value, F.lit(""), pos, 1))
            ),
        )
    )
    shared_keys_df = variants_df.groupBy(key).count().filter(F.col("count") > 1)
    return union_by_name(
        [
            variants_df.filter(pos == 0),
            join_dimension(
                variants_df.filter(pos > 0), shared_keys_df, key, "left_semi"
            ),
        ]
    ).drop("dropped_at")
