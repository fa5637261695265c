"""Column expressions and joins shared by the corpus operators. Nothing here runs Python on an executor."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.joins import join_dimension

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[\p{Alnum}\P{ASCII}]+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_hash_key(text: Column | str) -> Column:
    """Return a 16-byte hash to shuffle in place of the full text. The collision probability is negligible."""
    return F.substring(F.unhex(F.sha2(or_empty(text), 256)), 1, 16)


def document_key() -> Column:
    """Return a key that distinguishes documents even with a duplicate or null `doc_id`. Sorts by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(or_empty("text")).alias("content"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Extract the words of a text in order, lowercasing A-Z. Null yields an empty array."""
    return F.regexp_extract_all(ascii_lower(or_empty(text)), F.lit(WORD), 0)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that are adjacent or overlapping."""

    def merge_or_append(acc: Column, current: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = span(last["start"], F.greatest(last["end"], current["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(current["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, current)
        )

    return F.aggregate(F.sort_array(spans), empty_spans(), merge_or_append)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def select_evaluated_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` so that they are evaluated once per row.

    With a plain `select`, codegen defers evaluating a column until its first use. After an explode,
    that means once per element.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name = f"spare_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` to `df` as top-level columns, overwriting columns with the same names."""
    name = unique_column_name(df, "fields")
    packed = df.withColumn(name, struct)
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup` where its `key` column equals `join_key`, and add the columns returned by `build_columns`.

    `build_columns` receives the matching row as a struct, or null if unmatched. Other columns in `df` cannot collide.
    """
    key_name = unique_column_name(df, "key")
    match_name = unique_column_name(df, "found")
    packed = lookup.select(
        F.col("key").alias(key_name),
        F.struct(*lookup.drop("key").columns).alias(match_name),
    )
    joined = join_dimension(df.withColumn(key_name, join_key), packed, key_name, "left")
    return joined.withColumns(dict(build_columns(F.col(match_name)))).drop(
        key_name, match_name
    )
