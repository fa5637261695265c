"""Link tables (distinct business key combinations) and their effectivity satellites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key, link_hash_key
from chronomart.model import Link
from chronomart.operators.extracts import get_grouping_key
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import (
    anti_join_on_hash_key,
    join_dimension,
    residual_null_safe_eq,
    split_by_candidate_keys,
)
from chronomart.operators.satellites import with_end_dates
from chronomart.operators.timelines import drop_consecutive_duplicates
from chronomart.sources.schemas import EXTRACTED_AT
from chronomart.storage.scratch import Materialiser

PRODUCT_JOIN_KEYS = ("product_id", EXTRACTED_AT)


def get_product_codes(products: DataFrame) -> DataFrame:
    """Return the product code for each product ID in each extract."""
    return products.select(*PRODUCT_JOIN_KEYS, "product_code").distinct()


def with_product_code(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product code from the same extract to each order row, dropping unmatched rows.

    The join is partitioned by product and quarter rather than by extract. This co-locates an order's duplicates
    for partial aggregation before the next shuffle, while comparing each row with at most one quarter's codes.
    """
    quarter = F.trunc(F.col(EXTRACTED_AT).cast("date"), "quarter")
    facts, codes = (
        df.withColumn("extract_quarter", quarter)
        for df in (orders, get_product_codes(products))
    )
    codes = codes.withColumnRenamed(EXTRACTED_AT, "coded_at")
    same_extract = residual_null_safe_eq(EXTRACTED_AT, "coded_at")
    joined = join_dimension(
        facts, codes, ["product_id", "extract_quarter"], condition=same_extract
    )
    return joined.drop("extract_quarter", "coded_at")


def build_link_rows(link: Link, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one link row per key combination in `df`, with timestamps from its row in the earliest extract.

    `extra_columns` must be functionally dependent on the keys.
    """
    return _with_link_hashes(
        link, _get_first_occurrences(link, df, *extra_columns)
    ).select(*link.table.columns, *extra_columns)


def build_new_link_rows(
    link: Link, df: DataFrame, existing_links: DataFrame
) -> DataFrame:
    """Build link rows for the key combinations in `df` that are not in `existing_links`.

    Rows are sorted on the shorter, unhashed keys so that identical hashes end up adjacent and compress well.
    """
    driving_key, *other_keys = link.hub_keys
    hash_key = link_hash_key(hub_hash_key(F.col(key)) for key in link.hub_keys)
    new_links = anti_join_on_hash_key(
        _get_first_occurrences(link, df).withColumn(link.hash_key, hash_key),
        existing_links,
        link.hash_key,
    )
    sorted_links = (
        new_links.drop(link.hash_key)
        .repartitionByRange(*other_keys, driving_key)
        .sortWithinPartitions(*other_keys, driving_key)
    )
    return _with_link_hashes(link, sorted_links).select(*link.table.columns)


def get_latest_links(link: Link, df: DataFrame) -> DataFrame:
    """Return the most recently extracted link for each driving key (the key of the link's first hub)."""
    driving_key, *other_keys = link.hub_keys
    latest = (
        _select_unhashed_keys(link, df, EXTRACTED_AT)
        .groupBy(driving_key)
        .agg(*[F.max_by(key, EXTRACTED_AT).alias(key) for key in other_keys])
    )
    return _with_link_hashes(link, latest).select(link.hash_key, *link.hub_keys)


def build_effectivity_rows(
    link: Link, df: DataFrame, materialiser: Materialiser = lambda periods: periods
) -> DataFrame:
    """Build one effectivity row per period in which a driving key (the first hub's key) keeps the same link.

    A period ends when the key's next one starts; extracts with no link for the key do not close it.
    Each row also has `created_at` (from the period's first source row) and `is_first` (the link's first period),
    from which link rows can be derived, and `is_sole` (the key's only period).
    `materialiser` is applied to the periods before hashing.
    """
    driving_key, *other_keys = link.hub_keys
    occurrence = F.struct(
        *other_keys, F.col(EXTRACTED_AT).alias("load_date"), "created_at"
    )
    by_key = _select_unhashed_keys(link, df, EXTRACTED_AT, "created_at").groupBy(
        driving_key
    )
    occurrences = by_key.agg(F.collect_set(occurrence).alias("sightings")).select(
        driving_key, F.inline("sightings")
    )
    load_date = F.col("load_date")
    derived_columns = {
        "inserted_at": load_date,
        "is_first": load_date
        == F.min(load_date).over(Window.partitionBy(*link.hub_keys)),
        "is_sole": F.lag(load_date)
        .over(Window.partitionBy(driving_key).orderBy(load_date))
        .isNull()
        & F.isnull("load_end_date"),
    }
    periods = with_end_dates(
        drop_consecutive_duplicates(occurrences, [driving_key], other_keys), driving_key
    ).withColumns(derived_columns)
    return _with_link_hashes(link, materialiser(periods)).select(
        *link.effectivity_table.columns, "created_at", "is_first", "is_sole"
    )


def build_new_links_from_effectivity(
    link: Link, periods: DataFrame, existing_links: DataFrame
) -> DataFrame:
    """Build the same rows as `build_new_link_rows` from the output of `build_effectivity_rows`."""
    first_periods = periods.filter("is_first").withColumn(
        "load_date", F.col("created_at")
    )
    return anti_join_on_hash_key(
        first_periods.select(*link.table.columns), existing_links, link.hash_key
    )


def compute_effectivity_changes(
    link: Link, new_periods: DataFrame, open_periods: DataFrame
) -> DataFrame:
    """Return the periods to insert into a stored effectivity satellite and the open periods to close.

    `new_periods` is the output of `build_effectivity_rows` for the new extracts. Most keys have a single new
    period that continues their open one, so these are filtered out first.
    """
    driving_key = link.hub_keys[0]
    changed = union_by_name(
        [
            new_periods.filter("NOT is_sole"),
            anti_join_on_hash_key(
                new_periods.filter("is_sole"), open_periods, link.hash_key
            ),
        ]
    )
    periods = union_by_name(
        [
            changed.withColumn("is_new", F.lit(True)),
            split_by_candidate_keys(open_periods, changed, [driving_key])[0],
        ]
    )
    end_dated = with_end_dates(
        drop_consecutive_duplicates(periods, [driving_key], [link.hash_key]),
        driving_key,
    )
    return end_dated.filter(F.col("is_new") | F.col("load_end_date").isNotNull()).drop(
        "is_new"
    )


def _get_first_occurrences(link: Link, df: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        _select_unhashed_keys(link, df, EXTRACTED_AT, "created_at", *extra_columns)
        .groupBy(*link.hub_keys, *extra_columns)
        .agg(
            F.min_by("created_at", EXTRACTED_AT).alias("load_date"),
            F.min(EXTRACTED_AT).alias("inserted_at"),
        )
    )


def _select_unhashed_keys(link: Link, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each hub's unhashed key, aliased to its hash key column name, along with `extra_columns`."""
    return df.select(
        *[
            get_grouping_key(df, hub.key_column).alias(hub.hash_key)
            for hub in link.hubs
        ],
        *extra_columns
    )


def _with_link_hashes(link: Link, unhashed: DataFrame) -> DataFrame:
    hashed = unhashed.withColumns(
        {key: hub_hash_key(F.col(key)) for key in link.hub_keys}
    )
    return hashed.withColumns(
        {
            link.hash_key: link_hash_key(link.hub_keys),
            "record_source": F.lit(link.record_source),
        }
    )
