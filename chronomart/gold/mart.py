"""A data mart with stable surrogate keys for reporting tools, synchronised with the vault through upserts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.gold import star
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import with_running_totals
from chronomart.running import Counts, RunLog
from chronomart.storage.scratch import temporarily
from chronomart.storage.store import Snapshot, Table, TableStore, Transaction
from chronomart.vault.views import Vault

HASH_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "fact_orders": "order_key",
}

# Each row also stores its surrogate key and the numbers of the commits that inserted and last updated it.
_METADATA_COLUMNS = {
    "surrogate_key": "bigint",
    "inserted_in": "bigint",
    "changed_in": "bigint",
}


def synchronise(vault: Vault, store: TableStore) -> Snapshot:
    """Upsert new and changed dimension and fact rows into the mart in one commit. The vault is not modified.

    New rows get the next surrogate keys in hash key order. Facts reference their customer and product
    by surrogate key, and are updated when a late-arriving dimension row is loaded.
    """
    transaction = store.begin()
    run_log = RunLog(store.spark, transaction.properties)
    dimensions = {
        "dim_customer": star.dim_customer(vault).drop("valid_as_of"),
        "dim_product": star.dim_product(vault),
    }
    merges = {
        name: partial(_merge, transaction, name, _convert_hash_keys(packed, df))
        for name, df in dimensions.items()
    }
    run_log.step("merge_dimensions", merges)
    facts_df = _convert_hash_keys(packed, star.fact_orders(vault))
    for name, fk_col in {
        "dim_customer": "customer_sk",
        "dim_product": "product_sk",
    }.items():
        keys_df = transaction.read(transaction.tables[name]).select(
            HASH_KEYS[name], F.col("surrogate_key").alias(fk_col)
        )
        facts_df = join_dimension(
            facts_df, _convert_hash_keys(packed, keys_df), HASH_KEYS[name], "left"
        )
    run_log.step(
        "merge_facts",
        {"fact_orders": partial(_merge, transaction, "fact_orders", facts_df)},
    )
    return transaction.commit()


def get_mart_keys(mart: Snapshot) -> DataFrame:
    """Return the keys of every mart row, with its `action` (insert, update or keep) in the latest commit."""
    commit = F.lit(mart.number)
    action = (
        F.when(F.col("inserted_in") == commit, "insert")
        .when(F.col("changed_in") == commit, "update")
        .otherwise("keep")
    )
    df = union_by_name(
        mart.read(mart.tables[name]).withColumns(
            {"table_name": F.lit(name), "hash_key": F.col(key)}
        )
        for name, key in HASH_KEYS.items()
    )
    return df.select(
        "table_name",
        "hash_key",
        "surrogate_key",
        "customer_sk",
        "product_sk",
        action.alias("action"),
    )


def _merge(transaction: Transaction, name: str, rows: DataFrame) -> Counts:
    """Upsert `rows` into table `name`. Hash keys must be packed, and are only unpacked on write."""
    key = HASH_KEYS[name]
    values = F.struct(*rows.columns)
    commit = F.lit(transaction.number + 1)
    table = Table(
        name,
        {**dict(_convert_hash_keys(unpacked, rows).dtypes), **_METADATA_COLUMNS},
        (key,),
    )
    target_df = _convert_hash_keys(packed, transaction.read(table))
    joined_df = rows.join(
        target_df.select(key, values.alias("stored"), "surrogate_key", "inserted_in"),
        key,
        "left",
    )
    with temporarily(
        joined_df.filter(~values.eqNullSafe(F.col("stored"))).drop("stored"), name
    ) as changed_df:
        is_new = F.isnull("surrogate_key")
        numbered_df = with_running_totals(
            changed_df.filter(is_new), [key], {"number": F.lit(1)}
        )
        new_df = numbered_df.withColumns(
            {
                "surrogate_key": F.col("number") + target_df.count(),
                "inserted_in": commit,
            }
        )
        upserts_df = union_by_name([new_df, changed_df.filter(~is_new)]).withColumn(
            "changed_in", commit
        )
        return transaction.merge(table, _convert_hash_keys(unpacked, upserts_df))


def _convert_hash_keys(convert: Callable[[str], Column], rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {key: convert(key) for key in HASH_KEYS.values() if key in rows.columns}
    )
