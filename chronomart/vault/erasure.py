"""Erase the personal data (PII) of customers who remain deleted, preserving their keys and dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import CUSTOMER
from chronomart.operators.extracts import with_hash_key
from chronomart.operators.joins import join_dimension
from chronomart.running import run_concurrently
from chronomart.sources.landing import landing_table
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.store import Table, TableStore, Transaction
from chronomart.vault.quarantine import QUARANTINE
from chronomart.vault.views import StoredVault

PERSONAL_COLUMNS = ("full_name", "email", "phone")

# The hash diff is overwritten too, since it could be used to brute-force the erased values.
ERASED_HASH_DIFF = "0" * 32

ERASED_CUSTOMERS = Table(
    "erased_customers",
    {CUSTOMER.hash_key: "string", "deleted_at": TIMESTAMP},
    (CUSTOMER.hash_key,),
)

# Store property listing the superseded folders that may still contain erased values.
_PENDING_PURGE_PROPERTY = "folders_to_destroy"


class ErasureIncomplete(RuntimeError):
    """The live tables are masked, but `folders` written by earlier runs may still contain erased values."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Destroy these superseded folders to complete the erasure: {', '.join(folders)}"
        )
        self.folders = folders


def erase_customers(store: TableStore, deleted_before: datetime) -> list[str]:
    """Mask the PII of all customers whose open deletion period began before `deleted_before`.

    This covers all their versions and quarantined rows. Superseded folders written by this run are
    purged. Those from earlier runs are only recorded, and every call returns the ones that still
    exist: the erasure is complete only once the storage owner has permanently deleted them.

    A customer who is later restored gets new versions as usual, and the old ones stay masked.
    """
    transaction = store.begin()
    key = CUSTOMER.hash_key
    deleted_df = (
        StoredVault(transaction)
        .open_rows(CUSTOMER.deletions_table)
        .withColumnRenamed("load_date", "deleted_at")
    )
    to_erase_df = deleted_df.filter(
        F.col("deleted_at") < timestamp_literal(deleted_before)
    ).select(key, "deleted_at")

    masks = {
        **dict.fromkeys(PERSONAL_COLUMNS, F.lit(None)),
        "hash_diff": F.lit(ERASED_HASH_DIFF),
    }
    quarantine_keys_df = to_erase_df.select(
        F.lit(CUSTOMER.name).alias("entity"), F.col(key).alias("hub_hk")
    )
    newly_erased_df = to_erase_df.join(
        transaction.read(ERASED_CUSTOMERS), to_erase_df.columns, "left_anti"
    )
    run_concurrently(
        store.spark,
        {
            "versions": lambda: _mask_columns(
                transaction, CUSTOMER.details_table, to_erase_df.select(key), masks
            ),
            "quarantine": lambda: _mask_columns(
                transaction, QUARANTINE, quarantine_keys_df, {"source_row": F.lit(None)}
            ),
            "list": lambda: transaction.merge(ERASED_CUSTOMERS, newly_erased_df),
        },
    )
    return _commit_and_purge(transaction, CUSTOMER.details_table, QUARANTINE)


def mask_erased_values(customers_df: DataFrame, vault: StoredVault) -> DataFrame:
    """Null out the PII in source rows of erased customers that were extracted before their deletion."""
    if vault.snapshot.is_empty(ERASED_CUSTOMERS):
        return customers_df
    masked_columns = {
        name: F.when(~F.col("is_erased"), F.col(name)) for name in PERSONAL_COLUMNS
    }
    return (
        _with_erasure_flag(customers_df, vault)
        .withColumns(masked_columns)
        .select(customers_df.columns)
    )


def erase_landed_rows(landing_store: TableStore, vault: StoredVault) -> list[str]:
    """Apply `mask_erased_values` to all landed extracts; return the folders left to purge, like `erase_customers`."""
    transaction = landing_store.begin()
    table = landing_table(CUSTOMER)
    needs_masking = F.col("is_erased") & F.coalesce(*PERSONAL_COLUMNS).isNotNull()
    transaction.rewrite(
        table,
        lambda df: _with_erasure_flag(df, vault).filter(needs_masking),
        lambda df: mask_erased_values(df, vault),
    )
    return _commit_and_purge(transaction, table)


def _with_erasure_flag(customers_df: DataFrame, vault: StoredVault) -> DataFrame:
    joined_df = join_dimension(
        with_hash_key(CUSTOMER, customers_df),
        vault.snapshot.read(ERASED_CUSTOMERS),
        CUSTOMER.hash_key,
        "left",
    )
    return joined_df.withColumn(
        "is_erased", F.coalesce(F.col(EXTRACTED_AT) < F.col("deleted_at"), F.lit(False))
    )


def _commit_and_purge(transaction: Transaction, *tables: Table) -> list[str]:
    """Commit, purge the folders this run is allowed to delete, and return the paths of those left to purge."""
    store = transaction.store
    to_purge = set(transaction.properties.get(_PENDING_PURGE_PROPERTY, []))
    replaced = store.snapshot().beyond(transaction)
    if replaced_folders := [
        folder for table in tables for folder in replaced.folders(table)
    ]:
        to_purge.update(
            replaced_folders,
            set(store.superseded_folders(*tables)) - transaction.all_folders(),
        )
    transaction.properties[_PENDING_PURGE_PROPERTY] = sorted(
        filter(store.root.exists, to_purge)
    )
    transaction.commit()
    store.purge(*tables)
    return [
        store.root.path_of(folder)
        for folder in sorted(to_purge)
        if store.root.exists(folder)
    ]


def _mask_columns(
    transaction: Transaction, table: Table, keys_df: DataFrame, masks: dict[str, Column]
) -> None:
    """Overwrite columns with their `masks` values in rows that match `keys_df` and are not already masked."""
    flagged_keys_df = keys_df.withColumn("is_subject", F.lit(True))
    is_masked = F.array_min(
        F.array(*[F.col(name).eqNullSafe(mask) for name, mask in masks.items()])
    )
    masked_columns = {
        name: F.when(F.col("is_subject"), mask).otherwise(F.col(name))
        for name, mask in masks.items()
    }
    transaction.rewrite(
        table,
        lambda df: df.filter(~is_masked).join(keys_df, keys_df.columns, "left_semi"),
        lambda df: df.join(flagged_keys_df, keys_df.columns, "left").withColumns(
            masked_columns
        ),
    )
