"""Sample the vault deterministically for development, preserving full history and referential integrity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.model import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    ORDER_LINK,
    PRODUCT,
    VAULT_TABLES,
    Entity,
)
from chronomart.operators.frames import union_entities, union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.running import map_concurrently, run_concurrently
from chronomart.storage.store import TableStore
from chronomart.vault.pits import rebuild_pit
from chronomart.vault.progress import Progress
from chronomart.vault.views import StoredVault, Vault

# Hash keys are uniformly distributed, so each leading hex digit selects 1/16 of the customers.
SAMPLE_HASH_PREFIXES = ("0", "1")


def sample_by_customer(
    vault: Vault,
    target: TableStore,
    hash_prefixes: Sequence[str] = SAMPLE_HASH_PREFIXES,
) -> StoredVault:
    """Write a sample vault of the customers whose hash key's first hex digit is in `hash_prefixes`.

    The sample includes their links, the referenced orders and products, all related satellite rows, and
    rebuilt point-in-time tables. Its source extracts are marked as loaded so they are not reprocessed.
    """
    transaction = target.begin(from_empty=True)
    transaction.declare(VAULT_TABLES)
    is_sampled = F.substring(CUSTOMER.hash_key, 1, 1).isin(*hash_prefixes)
    customers_df = vault.hub(CUSTOMER).filter(is_sampled)
    valid_links_df = join_dimension(
        vault.links().filter(is_sampled), customers_df, CUSTOMER.hash_key, "left_semi"
    )
    transaction.append(ORDER_LINK.table, valid_links_df)
    links_df = transaction.read(ORDER_LINK.table)

    def filter_by_links(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(links_df.select(join_key).distinct(), join_key, "left_semi")

    sampled_dfs = {
        ORDER_LINK.effectivity_table: filter_by_links(
            vault.link_effectivity(), ORDER_LINK.hash_key
        )
    }
    for entity in ENTITIES:
        source_dfs = {
            entity.hub.table: vault.hub(entity),
            entity.details_table: vault.details(entity),
            entity.deletions_table: vault.deletions(entity),
        }
        for table, df in source_dfs.items():
            sampled_dfs[table] = (
                df.filter(is_sampled)
                if entity is CUSTOMER
                else filter_by_links(df, entity.hash_key)
            )
    run_concurrently(
        target.spark,
        {
            table: partial(transaction.append, table, df)
            for table, df in sampled_dfs.items()
        },
    )
    progress = Progress(transaction)
    for entity in ENTITIES:
        progress.record(entity.hub.table, vault.loads(entity))
        progress.record(entity.details_table, vault.loads(entity))
        progress.record_closed(entity)
    progress.record(
        ORDER_LINK.table, set(vault.loads(ORDER)) & set(vault.loads(PRODUCT))
    )
    map_concurrently(target.spark, ENTITIES, partial(rebuild_pit, transaction))
    return StoredVault(transaction.commit())


def count_rows_per_key(vault: Vault) -> DataFrame:
    """Return the version, deletion and link counts for each key in every hub."""

    def union_entity_rows(entity: Entity) -> DataFrame:
        key = entity.hash_key
        dfs_by_kind = {
            "version": vault.details(entity),
            "deletion": vault.deletions(entity),
            "link": vault.links(),
        }
        hub_df = vault.hub(entity).select(
            key, F.col(entity.hub.business_key).alias("business_key")
        )
        return union_by_name(
            [
                hub_df,
                *(
                    df.select(key, F.lit(kind).alias("kind"))
                    for kind, df in dfs_by_kind.items()
                ),
            ]
        )

    return (
        union_entities(ENTITIES, union_entity_rows)
        .groupBy("entity", "hub_hk")
        .agg(
            F.max("business_key").alias("business_key"),
            *[
                F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
                for kind in ("version", "deletion", "link")
            ],
        )
    )
