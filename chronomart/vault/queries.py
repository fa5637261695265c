"""The vault's tables and jobs, each run over all extracts in a source folder.

Jobs that store something take a `vault_dir`; without one they use a new folder in the shared scratch space.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import settings
from chronomart.gold.star import dim_customer
from chronomart.model import CUSTOMER, ENTITIES, ORDER, ORDER_LINK, PRODUCT, Entity
from chronomart.operators.frames import union_entities, union_by_name
from chronomart.operators.hubs import build_multi_source_hub_rows
from chronomart.operators.satellites import build_satellite_rows_with_reverts
from chronomart.running import map_concurrently
from chronomart.sources.reader import Extracts, read_source
from chronomart.sources.schemas import INTAKE_RECORDS
from chronomart.storage.store import open_store
from chronomart.vault.changes import diff_vault_rows
from chronomart.vault.counts import LOAD_COUNTS
from chronomart.vault.declared import LINE_ITEMS, LinkSource, load_link_source
from chronomart.vault.erasure import (
    ERASED_HASH_DIFF,
    ErasureIncomplete,
    erase_customers,
)
from chronomart.vault.evolution import migrate_satellite, schema_version
from chronomart.vault.loader import (
    KEY_HISTORY_STEPS,
    PIT_STEPS,
    SATELLITE_STEPS,
    VaultLoad,
    load_extracts,
    load_folder,
    run_steps,
)
from chronomart.vault.pits import merge_pit_changes, compute_pit_changes
from chronomart.vault.records import load_records
from chronomart.vault.rollback import backfill, roll_back
from chronomart.vault.sampling import count_rows_per_key, sample_by_customer
from chronomart.vault.strict import load_strictly
from chronomart.vault.views import ReplayedVault


def load_vault(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Load every extract that the vault lacks, and return the row counts of each load and entity."""
    vault = load_folder(spark, source_dir, vault_dir)
    return vault.snapshot.read(LOAD_COUNTS).drop(
        "first_date", "last_date", "run_seconds"
    )


def load_hubs(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Add unknown business keys to the three hubs, and return all hub rows."""
    vault = load_folder(spark, source_dir, vault_dir, [VaultLoad.load_hubs])
    plain_names = {entity.hub.business_key: "business_key" for entity in ENTITIES}
    return union_entities(
        ENTITIES, lambda entity: vault.hub(entity).withColumnsRenamed(plain_names)
    ).drop("inserted_at")


def load_satellites(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Add changed versions, detect deletions and returns, and return the rows of the six satellites."""
    vault = load_folder(spark, source_dir, vault_dir, [VaultLoad.load_satellites])

    def both_satellites(entity: Entity) -> DataFrame:
        shared = [entity.hash_key, "load_date", "record_source"]
        versions = vault.details(entity).selectExpr(
            "'details' AS satellite", *shared, "hash_diff", "inserted_at"
        )
        periods = vault.deletions(entity).selectExpr(
            "'deleted' AS satellite",
            *shared,
            "inserted_at",
            "load_end_date AS restored_at",
        )
        return union_by_name([versions, periods])

    return union_entities(ENTITIES, both_satellites)


def close_satellite_versions(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Load the satellites, set every version's end date anew, and return the start and end of all versions."""
    vault = load_folder(
        spark,
        source_dir,
        vault_dir,
        [VaultLoad.load_satellites, VaultLoad.close_all_versions],
    )
    return union_entities(ENTITIES, vault.details).select(
        "entity", "hub_hk", "load_date", "load_end_date"
    )


def load_links(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Add unknown combinations of order, customer and product to the link table, and return it."""
    extracts = Extracts.read(spark, source_dir, ORDER, PRODUCT)
    vault = load_extracts(
        open_store(spark, vault_dir, "vault"), extracts, [VaultLoad.load_links]
    )
    return vault.links().drop("inserted_at")


def rebuild_pits(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Load hubs and satellites, replace all three point-in-time tables, and return their rows."""
    vault = load_folder(spark, source_dir, vault_dir, PIT_STEPS)
    return union_entities(
        ENTITIES, lambda entity: _rename_pointer_columns(entity, vault.pit(entity))
    )


def pit_incremental_refresh(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Merge the newest order extract into the point-in-time table of the earlier ones; return the merged rows."""
    store = open_store(spark, vault_dir, "vault")
    extracts = Extracts.read(spark, source_dir, ORDER)
    load_extracts(store, extracts.only(extracts.times()[:-1]), PIT_STEPS)
    transaction = store.begin()
    run_steps(transaction, extracts, KEY_HISTORY_STEPS)
    changes = compute_pit_changes(transaction, ORDER)
    merge_pit_changes(transaction, ORDER, changes)
    transaction.commit()
    listed = _rename_pointer_columns(ORDER, changes)
    return listed.select(
        ORDER.hash_key, "snapshot_date", "action", "details_ldts", "deleted_ldts"
    )


def pit_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The point-in-time tables in compact form: one row per stretch of days with the same pointers."""
    vault = ReplayedVault.read(spark, source_dir)
    spans = map_concurrently(spark, ENTITIES, vault.pit_spans)
    return union_entities(
        ENTITIES, lambda entity: _rename_pointer_columns(entity, spans[entity])
    )


def load_vault_increment(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Load the newest extract into the vault of the earlier ones, and list the rows inserted or updated."""
    store = open_store(spark, vault_dir, "vault")
    extracts = Extracts.read(spark, source_dir)
    before = load_extracts(store, extracts.only(extracts.times()[:-1]))
    after = load_extracts(store, extracts.only(extracts.times()[-1:]))
    return diff_vault_rows(before.snapshot, after.snapshot)


def load_accepted_records(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Load the sound offered records into the vault of all extracts, and list the rows inserted or updated."""
    store = open_store(spark, vault_dir, "vault")
    extracts = Extracts.read(spark, source_dir)
    before = load_extracts(store, extracts)
    after = load_records(
        store, read_source(spark, source_dir, INTAKE_RECORDS), extracts, now
    )
    return diff_vault_rows(before.snapshot, after.snapshot)


def backfill_missed_extract(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    missed_before: datetime = settings.MISSED_BEFORE,
) -> DataFrame:
    """Load all extracts but the last before `missed_before`, take that one in, and list the rows that change."""
    store = open_store(spark, vault_dir, "vault")
    extracts = Extracts.read(spark, source_dir)
    missed = extracts.before(missed_before).times()[-1:]
    before = load_extracts(
        store, extracts.only(set(extracts.times()).difference(missed))
    )
    return diff_vault_rows(before.snapshot, backfill(store, extracts).snapshot)


def evolve_satellite_schema(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    added: str = "tier",
    added_at: datetime = settings.ATTRIBUTE_ADDED_AT,
) -> DataFrame:
    """Load the customers, tracking the attribute `added` only from `added_at` on, and return the satellite.

    The customer dimension, with that attribute, is then the view `dim_customer`.
    """
    store = open_store(spark, vault_dir, "vault")
    extracts = Extracts.read(spark, source_dir, CUSTOMER)
    if store.snapshot().number == 0:
        narrower = replace(
            CUSTOMER,
            attributes=tuple(name for name in CUSTOMER.attributes if name != added),
        )
        load_extracts(store, Extracts({narrower: extracts.before(added_at)[CUSTOMER]}))
    migrate_satellite(store, CUSTOMER)
    vault = load_extracts(store, extracts)
    dim_customer(vault).createOrReplaceTempView("dim_customer")
    layout = schema_version(vault.snapshot, CUSTOMER).alias("schema_version")
    return vault.details(CUSTOMER).select(
        CUSTOMER.hash_key,
        "load_date",
        "load_end_date",
        layout,
        "hash_diff",
        *CUSTOMER.attributes,
    )


def load_vault_strict(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Load each extract only if it breaks no key or link of the vault, and return the verdicts."""
    return load_strictly(
        open_store(spark, vault_dir, "vault"), Extracts.read(spark, source_dir)
    )


def rollback_loads(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    target: datetime = settings.ROLLBACK_TARGET,
) -> DataFrame:
    """Load all extracts, undo those after `target`, and list the rows removed or given back their old end."""
    store = open_store(spark, vault_dir, "vault")
    loaded = load_extracts(store, Extracts.read(spark, source_dir))
    return diff_vault_rows(loaded.snapshot, roll_back(store, target).snapshot).replace(
        "update", "reset", "action"
    )


def erase_deleted_customers(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    cut_off: datetime = settings.ERASURE_CUTOFF,
) -> DataFrame:
    """Erase the customers who have stayed deleted since before `cut_off`, and return the stored satellite.

    Raises `ErasureIncomplete` for as long as folders of earlier runs that held their values exist.
    """
    store = open_store(spark, vault_dir, "vault")
    load_extracts(store, Extracts.read(spark, source_dir, CUSTOMER), SATELLITE_STEPS)
    if remaining := erase_customers(store, cut_off):
        raise ErasureIncomplete(remaining)
    versions = (
        store.snapshot()
        .read(CUSTOMER.details_table)
        .drop("record_source", "inserted_at")
    )
    return versions.withColumn("is_erased", F.col("hash_diff") == ERASED_HASH_DIFF)


def sample_vault_by_customer(
    spark: SparkSession, source_dir: str, sample_dir: str | None = None
) -> DataFrame:
    """Write the vault of one eighth of the customers, and return its keys with their row counts."""
    sample = sample_by_customer(
        ReplayedVault.read(spark, source_dir), open_store(spark, sample_dir, "sample")
    )
    return count_rows_per_key(sample)


def load_declared_link(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    declaration: LinkSource = LINE_ITEMS,
    now: datetime = settings.NOW,
) -> DataFrame:
    """Load the hubs and the link of a source that is declared by its key columns, and return the link."""
    rows = read_source(spark, source_dir, declaration.source)
    snapshot = load_link_source(
        open_store(spark, vault_dir, "declared-link"), declaration, rows, now
    )
    return snapshot.read(declaration.link.table).drop("inserted_at")


def sat_customer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dated version per set of attributes that a customer did not have before."""
    return (
        ReplayedVault.read(spark, source_dir, CUSTOMER)
        .details(CUSTOMER)
        .drop("inserted_at")
    )


def sat_product_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated versions of each product code, whichever product id carries it."""
    return (
        ReplayedVault.read(spark, source_dir, PRODUCT)
        .details(PRODUCT)
        .drop("inserted_at")
    )


def sat_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dated version per quantity, price, amount, date and status that an order did not have before."""
    return (
        ReplayedVault.read(spark, source_dir, ORDER).details(ORDER).drop("inserted_at")
    )


def sat_deletion_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a known customer, product or order was missing from its source."""
    return union_entities(
        ENTITIES, ReplayedVault.read(spark, source_dir).deletions
    ).drop("inserted_at")


def sat_customer_with_reverts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer satellite in the variant that also records a return to earlier values."""
    customers = read_source(spark, source_dir, CUSTOMER.source)
    return build_satellite_rows_with_reverts(CUSTOMER, customers).drop("inserted_at")


def hub_customer_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer hub fed from orders too, so that no link points at an unknown customer."""
    extracts = Extracts.read(spark, source_dir, CUSTOMER, ORDER)
    sources = {
        entity.hub.record_source: extracts[entity] for entity in extracts.entities
    }
    return build_multi_source_hub_rows(CUSTOMER.hub, sources)


def link_effectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of an order's links was in force when."""
    runs = ReplayedVault.read(spark, source_dir, ORDER, PRODUCT).link_effectivity()
    return runs.select(
        ORDER.hash_key,
        F.col("load_date").alias("effective_from"),
        F.col("load_end_date").alias("effective_to"),
        ORDER_LINK.hash_key,
        F.col("load_end_date").isNull().alias("is_current"),
    )


def _rename_pointer_columns(entity: Entity, pit: DataFrame) -> DataFrame:
    return pit.withColumnsRenamed(
        {
            entity.details_pointer: "details_ldts",
            entity.deletions_pointer: "deleted_ldts",
        }
    )
