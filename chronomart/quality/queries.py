"""Data quality checks, audits and profiles over all extracts in a source directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronomart.functions.times import timestamp_array
from chronomart.model import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from chronomart.operators.extracts import get_latest_extract, get_extract_schedule
from chronomart.operators.frames import union_entities
from chronomart.quality import audit, integrity, profiles, reconcile, source_checks
from chronomart.sources.reader import Extracts, read_source
from chronomart.sources.schemas import ORDER_CHANGES
from chronomart.storage.store import open_store
from chronomart.vault.loader import open_or_build_vault
from chronomart.vault.views import ReplayedVault


def check_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate source keys within each extract."""
    return _run_check_per_entity(spark, source_dir, source_checks.repeated_keys).drop(
        "entity"
    )


def check_hub_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product code variants that map to the same hub hash key."""
    return source_checks.find_business_key_variants(
        PRODUCT, read_source(spark, source_dir, PRODUCT.source)
    )


def check_version_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source rows whose attributes changed without a new `updated_at`."""
    vault = ReplayedVault.read(spark, source_dir)
    return union_entities(
        ENTITIES,
        lambda entity: source_checks.find_version_conflicts(
            entity, vault.extracts[entity], vault.details(entity)
        ),
    )


def check_order_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose customer or product is missing from the same extract: deleted, late-arriving or unknown."""
    extracts = Extracts.read(spark, source_dir)
    orphans_df = union_entities(
        (CUSTOMER, PRODUCT),
        lambda parent: source_checks.find_orphan_orders(
            extracts[ORDER], parent, extracts[parent]
        ),
    )
    return orphans_df.drop("entity")


def check_declared_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source strings that exceed the vault's declared column lengths."""
    return _run_check_per_entity(spark, source_dir, source_checks.overlong_values)


def check_mass_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fraction of keys deleted in each load and how many later reappear."""
    vault = ReplayedVault.read(spark, source_dir)
    return union_entities(
        ENTITIES,
        lambda entity: source_checks.compute_deletion_rates(
            entity, vault.extracts[entity], vault.deletions(entity)
        ),
    )


def check_vault_integrity(
    spark: SparkSession,
    source_dir: str,
    vault_dir: str | None = None,
    findings_dir: str | None = None,
) -> DataFrame:
    """Count duplicate keys, missing values and orphans in each stored vault table, without modifying the vault."""
    vault = open_or_build_vault(spark, source_dir, vault_dir)
    return integrity.check_integrity(
        vault.snapshot, open_store(spark, findings_dir, "findings")
    )


def check_latest_snapshots(
    spark: SparkSession, source_dir: str, vault_dir: str | None = None
) -> DataFrame:
    """Validate each key's latest point-in-time row against its open rows, without modifying the stored vault."""
    vault = open_or_build_vault(spark, source_dir, vault_dir)
    return union_entities(
        ENTITIES, lambda entity: integrity.check_pit_consistency(vault, entity)
    )


def check_load_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the arrival latency of each load's new versions and how many were backdated or future-dated."""
    vault = ReplayedVault.read(spark, source_dir)
    return union_entities(
        ENTITIES,
        lambda entity: audit.compute_load_latency(
            vault.details(entity), get_extract_schedule(vault.extracts[entity])
        ),
    )


def diff_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report inserts, deletes, updates and timestamp-only changes between consecutive extracts."""
    return _run_check_per_entity(spark, source_dir, audit.extract_differences)


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer attribute change with its timestamp, old value and new value."""
    return audit.find_attribute_changes(
        CUSTOMER, ReplayedVault.read(spark, source_dir, CUSTOMER).versions(CUSTOMER)
    )


def unrecorded_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer changes the satellite misses: reverts, changes undetected by the hash diff, reused timestamps."""
    vault = ReplayedVault.read(spark, source_dir, CUSTOMER)
    return audit.find_unrecorded_changes(
        CUSTOMER, vault.extracts[CUSTOMER], vault.details(CUSTOMER)
    )


def late_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving versions whose timestamp precedes that of an already stored version."""
    vault = ReplayedVault.read(spark, source_dir)
    return union_entities(
        ENTITIES, lambda entity: audit.find_late_versions(entity, vault.details(entity))
    )


def reconcile_vault_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys whose current version in the vault, and hence in the star schema, differs from the latest extract."""
    vault = ReplayedVault.read(spark, source_dir)

    def find_mismatches(entity: Entity) -> DataFrame:
        return reconcile.reconcile_vault_with_extract(
            entity, vault.details(entity), get_latest_extract(vault.extracts[entity])
        )

    return union_entities(ENTITIES, find_mismatches)


def reconcile_feed_with_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders that differ between an extract and the change log replayed up to that extract's timestamp."""
    extracts = Extracts.read(spark, source_dir, ORDER)
    changes_df = read_source(spark, source_dir, ORDER_CHANGES)
    return reconcile.reconcile_log_with_extracts(
        changes_df, extracts[ORDER], timestamp_array(extracts.times())
    )


def approx_extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column per extract, to detect data drift and size the vault."""
    return _run_check_per_entity(spark, source_dir, profiles.column_profiles)


def approx_heavy_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the most frequent customer and product IDs in the order extracts, with estimated row counts."""
    return profiles.find_heavy_hitters(
        read_source(spark, source_dir, ORDER.source), ["customer_id", "product_id"]
    )


def _run_check_per_entity(
    spark: SparkSession,
    source_dir: str,
    check: Callable[[Entity, DataFrame], DataFrame],
) -> DataFrame:
    extracts = Extracts.read(spark, source_dir)
    return union_entities(ENTITIES, lambda entity: check(entity, extracts[entity]))
