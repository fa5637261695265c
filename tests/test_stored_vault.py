"""Tests for jobs that run on a vault persisted by an earlier run. All names and contact details are fictional."""

import shutil
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.gold.queries import refresh_gold
from chronomart.model import CUSTOMER, ENTITIES
from chronomart.plans.warehouse import Warehouse
from chronomart.quality.queries import (
    check_latest_snapshots,
    check_vault_integrity,
    check_version_clashes,
)
from chronomart.sources.landing import landing_table
from chronomart.storage.store import TableStore
from chronomart.vault import queries
from chronomart.vault.counts import LOAD_COUNTS
from chronomart.vault.erasure import ErasureIncomplete
from chronomart.vault.loader import KEY_HISTORY_STEPS, VaultLoad, load_extracts
from chronomart.vault.quarantine import QUARANTINE
from tests.support import (
    customer,
    day,
    make_extracts,
    read_parquet_as_text,
    to_sorted_tuples,
    write_sources,
)

PII_TO_ERASE = {"full_name": "Forgotten Name", "email": "forgotten@example.test"}
CUSTOMERS = [
    customer(1, day(1), **PII_TO_ERASE),
    customer(2, day(1)),
    customer(2, day(2), tier="gold", updated_at=day(2)),
]


@pytest.fixture
def source_dir(tmp_path):
    return write_sources(tmp_path / "source", src_customers=CUSTOMERS)


@pytest.fixture
def vault_dir(store):
    return store.root.path


def test_rebuild_pits_repairs_corrupted_pit_table(spark, source_dir, store, vault_dir):
    expected = to_sorted_tuples(queries.rebuild_pits(spark, source_dir, vault_dir))
    transaction = store.begin()
    transaction.append(
        CUSTOMER.pit_table, transaction.read(CUSTOMER.pit_table).limit(3)
    )
    assert (
        transaction.commit().read(CUSTOMER.pit_table).count() == len(expected) + 3 == 9
    )
    assert (
        to_sorted_tuples(queries.rebuild_pits(spark, source_dir, vault_dir)) == expected
    )


def test_close_satellite_versions_repairs_incorrect_end_dates(
    spark, source_dir, store, vault_dir
):
    queries.close_satellite_versions(spark, source_dir, vault_dir)
    table = CUSTOMER.details_table
    transaction = store.begin()
    expected = to_sorted_tuples(transaction.read(table))
    transaction.replace(
        table,
        transaction.read(table).withColumn("load_end_date", timestamp_literal(day(40))),
    )
    transaction.commit()
    queries.close_satellite_versions(spark, source_dir, vault_dir)
    assert to_sorted_tuples(store.snapshot().read(table)) == expected


def test_gold_refresh_and_quality_checks_do_not_modify_vault(
    spark, source_dir, store, vault_dir
):
    with pytest.raises(FileNotFoundError):
        refresh_gold(spark, source_dir, vault_dir)
    load_extracts(store, make_extracts(spark, CUSTOMERS[:2]))
    assert ("dim_customer", 2, 0) in to_sorted_tuples(
        refresh_gold(spark, source_dir, vault_dir)
    )
    integrity_df = check_vault_integrity(spark, source_dir, vault_dir)
    assert ("sat_customer_details", 2) in to_sorted_tuples(
        integrity_df, "table_name", "row_count"
    )
    assert store.snapshot().number == 1

    load_extracts(store, make_extracts(spark, CUSTOMERS), KEY_HISTORY_STEPS)
    assert (
        check_latest_snapshots(spark, source_dir, vault_dir).filter("is_stale").count()
        == 2
    )
    assert store.snapshot().number == 2


def test_incremental_load_leaves_vault_consistent_at_each_commit(
    spark, odd_dir, store, vault_dir
):
    queries.load_vault_increment(spark, odd_dir, vault_dir)
    for snapshot in (store.snapshot(1), store.snapshot(2)):
        pit_counts_df = (
            snapshot.read(LOAD_COUNTS)
            .groupBy("entity")
            .agg(F.max_by("pit_rows", "extracted_at"))
        )
        assert dict(to_sorted_tuples(pit_counts_df)) == {
            entity.name: snapshot.read(entity.pit_table).count() for entity in ENTITIES
        }

    key_columns = "entity", "hub_hk", "extracted_at"
    quarantined = to_sorted_tuples(
        store.snapshot().read(QUARANTINE).filter("reason = 'version_clash'"),
        *key_columns
    )
    assert quarantined and quarantined == to_sorted_tuples(
        check_version_clashes(spark, odd_dir), *key_columns
    )


def test_version_clash_is_quarantined_in_each_extract_until_its_values_are_stored(
    spark, store
):
    clash_days = [2, 3, 64, 65, 66]
    rows = [
        customer(1, day(n), tier="gold" if n in [*clash_days, 70] else "bronze")
        for n in range(1, 71)
    ]
    rows[67] = customer(1, day(68), tier="gold", updated_at=day(67))
    vault = load_extracts(
        store, make_extracts(spark, rows), [VaultLoad.load_satellites]
    )
    assert to_sorted_tuples(vault.snapshot.read(QUARANTINE), "extracted_at") == [
        (day(n),) for n in clash_days
    ]
    assert to_sorted_tuples(vault.details(CUSTOMER), "inserted_at", "tier") == [
        (day(1), "bronze"),
        (day(68), "gold"),
    ]


def test_erasure_fails_while_superseded_folders_contain_pii(
    spark, source_dir, vault_dir
):
    queries.load_satellites(spark, source_dir, vault_dir)
    for _ in range(2):
        with pytest.raises(ErasureIncomplete) as exc_info:
            queries.erase_deleted_customers(spark, source_dir, vault_dir)
    for folder in exc_info.value.folders:
        shutil.rmtree(urlparse(folder).path)
    assert (
        queries.erase_deleted_customers(spark, source_dir, vault_dir)
        .filter("is_erased")
        .count()
        == 1
    )
    assert "Forgotten" not in " ".join(
        read_parquet_as_text(urlparse(vault_dir).path).values()
    )


def test_rerun_lands_no_new_data_and_erasure_persists(spark, source_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def read_current_snapshots_as_text():
        stores = (
            TableStore(spark, str(tmp_path / "warehouse" / layer))
            for layer in ("source", "vault", "gold")
        )
        folders = [
            store.root.path_of(folder)
            for store in stores
            for folder in store.snapshot().all_folders()
        ]
        return " ".join(
            text
            for folder in folders
            for text in read_parquet_as_text(urlparse(folder).path).values()
        )

    warehouse.run(source_dir, day(9))
    assert "Forgotten" in read_current_snapshots_as_text()
    assert warehouse.erase(deleted_before=day(3), now=day(9)) == []
    source_snapshot = warehouse.source_store.snapshot()
    warehouse.run(source_dir, day(9))
    assert (
        warehouse.source_store.snapshot().all_folders() == source_snapshot.all_folders()
    )
    warehouse.land(source_dir, again=True)
    assert (
        len(
            warehouse.source_store.snapshot()
            .beyond(source_snapshot)
            .folders(landing_table(CUSTOMER))
        )
        == 2
    )
    assert "Forgotten" not in read_current_snapshots_as_text()

    later_customers = [
        *CUSTOMERS,
        customer(1, day(4), full_name="Returned Name", updated_at=day(4)),
    ]
    warehouse.run(
        write_sources(tmp_path / "later", src_customers=later_customers), day(9)
    )
    assert ("Returned Name", False) in to_sorted_tuples(
        warehouse.gold("dim_customer"), "full_name", "is_deleted"
    )
    assert "Forgotten" not in read_current_snapshots_as_text()
