"""Tests for backfills, repairs, compaction, migrations, partial loads and the star mart. All records are synthetic."""

import json

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from chronomart.gold.queries import sync_star_mart
from chronomart.model import CUSTOMER, ORDER
from chronomart.sources.reader import Extracts
from chronomart.storage.store import TableStore
from chronomart.vault import queries
from chronomart.vault.counts import LOAD_COUNTS
from chronomart.vault.evolution import migrate_satellite
from chronomart.vault.loader import load_extracts
from chronomart.vault.progress import OutOfOrderExtract
from chronomart.vault.records import REJECTED_RECORDS
from chronomart.vault.repair import repair
from chronomart.vault.rollback import backfill
from tests.changing_shop import NOW, TABLES, key_of
from tests.support import (
    customer,
    day,
    order,
    product,
    to_sorted_tuples,
    collect_vault_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("shop"), **TABLES)


def test_backfill_matches_full_load(spark, odd_dir, store, tmp_path):
    extracts = Extracts.read(spark, odd_dir)
    load_extracts(store, extracts.only(extracts.times()[:2] + extracts.times()[3:]))
    with pytest.raises(OutOfOrderExtract):
        backfill(store, extracts.only(extracts.times()[2:3]))
    backfilled_vault = backfill(store, extracts)
    full_vault = load_extracts(TableStore(spark, str(tmp_path / "whole")), extracts)
    assert collect_vault_rows(backfilled_vault.snapshot) == collect_vault_rows(
        full_vault.snapshot
    )
    counts, expected = (
        to_sorted_tuples(vault.snapshot.read(LOAD_COUNTS).drop("run_seconds"))
        for vault in (backfilled_vault, full_vault)
    )
    assert counts == expected
    assert (
        backfill(store, extracts).snapshot.number
        == backfilled_vault.snapshot.number
        == 2
    )


def test_backfill_reports_inserted_removed_and_updated_rows(spark, tmp_path):
    rows = [
        customer(1, day(1)),
        customer(2, day(1)),
        customer(1, day(2), tier="gold", updated_at=day(2)),
    ]
    rows.append(customer(1, day(3), tier="silver", updated_at=day(2)))
    changes_df = queries.backfill_missed_extract(
        spark, write_sources(tmp_path, src_customers=rows), missed_before=day(3)
    )
    assert to_sorted_tuples(changes_df) == [
        ("sat_customer_deleted", key_of(2), day(2), "insert", None),
        ("sat_customer_deleted", key_of(2), day(3), "remove", None),
        ("sat_customer_details", key_of(1), day(2), "update", None),
    ]


def test_repair_reports_and_fixes_corruption_idempotently(spark, source_dir, store):
    original_vault = load_extracts(store, Extracts.read(spark, source_dir))
    transaction = store.begin()
    pit_df = original_vault.pit(CUSTOMER)
    versions_df = original_vault.details(ORDER)
    pit_by_customer = {
        customer_id: pit_df.filter(F.col(CUSTOMER.hash_key) == key_of(customer_id))
        for customer_id in (1, 2, 3)
    }
    null_pointers_df = pit_by_customer[2].withColumn(
        CUSTOMER.details_pointer, F.lit(None)
    )
    transaction.replace(
        CUSTOMER.pit_table,
        null_pointers_df.union(pit_by_customer[3]).union(pit_by_customer[3].limit(2)),
    )
    transaction.replace(
        ORDER.details_table, versions_df.withColumn("load_end_date", F.lit(None))
    )
    transaction.commit()
    assert set(to_sorted_tuples(repair(store))) == {
        ("pit_customer", key_of(1), 15, 0, 0),
        ("pit_customer", key_of(2), 0, 0, 14),
        ("pit_customer", key_of(3), 0, 2, 0),
        ("sat_order_details", key_of(1), 0, 0, 2),
        ("sat_order_details", key_of(3), 0, 0, 1),
    }
    assert collect_vault_rows(store.snapshot()) == collect_vault_rows(
        original_vault.snapshot
    )
    assert repair(store).isEmpty()


def test_adding_attribute_creates_no_spurious_versions(spark, tmp_path, store):
    rows = [
        customer(key, day(load_day), tier=tier)
        for load_day in (1, 2, 3)
        for key, tier in [(1, "gold"), (2, "")]
    ]
    source_dir = write_sources(tmp_path / "source", src_customers=rows)
    versions_df = queries.evolve_satellite_schema(
        spark, source_dir, store.root.path, added_at=day(2)
    )
    assert to_sorted_tuples(
        versions_df, "full_name", "load_date", "load_end_date", "schema_version", "tier"
    ) == [
        ("Customer 1", day(0), day(2), 1, None),
        ("Customer 1", day(2), None, 2, "gold"),
        ("Customer 2", day(0), None, 1, None),
    ]
    assert (key_of("Customer 2|c2@example.test|||"),) in to_sorted_tuples(
        versions_df, "hash_diff"
    )
    assert "tier" not in store.snapshot(1).tables["sat_customer_details"].columns
    assert to_sorted_tuples(spark.table("dim_customer"), "tier") == [(None,), ("gold",)]
    migrate_satellite(store, CUSTOMER)
    assert store.snapshot().number == 3


def test_partial_load_inserts_and_restores_keys_without_deletes(spark, tmp_path, store):
    timestamps = {
        "created_at": "2024-03-16 00:00:00",
        "updated_at": "2024-03-16 00:00:00",
    }
    order_fields = {
        "order_id": "4",
        "customer_id": "1",
        "unit_price": "6",
        "total_amount": "6",
        "order_date": "2024-03-16",
    }
    payloads = [
        (
            "customer",
            {
                "customer_id": "3",
                "full_name": "Back Again",
                "email": "c3@example.test",
                **timestamps,
            },
        ),
        ("order", {**order_fields, "product_id": "1", **timestamps}),
        ("order", {**order_fields, "product_id": "2", **timestamps}),
        ("voucher", {}),
    ]
    records = [
        {
            "record_id": record_id,
            "entity": entity,
            "received_at": day(17),
            "payload": json.dumps(payload),
        }
        for record_id, (entity, payload) in enumerate(payloads)
    ]
    source_dir = write_sources(
        tmp_path / "source", **TABLES, intake_records=records * 2
    )
    changes_df = queries.load_accepted_records(spark, source_dir, store.root.path, NOW)
    assert to_sorted_tuples(
        changes_df, "table_name", "load_date", "action", "load_end_date"
    ) == [
        ("hub_order", day(16), "insert", None),
        ("lnk_order_customer_product", day(16), "insert", None),
        ("sat_customer_deleted", day(15), "update", NOW),
        ("sat_customer_details", day(1), "update", day(16)),
        ("sat_customer_details", day(16), "insert", None),
        ("sat_order_details", day(16), "insert", None),
    ]
    snapshot = store.snapshot()
    assert to_sorted_tuples(snapshot.read(REJECTED_RECORDS), "verdict") == [
        ("unknown_entity",),
        ("unknown_reference",),
    ]
    assert snapshot.read(ORDER.pit_table).count() == 4 * 14
    counts_df = snapshot.read(LOAD_COUNTS).filter(
        "extracted_at > TIMESTAMP_NTZ '2024-03-15'"
    )
    assert to_sorted_tuples(counts_df, "entity", "links_inserted", "pit_rows") == [
        ("customer", None, 3 * 16),
        ("order", 1, 4 * 14),
    ]
    assert queries.load_accepted_records(
        spark, source_dir, store.root.path, NOW
    ).isEmpty()
    assert store.snapshot().all_folders() == snapshot.all_folders()


def test_surrogate_keys_are_stable_and_late_arriving_customer_updates_fact(
    spark, tmp_path
):
    customers = [
        customer(2, day(1)),
        customer(2, day(2)),
        customer(1, day(2)),
        customer(6, day(2)),
    ]
    products = [
        product(1, day(1)),
        product(1, day(2), product_name="Torch", updated_at=day(2)),
    ]
    orders = [order(1, day(1)), order(1, day(2))]
    source_dir = write_sources(
        tmp_path / "source",
        src_customers=customers,
        src_products=products,
        src_orders=orders,
    )
    keys_df = sync_star_mart(
        spark, source_dir, str(tmp_path / "mart"), first_before=day(2)
    )
    link_key = key_of("||".join(map(key_of, [1, 1, "P-1"])))
    assert to_sorted_tuples(keys_df) == [
        ("dim_customer", key_of(6), 2, None, None, "insert"),
        ("dim_customer", key_of(1), 3, None, None, "insert"),
        ("dim_customer", key_of(2), 1, None, None, "keep"),
        ("dim_product", key_of("P-1"), 1, None, None, "update"),
        ("fact_orders", link_key, 1, 3, 1, "update"),
    ]
    rerun_df = sync_star_mart(spark, source_dir, str(tmp_path / "mart"))
    assert to_sorted_tuples(rerun_df) == [
        (*row[:-1], "keep") for row in to_sorted_tuples(keys_df)
    ]
