"""Tests for loading and maintaining the stored vault."""

import json
from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from chronomart import settings
from chronomart.gold import star
from chronomart.marts import as_of, orders, revenue
from chronomart.model import CUSTOMER, ORDER, ORDER_LINK, PRODUCT
from chronomart.quality.integrity import (
    VIOLATIONS,
    check_integrity,
    check_pit_consistency,
)
from chronomart.sources.reader import Extracts
from chronomart.storage.store import TableStore
from chronomart.vault.counts import LOAD_COUNTS
from chronomart.vault.declared import LINE_ITEMS, load_link_source
from chronomart.vault.erasure import ERASED_CUSTOMERS, erase_customers
from chronomart.vault.loader import (
    ALL_STEPS_MERGING_PITS,
    PIT_STEPS,
    SATELLITE_STEPS,
    VaultLoad,
    load_extracts,
)
from chronomart.vault.pits import merge_pit_changes, compute_pit_changes
from chronomart.vault.progress import OutOfOrderExtract
from chronomart.vault.quarantine import QUARANTINE
from chronomart.vault.rollback import roll_back
from chronomart.vault.strict import load_strictly
from chronomart.vault.views import ReplayedVault, StoredVault
from tests.support import (
    customer,
    day,
    make_extracts,
    make_source_df,
    order,
    product,
    read_parquet_as_text,
    to_sorted_tuples,
    collect_vault_rows,
)


def expected_hash_key(business_key):
    return md5(str(business_key).encode()).hexdigest()


def new_folders(before, after):
    return sorted(after.beyond(before).all_folders())


@pytest.fixture(scope="module")
def extracts(spark, odd_dir):
    return Extracts.read(spark, odd_dir)


@pytest.fixture(scope="module")
def loaded(spark, extracts, tmp_path_factory):
    """Return a vault with all edge-case extracts loaded in a single pass."""
    return load_extracts(
        TableStore(spark, str(tmp_path_factory.mktemp("vault"))), extracts
    )


def test_incremental_load_with_rollback_matches_full_load(store, extracts, loaded):
    extract_times = extracts.times()
    load_extracts(store, extracts.only(extract_times[:2]), ALL_STEPS_MERGING_PITS)
    partial_vault = load_extracts(
        store, extracts.only(extract_times[2:3]), ALL_STEPS_MERGING_PITS
    )
    load_extracts(store, extracts.only(extract_times[3:6]))
    assert collect_vault_rows(
        roll_back(store, extract_times[2]).snapshot
    ) == collect_vault_rows(partial_vault.snapshot)

    final_snapshot = load_extracts(store, extracts, ALL_STEPS_MERGING_PITS).snapshot
    assert collect_vault_rows(final_snapshot) == collect_vault_rows(loaded.snapshot)
    counts, expected = (
        to_sorted_tuples(snapshot.read(LOAD_COUNTS).drop("run_seconds"))
        for snapshot in (final_snapshot, loaded.snapshot)
    )
    assert counts == expected


def test_reloading_same_extracts_writes_nothing(extracts, loaded):
    assert (
        new_folders(
            loaded.snapshot, load_extracts(loaded.snapshot.store, extracts).snapshot
        )
        == []
    )


@pytest.mark.parametrize(
    "mart",
    [
        star.dim_customer,
        star.dim_product,
        star.fact_orders,
        orders.live_orders,
        revenue.report_breakdown,
        lambda vault: star.fact_order_status_timeline(vault, settings.NOW),
        lambda vault: as_of.get_customers_as_of(vault, settings.AS_OF_DAY),
    ],
)
def test_marts_match_for_stored_and_replayed_vaults(extracts, loaded, mart):
    assert to_sorted_tuples(mart(loaded)) == to_sorted_tuples(
        mart(ReplayedVault(extracts))
    )


def test_current_state_reads_only_open_satellite_partitions(loaded):
    satellite_files = [
        file for file in loaded.current(ORDER).inputFiles() if "/sat_" in file
    ]
    assert satellite_files and all("end_month=open" in file for file in satellite_files)


def test_store_bridge_overwrites_only_requested_day_partition(store, loaded):
    days = [date(2024, 3, 1), date(2024, 3, 20)]
    before = as_of.store_bridge(store, loaded, days)
    after = as_of.store_bridge(store, loaded, days[1:])
    assert after.beyond(before).partitions(as_of.BRIDGE) == {"2024-03-20"}
    assert to_sorted_tuples(after.read(as_of.BRIDGE)) == to_sorted_tuples(
        before.read(as_of.BRIDGE)
    )


def test_close_versions_recomputes_end_dates_for_late_arriving_version(spark, store):
    for extract_day, update_day, tier in [
        (11, 1, "bronze"),
        (12, 9, "gold"),
        (13, 5, "silver"),
    ]:
        rows = [customer(1, day(extract_day), updated_at=day(update_day), tier=tier)]
        load_extracts(store, make_extracts(spark, rows), [VaultLoad.load_satellites])
    vault = load_extracts(store, make_extracts(spark), [VaultLoad.close_versions])
    assert to_sorted_tuples(
        vault.details(CUSTOMER), "load_date", "load_end_date", "tier"
    ) == [
        (day(1), day(5), "bronze"),
        (day(5), day(9), "silver"),
        (day(9), None, "gold"),
    ]
    assert vault.snapshot.properties["steps"][0]["counts"] == {
        "sat_customer_details": {"updated": 2, "closed": 2}
    }

    with pytest.raises(OutOfOrderExtract):
        load_extracts(
            store, make_extracts(spark, [customer(1, day(10))]), SATELLITE_STEPS
        )


def test_code_collisions_and_version_clashes_are_quarantined(spark, store):
    products = [
        product(2, day(1), product_code="a"),
        product(3, day(1), product_code="a"),
    ]
    products.append(product(2, day(2), product_code="A "))
    customers = [customer(1, day(1)), customer(1, day(2), tier="gold")]
    steps = [VaultLoad.load_hubs, VaultLoad.load_satellites]
    vault = load_extracts(store, make_extracts(spark, customers, products), steps)
    quarantined = to_sorted_tuples(
        vault.snapshot.read(QUARANTINE),
        "reason",
        "entity",
        "extracted_at",
        "source_row",
    )
    assert [row[:3] for row in quarantined] == [
        ("other_spelling", "product", day(2)),
        ("shared_key", "product", day(1)),
        ("version_clash", "customer", day(2)),
    ]
    assert json.loads(quarantined[1][3])["product_id"] == 3
    assert json.loads(quarantined[2][3])["tier"] == "gold"


def test_stale_pit_table_is_detected_and_merge_is_idempotent(spark, store):
    load_extracts(
        store,
        make_extracts(spark, [customer(1, day(1)), customer(2, day(1))]),
        PIT_STEPS,
    )
    vault = load_extracts(
        store, make_extracts(spark, [customer(1, day(2))]), PIT_STEPS[:-1]
    )
    assert to_sorted_tuples(
        check_pit_consistency(vault, CUSTOMER).filter("is_stale"), CUSTOMER.hash_key
    ) == [(expected_hash_key(2),)]

    transaction = store.begin()
    changes = compute_pit_changes(transaction, CUSTOMER)
    assert merge_pit_changes(transaction, CUSTOMER, changes) == {
        "updated": 0,
        "inserted": 4,
    }
    assert merge_pit_changes(transaction, CUSTOMER, changes) == {
        "updated": 0,
        "inserted": 0,
    }
    assert transaction.read(CUSTOMER.pit_table).count() == 6
    assert (
        check_pit_consistency(StoredVault(transaction), CUSTOMER)
        .filter("is_stale")
        .isEmpty()
    )


def test_strict_load_validates_against_committed_extracts_only(spark, store):
    customers = [
        customer(1, day(1)),
        customer(1, day(2), updated_at=day(2)),
        customer(1, day(3), tier="gold"),
        customer(2, day(3)),
        customer(1, day(6), tier="gold", updated_at=day(2)),
    ]
    products = [
        product(1, day(1)),
        product(2, day(3)),
        product(1, day(4)),
        product(1, day(5), product_code="p-1"),
    ]
    products += [
        product(1, day(6)),
        product(2, day(6), product_code="p-2"),
        product(1, day(7)),
    ]
    extracts = make_extracts(
        spark, customers, products, [order(1, day(4), customer_id=2), order(1, day(7))]
    )
    load_strictly(store, extracts.only([day(1)]))
    assert to_sorted_tuples(load_strictly(store, extracts)) == [
        (day(1), 0, 0, 0, True, 2),
        (day(2), 0, 0, 0, True, 2),
        (day(3), 0, 1, 0, False, 2),
        (day(4), 0, 0, 1, False, 2),
        (day(5), 1, 0, 0, False, 2),
        (day(6), 0, 0, 0, True, 4),
        (day(7), 0, 0, 0, True, 5),
    ]
    assert to_sorted_tuples(
        store.snapshot().read(CUSTOMER.hub.table), "customer_bk"
    ) == [("1",)]
    assert to_sorted_tuples(
        store.snapshot().read(QUARANTINE), "extracted_at", "reason"
    ) == [
        (day(3), "version_clash"),
        (day(4), "orphan_order"),
        (day(5), "code_collision"),
    ]


def test_rejected_extract_can_be_retried_after_correction(spark, store):
    colliding_products = [
        product(1, day(2), product_code="a"),
        product(2, day(2), product_code="A"),
    ]
    assert to_sorted_tuples(
        load_strictly(store, make_extracts(spark, products=colliding_products))
    ) == [(day(2), 1, 0, 0, False, 0)]
    assert {
        name: len(rows)
        for name, rows in collect_vault_rows(store.snapshot()).items()
        if rows
    } == {"quarantine": 2}

    assert to_sorted_tuples(
        load_strictly(store, make_extracts(spark, products=colliding_products[:1]))
    ) == [(day(2), 0, 0, 0, True, 1)]
    assert store.snapshot().is_empty(QUARANTINE)
    with pytest.raises(OutOfOrderExtract):
        load_strictly(store, make_extracts(spark, products=[product(1, day(1))]))


def test_erasure_removes_pii_from_all_files(spark, tmp_path, store):
    # The personal data to erase is fictional.
    pii = {
        "full_name": "Forgotten Name",
        "email": "forgotten@example.test",
        "phone": "forgotten-555",
    }
    rows = [
        customer(1, day(1), **pii),
        customer(1, day(2), **pii, tier="gold"),
        customer(2, day(1)),
    ]
    rows += [customer(3, day(3)), customer(2, day(5))]
    load_extracts(store, make_extracts(spark, rows), SATELLITE_STEPS)

    def read_stored_text():
        return " ".join(read_parquet_as_text(tmp_path).values()).lower()

    assert "forgotten" in read_stored_text()
    assert erase_customers(store, deleted_before=day(5)) == []
    assert "forgotten" not in read_stored_text()
    erased_snapshot = store.snapshot()
    assert to_sorted_tuples(erased_snapshot.read(ERASED_CUSTOMERS)) == [
        (expected_hash_key(1), day(3))
    ]
    assert to_sorted_tuples(
        erased_snapshot.read(CUSTOMER.details_table), "full_name"
    ) == [(None,), ("Customer 2",), ("Customer 3",)]

    erase_customers(store, deleted_before=day(5))
    assert new_folders(erased_snapshot, store.snapshot()) == []

    previous_run_folders = erase_customers(
        TableStore(spark, store.root.path), deleted_before=day(6)
    )
    assert set(
        map(store.root.path_of, erased_snapshot.folders(CUSTOMER.details_table))
    ) <= set(previous_run_folders)


def test_load_link_source_deduplicates_hub_keys_and_quarantines_null_keys(spark, store):
    keys = [(1, 2, 3), (1, 2, 3), (1, 4, 3), (9, None, 9)]
    source_df = make_source_df(
        spark,
        LINE_ITEMS.source,
        [dict(zip(LINE_ITEMS.source.field_names, row)) for row in keys],
    )
    first_snapshot = load_link_source(store, LINE_ITEMS, source_df, day(1))
    business_keys = [
        to_sorted_tuples(first_snapshot.read(hub.table), hub.business_key)
        for hub in LINE_ITEMS.link.hubs
    ]
    assert business_keys == [[("1",)], [("2",), ("4",)], [("3",)]]
    assert to_sorted_tuples(first_snapshot.read(QUARANTINE), "source_row") == [
        ('{"l_orderkey":9,"l_partkey":null,"l_suppkey":9}',)
    ]
    assert (
        new_folders(
            first_snapshot, load_link_source(store, LINE_ITEMS, source_df, day(2))
        )
        == []
    )


def test_integrity_check_detects_all_violation_types(store, loaded):
    transaction = loaded.snapshot.store.begin()
    hub_row_df = loaded.hub(PRODUCT).orderBy(PRODUCT.hash_key).limit(1)
    satellite_row_df = (
        loaded.details(ORDER).orderBy(ORDER.hash_key, "load_date").limit(1)
    )
    transaction.append(
        PRODUCT.hub.table, hub_row_df.withColumn(PRODUCT.hash_key, F.lit("other"))
    )
    transaction.append(
        ORDER.details_table, satellite_row_df.withColumn("hash_diff", F.lit(None))
    )
    transaction.append(
        ORDER.details_table,
        satellite_row_df.withColumn(ORDER.hash_key, F.lit("unknown")),
    )
    transaction.append(CUSTOMER.pit_table, loaded.pit(CUSTOMER).limit(3))
    orphan_link_count = (
        loaded.links()
        .join(loaded.hub(CUSTOMER), CUSTOMER.hash_key, "left_anti")
        .count()
    )

    violation_counts = to_sorted_tuples(
        check_integrity(transaction, store).drop("row_count")
    )
    assert [row for row in violation_counts if any(row[1:])] == [
        ("hub_product", 0, 1, 0, 0),
        (ORDER_LINK.table.name, 0, None, 0, orphan_link_count),
        ("pit_customer", 3, None, 0, 0),
        ("sat_order_details", 1, None, 1, 1),
    ]
    assert dict(
        to_sorted_tuples(store.snapshot().read(VIOLATIONS).groupBy("rule").count())
    ) == {
        "null_value": 1,
        "orphan": orphan_link_count + 1,
        "repeated_business_key": 2,
        "repeated_key": 8,
    }
