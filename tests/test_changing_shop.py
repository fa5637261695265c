"""Test a sequence of nightly incremental loads against hand-calculated results."""

import pytest

from chronomart.marts import as_of
from chronomart.marts import queries as marts
from chronomart.plans.warehouse import Warehouse
from chronomart.quality import queries as quality
from chronomart.vault.counts import LOAD_COUNTS
from tests.changing_shop import LOAD_TIMES, NOW, TABLES, key_of
from tests.support import day, to_sorted_tuples, write_sources


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("shop"), **TABLES)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for load_time in LOAD_TIMES:
        tables_as_of = {
            name: [row for row in rows if row["extracted_at"] <= load_time]
            for name, rows in TABLES.items()
        }
        warehouse.run(
            write_sources(tmp_path_factory.mktemp("night"), **tables_as_of), NOW
        )
    return warehouse


def test_last_run_ingests_only_new_extract(warehouse):
    ingested_counts = {
        name: counts["rows"]
        for name, counts in warehouse.last_steps()[0]["counts"].items()
    }
    assert ingested_counts == {"src_customers": 2, "src_products": 1, "src_orders": 2}


def test_load_counts(warehouse):
    counts_df = (
        warehouse.vault()
        .snapshot.read(LOAD_COUNTS)
        .drop("first_date", "last_date", "run_seconds")
    )
    assert to_sorted_tuples(counts_df) == [
        (day(5), "customer", 3, 3, 0, 0, None, 0, 3 * 4),
        (day(5), "order", 2, 2, 0, 0, 2, 0, 2 * 2),
        (day(5), "product", 2, 2, 0, 0, None, 0, 2 * 1),
        (day(10), "customer", 0, 1, 1, 0, None, 1, 3 * 10),
        (day(10), "order", 1, 2, 0, 0, 2, 1, 3 * 7),
        (day(10), "product", 0, 1, 0, 0, None, 1, 2 * 9),
        (day(15), "customer", 0, 2, 1, 1, None, 3, 3 * 15),
        (day(15), "order", 0, 2, 1, 0, 0, 3, 3 * 13),
        (day(15), "product", 0, 0, 1, 0, None, 1, 2 * 15),
    ]


def test_dimensions(warehouse):
    assert to_sorted_tuples(
        warehouse.gold("dim_customer"),
        "customer_id",
        "tier",
        "valid_as_of",
        "deleted_at",
    ) == [
        ("1", "silver", day(15).date(), None),
        ("2", "silver", day(15).date(), None),
        ("3", "bronze", day(15).date(), day(15)),
    ]
    products = to_sorted_tuples(
        warehouse.gold("dim_product"), "product_code", "unit_price", "is_deleted"
    )
    assert products == [("P-1", 6, False), ("P-2", 20, True)]


def test_reassigned_order_counts_once_per_link(warehouse):
    assert set(
        to_sorted_tuples(
            warehouse.gold("fact_orders"),
            "order_id",
            "customer_key",
            "status",
            "deleted_at",
        )
    ) == {
        ("1", key_of(1), "delivered", None),
        ("2", key_of(2), "pending", day(15)),
        ("2", key_of(3), "pending", day(15)),
        ("3", key_of(1), "cancelled", None),
    }
    report_df = warehouse.gold("rpt_revenue_by_tier_and_category")
    assert to_sorted_tuples(
        report_df,
        "customer_tier",
        "product_category",
        "total_orders",
        "total_revenue_usd",
    ) == [
        ("bronze", "wood", 1, 20),
        ("silver", "light", 1, 10),
        ("silver", "wood", 1, 20),
    ]


def test_status_timeline_and_durations(warehouse):
    timeline_df = warehouse.gold("fact_order_status_timeline")
    assert to_sorted_tuples(
        timeline_df,
        "order_id",
        "status_step_number",
        "status",
        "status_state",
        "duration_hours",
    ) == [
        ("1", 1, "pending", "completed", 72),
        ("1", 2, "shipped", "completed", 144),
        ("1", 3, "delivered", "final", 192),
        ("2", 1, "pending", "in_progress", None),
        ("2", 2, "pending", "in_progress", None),
        ("3", 1, "pending", "completed", 36),
        ("3", 2, "cancelled", "final", 216),
    ]
    assert to_sorted_tuples(warehouse.gold("rpt_order_status_durations")) == [
        ("cancelled", "final", 1, 216, 216, 216, 0, 1, 0),
        ("delivered", "final", 1, 192, 192, 192, 0, 1, 0),
        ("pending", "completed", 2, 54, 36, 72, 0, 0, 2),
        ("shipped", "completed", 1, 144, 144, 144, 0, 0, 1),
    ]


def test_tier_history_inserts_late_arriving_version_in_order(warehouse):
    history_df = warehouse.gold("rpt_customer_tier_history")
    assert to_sorted_tuples(
        history_df,
        "customer_id",
        "tier_step",
        "current_tier",
        "change_direction",
        "days_in_tier",
    ) == [
        ("1", 1, "bronze", "initial", 7),
        ("1", 2, "gold", "upgrade", 5),
        ("1", 3, "silver", "downgrade", 7),
        ("2", 1, "bronze", "initial", 2),
        ("2", 2, "silver", "upgrade", 16),
        ("3", 1, "bronze", "initial", 19),
    ]


def test_revenue_as_published_excludes_late_arriving_data(spark, source_dir, warehouse):
    columns = "customer_tier", "product_category", "total_orders", "total_revenue"
    assert to_sorted_tuples(
        marts.rpt_revenue_as_published(spark, source_dir), "extracted_at", *columns
    ) == [
        (day(5), "bronze", "light", 1, 10),
        (day(5), "bronze", "wood", 1, 20),
        (day(10), "bronze", "wood", 1, 20),
        (day(10), "gold", "light", 2, 16),
        (day(10), "silver", "wood", 1, 20),
        (day(15), "bronze", "wood", 1, 20),
        (day(15), "silver", "light", 1, 10),
        (day(15), "silver", "wood", 1, 20),
    ]
    assert to_sorted_tuples(
        as_of.compute_revenue_as_of(warehouse.vault(), [day(5).date()]), *columns
    ) == [
        ("bronze", "light", 1, 10),
        ("bronze", "wood", 1, 20),
        ("silver", "wood", 1, 20),
    ]


def test_dimension_histories(spark, source_dir):
    validity_columns = "valid_from", "valid_to", "is_deleted"
    assert to_sorted_tuples(
        marts.dim_product_history(spark, source_dir), "unit_price", *validity_columns
    ) == [
        (5, day(1), day(9), False),
        (6, day(9), None, False),
        (20, day(1), day(15), False),
        (20, day(15), None, True),
    ]
    reactivated_df = marts.dim_customer_history(spark, source_dir).filter(
        f"customer_key = '{key_of(2)}'"
    )
    assert to_sorted_tuples(reactivated_df, *validity_columns, "tier") == [
        (day(2), day(4), False, "bronze"),
        (day(4), day(10), False, "silver"),
        (day(10), day(15), True, "silver"),
        (day(15), None, False, "silver"),
    ]


def test_order_marts(spark, source_dir):
    assert to_sorted_tuples(
        marts.fact_orders_live(spark, source_dir), "order_id", "total_amount"
    ) == [("1", 10)]
    milestones = to_sorted_tuples(
        marts.order_milestones(spark, source_dir),
        "order_id",
        "hours_to_ship",
        "hours_in_transit",
    )
    assert milestones == [("1", 72, 144), ("2", None, None), ("3", None, None)]
    assert to_sorted_tuples(marts.order_status_transitions(spark, source_dir)) == [
        ("pending", "cancelled", 1, 1, 0.5, 36),
        ("pending", "shipped", 1, 1, 0.5, 72),
        ("shipped", "delivered", 1, 1, 1, 144),
    ]
    order_time_rows = to_sorted_tuples(
        marts.fact_orders_at_order_time(spark, source_dir),
        "order_id",
        "tier",
        "list_price",
    )
    assert order_time_rows == [
        ("1", "bronze", 5),
        ("2", "bronze", 20),
        ("2", "silver", 20),
        ("3", "gold", 6),
    ]


def test_latency_and_latest_snapshots(spark, source_dir, warehouse):
    assert to_sorted_tuples(
        quality.check_load_latency(spark, source_dir)
        .filter("entity = 'customer'")
        .drop("entity")
    ) == [
        (day(5), 3, 0, 0, 72, 96),
        (day(10), 1, 0, 0, 48, 48),
        (day(15), 2, 1, 0, 180, 312),
    ]
    latest_df = quality.check_latest_snapshots(
        spark, source_dir, warehouse.vault_store.root.path
    )
    assert to_sorted_tuples(
        latest_df.filter("entity = 'customer'"),
        "details_ldts",
        "deleted_ldts",
        "is_deleted",
        "is_stale",
    ) == [
        (day(1), day(15), True, False),
        (day(4), day(10), False, False),
        (day(13), None, False, False),
    ]
