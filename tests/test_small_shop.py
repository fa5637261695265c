"""End-to-end tests for a single load of a synthetic dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from chronomart.model import CUSTOMER, ENTITIES, ORDER, PRODUCT
from chronomart.plans.warehouse import Warehouse
from tests.support import to_sorted_tuples, write_sources

NOW = datetime(2023, 7, 1)

# Sample rows, in the same column order as the source tables.
CSV_ROWS = {
    CUSTOMER: """
        1,Alice Johnson,alice@example.com,+1-555-0101,USA,gold,2023-01-10 08:00,2023-01-10 08:00
        2,Bob Martinez,bob@example.com,+1-555-0202,USA,silver,2023-02-14 09:15,2023-02-14 09:15
        3,Clara Schmidt,clara@example.com,+49-30-1234,Germany,bronze,2023-03-01 10:00,2023-03-01 10:00
        4,David Okafor,david@example.com,+234-800-00,Nigeria,silver,2023-03-20 11:30,2023-03-20 11:30
        5,Eva Chen,eva@example.com,+86-21-5555,China,gold,2023-04-05 07:45,2023-04-05 07:45
    """,
    PRODUCT: """
        101,PROD-A001,Wireless Keyboard,Electronics,49.99,USD,true,2023-01-05 08:00,2023-01-05 08:00
        102,PROD-A002,USB-C Hub 7-port,Electronics,34.99,USD,true,2023-01-05 08:00,2023-01-05 08:00
        103,PROD-B001,Ergonomic Chair,Furniture,299.00,USD,true,2023-02-01 09:00,2023-02-01 09:00
        104,PROD-B002,Standing Desk,Furniture,549.00,USD,true,2023-02-01 09:00,2023-02-01 09:00
        105,PROD-C001,Noise-Cancel Headset,Electronics,89.99,USD,true,2023-03-10 10:00,2023-03-10 10:00
    """,
    ORDER: """
        1001,1,101,1,49.99,49.99,2023-05-01,delivered,2023-05-01 10:00,2023-05-03 14:00
        1002,1,103,1,299.00,299.00,2023-05-02,delivered,2023-05-02 11:00,2023-05-05 09:00
        1003,2,102,2,34.99,69.98,2023-05-10,shipped,2023-05-10 12:00,2023-05-11 08:00
        1004,3,105,1,89.99,89.99,2023-05-15,pending,2023-05-15 15:00,2023-05-15 15:00
        1005,4,104,1,549.00,549.00,2023-05-20,delivered,2023-05-20 09:00,2023-05-25 10:00
        1006,5,101,3,49.99,149.97,2023-06-01,delivered,2023-06-01 08:00,2023-06-04 11:00
        1007,2,103,1,299.00,299.00,2023-06-05,cancelled,2023-06-05 13:00,2023-06-06 10:00
        1008,5,105,2,89.99,179.98,2023-06-10,shipped,2023-06-10 09:00,2023-06-11 07:00
    """,
}
PARSERS = {
    "bigint": int,
    "int": int,
    "string": str,
    "boolean": lambda text: text == "true",
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_rows(entity):
    for line in CSV_ROWS[entity].strip().splitlines():
        field_values = zip(entity.source.fields, line.strip().split(","))
        yield {
            **{
                field.name: PARSERS.get(field.type, Decimal)(text)
                for field, text in field_values
            },
            "extracted_at": NOW,
        }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, odd_dir):
    """Return a warehouse rebuilt from scratch in a directory that already holds another dataset's landed extracts."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("shop"),
        **{entity.source.name: parse_rows(entity) for entity in ENTITIES},
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.land(odd_dir)
    warehouse.run(source_dir, NOW, from_empty=True)
    return warehouse


@pytest.mark.parametrize(
    ("entity", "business_key", "hash_key", "hash_diff"),
    [
        (
            CUSTOMER,
            "1",
            "c4ca4238a0b923820dcc509a6f75849b",
            "9c7d61fa01db40b13017446ed4fd4993",
        ),
        (
            PRODUCT,
            "PROD-A001",
            "db9f507f7124465876146a35a457f591",
            "4cfe57a46131d63c8ae2f1a596683b39",
        ),
        (
            ORDER,
            "1001",
            "b8c37e33defde51cf91e1e03e51657da",
            "f46b6e5e24238ee6b59eac6e83b4f2a6",
        ),
    ],
)
def test_hash_key_and_hash_diff_match_expected_values(
    warehouse, entity, business_key, hash_key, hash_diff
):
    current_rows = to_sorted_tuples(
        warehouse.vault().current(entity),
        entity.hub.business_key,
        entity.hash_key,
        "hash_diff",
    )
    assert (business_key, hash_key, hash_diff) in current_rows


def test_each_order_has_one_link(warehouse):
    facts = to_sorted_tuples(warehouse.gold("fact_orders"), "order_id", "order_key")
    assert len(facts) == 8
    assert facts[0] == ("1001", "26d0cfd441a96aaf47cb70d4f46c1159")


@pytest.mark.parametrize(
    ("entity", "rows", "filled"),
    [(CUSTOMER, 430, 191), (PRODUCT, 325, 207), (ORDER, 320, 171)],
)
def test_point_in_time_tables_cover_every_key_on_every_day(
    warehouse, entity, rows, filled
):
    counts_df = (
        warehouse.vault()
        .pit(entity)
        .selectExpr("count(*)", f"count({entity.details_pointer})")
    )
    assert to_sorted_tuples(counts_df) == [(rows, filled)]


def test_revenue_report_is_sorted_by_revenue_descending(warehouse):
    assert [
        tuple(map(str, row))
        for row in warehouse.gold("rpt_revenue_by_tier_and_category").collect()
    ] == [
        ("silver", "Furniture", "Standing Desk", "1", "1", "549.00", "549.00"),
        ("gold", "Furniture", "Ergonomic Chair", "1", "1", "299.00", "299.00"),
        ("gold", "Electronics", "Wireless Keyboard", "2", "4", "199.96", "99.98"),
        ("gold", "Electronics", "Noise-Cancel Headset", "1", "2", "179.98", "179.98"),
        ("bronze", "Electronics", "Noise-Cancel Headset", "1", "1", "89.99", "89.99"),
        ("silver", "Electronics", "USB-C Hub 7-port", "1", "2", "69.98", "69.98"),
    ]


def test_only_orders_in_terminal_status_have_a_duration(warehouse):
    assert [
        tuple(map(str, row))
        for row in warehouse.gold("rpt_order_status_durations").collect()
    ] == [
        ("cancelled", "final", "1", "590.00", "590.00", "590.00", "0", "1", "0"),
        ("delivered", "final", "4", "1069.00", "637.00", "1402.00", "0", "4", "0"),
    ]


def test_every_customer_is_in_its_initial_tier(warehouse):
    tier_history = warehouse.gold("rpt_customer_tier_history").collect()
    assert [str(row.days_in_tier) for row in tier_history] == [
        "171.7",
        "136.6",
        "121.6",
        "102.5",
        "86.7",
    ]
    assert {
        (row.tier_step, row.change_direction, row.is_current_tier)
        for row in tier_history
    } == {(1, "initial", True)}


def test_tables_in_all_layers_are_registered_as_views(spark, warehouse):
    warehouse.register_views()
    view_names = (
        "src_orders",
        "hub_order",
        "sat_order_details",
        "sat_order_deleted",
        "fact_order_status_timeline",
    )
    assert [spark.table(name).count() for name in view_names] == [8, 8, 8, 0, 8]


def test_each_step_reports_timestamps_and_row_counts(warehouse):
    steps = {step["step"]: step for step in warehouse.last_steps()}
    assert all(step["started_at"] <= step["ended_at"] for step in steps.values())
    assert steps["land_extracts"]["counts"]["src_products"] == {"rows": 5}
    assert steps["load_hubs"]["counts"]["hub_order"] == {"rows": 8}
    assert steps["load_satellites"]["counts"]["sat_order_deleted"] == {
        "rows": 0,
        "deleted": 0,
        "restored": 0,
    }
    assert steps["rebuild_pits"]["counts"]["pit_order"] == {"rows": 320}
    assert steps["publish_reports"]["counts"]["rpt_revenue_by_tier_and_category"] == {
        "rows": 6
    }
