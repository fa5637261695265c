"""Tests for source reading, landing and intake. All payloads, including the malformed ones, are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from chronomart.model import CUSTOMER, ORDER
from chronomart.plans.warehouse import run_warehouse
from chronomart.sources.intake import ORDER_INTAKE, parse_records, ingest_records
from chronomart.sources.landing import (
    MAX_FILES_PER_TASK,
    LandedExtracts,
    land_extracts,
    landing_table,
)
from chronomart.sources.reader import SchemaMismatch
from chronomart.sources.schemas import CUSTOMERS, INTAKE_RECORDS, Field, SourceTable
from tests.support import (
    customer,
    day,
    make_extracts,
    make_source_df,
    many_partitions,
    order,
    product,
    to_sorted_tuples,
    write_sources,
    write_table,
)

VALID_CUSTOMER_FIELDS = (
    '"customer_id": "1", "full_name": "A", "email": "a@example.test"'
)


def make_intake_df(spark, entity, payloads):
    rows = [
        {
            "record_id": record_id,
            "entity": entity,
            "received_at": day(9),
            "payload": payload,
        }
        for record_id, payload in enumerate(payloads)
    ]
    return make_source_df(spark, INTAKE_RECORDS, rows)


def test_source_schema_mismatch_fails_before_any_write(spark, tmp_path):
    source_dir = write_sources(tmp_path / "source", src_customers=[customer(1, day(1))])
    write_table(
        f"{source_dir}/src_orders.parquet",
        SourceTable("src_orders", (Field("order_id", "string"),)),
        [],
    )
    with pytest.raises(
        SchemaMismatch,
        match="order_id should be bigint but is string.*status .* is missing",
    ):
        run_warehouse(spark, source_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_relanding_extract_overwrites_only_its_partition(spark, store):
    second_extract_at = datetime(2024, 3, 10, 2, 30, 5, 120)
    table = landing_table(CUSTOMER)
    edge_case_row = customer(1, day(1), full_name=" two\nlines 🌿 ", phone="")
    land_extracts(
        store,
        make_extracts(
            spark, [edge_case_row, edge_case_row, customer(2, second_extract_at)]
        ),
    )
    before = store.snapshot()
    land_extracts(store, make_extracts(spark, [customer(3, second_extract_at)]))

    landed = LandedExtracts(store.snapshot())
    assert landed.times() == [day(1), second_extract_at]
    assert to_sorted_tuples(landed[CUSTOMER]) == to_sorted_tuples(
        make_source_df(
            spark, CUSTOMERS, [edge_case_row, customer(3, second_extract_at)]
        )
    )
    assert len(store.snapshot().folders(table)) == 2
    assert len(before.beyond(store.snapshot()).folders(table)) == 1
    assert len(landed.only([second_extract_at])[CUSTOMER].inputFiles()) == 1


def test_large_backfill_lands_one_file_per_extract(spark, store):
    rows = [
        customer(customer_id, day(load_day))
        for load_day in range(MAX_FILES_PER_TASK + 1)
        for customer_id in range(20)
    ]
    with many_partitions(spark):
        landed = LandedExtracts(land_extracts(store, make_extracts(spark, rows)))
    assert (
        len(landed[CUSTOMER].inputFiles())
        == len(landed.times())
        == MAX_FILES_PER_TASK + 1
    )
    assert landed[CUSTOMER].count() == len(rows)


def test_payloads_are_parsed_as_strict_json(spark):
    expected_by_payload = {
        f" {{{VALID_CUSTOMER_FIELDS}}}\n": (None, None),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": "1", "phone": "2"}}': (None, "2"),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": 12345678.90 }}': (None, "12345678.90"),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": [12345678.90, "1", {{"a": 1.10}}]}}': (
            None,
            '[12345678.90,"1",{"a":1.10}]',
        ),
        f'{{{VALID_CUSTOMER_FIELDS}, "x": "\\": 1,", "phone":-1E+2}}': (None, "-1E+2"),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": "a:1.50}}"}}': (None, "a:1.50}"),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": {{"a":1,"b":[true]}}}}': (
            None,
            '{"a":1,"b":[true]}',
        ),
        f'{{{VALID_CUSTOMER_FIELDS}, "Phone": "1", "x": {{"phone": "2"}}}}': (
            None,
            None,
        ),
        f'{{"x": "{"long " * 20_000}", {VALID_CUSTOMER_FIELDS}, "phone": "{"🌿" * 30}"}}': (
            None,
            "🌿" * 30,
        ),
        f'{{{VALID_CUSTOMER_FIELDS}, "phone": "{"x" * 31}", "email": null}}': (
            "bad_value",
            None,
        ),
        f'{{{VALID_CUSTOMER_FIELDS}, "email": null}}': ("missing", None),
        f'{{{VALID_CUSTOMER_FIELDS}, "created_at": null}}': ("missing", None),
        "{}": ("missing", None),
        **dict.fromkeys(
            [
                *(
                    f"{{{VALID_CUSTOMER_FIELDS}}}{suffix}"
                    for suffix in (" x", "]", ",{}", "{}", ',{"seal":"0"}]')
                ),
                *(
                    f"{{{VALID_CUSTOMER_FIELDS},{member}}}"
                    for member in ("", "'a':1", '"a":NaN', '"a":01', '"a":"\t"', "1:2")
                ),
                *(
                    None,
                    "",
                    "null",
                    "1",
                    f"[{{{VALID_CUSTOMER_FIELDS}}}]",
                    f"{{{VALID_CUSTOMER_FIELDS}",
                ),
            ],
            ("malformed", None),
        ),
    }
    intake_df = make_intake_df(spark, "customer", expected_by_payload)
    parsed_rows = to_sorted_tuples(
        parse_records(CUSTOMERS, intake_df), "record_id", "verdict", "phone"
    )
    assert [row[1:] for row in parsed_rows] == list(expected_by_payload.values())


def test_intake_stores_accepted_rows_with_defaults_and_quarantines_rejected_rows(
    spark, store
):
    common_fields = '"product_id": "1", "unit_price": "1.005", "total_amount": 12345678.90, "order_date": "0001-01-01"'
    id_pairs = [(2, 9), (2, 1), (2, 1), (1, 1)]
    payloads = [
        f'{{"order_id": "{order_id}", "customer_id": "{customer_id}", {common_fields}}}'
        for order_id, customer_id in id_pairs
    ]
    existing_extracts = make_extracts(
        spark, [customer(1, day(1))], [product(1, day(1))], [order(1, day(1))]
    )
    snapshot = ingest_records(
        store, ORDER_INTAKE, make_intake_df(spark, "order", payloads), existing_extracts
    )

    accepted_df = snapshot.read(ORDER_INTAKE.accepted_table)
    assert accepted_df.columns == ORDER.source.field_names
    assert to_sorted_tuples(accepted_df) == [
        (
            2,
            1,
            1,
            1,
            Decimal("1.01"),
            Decimal("12345678.90"),
            datetime.min.date(),
            "pending",
            day(9),
            day(9),
        )
    ]
    assert to_sorted_tuples(
        snapshot.read(ORDER_INTAKE.quarantine_table), "record_id", "verdict", "payload"
    ) == [
        (0, "unknown_reference", payloads[0]),
        (2, "duplicate", payloads[2]),
        (3, "duplicate", payloads[3]),
    ]
