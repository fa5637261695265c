"""Generate a small random shop dataset with frequent data quality issues in the source tables.

Values and timestamps have low cardinality, so reverted values, reused timestamps, duplicate codes and ties are common.
All names, contact details and malformed payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from chronomart.model import ORDER
from chronomart.sources.schemas import ORDER_STATE_COLUMNS

# Two extracts share a date, one falls in a daylight-saving gap, and three fall exactly on a cut-off.
EXTRACT_TIMESTAMPS = [
    datetime(2024, 2, 10, 2, 0, 0, 500),
    datetime(2024, 2, 20, 2),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 17, 45, 10),
    datetime(2024, 3, 20),
    datetime(2024, 3, 25),
    datetime(2024, 4, 1, 2),
]
TIMESTAMPS = [
    *EXTRACT_TIMESTAMPS,
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 0, 0, 18),
    datetime(2024, 2, 28, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 15),
    datetime(2024, 4, 8),
    datetime(2024, 4, 9, 1, 12),
]

CUSTOMER_VALUES = {
    "full_name": [
        "Ada Quill",
        " ada  quill ",
        "Ada|Quill",
        "Жора 🌿",
        'Line\nbreak "Q"',
        "é" * 121,
    ],
    "email": [
        "a@example.test",
        " A@EXAMPLE.TEST",
        "none",
        *(f"m{i}@example.test" for i in range(150)),
    ],
    "phone": [None, None, "", "n/a", "+999-000-1234", "999 0001234", "12-34-56"],
    "country": [None, "", "Veldoria", "veldoria"],
    "tier": [None, "", "bronze", "silver", "gold", "platinum", "Gold", "trial"],
}
PRODUCT_VALUES = {
    "product_code": [
        "a-1",
        "A-1",
        " A-1 ",
        "\tA-1",
        "déc",
        "DÉC",
        "straße",
        "STRASSE",
        "x" * 51,
        *"BCDEFGHIJKLMNOP",
    ],
    "product_name": ["Lamp", "Lamp ", "Kettle"],
    "category": [None, "", "Garden", "garden"],
    "unit_price": [
        Decimal("0.00"),
        Decimal("0.50"),
        Decimal("19.99"),
        Decimal("99999999.99"),
    ],
    "currency": ["USD", "EUR", "EURO"],
    "is_active": [True, False],
}
ORDER_VALUES = {
    "customer_id": [*[6] * 15, *range(-1, 30)],
    "product_id": [*[1] * 6, *range(14)],
    "quantity": [1, 2, 0, -3, 2_000_000_000],
    "unit_price": [Decimal("0.50"), Decimal("19.99")],
    "total_amount": [
        Decimal("0.00"),
        Decimal("-0.51"),
        Decimal("0.01"),
        Decimal("39.98"),
        Decimal("9999999999.99"),
    ],
    "order_date": [
        date(2024, 1, 31),
        date(2024, 2, 4),
        date(2024, 2, 5),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ],
    "status": [
        "pending",
        "pending",
        "shipped",
        "delivered",
        "cancelled",
        "Cancelled",
        "delivered ",
        "s" * 31,
    ],
}
BAD_VALUES = [
    None,
    3,
    True,
    "",
    "two",
    "1.5",
    " 1",
    "-0.005",
    "99999999.995",
    "y" * 201,
]
BAD_VALUES += ["2024-02-30", "2024-03-10 24:00:00"]


def tables(seed, change_rate=0.5):
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    orders = _generate_extracts(rng, "order_id", range(60), ORDER_VALUES, change_rate)
    # This is the only order in its month and appears only in an early extract, so the month later becomes empty.
    orders.append(
        {
            **orders[0],
            "order_id": 60,
            "order_date": date(2023, 11, 5),
            "extracted_at": EXTRACT_TIMESTAMPS[0],
        }
    )
    lineitem_keys = ("l_orderkey", "l_partkey", "l_suppkey")
    rows_by_table = {
        "src_customers": _generate_extracts(
            rng, "customer_id", range(-1, 28), CUSTOMER_VALUES, change_rate
        ),
        "src_products": _generate_extracts(
            rng, "product_id", range(12), PRODUCT_VALUES, change_rate
        ),
        "src_orders": orders,
        "order_changes": [
            _generate_order_change(rng, change_id)
            for change_id in rng.sample(range(10_000), 240)
        ],
        "intake_records": [
            _generate_intake_record(rng, record_id) for record_id in range(300)
        ],
        "lineitem": [
            {key: rng.choice([None, -1, 0, 1, 2**40]) for key in lineitem_keys}
            for _ in range(60)
        ],
    }
    return {name: _with_duplicates(rng, rows) for name, rows in rows_by_table.items()}


def _random_values(rng, values_by_column):
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_extracts(rng, id_column, source_ids, values_by_column, change_rate):
    """Generate a table's extracts, skipping one at random. Rows randomly appear, disappear and change between extracts."""
    extract_times = sorted(rng.sample(EXTRACT_TIMESTAMPS, len(EXTRACT_TIMESTAMPS) - 1))
    values_by_column = {**values_by_column, "created_at": TIMESTAMPS}
    rows = []
    for source_id in source_ids:
        versions = [{id_column: source_id, **_random_values(rng, values_by_column)}]
        updated_at = rng.choice(TIMESTAMPS)
        for extracted_at in extract_times[rng.choice([0, 0, 0, 2, 6]) :]:
            if rng.random() < change_rate:
                column = rng.choice(list(values_by_column))
                new_version = {
                    **versions[-1],
                    column: rng.choice(values_by_column[column]),
                }
                versions.append(
                    rng.choice([new_version, new_version, rng.choice(versions)])
                )
            if rng.random() < 0.7:
                updated_at = rng.choice(TIMESTAMPS)
            if rng.random() < 0.75:
                rows.append(
                    {
                        **versions[-1],
                        "updated_at": updated_at,
                        "extracted_at": extracted_at,
                    }
                )
            elif rng.random() < 0.2:
                break
    return rows


def _generate_order_change(rng, change_id):
    """Generate an order CDC event. A third of events share one hot key, and order IDs span widely separated ranges."""
    change_kind = rng.choice(["insert", "update", "update", "delete", "Delete"])
    changed_at = rng.choice(TIMESTAMPS)
    arrival_delay = rng.choice(
        [
            timedelta(),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
            timedelta(days=6),
        ]
    )
    sparse_order_id = (rng.randrange(-2, 3) << 26) + rng.randrange(4)
    state = {
        column: rng.choice([None, *ORDER_VALUES[column]])
        for column in ORDER_STATE_COLUMNS
    }
    if rng.random() < 0.5:
        state |= {column: ORDER_VALUES[column][0] for column in ORDER.attributes}
    return {
        "change_id": change_id,
        "order_id": rng.choice([7, rng.randrange(30), sparse_order_id]),
        "change_kind": change_kind,
        "changed_at": changed_at,
        "received_at": changed_at + arrival_delay,
        **({} if change_kind == "delete" else state),
    }


def _generate_intake_record(rng, record_id):
    entity = rng.choice(["customer", "product", "order"])
    values_by_column = {
        "customer": CUSTOMER_VALUES,
        "product": PRODUCT_VALUES,
        "order": ORDER_VALUES,
    }[entity]
    typed_fields = {
        f"{entity}_id": rng.randrange(80),
        **_random_values(rng, values_by_column),
        "updated_at": rng.choice(TIMESTAMPS),
    }
    fields = {
        name: value if value is None or isinstance(value, bool) else str(value)
        for name, value in typed_fields.items()
    }
    if rng.random() < 0.3:
        fields[rng.choice(list(fields))] = rng.choice(BAD_VALUES)
    if rng.random() < 0.3:
        del fields[rng.choice(list(fields))]
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1:
        payload = rng.choice(
            [None, "", "null", payload[:-1], f"[{payload}]", payload + payload]
        )
    return {
        "record_id": record_id,
        "entity": rng.choice([*[entity] * 15, None, "Order"]),
        "received_at": rng.choice(TIMESTAMPS),
        "payload": payload,
    }


def _with_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
