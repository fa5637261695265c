"""Helpers for building small source tables and comparing results. All people and contact details are synthetic."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest

from chronomart.model import CUSTOMER, ORDER, ORDER_LINK, PRODUCT, VAULT_TABLES
from chronomart.operators.frames import from_records
from chronomart.running import map_concurrently
from chronomart.sources.reader import Extracts
from chronomart.sources.schemas import (
    CUSTOMERS,
    INTAKE_RECORDS,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
)
from chronomart.vault.declared import LINE_ITEMS
from chronomart.vault.quarantine import QUARANTINE

SOURCES = (
    CUSTOMERS,
    PRODUCTS,
    ORDERS,
    ORDER_CHANGES,
    INTAKE_RECORDS,
    LINE_ITEMS.source,
)

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(10,2)": pyarrow.decimal128(10, 2),
    "decimal(12,2)": pyarrow.decimal128(12, 2),
}


def day(number, hours=0):
    """Return a timestamp for the given day of March 2024, offset by `hours`."""
    return datetime(2024, 3, 1) + timedelta(days=number - 1, hours=hours)


def customer(customer_id, extracted_at, **overrides):
    defaults = {
        "full_name": f"Customer {customer_id}",
        "email": f"c{customer_id}@example.test",
        "tier": "bronze",
    }
    return {
        "customer_id": customer_id,
        **defaults,
        **_audit_timestamps(extracted_at),
        **overrides,
    }


def product(product_id, extracted_at, **overrides):
    defaults = {
        "product_code": f"P-{product_id}",
        "product_name": "Lamp",
        "unit_price": Decimal(5),
        "currency": "USD",
    }
    return {
        "product_id": product_id,
        **defaults,
        "is_active": True,
        **_audit_timestamps(extracted_at),
        **overrides,
    }


def order(order_id, extracted_at, **overrides):
    return {
        "order_id": order_id,
        **_default_order_state(),
        **_audit_timestamps(extracted_at),
        **overrides,
    }


def order_change(change_id, order_id, change_kind, changed_at, **overrides):
    metadata = {
        "change_id": change_id,
        "order_id": order_id,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return {
        **metadata,
        "change_kind": change_kind,
        **({} if change_kind == "delete" else _default_order_state()),
        **overrides,
    }


def make_source_df(spark, source, rows):
    return from_records(spark, rows, source.ddl).coalesce(1)


def make_extracts(spark, customers=(), products=(), orders=()):
    rows = {CUSTOMER: customers, PRODUCT: products, ORDER: orders}
    return Extracts(
        {entity: make_source_df(spark, entity.source, rows[entity]) for entity in rows}
    )


def write_table(path, source, rows):
    schema = pyarrow.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in source.columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(list(rows), schema), path)


def write_sources(source_dir, **rows):
    """Write the rows, keyed by table name, to `source_dir` and return its path. Omitted tables are written empty."""
    for source in SOURCES:
        write_table(
            f"{source_dir}/{source.name}.parquet", source, rows.get(source.name, [])
        )
    return str(source_dir)


def read_parquet_as_text(directory):
    """Return the contents of every Parquet file under `directory` as text, keyed by path."""
    return {
        file: str(pyarrow.parquet.ParquetFile(file).read().to_pylist())
        for file in Path(directory).rglob("*.parquet")
    }


def run_sql(source_dir, query):
    """Run a DuckDB query against the tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            connection.read_parquet(f"{source_dir}/{source.name}.parquet").create_view(
                source.name
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = rows if isinstance(rows, pyarrow.Table) else rows.toArrow()
    records = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Compare `to_sorted_tuples` results: floats with a relative tolerance of 1e-9, everything else exactly."""
    if any(isinstance(value, float) for row in expected for value in row):
        assert actual == [tuple(map(_approx_if_float, row)) for row in expected]
    else:
        surplus = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not surplus and not missing
        ), f"surplus {list(surplus)[:3]}, missing {list(missing)[:3]}"


def collect_vault_rows(snapshot):
    """Collect the rows of every vault table, keyed by table name."""
    tables = {
        table.name: table
        for table in (*VAULT_TABLES, ORDER_LINK.effectivity_table, QUARANTINE)
    }
    return map_concurrently(
        snapshot.spark,
        tables,
        lambda name: to_sorted_tuples(snapshot.read(tables[name])),
    )


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def many_partitions(spark):
    """Disable AQE partition coalescing so small data stays spread across shuffle partitions, as large data would."""
    return spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def _approx_if_float(value):
    return pytest.approx(value, 1e-9) if isinstance(value, float) else value


def _audit_timestamps(extracted_at):
    return {"created_at": day(0), "updated_at": day(0), "extracted_at": extracted_at}


def _default_order_state():
    amounts = {"quantity": 1, "unit_price": Decimal(5), "total_amount": Decimal(5)}
    return {
        "customer_id": 1,
        "product_id": 1,
        **amounts,
        "order_date": date(2024, 2, 29),
        "status": "pending",
    }
