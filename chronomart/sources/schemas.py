"""Schemas and constraints of the operational source tables."""

from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
EXTRACTED_AT = "extracted_at"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is the SQL expression used when an incoming record omits the field."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class SourceTable:
    """A source table definition whose first field is the primary key.

    An `extracted` table arrives as a series of full snapshots, identified by an additional `extracted_at` column.
    """

    name: str
    fields: tuple[Field, ...]
    extracted: bool = False

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to SQL type for the source files."""
        columns = {field.name: field.type for field in self.fields}
        return {**columns, EXTRACTED_AT: TIMESTAMP} if self.extracted else columns

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def types_of(self, *names: str) -> dict[str, str]:
        return {name: self.columns[name] for name in names}


AUDIT_TIMESTAMP_FIELDS = (
    Field("created_at", TIMESTAMP, default="received_at"),
    Field("updated_at", TIMESTAMP, default="received_at"),
)

CUSTOMERS = SourceTable(
    "src_customers",
    (
        Field("customer_id", "bigint"),
        Field("full_name", "string", max_length=120),
        Field("email", "string", max_length=200),
        Field("phone", "string", required=False, max_length=30),
        Field("country", "string", required=False, max_length=80),
        Field("tier", "string", required=False, max_length=20),
        *AUDIT_TIMESTAMP_FIELDS,
    ),
    extracted=True,
)

PRODUCTS = SourceTable(
    "src_products",
    (
        Field("product_id", "bigint"),
        Field("product_code", "string", max_length=30),
        Field("product_name", "string", max_length=200),
        Field("category", "string", required=False, max_length=80),
        Field("unit_price", "decimal(10,2)"),
        Field("currency", "string", max_length=3, default="'USD'"),
        Field("is_active", "boolean", default="true"),
        *AUDIT_TIMESTAMP_FIELDS,
    ),
    extracted=True,
)

ORDERS = SourceTable(
    "src_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int", default="1"),
        Field("unit_price", "decimal(10,2)"),
        Field("total_amount", "decimal(12,2)"),
        Field("order_date", "date"),
        Field("status", "string", max_length=30, default="'pending'"),
        *AUDIT_TIMESTAMP_FIELDS,
    ),
    extracted=True,
)

# Order columns included in each change log entry; all are null for deletes.
ORDER_STATE_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "order_date",
    "status",
)

ORDER_CHANGES = SourceTable(
    "order_changes",
    (
        Field("change_id", "bigint"),
        Field("order_id", "bigint"),
        Field("change_kind", "string"),
        Field("changed_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
        *(
            Field(name, ORDERS.columns[name], required=False)
            for name in ORDER_STATE_COLUMNS
        ),
    ),
)

INTAKE_RECORDS = SourceTable(
    "intake_records",
    (
        Field("record_id", "bigint"),
        Field("entity", "string", required=False),
        Field("received_at", TIMESTAMP),
        Field("payload", "string", required=False),
    ),
)
