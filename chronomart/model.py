"""Data Vault model: hub, satellite and link definitions and their tables.

All loads are driven by these declarations. In addition to the standard vault columns, each hub,
satellite and link row has `inserted_at`: the timestamp of the extract that added it, used to count
and roll back loads.
"""

from dataclasses import dataclass
from functools import cached_property

from chronomart.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    TIMESTAMP,
    SourceTable,
)
from chronomart.storage.store import Partitioning, Table

BUSINESS_KEY_LENGTH = 50
DELETE_DETECTOR_SUFFIX = "#delete_detector"

# Satellites are partitioned by the month of `load_end_date`. Open rows have their own partition,
# so current-state reads prune all history and a load rewrites little outside that partition.
OPEN_PARTITION = "open"
BY_END_MONTH = Partitioning(
    "end_month",
    "string",
    f"coalesce(left(CAST(date(load_end_date) AS string), 7), '{OPEN_PARTITION}')",
)
BY_SNAPSHOT_MONTH = Partitioning(
    "snapshot_month", "date", "trunc(snapshot_date, 'month')", follows_key=True
)

_AUDIT_COLUMNS = {
    "load_date": TIMESTAMP,
    "record_source": "string",
    "inserted_at": TIMESTAMP,
}
_PERIOD_COLUMNS = {
    "load_date": TIMESTAMP,
    "load_end_date": TIMESTAMP,
    "record_source": "string",
}


@dataclass(frozen=True)
class Hub:
    """A hub of an entity's unique business keys, loaded from `key_column` of a source."""

    name: str
    key_column: str
    record_source: str

    @property
    def hash_key(self) -> str:
        return f"hub_{self.name}_hk"

    @property
    def business_key(self) -> str:
        return f"{self.name}_bk"

    @cached_property
    def table(self) -> Table:
        columns = {
            self.hash_key: "string",
            self.business_key: "string",
            **_AUDIT_COLUMNS,
        }
        return Table(f"hub_{self.name}", columns, (self.hash_key,))


@dataclass(frozen=True)
class Link:
    """A link of unique key combinations of `hubs`. The first hub is the driving key, with one effective link at a time."""

    name: str
    hash_key: str
    hubs: tuple[Hub, ...]
    record_source: str

    @property
    def hub_keys(self) -> list[str]:
        return [hub.hash_key for hub in self.hubs]

    @cached_property
    def table(self) -> Table:
        keys = dict.fromkeys([self.hash_key, *self.hub_keys], "string")
        return Table(f"lnk_{self.name}", {**keys, **_AUDIT_COLUMNS}, (self.hash_key,))

    @cached_property
    def effectivity_table(self) -> Table:
        columns = {
            **dict.fromkeys([self.hash_key, *self.hub_keys], "string"),
            **_PERIOD_COLUMNS,
            "inserted_at": TIMESTAMP,
        }
        return Table(
            f"sat_{self.name}_effectivity",
            columns,
            (self.hub_keys[0], "load_date"),
            BY_END_MONTH,
        )


@dataclass(frozen=True)
class Entity:
    """A hub with its details satellite, deletion satellite and point-in-time table."""

    hub: Hub
    source: SourceTable
    attributes: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.hub.name

    @property
    def hash_key(self) -> str:
        return self.hub.hash_key

    @property
    def has_technical_id(self) -> bool:
        """Whether the source ID is separate from the business key, so multiple rows can share a business key."""
        return self.source.id_column != self.hub.key_column

    @property
    def details_pointer(self) -> str:
        return f"{self.details_table.name}_ldts"

    @property
    def deletions_pointer(self) -> str:
        return f"{self.deletions_table.name}_ldts"

    @cached_property
    def details_table(self) -> Table:
        attributes = self.source.types_of(*self.attributes)
        columns = {
            self.hash_key: "string",
            **_PERIOD_COLUMNS,
            "hash_diff": "string",
            **attributes,
            "inserted_at": TIMESTAMP,
        }
        return Table(
            f"sat_{self.name}_details",
            columns,
            (self.hash_key, "load_date"),
            BY_END_MONTH,
        )

    @cached_property
    def deletions_table(self) -> Table:
        columns = {
            self.hash_key: "string",
            **_PERIOD_COLUMNS,
            "is_deleted": "boolean",
            "inserted_at": TIMESTAMP,
        }
        return Table(
            f"sat_{self.name}_deleted",
            columns,
            (self.hash_key, "load_date"),
            BY_END_MONTH,
        )

    @cached_property
    def pit_table(self) -> Table:
        pointers = {self.details_pointer: TIMESTAMP, self.deletions_pointer: TIMESTAMP}
        columns = {self.hash_key: "string", "snapshot_date": "date", **pointers}
        return Table(
            f"pit_{self.name}",
            columns,
            (self.hash_key, "snapshot_date"),
            BY_SNAPSHOT_MONTH,
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.hub.table, self.details_table, self.deletions_table, self.pit_table


CUSTOMER = Entity(
    Hub("customer", "customer_id", "src.customers"),
    CUSTOMERS,
    ("full_name", "email", "phone", "country", "tier"),
)
PRODUCT = Entity(
    Hub("product", "product_code", "src.products"),
    PRODUCTS,
    ("product_name", "category", "unit_price", "currency", "is_active"),
)
ORDER = Entity(
    Hub("order", "order_id", "src.orders"),
    ORDERS,
    ("quantity", "unit_price", "total_amount", "order_date", "status"),
)
ENTITIES = (CUSTOMER, PRODUCT, ORDER)

ORDER_LINK = Link(
    "order_customer_product",
    "lnk_order_hk",
    (ORDER.hub, CUSTOMER.hub, PRODUCT.hub),
    "src.orders",
)

VAULT_TABLES = (
    *(table for entity in ENTITIES for table in entity.tables),
    ORDER_LINK.table,
)
