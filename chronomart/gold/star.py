"""Dimension and fact tables. Deleted keys are soft-deleted so that historical facts keep their context."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.times import hours_between, timestamp_literal
from chronomart.functions.vocabulary import FINAL_STATUSES
from chronomart.model import CUSTOMER, ORDER, ORDER_LINK, PRODUCT
from chronomart.vault.views import Vault

# Order version states: superseded, current with a final status, or current with a non-final status.
COMPLETED = "completed"
FINAL = "final"
IN_PROGRESS = "in_progress"


def deletion_flags() -> list[Column]:
    """Return the `is_deleted` and `deleted_at` columns for rows from `Vault.current` or `Vault.versions`."""
    return [F.col("deleted_at").isNotNull().alias("is_deleted"), F.col("deleted_at")]


def dimension_keys() -> list[Column]:
    """Return a link row's join keys to the customer and product dimensions."""
    return [
        F.col(CUSTOMER.hash_key).alias("customer_key"),
        F.col(PRODUCT.hash_key).alias("product_key"),
    ]


def dim_customer(vault: Vault) -> DataFrame:
    """Return each customer's current version. `valid_as_of` is the last date in the customer calendar."""
    return vault.current(CUSTOMER).select(
        F.col(CUSTOMER.hash_key).alias("customer_key"),
        F.col(CUSTOMER.hub.business_key).alias("customer_id"),
        *CUSTOMER.attributes,
        vault.calendar(CUSTOMER).select("last_date").scalar().alias("valid_as_of"),
        *deletion_flags(),
    )


def dim_product(vault: Vault) -> DataFrame:
    """Return each product code's current version."""
    return vault.current(PRODUCT).select(
        F.col(PRODUCT.hash_key).alias("product_key"),
        F.col(PRODUCT.hub.business_key).alias("product_code"),
        *PRODUCT.attributes,
        *deletion_flags(),
    )


def fact_orders(vault: Vault) -> DataFrame:
    """Return each order link with the order's current measures. A reassigned order appears once per link."""
    links_df = vault.links().select(
        F.col(ORDER_LINK.hash_key).alias("order_key"),
        *dimension_keys(),
        ORDER.hash_key,
        F.col("load_date").alias("order_loaded_at"),
    )
    return links_df.join(vault.current(ORDER), ORDER.hash_key).select(
        "order_key",
        "customer_key",
        "product_key",
        F.col(ORDER.hub.business_key).alias("order_id"),
        "order_date",
        "quantity",
        "unit_price",
        "total_amount",
        "status",
        "order_loaded_at",
        *deletion_flags(),
    )


def fact_order_status_timeline(vault: Vault, now: datetime) -> DataFrame:
    """Return one row per order version and link, with its validity period and state.

    In-progress versions have a null duration, since the elapsed time would understate the final value.
    """
    links_df = vault.links().select(ORDER.hash_key, *dimension_keys())
    start = F.col("load_date")
    end = F.coalesce("load_end_date", timestamp_literal(now))
    state = (
        F.when(F.col("load_end_date").isNotNull(), COMPLETED)
        .when(F.col("status").isin(*FINAL_STATUSES), FINAL)
        .otherwise(IN_PROGRESS)
    )
    step_window = Window.partitionBy(ORDER.hash_key).orderBy(
        start, "customer_key", "product_key"
    )
    versions_df = vault.versions(ORDER).join(links_df, ORDER.hash_key, "left")
    return versions_df.select(
        F.col(ORDER.hub.business_key).alias("order_id"),
        "customer_key",
        "product_key",
        "status",
        start.alias("status_start"),
        end.alias("status_end"),
        F.when(state != IN_PROGRESS, hours_between(start, end)).alias("duration_hours"),
        state.alias("status_state"),
        F.row_number().over(step_window).cast("bigint").alias("status_step_number"),
    )
