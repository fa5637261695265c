"""Deterministic matching: group keys into connected components by exactly matching values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.hashing import hub_hash_key
from chronomart.identity.contacts import with_contacts
from chronomart.model import PRODUCT
from chronomart.operators.components import connected_components
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise


def build_same_as_groups(customers_df: DataFrame) -> DataFrame:
    """Group accounts by any current or past email or phone. Return each with its group's lowest ID and size."""
    contacts_df = with_contacts(
        customers_df.select("customer_id", "email", "phone").distinct()
    )
    edges_df = materialise(
        contacts_df.selectExpr("customer_id AS node", "contact AS token"), "contacts"
    )
    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("group_size"))
    return join_dimension(components_df, sizes_df, "component").selectExpr(
        "node AS customer_id", "component AS master_customer_id", "group_size"
    )


def build_code_families(products_df: DataFrame) -> DataFrame:
    """Assign each product hub key to a family of keys connected by product code changes and code reuse."""
    codes_df = products_df.select("product_id", "product_code").distinct()
    edges_df = materialise(
        codes_df.select(
            F.col("product_id").alias("node"),
            hub_hash_key(F.col("product_code")).alias("token"),
        ),
        "codes",
    )
    components_df = connected_components(edges_df)
    keys_df = join_dimension(
        edges_df.groupBy("token").agg(F.min("node").alias("node")),
        components_df,
        "node",
    )
    key_counts_df = keys_df.groupBy("component").agg(F.count("*").alias("family_keys"))
    sizes_df = key_counts_df.join(
        components_df.groupBy("component").agg(F.count("*").alias("family_products")),
        "component",
    )
    return join_dimension(keys_df, sizes_df, "component").selectExpr(
        f"token AS {PRODUCT.hash_key}",
        "component AS family_id",
        "family_keys",
        "family_products",
    )
