"""Queries that build same-as links from all extracts in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from chronomart.identity.groups import build_code_families, build_same_as_groups
from chronomart.identity.similarity import find_similar_accounts
from chronomart.sources.reader import read_source
from chronomart.sources.schemas import CUSTOMERS, PRODUCTS


def customer_same_as_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts that are transitively connected by shared emails or phone numbers."""
    return build_same_as_groups(read_source(spark, source_dir, CUSTOMERS))


def product_code_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group product hub keys into families connected by product code changes and code reuse."""
    return build_code_families(read_source(spark, source_dir, PRODUCTS))


def match_similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return candidate same-as links for accounts whose name and email or phone differ by a typo or word order.

    Exact matches are excluded because `customer_same_as_groups` already links them.
    """
    return (
        find_similar_accounts(read_source(spark, source_dir, CUSTOMERS))
        .filter("NOT is_exact")
        .drop("is_exact")
    )
