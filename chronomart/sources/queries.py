"""Landing and ingestion jobs for a source directory.

If no output directory is given, a job creates one in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from chronomart.operators.extracts import get_latest_extract
from chronomart.sources.intake import (
    CUSTOMER_INTAKE,
    ORDER_INTAKE,
    PRODUCT_INTAKE,
    IntakeRules,
    ingest_records,
)
from chronomart.sources.landing import (
    LandedExtracts,
    land_extracts,
    build_landing_report,
)
from chronomart.sources.reader import Extracts, read_source
from chronomart.sources.schemas import INTAKE_RECORDS
from chronomart.storage.store import open_store


def land_source_extracts(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Land each extract once and report its source row count alongside statistics for the landed copy."""
    source_extracts = Extracts.read(spark, source_dir)
    landed_snapshot = land_extracts(
        open_store(spark, landing_dir, "landing"), source_extracts
    )
    return build_landing_report(source_extracts, LandedExtracts(landed_snapshot))


def intake_customers(
    spark: SparkSession, source_dir: str, intake_dir: str | None = None
) -> DataFrame:
    """Ingest customer records and return each record's validation result.

    Checks types, lengths, required columns and ID uniqueness.
    """
    return _verdicts(spark, source_dir, intake_dir, CUSTOMER_INTAKE)


def intake_products(
    spark: SparkSession, source_dir: str, intake_dir: str | None = None
) -> DataFrame:
    """Ingest product records and return each record's validation result.

    Checks types, lengths, required columns, and uniqueness of both ID and product code.
    """
    return _verdicts(spark, source_dir, intake_dir, PRODUCT_INTAKE)


def intake_orders(
    spark: SparkSession, source_dir: str, intake_dir: str | None = None
) -> DataFrame:
    """Ingest order records and return each record's validation result.

    Checks types, required columns, customer and product foreign keys, and ID uniqueness.
    """
    return _verdicts(spark, source_dir, intake_dir, ORDER_INTAKE)


def _verdicts(
    spark: SparkSession, source_dir: str, intake_dir: str | None, rules: IntakeRules
) -> DataFrame:
    extracts = Extracts.read(spark, source_dir, rules.entity, *rules.parents)
    existing_dfs = {
        entity: get_latest_extract(extracts[entity]) for entity in extracts.entities
    }
    records_df = read_source(spark, source_dir, INTAKE_RECORDS)
    return ingest_records(
        open_store(spark, intake_dir, "intake"), rules, records_df, existing_dfs
    ).read(rules.verdicts_table)
