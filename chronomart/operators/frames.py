"""Helpers to union DataFrames and create them from local records."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart.model import Entity


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_entities(
    entities: Iterable[Entity], build_df: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Union the per-entity results, prepending an `entity` column and renaming each hash key to `hub_hk`."""
    return union_by_name(
        build_df(entity)
        .select(F.lit(entity.name).alias("entity"), "*")
        .withColumnRenamed(entity.hash_key, "hub_hk")
        for entity in entities
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
