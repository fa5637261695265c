"""Working space that outlives any executor: the folder named in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from chronomart.storage.folder import Folder, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to fewer output partitions than this uses concurrent writers and skips the sort.
MAX_OPEN_FILES = 16

Materialiser = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith(("local[", "local-cluster[")):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronomart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{generate_unique_name(prefix)}"


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the scratch directory and read it back.

    This truncates the lineage, makes later reads deterministic and gives the planner accurate size statistics.
    """
    return _read_back_parquet(new_scratch_path(df.sparkSession, prefix), df)


@contextmanager
def workspace(spark: SparkSession, prefix: str) -> Iterator[Materialiser]:
    """Yield a function that materialises DataFrames in a scratch folder, and delete the folder on exit."""
    scratch = Folder(spark, get_scratch_root(spark))
    name = generate_unique_name(prefix)
    try:
        yield lambda df: _read_back_parquet(
            scratch.path_of(f"{name}/{generate_unique_name('rows')}"), df
        )
    finally:
        scratch.remove(name)


@contextmanager
def temporarily(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Yield a materialised copy of `df`, and delete its files on exit."""
    with workspace(df.sparkSession, prefix) as materialiser:
        yield materialiser(df)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Zstandard-compressed Parquet and clean up its shuffle files immediately.

    Zstandard halves the size of hex hashes. Existing session settings for shuffle cleanup and concurrent
    writers take precedence. The writer limit is never unset, since Spark reads it during both planning
    and execution, and a write in another thread may be between the two.
    """
    spark = df.sparkSession
    if partition_by and spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")


def _read_back_parquet(path: str, df: DataFrame) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
