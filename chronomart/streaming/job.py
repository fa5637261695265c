"""Base class for streaming jobs that read files from an inbox and commit once per micro-batch.

Long-lived state is stored in Parquet tables alongside the job's results. Unlike Spark's state
store, this needs no watermark, so late rows are never dropped, and each batch runs as a regular
Spark job with map-side aggregation and skew handling.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronomart.operators.frames import union_by_name
from chronomart.sources.schemas import ORDER_CHANGES, SourceTable
from chronomart.storage.folder import Folder
from chronomart.storage.store import Snapshot, TableStore, Transaction

_LAST_BATCH_PROPERTY = "last_batch"
_SOURCE_TABLE_COLUMN = "source_table"


class StreamJob(ABC):
    """A job that streams files from `<inbox_dir>/<source name>/`, with its tables and checkpoint in `job_dir`.

    The batch id is committed atomically with the batch's writes, so a batch that Spark replays after a
    restart is detected and skipped. `read_options`, such as `maxBytesPerTrigger`, are passed to the file source.
    """

    sources: tuple[SourceTable, ...] = (ORDER_CHANGES,)

    # Number of batches to retain superseded table folders. The job purges only folders that it wrote itself.
    kept_batches = 50

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        job_dir: str,
        read_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.inbox = Folder(spark, inbox_dir)
        self.store = TableStore(spark, f"{job_dir}/tables")
        self._checkpoint_dir = f"{job_dir}/checkpoint"
        self._read_options = {"recursiveFileLookup": "true", **(read_options or {})}

    @abstractmethod
    def apply(self, transaction: Transaction, batch: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the job's output as of `snapshot`."""

    def stream(self) -> DataFrame:
        """Union all sources into one stream. Use `get_source_rows` to select a single source's rows."""
        return union_by_name(
            self.spark.readStream.schema(source.ddl)
            .options(**self._read_options)
            .parquet(self.inbox.path_of(source.name))
            .withColumn(_SOURCE_TABLE_COLUMN, F.lit(source.name))
            for source in self.sources
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a Spark trigger, such as `processingTime="1 minute"`."""
        for source in self.sources:
            self.inbox.make(source.name)
        writer = (
            self.stream()
            .writeStream.foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self._checkpoint_dir).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.result(self.store.snapshot())

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        transaction = self.store.begin()
        last_batch_id = transaction.properties.get(_LAST_BATCH_PROPERTY, -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, but the tables are at batch {last_batch_id}."
            )
        self.apply(transaction, batch)
        transaction.properties[_LAST_BATCH_PROPERTY] = batch_id
        if transaction.commit().number % self.kept_batches == 0:
            self.store.purge(keep_commits=self.kept_batches)


def get_source_rows(batch: DataFrame, source: SourceTable) -> DataFrame:
    """Return the rows of a micro-batch that came from `source`."""
    return batch.filter(F.col(_SOURCE_TABLE_COLUMN) == source.name).selectExpr(
        *source.columns
    )
