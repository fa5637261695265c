"""Replay stored tables through a job's inbox, unchanged and in arrival order, as in a backfill."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import seconds_between
from chronomart.running import map_concurrently
from chronomart.sources.schemas import SourceTable
from chronomart.storage.folder import Folder, generate_unique_name
from chronomart.storage.scratch import write_parquet
from chronomart.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True, eq=False)
class ReplayFeed:
    """A table to replay in `deliveries` batches, each covering an equal interval of its `arrival` time column."""

    source: SourceTable
    rows: DataFrame
    arrival: str
    deliveries: int = DEFAULT_NUM_BATCHES

    def delivery_number(self) -> Column:
        bounds = self.rows.select(
            F.array(F.min(self.arrival), F.max(self.arrival))
        ).scalar()
        elapsed = seconds_between(bounds[0], F.col(self.arrival)).cast("double")
        return F.floor(
            elapsed
            * self.deliveries
            / (seconds_between(bounds[0], bounds[1]).cast("double") + 1)
        )


def replay(job: StreamJob, feeds: Sequence[ReplayFeed]) -> None:
    """Run `job` on one batch from each feed at a time, resuming from its checkpoint on every run."""
    inbox = job.inbox
    staged = map_concurrently(
        job.spark,
        feeds,
        lambda feed: split_into_folders(feed.rows, feed.delivery_number(), inbox),
    )
    for batch_folders in zip_longest(*staged.values()):
        for feed, folder in zip(feeds, batch_folders):
            if folder:
                inbox.move(
                    folder, f"{feed.source.name}/{generate_unique_name('delivery')}"
                )
        job.catch_up()


def split_into_folders(
    df: DataFrame, partition_col: Column, parent: Folder
) -> list[str]:
    """Write `df` in one pass, partitioned by the integer `partition_col`; return the new folders in numeric order."""
    staging = generate_unique_name("staged")
    write_parquet(
        df.withColumn("part", partition_col), parent.path_of(staging), ["part"]
    )
    part_ids = sorted(
        int(name.removeprefix("part="))
        for name in parent.children(staging)
        if name.startswith("part=")
    )
    return [f"{staging}/part={part_id}" for part_id in part_ids]
