"""A Parquet table store with atomic multi-table commits.

    <root>/<table>/write=<id>/[<partition>=<value>/]*.parquet
    <root>/_commits/<number>.json

Every write goes to a new folder, and files are immutable. A commit file lists the folders that
make up each table, and readers use the latest commit. A failed job therefore leaves only
unreferenced folders, and readers get snapshot isolation from running jobs.
A store supports one writer at a time; a commit fails if its number already exists.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.joins import prefiltered_semi_join, prefiltered_anti_join
from chronomart.running import Counts
from chronomart.storage.folder import Folder
from chronomart.storage.scratch import new_scratch_path, write_parquet

COMMITS_DIR = "_commits"
WRITE = "write"


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a SQL expression whose values must be path-safe.

    `follows_key` means the expression depends only on key columns, so a row never changes partition.
    """

    name: str
    type: str
    expression: str
    follows_key: bool = False


@dataclass(frozen=True, eq=False)
class WriteLayout:
    """The layout of a write: range-partitioned across `tasks` tasks and sorted by `order` within each partition.

    `tasks` is None if the input is already range-partitioned.
    """

    tasks: int | None
    order: tuple[Column | str, ...]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, primary key and optional partitioning."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {type_}" for name, type_ in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        return rows.selectExpr(
            *[
                f"CAST(`{name}` AS {type_}) AS `{name}`"
                for name, type_ in self.columns.items()
            ]
        )


class Snapshot:
    """A read-only view of the tables and job state (`properties`) as of one commit."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        folders: dict[str, list[str]],
        properties: dict[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.properties = properties
        self._folders = folders
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self._lock = threading.Lock()

    @property
    def tables(self) -> dict[str, Table]:
        """The stored table definitions, with only the name and schema needed for reading."""
        return {
            name: Table(name, columns)
            for name, columns in dict(self.properties.get("schemas", {})).items()
        }

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to `partitions`. Pruned folders are skipped during file listing."""
        folders = self.folders(table, partitions)
        cache_key = (table.name, *folders)
        if cache_key not in self._scans:
            self._scans[cache_key] = self._scan(table, folders).selectExpr(
                *table.columns
            )
        return self._scans[cache_key]

    def is_empty(self, table: Table) -> bool:
        return not self.folders(table)

    def folders(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        folders = self._folders.get(table.name, [])
        if partitions is None:
            return folders
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def all_folders(self) -> set[str]:
        return {folder for folders in self._folders.values() for folder in folders}

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values as strings."""
        return {_parse_partition_value(folder) for folder in self.folders(table)}

    def beyond(self, other: Snapshot) -> Snapshot:
        """Return this snapshot without the folders it shares with `other`, leaving only data that may differ."""
        shared = other.all_folders()
        diff = {
            name: [path for path in folders if path not in shared]
            for name, folders in dict(self._folders).items()
        }
        return Snapshot(self.store, self.number, diff, self.properties)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        columns = {**table.columns, WRITE: "string"}
        if table.partitioning:
            columns[table.partitioning.name] = table.partitioning.type
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {type_}) AS `{name}`" for name, type_ in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        root = self.store.root
        reader = self.spark.read.schema(Table(table.name, columns).ddl).option(
            "basePath", root.path_of(table.name)
        )
        return reader.parquet(*map(root.path_of, folders))


class Transaction(Snapshot):
    """Pending changes to a snapshot. The transaction reads its own writes; others see them after `commit`.

    Threads may concurrently write to different tables or append to the same one. Each write returns
    its row count under "rows", along with the values of any aggregate expressions passed as `metrics`.
    """

    def declare(self, tables: Iterable[Table]) -> None:
        """Create the tables that are absent, empty. A table stored with other columns is an error."""
        schemas = self.properties.setdefault("schemas", {})
        for table in tables:
            if schemas.setdefault(table.name, dict(table.columns)) != table.columns:
                raise ValueError(
                    f"{table.name} is stored with other columns: {schemas[table.name]}"
                )
            self._folders.setdefault(table.name, [])

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> Counts:
        """Append `rows` to the table."""
        new_folders, counts = self._write(table, rows, metrics)
        self._swap(table, [], new_folders)
        return counts

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        layout: WriteLayout | None = None,
    ) -> Counts:
        """Overwrite the table, or only the given partitions, with `rows`."""
        new_folders, counts = self._write(table, rows, {}, layout)
        self._swap(table, self.folders(table, partitions), new_folders)
        return counts

    def redefine(self, table: Table, rows: DataFrame) -> Counts:
        """Replace a stored table by one with other columns."""
        self.properties["schemas"][table.name] = dict(table.columns)
        return self.replace(table, rows)

    def replace_own_partitions(self, table: Table, rows: DataFrame) -> Counts:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        new_folders, counts = self._write(table, rows, {})
        self._swap(
            table,
            self.folders(table, map(_parse_partition_value, new_folders)),
            new_folders,
        )
        return counts

    def merge(self, table: Table, rows: DataFrame, **metrics: Column) -> Counts:
        """Upsert `rows` by primary key, rewriting only the affected folders."""
        new_folders, counts = self._write(table, rows, metrics)
        old_folders: list[str] = []
        if new_folders and not self.is_empty(table):
            key = list(table.key)
            new_keys = self._scan(table, new_folders).select(key)
            if table.partitioning and table.partitioning.follows_key:
                old_folders = self.folders(
                    table, map(_parse_partition_value, new_folders)
                )
            else:
                old_folders = self._folders_of(
                    table, lambda df: prefiltered_semi_join(df, new_keys, key)
                )
            if old_folders:
                new_folders += self._write(
                    table,
                    prefiltered_anti_join(
                        self._scan(table, old_folders), new_keys, key
                    ),
                    {},
                )[0]
        self._swap(table, old_folders, new_folders)
        return counts

    def rewrite(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[object] | None = None,
    ) -> None:
        """Apply `transform` to all folders with a row matching `row_filter`, optionally limited to `partitions`."""
        old_folders = (
            []
            if self.is_empty(table)
            else self._folders_of(table, row_filter, partitions)
        )
        if old_folders:
            self._swap(
                table,
                old_folders,
                self._write(table, transform(self._scan(table, old_folders)), {})[0],
            )

    def delete(self, table: Table, condition: Column) -> None:
        """Delete the rows matching `condition`, which must not evaluate to null."""
        self.rewrite(
            table,
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(~condition),
        )

    def so_far(self) -> Snapshot:
        """Return a snapshot of the current table contents that is unaffected by later writes."""
        return Snapshot(self.store, self.number, dict(self._folders), self.properties)

    def commit(self) -> Snapshot:
        """Commit all changes atomically and return the new snapshot."""
        number = self.number + 1
        manifest = json.dumps(
            {"folders": self._folders, "properties": self.properties}, indent=1
        )
        self.store.root.publish_text(_get_commit_path(number), manifest)
        return Snapshot(self.store, number, **json.loads(manifest))

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        metrics: Mapping[str, Column],
        layout: WriteLayout | None = None,
    ) -> tuple[list[str], Counts]:
        """Write `rows` to a new folder and return the non-empty leaf folders and the observed metrics."""
        self.declare([table])
        rows = table.conform(rows)
        partitioning = table.partitioning
        partition_columns = [partitioning.name] if partitioning else []
        if partitioning:
            rows = rows.withColumn(partitioning.name, F.expr(partitioning.expression))
        if layout and layout.tasks:
            rows = rows.repartitionByRange(
                layout.tasks, *partition_columns, *layout.order
            )
        observation = Observation()
        metric_exprs = [
            metric.alias(name)
            for name, metric in {"rows": F.count("*"), **metrics}.items()
        ]
        rows = rows.observe(observation, *metric_exprs)
        folder = self.store.claim_folder(table)
        output_df = (
            rows.sortWithinPartitions(*partition_columns, *layout.order)
            if layout
            else rows
        )
        write_parquet(output_df, self.store.root.path_of(folder), partition_columns)
        counts = observation.get
        if not counts["rows"]:
            return [], counts
        return (self.store.leaf_folders(folder) if partitioning else [folder]), counts

    def _swap(self, table: Table, removed: list[str], added: list[str]) -> None:
        removed_set = set(removed)
        with self._lock:
            self._folders[table.name] = [
                folder for folder in self.folders(table) if folder not in removed_set
            ] + added

    def _folders_of(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        partitions: Iterable[object] | None = None,
    ) -> list[str]:
        path_columns = (
            [WRITE, table.partitioning.name] if table.partitioning else [WRITE]
        )
        matches = (
            row_filter(self._scan(table, self.folders(table, partitions)))
            .select(path_columns)
            .distinct()
            .collect()
        )
        return [
            "/".join(
                [table.name, *(f"{column}={row[column]}" for column in path_columns)]
            )
            for row in matches
        ]


class TableStore:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self._own_folders: set[str] = set()

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot at a commit, by default the latest. All tables are empty before the first commit."""
        if number is None:
            number = self._newest_commit()
        if number == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, number, **json.loads(self.root.read_text(_get_commit_path(number)))
        )

    def begin(self, from_empty: bool = False) -> Transaction:
        """Begin a transaction on the latest commit. With `from_empty`, it replaces all existing tables."""
        base = self.snapshot()
        if from_empty:
            return Transaction(self, base.number, {}, {})
        return Transaction(self, base.number, base._folders, base.properties)

    def superseded_folders(self, *tables: Table, keep_commits: int = 1) -> list[str]:
        """List the folders of `tables` (default: all) not referenced by the last `keep_commits` commits."""
        latest = self._newest_commit()
        retained = [
            self.snapshot(number)
            for number in range(max(latest - keep_commits, 0) + 1, latest + 1)
        ]
        referenced = {
            folder for snapshot in retained for folder in snapshot.all_folders()
        }
        names = [table.name for table in tables] or [
            name for name in self.root.children(".") if name != COMMITS_DIR
        ]
        paths = [
            f"{name}/{child}"
            for name in names
            for child in self.root.children(name)
            if child.startswith(WRITE)
        ]
        return [
            folder
            for path in paths
            for folder in self.leaf_folders(path)
            if folder not in referenced
        ]

    def purge(self, *tables: Table, keep_commits: int = 1) -> list[str]:
        """Delete the superseded folders written by this instance. Call only between transactions.

        Folders written by other runs are never deleted. Their paths are returned so that the storage
        owner can delete them once no reader needs them.
        """
        skipped_paths = []
        for folder in self.superseded_folders(*tables, keep_commits=keep_commits):
            if (
                folder in self._own_folders
                or folder.rpartition("/")[0] in self._own_folders
            ):
                self.root.remove(folder)
            else:
                skipped_paths.append(self.root.path_of(folder))
        return skipped_paths

    def claim_folder(self, table: Table) -> str:
        """Generate a unique folder name for a write and record it as owned by this instance."""
        folder = f"{table.name}/{WRITE}={uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def leaf_folders(self, write_folder: str) -> list[str]:
        """List the folders that contain the data files of one write."""
        names = self.root.children(write_folder)
        if any(name.endswith(".parquet") for name in names):
            return [write_folder]
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self.root.exists(_get_commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def open_store(spark: SparkSession, path: str | None, prefix: str) -> TableStore:
    """Open the store at `path`, or a new one in the scratch directory if no path is given."""
    return TableStore(spark, path or new_scratch_path(spark, prefix))


def _get_commit_path(number: int) -> str:
    return f"{COMMITS_DIR}/{number:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
