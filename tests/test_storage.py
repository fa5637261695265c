from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from chronomart.running import run_concurrently
from chronomart.storage.scratch import materialise, get_scratch_root, temporarily
from chronomart.storage.store import Partitioning, Table, TableStore
from tests.support import to_sorted_tuples

ITEMS = Table(
    "items",
    {"id": "int", "size": "int"},
    ("id",),
    Partitioning("tens", "bigint", "size DIV 10"),
)
NOTES = Table("notes", {"id": "int", "size": "int"})


def items(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS items(id, size)")


def commit_items(spark, store, *rows):
    transaction = store.begin()
    transaction.replace(ITEMS, items(spark, *rows))
    return transaction.commit()


def test_multi_table_commit_is_atomic(spark, store):
    transaction = store.begin()
    transaction.append(ITEMS, items(spark, (1, 5)))
    transaction.append(NOTES, transaction.read(ITEMS))
    assert (
        to_sorted_tuples(store.snapshot().read(ITEMS))
        == to_sorted_tuples(store.snapshot().read(NOTES))
        == []
    )
    transaction.commit()
    assert (
        to_sorted_tuples(store.snapshot().read(ITEMS))
        == to_sorted_tuples(store.snapshot().read(NOTES))
        == [(1, 5)]
    )


def test_old_snapshot_remains_readable(spark, store):
    commit_items(spark, store, (1, 5))
    commit_items(spark, store, (2, 6))
    assert to_sorted_tuples(store.snapshot(1).read(ITEMS)) == [(1, 5)]


def test_merge_moves_row_between_partitions_without_rewriting_other_directories(
    spark, store
):
    before = commit_items(spark, store, (1, 5), (2, 6), (3, 25))
    transaction = store.begin()
    assert transaction.merge(ITEMS, items(spark, (1, 26), (4, -15))) == {"rows": 2}
    after = transaction.commit()
    assert to_sorted_tuples(after.read(ITEMS)) == [(1, 26), (2, 6), (3, 25), (4, -15)]
    assert to_sorted_tuples(after.read(ITEMS, [2])) == [(1, 26), (3, 25)]
    assert before.beyond(after).partitions(ITEMS) == {"0"}


def test_conflicting_concurrent_commit_fails(spark, store):
    stale_transaction = store.begin()
    commit_items(spark, store, (1, 5))
    with pytest.raises(FileExistsError):
        stale_transaction.commit()
    assert to_sorted_tuples(store.snapshot().read(ITEMS)) == [(1, 5)]


def test_redeclaring_table_with_different_schema_fails(spark, store):
    commit_items(spark, store, (1, 5))
    with pytest.raises(ValueError, match="other columns"):
        store.begin().declare([Table("items", {"id": "string"})])


def test_concurrent_write_failure_propagates_to_caller(spark, store):
    transaction = store.begin()
    failing_df = spark.range(1).selectExpr("id", "raise_error('lost') AS size")
    writes = {
        "good": lambda: transaction.append(NOTES, items(spark, (1, 5))),
        "bad": lambda: transaction.append(ITEMS, failing_df),
    }
    with pytest.raises(PySparkException, match="lost"):
        run_concurrently(spark, writes)


def test_purge_deletes_only_data_written_by_current_run(spark, store):
    previous_run_snapshot = commit_items(
        spark, TableStore(spark, store.root.path), (1, 5)
    )
    superseded_snapshot = commit_items(spark, store, (2, 5))
    commit_items(spark, store, (3, 5))
    assert store.purge(keep_commits=3) == []
    assert store.purge() == [
        store.root.path_of(folder) for folder in previous_run_snapshot.folders(ITEMS)
    ]
    assert not any(map(store.root.exists, superseded_snapshot.folders(ITEMS)))
    assert to_sorted_tuples(previous_run_snapshot.read(ITEMS)) == [(1, 5)]
    assert to_sorted_tuples(store.snapshot().read(ITEMS)) == [(3, 5)]


def test_store_supports_special_characters_in_root_path(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a b" / "day=1" / "é"))
    assert to_sorted_tuples(commit_items(spark, store, (1, 5)).read(ITEMS)) == [(1, 5)]


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_temporary_scratch_data_is_removed_on_exit(spark):
    with temporarily(spark.range(3), "fleeting") as df:
        assert df.count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("fleeting*"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
