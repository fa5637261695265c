"""Streaming cases that an in-order replay misses: out-of-order arrival, restarts, and extracts split across batches."""

import random
import uuid
from hashlib import md5

import pytest
from pyspark.errors import StreamingQueryException

from chronomart.definitions import get_definition
from chronomart.model import CUSTOMER
from chronomart.sources.reader import read_source
from chronomart.sources.schemas import CUSTOMERS, ORDER_CHANGES, ORDERS, PRODUCTS
from chronomart.storage.store import Transaction
from chronomart.streaming import revisions
from chronomart.streaming.current_orders import (
    LATEST_CHANGES,
    RevenueByTier,
    get_current_orders,
    merge_changes,
)
from chronomart.streaming.extracts import BUFFERED_ORDERS, LinkStream, VaultStream
from chronomart.streaming.monitors import LATE_CHANGES, HourlyActivity, OverdueOrders
from chronomart.streaming.order_history import OrderHub, OrderVersions
from chronomart.streaming.queries import stream_order_hub
from chronomart.vault.counts import LOAD_COUNTS
from tests import odd_shop
from tests.support import (
    assert_same_rows,
    order_change,
    customer,
    day,
    make_source_df,
    many_partitions,
    order,
    product,
    run_sql,
    to_sorted_tuples,
    write_table,
)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


def ingest_batch(job, *rows_by_source):
    """Write one file per source to the job's inbox, then process all available input."""
    inbox = job.inbox.path.removeprefix("file:")
    for source, rows in zip(job.sources, rows_by_source):
        write_table(f"{inbox}/{source.name}/{uuid.uuid4().hex}.parquet", source, rows)
    job.catch_up()


def ingest_shuffled_changes(job):
    changes = odd_shop.tables(seed=1)["order_changes"]
    random.Random(5).shuffle(changes)
    for start in range(3):
        ingest_batch(job, changes[start::3])


def test_order_versions_are_independent_of_arrival_order_and_partitioning(
    spark, folders, odd_dir
):
    job = OrderVersions(spark, *folders)
    with many_partitions(spark):
        ingest_shuffled_changes(job)
    assert_same_rows(
        to_sorted_tuples(job.current()),
        to_sorted_tuples(run_sql(odd_dir, get_definition("stream_order_versions"))),
    )


def test_revenue_is_independent_of_arrival_order(spark, folders, odd_dir):
    job = RevenueByTier(
        spark,
        *folders,
        read_source(spark, odd_dir, CUSTOMERS),
        read_source(spark, odd_dir, PRODUCTS),
    )
    ingest_shuffled_changes(job)
    assert_same_rows(
        to_sorted_tuples(job.current()),
        to_sorted_tuples(run_sql(odd_dir, get_definition("stream_revenue_by_tier"))),
    )


def test_hub_has_one_row_per_order_with_load_date_from_its_changes(spark, odd_dir):
    hub_rows = stream_order_hub(spark, odd_dir).collect()
    change_events = set(
        to_sorted_tuples(
            run_sql(odd_dir, "SELECT order_id::VARCHAR, changed_at FROM order_changes")
        )
    )
    assert sorted(row.order_bk for row in hub_rows) == sorted(
        {order_id for order_id, _ in change_events}
    )
    for row in hub_rows:
        assert (row.order_bk, row.load_date) in change_events
        assert (row.hub_order_hk, row.record_source) == (
            md5(row.order_bk.encode()).hexdigest(),
            "src.order_changes",
        )


@pytest.mark.parametrize("after_commit", [False, True])
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, folders, monkeypatch, after_commit
):
    rows = [
        order_change(1, 1, "insert", day(1)),
        order_change(2, 1, "update", day(0), received_at=day(2)),
    ]
    original_commit = Transaction.commit

    def simulate_crash(transaction):
        if after_commit:
            original_commit(transaction)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Transaction, "commit", simulate_crash)
        ingest_batch(HourlyActivity(spark, *folders), rows)

    restarted_job = HourlyActivity(spark, *folders)
    ingest_batch(
        restarted_job, [*rows, order_change(3, 2, "insert", day(1), received_at=day(2))]
    )
    assert to_sorted_tuples(
        restarted_job.current(), "window_start", "change_kind", "change_count"
    ) == [(day(1), "insert", 2)]
    assert to_sorted_tuples(
        restarted_job.store.snapshot().read(LATE_CHANGES), "change_id"
    ) == [(2,)]


def test_running_job_deletes_its_superseded_folders(spark, folders):
    job = HourlyActivity(spark, *folders)
    job.kept_batches = 1
    for change_id in (1, 2):
        ingest_batch(job, [order_change(change_id, 1, "update", day(1))])
    assert job.store.superseded_folders() == []
    assert to_sorted_tuples(job.current(), "change_count") == [(2,)]


def test_overdue_alerts_fire_as_time_advances_then_are_retracted_or_settled(
    spark, folders
):
    job = OverdueOrders(spark, *folders)
    large_order_id = 2**30
    early_changes = [
        order_change(1, 1, "insert", day(1)),
        order_change(2, 2, "insert", day(1)),
    ]
    ingest_batch(
        job, [*early_changes, order_change(3, large_order_id, "insert", day(6))]
    )
    assert job.current().isEmpty()
    ingest_batch(job, [order_change(6, large_order_id, "update", day(7))])
    assert to_sorted_tuples(job.current(), "order_id", "settled_at") == [
        (1, None),
        (2, None),
    ]
    ingest_batch(
        job,
        [
            order_change(4, 1, "update", day(6), status="shipped", received_at=day(8)),
            order_change(7, 2, "delete", day(8)),
        ],
    )
    assert to_sorted_tuples(job.current(), "order_id", "settled_at") == [(2, day(8))]


def test_stale_or_duplicate_change_does_not_restore_deleted_order(spark, store):
    older_changes = [
        order_change(1, 1, "insert", day(1)),
        order_change(2, 2, "update", day(1)),
    ]
    transaction = store.begin()
    for batch in ([order_change(5, 1, "delete", day(2))], older_changes, older_changes):
        merge_changes(transaction, make_source_df(spark, ORDER_CHANGES, batch))
    assert to_sorted_tuples(
        get_current_orders(transaction), "order_id", "change_id"
    ) == [(2, 2)]


def test_unmatched_orders_are_buffered_until_product_stream_advances(spark, folders):
    job = LinkStream(spark, *folders)
    assert job.sources == (ORDERS, PRODUCTS)
    orders = [
        order(1, day(1)),
        order(2, day(1), product_id=2),
        order(3, day(1), product_id=9),
    ]
    ingest_batch(job, orders, [product(2, day(1))])
    assert job.current().count() == 1
    ingest_batch(job, [], [product(1, day(1)), product(1, day(2)), product(9, day(2))])
    assert job.current().count() == 2
    assert job.store.snapshot().is_empty(BUFFERED_ORDERS)
    ingest_batch(job, [order(1, day(2)), order(4, day(2))], [])
    assert job.current().count() == 3


def test_extract_split_across_batches_causes_no_false_deletions(spark, folders):
    job = VaultStream(spark, *folders)
    customers = [
        customer(1, day(1)),
        customer(2, day(1)),
        customer(3, day(1)),
        customer(1, day(2)),
    ]
    ingest_batch(
        job,
        customers,
        [product(1, day(1)), product(1, day(2))],
        [order(1, day(1)), order(1, day(2))],
    )
    assert job.store.snapshot().read(CUSTOMER.hub.table).count() == 3
    assert job.store.snapshot().is_empty(CUSTOMER.deletions_table)
    assert job.store.snapshot().read(CUSTOMER.pit_table).count() == 3

    ingest_batch(job, [customer(2, day(2))], [], [])
    job.flush()
    ever_deleted_df = job.current().filter("deletion_count > 0")
    assert to_sorted_tuples(ever_deleted_df, "hub_hk", "deleted_at") == [
        (md5(b"3").hexdigest(), day(2))
    ]
    assert job.store.snapshot().read(CUSTOMER.pit_table).count() == 3 * 3
    counts_df = job.store.snapshot().read(LOAD_COUNTS).filter("entity = 'customer'")
    assert to_sorted_tuples(counts_df, "extracted_at", "pit_rows") == [
        (day(1), 3),
        (day(2), 9),
    ]


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        (RevenueByTier, {"latest_order_changes": 1}),
        (OrderVersions, {"seen_order_changes": 1, "sat_order_changes": 2}),
        (OverdueOrders, {"order_deadlines": 1, "overdue_orders": 1}),
        (OrderHub, {"hub_order": 0}),
    ],
)
def test_single_change_writes_only_affected_rows_of_large_state(
    spark, folders, data_dir, kind, written
):
    source_dir = str(data_dir / "sf0.1")
    order_id = 10**12
    static_dfs = [
        read_source(spark, source_dir, source)
        for source in (CUSTOMERS, PRODUCTS)
        if kind is RevenueByTier
    ]
    job = kind(spark, *folders, *static_dfs)
    read_source(spark, source_dir, ORDER_CHANGES).write.parquet(
        job.inbox.path_of("order_changes/history")
    )
    ingest_batch(job, [order_change(10**12, order_id, "insert", day(1))])
    before = job.store.snapshot()
    ingest_batch(
        job, [order_change(10**12 + 1, order_id, "update", day(2), status="shipped")]
    )

    snapshot_diff = job.store.snapshot().beyond(before)
    assert {
        name: snapshot_diff.read(snapshot_diff.tables[name]).count() for name in written
    } == written
    assert max(before.read(before.tables[name]).count() for name in written) > 10_000


def test_batch_order_id_filter_is_pushed_down_to_scan(spark, store):
    transaction = store.begin()
    changes_df = make_source_df(
        spark, ORDER_CHANGES, [order_change(i, i, "insert", day(1)) for i in range(999)]
    )
    merge_changes(transaction, changes_df)
    filtered_df = LATEST_CHANGES.read(
        transaction,
        revisions.build_id_range_filter(changes_df.filter("order_id IN (5, 900)")),
    )
    assert to_sorted_tuples(filtered_df, "order_id") == [(5,), (900,)]
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_revision_compaction_preserves_rows_and_bounds_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(revisions, "MERGED_AT_ONCE", 2)
    transaction = store.begin()
    for revision_number, order_ids in enumerate(
        [[1, 2], [2, 3], [2, 3], [2, 3, 4], [3, 4], [4, 5], [1, 5], [5]], 1
    ):
        changes_df = make_source_df(
            spark,
            ORDER_CHANGES,
            [order_change(i, i, "insert", day(1)) for i in order_ids],
        )
        LATEST_CHANGES.revise(transaction, LATEST_CHANGES.read(transaction), changes_df)
        assert to_sorted_tuples(LATEST_CHANGES.read(transaction), "order_id") == [
            (i,) for i in order_ids
        ]
        assert (
            len(transaction.folders(LATEST_CHANGES.stored))
            <= revision_number.bit_count()
        )
    assert transaction.read(LATEST_CHANGES.stored).count() == 1


def test_idle_source_blocks_only_dependent_links(spark, folders):
    job = VaultStream(spark, *folders, whole_extracts=True)
    ingest_batch(job, [], [], [order(1, day(1)), order(2, day(2))])
    assert to_sorted_tuples(job.current(), "entity", "deletion_count") == [
        ("order", 0),
        ("order", 1),
    ]
    ingest_batch(job, [], [product(1, day(1)), product(1, day(2))], [])
    counts_df = job.store.snapshot().read(LOAD_COUNTS).filter("entity = 'order'")
    assert to_sorted_tuples(counts_df, "extracted_at", "links_inserted") == [
        (day(1), 1),
        (day(2), 1),
    ]
