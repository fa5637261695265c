"""Test the shuffle, sort and write behaviour of stored vault jobs. All records and data corruption are synthetic."""

import re
from datetime import date, datetime
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chronomart.functions.hashing import packed, unpacked
from chronomart.gold.mart import synchronise
from chronomart.model import CUSTOMER, ORDER, ORDER_LINK, PRODUCT
from chronomart.operators import joins
from chronomart.operators.extracts import get_distinct_states
from chronomart.operators.frames import from_records
from chronomart.operators.hubs import find_key_conflict_rows, build_hub_rows
from chronomart.operators.links import with_product_code
from chronomart.operators.pit import Grid
from chronomart.quality.integrity import _find_violating_keys, check_pit_consistency
from chronomart.sources.reader import Extracts
from chronomart.storage.store import Table, TableStore
from chronomart.vault.changes import diff_vault_rows
from chronomart.vault.declared import LINE_ITEMS, load_link_source
from chronomart.vault.loader import KEY_HISTORY_STEPS, load_extracts
from chronomart.vault.pits import _build_pit_grid
from chronomart.vault.repair import repair
from chronomart.vault.rollback import roll_back
from chronomart.vault.strict import _find_candidate_violations
from tests.changing_shop import LOAD_TIMES, TABLES, key_of
from tests.support import (
    customer,
    make_extracts,
    make_source_df,
    many_partitions,
    order,
    product,
    spark_settings,
    to_sorted_tuples,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange \w+partitioning\((.*)", plan)


def max_shuffled_rows(df, *columns):
    """Run `df` without auto-broadcast or AQE and return the row count of the largest shuffle with any of `columns`."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange" and set(columns) & set(
            node.schema().fieldNames()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    with spark_settings(
        df.sparkSession, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    ):
        replanned_df = df.select("*")
        replanned_df.collect()
        return max(
            iter_shuffle_counts(replanned_df._jdf.queryExecution().executedPlan())
        )


def capture_write_plans(spark, job):
    """Run `job` without auto-broadcast and return the physical plan of each Parquet write, keyed by path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, spark_settings(spark, NO_BROADCASTS):
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        job()
    return plans


def get_table_plans(table, plans):
    table_plans = [plan for path, plan in plans.items() if f"/{table.name}/" in path]
    assert table_plans
    return table_plans


def commit_customer_pit_rows(spark, store, pit_keys):
    """Overwrite the customer point-in-time (PIT) table with one row per (hash key, date) pair in `pit_keys`."""
    table = CUSTOMER.pit_table
    transaction = store.begin()
    transaction.replace(
        table,
        from_records(
            spark, [dict(zip(table.key, row)) for row in pit_keys], table.ddl
        ).coalesce(1),
    )
    return transaction.commit()


@pytest.fixture(scope="module")
def nightly(spark, tmp_path_factory):
    """Return the vault before and after the last nightly load, plus that load's write plans."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("vault")))
    extracts = make_extracts(
        spark, TABLES["src_customers"], TABLES["src_products"], TABLES["src_orders"]
    )
    vaults = [load_extracts(store, extracts.only(LOAD_TIMES[:-1]))]
    plans = capture_write_plans(
        spark, lambda: vaults.append(load_extracts(store, extracts))
    )
    return *vaults, plans


def test_packing_halves_hash_size_and_round_trips_any_string(spark):
    texts = [
        key_of(1),
        key_of(1).upper(),
        key_of(1) + "\n",
        "sixteen letters!",
        "é",
        "",
        None,
    ]
    df = from_records(
        spark, [{"text": text} for text in texts], "text string"
    ).withColumn("bytes", packed("text"))
    actual = df.select(unpacked("bytes"), F.length("bytes")).collect()
    assert [text for text, _ in actual] == texts and actual[0][1] == 16


def test_repair_counts_orphan_pit_rows_without_shuffling_them(spark, store):
    commit_customer_pit_rows(
        spark,
        store,
        [("stray", date(2024, 3, 1))] * 3 + [("stray", None), (None, date(2024, 3, 1))],
    )
    reports = []
    plans = capture_write_plans(spark, lambda: reports.append(repair(store)))
    assert not any(
        "snapshot_date" in keys
        for keys in extract_shuffle_keys(
            "".join([*plans.values(), get_executed_plan(reports[0])])
        )
    )
    assert to_sorted_tuples(reports[0]) == [
        ("pit_customer", None, 0, 1, 0),
        ("pit_customer", "stray", 0, 4, 0),
    ]


def test_vault_diff_compares_rows_without_json_serialisation(nightly):
    before, after, _ = nightly
    assert not re.search(
        "to_json|StructsToJson",
        get_executed_plan(diff_vault_rows(before.snapshot, after.snapshot)),
    )


def test_mart_row_numbering_uses_packed_keys(spark, nightly, store):
    plans = capture_write_plans(spark, lambda: synchronise(nightly[1], store))
    slice_schemas = [
        dict(spark.read.parquet(path).dtypes) for path in plans if "/slices-" in path
    ]
    assert [
        schema["order_key"] for schema in slice_schemas if "order_key" in schema
    ] == ["binary"]
    assert store.snapshot().tables["fact_orders"].columns["order_key"] == "string"


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_prefiltered_joins_are_exact_even_with_saturated_bitmap(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    left_df, right_df = (
        spark.range(0, 900, step).selectExpr("nullif(id, 0) AS id") for step in (1, 3)
    )
    assert to_sorted_tuples(joins.prefiltered_semi_join(left_df, right_df, ["id"])) == [
        (key,) for key in range(3, 900, 3)
    ]
    assert to_sorted_tuples(joins.prefiltered_anti_join(left_df, right_df, ["id"])) == [
        (None,),
        *((key,) for key in range(900) if key % 3),
    ]


def test_versions_with_unchanged_end_date_bypass_join(nightly):
    rewrite_plan = get_table_plans(ORDER.details_table, nightly[2])[-1]
    assert "Union" in rewrite_plan.partition("SortMergeJoin")[0]


def test_merge_bypasses_join_for_unaffected_rows(spark, store):
    table = Table("items", {"id": "bigint", "size": "int"}, ("id",))
    transaction = store.begin()
    transaction.append(table, spark.range(3).selectExpr("id", "1 AS size"))
    plans = capture_write_plans(
        spark,
        lambda: transaction.merge(table, spark.range(1).selectExpr("id", "2 AS size")),
    )
    assert "Union" in get_table_plans(table, plans)[-1].partition("SortMergeJoin")[0]
    assert to_sorted_tuples(transaction.read(table)) == [(0, 2), (1, 1), (2, 1)]


def test_new_links_are_not_reshuffled_by_hash_keys(nightly):
    (plan,) = get_table_plans(ORDER_LINK.table, nightly[2])
    assert not any(
        keys.startswith(ORDER_LINK.hash_key) for keys in extract_shuffle_keys(plan)
    )


def test_satellite_write_does_not_rebalance(nightly):
    assert not any(
        "REBALANCE" in plan for plan in get_table_plans(ORDER.details_table, nightly[2])
    )


def test_rollback_joins_only_versions_whose_end_date_may_change(spark, nightly):
    before, after, _ = nightly
    plans = capture_write_plans(
        spark, lambda: roll_back(after.snapshot.store, LOAD_TIMES[-2])
    )
    assert (
        "Union"
        in get_table_plans(ORDER.details_table, plans)[-1].partition("SortMergeJoin")[0]
    )
    assert to_sorted_tuples(
        after.snapshot.store.snapshot().read(ORDER.details_table)
    ) == to_sorted_tuples(before.details(ORDER))


def test_source_hash_keys_are_computed_after_last_shuffle(spark):
    plan = get_executed_plan(
        get_distinct_states(
            ORDER, make_source_df(spark, ORDER.source, TABLES["src_orders"])
        )
    )
    assert f"AS {ORDER.hash_key}" in plan.partition("Exchange")[0]


def test_current_versions_join_hub_on_packed_keys(spark, nightly):
    with spark_settings(spark, NO_BROADCASTS):
        shuffles = extract_shuffle_keys(get_executed_plan(nightly[1].current(ORDER)))
    assert sum("hex(" in keys for keys in shuffles) == 2 and len(shuffles) <= 3


def test_conflict_check_prefilters_to_rows_with_same_timestamp(nightly):
    assert any(
        "sieve_bits" in plan
        for path, plan in nightly[2].items()
        if "/quarantine/" in path
    )


def test_orphan_check_uses_packed_keys(nightly):
    assert "unhex(" in get_executed_plan(
        _find_violating_keys(nightly[1].snapshot, ORDER_LINK.table)
    )


def test_partitioned_write_enables_concurrent_writers_to_avoid_sort(spark, store):
    commit_customer_pit_rows(
        spark, store, [("a", date(2024, month, 1)) for month in (3, 2, 3)]
    )
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2


def test_write_preserves_rows_when_partitions_exceed_writer_limit(spark, store):
    pit_keys = [
        (key, date(year, month, 1))
        for key in "ab"
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    assert (
        to_sorted_tuples(
            commit_customer_pit_rows(spark, store, pit_keys).read(CUSTOMER.pit_table),
            *CUSTOMER.pit_table.key,
        )
        == pit_keys
    )


def test_pit_spans_shuffle_once_on_packed_keys(nightly):
    grid = Grid(
        F.lit("2024-03-01").cast("date"), F.lit("2024-03-31").cast("date"), tasks=4
    )
    (keys,) = extract_shuffle_keys(get_executed_plan(nightly[1].pit_spans(ORDER, grid)))
    assert "hex(" in keys


def test_pit_grid_sizes_tasks_to_sort_in_memory_for_long_date_range(spark):
    calendar_df = spark.sql("SELECT DATE '2020-01-01', DATE '2024-01-01'")
    hub_stub = SimpleNamespace(count=lambda: 1_000_000)
    vault_stub = SimpleNamespace(
        snapshot=SimpleNamespace(spark=spark),
        calendar=lambda _: calendar_df,
        hub=lambda _: hub_stub,
    )
    assert _build_pit_grid(vault_stub, ORDER).tasks == 731


def test_stored_hashes_compress_to_near_binary_size(spark, store):
    table = Table("hashes", {"hash": "string"})
    transaction = store.begin()
    transaction.append(
        table, spark.range(0, 5000, 1, 1).selectExpr("md5(string(id)) AS hash")
    )
    (file,) = transaction.read(table).inputFiles()
    column_metadata = (
        pyarrow.parquet.ParquetFile(urlparse(file).path).metadata.row_group(0).column(0)
    )
    assert column_metadata.total_compressed_size < 5000 * 24


def test_declared_links_are_clustered_by_part(spark, store):
    rows = [dict(zip(LINE_ITEMS.source.field_names, (i, i % 3, 7))) for i in range(30)]
    snapshot = load_link_source(
        store, LINE_ITEMS, make_source_df(spark, LINE_ITEMS.source, rows), LOAD_TIMES[0]
    )
    (file,) = snapshot.read(LINE_ITEMS.link.table).inputFiles()
    part_keys = (
        pyarrow.parquet.ParquetFile(urlparse(file).path)
        .read()["hub_part_hk"]
        .to_pylist()
    )
    assert part_keys == [key_of(part) for part in range(3) for _ in range(10)]


def test_latest_snapshots_join_deletions_without_reshuffle(spark, nightly):
    with spark_settings(spark, NO_BROADCASTS):
        consistency_df = check_pit_consistency(nightly[1], CUSTOMER)
        assert not any(
            CUSTOMER.deletions_pointer in keys
            for keys in extract_shuffle_keys(get_executed_plan(consistency_df))
        )
        actual = to_sorted_tuples(
            consistency_df, CUSTOMER.hash_key, "is_deleted", "is_stale"
        )
    current_rows = to_sorted_tuples(
        nightly[1].current(CUSTOMER), CUSTOMER.hash_key, "deleted_at"
    )
    assert actual == [
        (key, deleted_at is not None, False) for key, deleted_at in current_rows
    ]


def test_product_code_lookup_colocates_repeated_order_rows(spark):
    extract_times = [
        None,
        *(datetime(2024, 3, day) for day in range(1, 9)),
        datetime(2024, 4, 1),
    ]
    products_df = make_source_df(
        spark,
        PRODUCT.source,
        [product(1, time, product_code=str(time)) for time in extract_times],
    )
    orders_df = make_source_df(
        spark,
        ORDER.source,
        [order(1, time) for time in (*extract_times, datetime(2024, 3, 9))],
    )
    with spark_settings(spark, NO_BROADCASTS), many_partitions(spark):
        enriched_df = with_product_code(
            orders_df.repartition(2), products_df.repartition(2)
        )
        actual = to_sorted_tuples(
            enriched_df.select("extracted_at", "product_code", F.spark_partition_id())
        )
    assert [row[:2] for row in actual] == [(time, str(time)) for time in extract_times]
    assert len({partition_id for *_, partition_id in actual[1:-1]}) == 1


def test_key_conflict_check_shuffles_full_rows_only_for_conflicting_codes(spark):
    valid_rows = [product(i, LOAD_TIMES[0]) for i in range(100)]
    conflicting_rows = [
        product(100, LOAD_TIMES[0], product_code="P-1"),
        product(101, LOAD_TIMES[0], product_code="p-101"),
    ]
    hub_df = build_hub_rows(
        PRODUCT.hub,
        make_source_df(
            spark, PRODUCT.source, [*valid_rows, product(101, LOAD_TIMES[0])]
        ),
    )
    conflicts_df = find_key_conflict_rows(
        PRODUCT,
        make_source_df(spark, PRODUCT.source, valid_rows + conflicting_rows)
        .repartition(2)
        .checkpoint(),
        hub_df,
    )
    assert to_sorted_tuples(conflicts_df, "product_id", "reason") == [
        (100, "shared_key"),
        (101, "other_spelling"),
    ]
    assert max_shuffled_rows(conflicts_df, "product_name") == 3


def test_strict_load_shuffles_full_rows_only_for_candidate_violations(spark, store):
    first_load, second_load, third_load = LOAD_TIMES
    initial_extracts = make_extracts(
        spark,
        [customer(1, first_load, tier="gold")],
        [product(2, first_load, product_code="p-2")],
    )
    vault = load_extracts(store, initial_extracts, KEY_HISTORY_STEPS)
    customers, products, orders = (
        [make_row(i, second_load) for i in range(100)]
        for make_row in (customer, product, order)
    )
    orders += [
        order(100, second_load, customer_id=100),
        order(101, second_load, customer_id=None),
        order(3, third_load, quantity=2),
    ]
    new_extracts = make_extracts(spark, customers, products, orders)
    repartitioned_extracts = Extracts(
        {
            entity: new_extracts[entity].repartition(2).checkpoint()
            for entity in new_extracts.entities
        }
    )
    candidates_df = _find_candidate_violations(vault, repartitioned_extracts)
    assert set(
        to_sorted_tuples(candidates_df, "reason", "entity", "hub_hk", "extracted_at")
    ) == {
        ("code_collision", "product", key_of("P-2"), second_load),
        ("orphan_order", "order", key_of(100), second_load),
        ("orphan_order", "order", key_of(101), second_load),
        ("version_clash", "customer", key_of(1), second_load),
        ("version_clash", "order", key_of(3), second_load),
        ("version_clash", "order", key_of(3), third_load),
    }
    assert (
        max_shuffled_rows(candidates_df, "email", "product_name", "status", "history")
        <= 6
    )
