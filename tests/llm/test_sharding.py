from zlib import crc32

import numpy as np
import pyarrow.parquet
import pytest

from chronomart.llm.queries import shuffled_shards
from chronomart.llm.sharding import FeistelPermutation, with_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import many_partitions, to_sorted_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.forward(range(size))
    assert (
        sorted(positions) == list(permutation.backward(positions)) == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutation_is_pseudorandom_depends_on_seed_and_supports_large_sizes():
    positions_a, positions_b = (
        FeistelPermutation(100_000, seed).forward(range(100_000)) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef(
                [np.arange(100_000), positions_a, positions_b, np.roll(positions_a, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.02
    )
    large_permutation = FeistelPermutation(2**62 + 5)
    indices = [0, 10**15, 2**62]
    assert (
        list(large_permutation.backward(large_permutation.forward(indices))) == indices
    )


def test_sample_corpus_shards_match_permutation(spark, corpus_dir):
    rows = sorted(
        read_table_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    positions = FeistelPermutation(len(rows)).forward(range(len(rows)))
    with many_partitions(spark):
        assert to_sorted_tuples(shuffled_shards(spark, corpus_dir)) == [
            (
                row["doc_id"],
                len(row["text"].encode()) + 1,
                crc32(row["text"].encode()),
                "rows",
                position % 8,
                position // 8,
                None,
            )
            for row, position in zip(rows, positions)
        ]


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *["same"] * 40, "a", "b"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * 20 + [1] * 30), "shard", "content"
    )
    with many_partitions(spark):
        sharded = with_shards(docs, 3)
        assert to_sorted_tuples(sharded) == to_sorted_tuples(
            with_shards(docs.repartition(7), 3)
        )
        write_shards(sharded, str(tmp_path / "shards"))
    assert to_sorted_tuples(sharded, "text", "content") == to_sorted_tuples(
        docs, "text", "content"
    )
    for shard, expected_count in enumerate([17, 17, 16]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pyarrow.parquet.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(expected_count))


def test_handles_empty_input(spark):
    assert with_shards(make_documents(spark, []), 8).isEmpty()
