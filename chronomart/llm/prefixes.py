"""Prefix filtering from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

With shingles globally ordered by ascending frequency, two similar sets must share a shingle in their prefixes.
The position of the first shared shingle also gives an upper bound on their overlap.

To count shingles, texts are hash-partitioned into blocks and shingles into shards. Each block pre-aggregates its
counts and sends one row of arrays to each shard, which returns the global totals. Each block and shard holds
roughly the square root of the total shingle count, a few million even for trillions. Even the most frequent
shingle is shuffled only once per block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chronomart.llm.minhash import MinHash

MIN_SHINGLES_PER_GROUP = 10_000
COUNTS_DDL = "block long, shard long, shingles array<long>, counts array<long>"


def find_shared_prefixes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per `node` and prefix `shingle`, for shingles that also occur in another text.

    `texts` has `node`, `text` and the shingle set `size`. In the output, `passed` is the shingle's zero-based rank
    in its text, rarest first. `centrality` is the node's total overlap with all other nodes, divided by the
    square root of its size as in cosine similarity.
    """
    total_shingles = texts.agg(F.sum("size")).first()[0] or 1
    num_groups = math.ceil(
        total_shingles / max(MIN_SHINGLES_PER_GROUP, math.isqrt(total_shingles))
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(_compute_shingle_sets(block, minhash)), return_counts=True
        )
        return _pack_counts(
            pa.repeat(block["block"][0], len(counts)),
            shingles % num_groups,
            shingles,
            counts,
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        shingles = pc.list_flatten(shard["shingles"]).to_numpy()
        _, inverse_indices = np.unique(shingles, return_inverse=True)
        totals = np.bincount(inverse_indices, pc.list_flatten(shard["counts"])).astype(
            np.int64
        )[inverse_indices]
        source_keys = shard.select(["block", "shard"]).take(
            pc.list_parent_indices(shard["shingles"]).filter(totals > 1)
        )
        return _pack_counts(
            *source_keys.columns, shingles[totals > 1], totals[totals > 1]
        )

    def select_prefixes(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingle_sets = _compute_shingle_sets(block, minhash)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        row_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        count_indices = pc.index_in(
            shingles, pc.list_flatten(shared_counts["shingles"])
        )
        counts = (
            pc.list_flatten(shared_counts["counts"])
            .take(count_indices)
            .fill_null(1)
            .to_numpy()
        )
        centrality = np.bincount(row_ids, counts - 1) / np.sqrt(sizes)
        order = np.lexsort((shingles, counts, row_ids))
        ranks = np.concatenate([np.arange(size) for size in sizes])
        is_shared_prefix = (
            100 * (sizes[row_ids] - ranks) >= minhash.min_percent * sizes[row_ids]
        ) & (counts[order] > 1)
        node_columns = {
            "node": block["node"].take(row_ids),
            "centrality": centrality[row_ids],
        }
        return pa.table(
            {**node_columns, "shingle": shingles[order], "passed": ranks}
        ).filter(is_shared_prefix)

    def group_by_block() -> GroupedData:
        return texts.select(
            F.pmod(F.xxhash64("node"), num_groups).alias("block"), "node", "text"
        ).groupBy("block")

    totals = (
        group_by_block()
        .applyInArrow(count_shingles, COUNTS_DDL)
        .groupBy("shard")
        .applyInArrow(merge_counts, COUNTS_DDL)
    )
    with_totals = group_by_block().cogroup(totals.groupBy("block"))
    return with_totals.applyInArrow(
        select_prefixes, "node long, centrality double, shingle long, passed long"
    )


def _compute_shingle_sets(block: pa.Table, minhash: MinHash) -> list[np.ndarray]:
    return [
        minhash.shingle_hashes(text).view(np.int64)
        for text in block["text"].to_pylist()
    ]


def _pack_counts(
    blocks: pa.Array, shards: pa.Array, shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Collect shingles and counts into one row of arrays per (block, shard) pair."""
    flat = pa.table(
        {"block": blocks, "shard": shards, "shingles": shingles, "counts": counts}
    )
    packed = flat.group_by(["block", "shard"], use_threads=False).aggregate(
        [("shingles", "list"), ("counts", "list")]
    )
    return packed.rename_columns({"shingles_list": "shingles", "counts_list": "counts"})
