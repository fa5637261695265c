"""Deterministically shuffle a table into shards using a keyed permutation of its row numbers."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.columns import unique_column_name
from chronomart.llm.hashing import mix64
from chronomart.operators.ordered import with_running_totals


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible pseudo-random permutation of `range(size)` that can be evaluated at any index.

    A balanced Feistel network permutes integers of an even bit width. Out-of-range results are passed through
    the network again (cycle walking, Black and Rogaway 2002), taking fewer than four passes on average.
    """

    size: int
    seed: int = 0
    depth: int = 6

    def forward(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encipher)

    def backward(self, positions: Sequence[int]) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, indices: Sequence[int], cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"The permutation covers the numbers from 0 to {self.size - 1}."
            )
        pending = np.ones(len(values), bool)
        while pending.any():
            values[pending] = cipher(values[pending])
            pending = values >= self.size
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._radix)
        for key in self._keys:
            left, right = right, left ^ mix64(right ^ key) % self._radix
        return left * self._radix + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._radix)
        for key in self._keys[::-1]:
            left, right = right ^ mix64(left ^ key) % self._radix, left
        return left * self._radix + right

    @property
    def _radix(self) -> int:
        """The smallest power of two whose square is at least `size`."""
        return 1 << ((self.size - 1).bit_length() + 1) // 2

    @property
    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * self.depth), "<u8"
        )


def with_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based `row_number`, `shard` and `slot` columns.

    Rows are numbered in `order_by` order, nulls first, and each number is permuted to a shuffled position. The
    shard is the position modulo `num_shards` and the slot is the quotient, so shard sizes differ by at most one,
    slots are contiguous, and `FeistelPermutation.backward` can recover the row number for a slot.

    The result is independent of input partitioning: ties are broken by a hash of the whole row, and each
    duplicate row gets its own slot. Empty input produces empty output. Output columns overwrite existing
    ones of the same name.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        # Allows range partitioning to split a large group of identical rows.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [*(F.col("row")[name] for name in order_by), "content", "origin"]
    numbered_df = with_running_totals(packed_df, sort_keys, {"rank": F.lit(1)})
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    row_number_col = unique_column_name(df, "number")
    position_col = unique_column_name(df, "position")
    permuted_df = numbered_df.select(
        "row.*", (F.col("rank") - 1).alias(row_number_col)
    ).withColumn(position_col, permute(row_number_col))
    return permuted_df.withColumns(
        {
            "row_number": F.col(row_number_col),
            "shard": (F.col(position_col) % num_shards).cast("int"),
            "slot": F.call_function("div", F.col(position_col), F.lit(num_shards)),
        }
    ).drop(row_number_col, position_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `with_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
