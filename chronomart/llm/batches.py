"""Utilities that bound the memory usage of Python tasks, regardless of the batch size Spark sends."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already has a limit configured.

    Text data fills Spark's default 64 MB batches, and each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def slice_batches(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of the string or binary `batches` in order, each exceeding `max_bytes` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch).fill_null(0).to_numpy()
        _, starts = np.unique((sizes.cumsum() - sizes) // max_bytes, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]
    # Release pooled memory: the worker is reused by other tasks, which may not use Arrow's allocator.
    pa.default_memory_pool().release_unused()


class BatchCache:
    """Caches the results of a function that maps a list of keys to an array of values.

    When over capacity, it evicts the newer half, since the most frequent keys tend to be seen first.
    """

    def __init__(self, compute: Callable[[list], pa.Array], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._known: pa.Table | None = None

    def values_of(self, keys: pa.Array) -> pa.Array:
        cached = self._known or pa.table({"key": keys[:0], "value": self._compute([])})
        hits = cached.filter(pc.is_in(cached["key"], keys))
        encoded_keys = pa.concat_arrays([*hits["key"].chunks, keys]).dictionary_encode()
        missing_keys = encoded_keys.dictionary[len(hits) :].to_pylist()
        computed = pa.table(
            {
                "key": pa.array(missing_keys, keys.type),
                "value": self._compute(missing_keys),
            }
        )
        self._known = pa.concat_tables(
            [
                (
                    cached[: self._capacity // 2]
                    if len(cached) > self._capacity
                    else cached
                ),
                computed,
            ]
        )
        return (
            pa.concat_tables([hits, computed])["value"]
            .combine_chunks()
            .take(encoded_keys.indices[len(hits) :])
        )
