"""Helpers for running NumPy and Arrow code in Spark tasks with a small, bounded memory footprint."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyframe.parallel import spread

Built = TypeVar("Built")
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_BATCH_BYTES = 4 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for tasks that builds `factory(*args)` once per Python worker. Keep the broadcast `args` small."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            # A reused worker may still hold objects built by an earlier job.
            gc.collect()
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def slice_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Slice batches to a few megabytes each, regardless of the session's limit. An oversized row gets its own batch."""
    for batch in batches:
        if batch.nbytes <= _BATCH_BYTES or len(batch) == 1:
            yield batch
        else:
            yield from slice_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column | str
) -> Column:
    """Apply `func` to `input_col` as an Arrow UDF that is evaluated once, however often its result is referenced."""

    @wraps(func)
    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays([func(chunk) for chunk in slice_batches([batch])])
        release_memory()
        return result

    # Spark re-evaluates a deterministic UDF for every expression that references its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(input_col)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by the integer columns `keys` and apply `func` to each group. Every group must be of bounded size.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_slices, current_key = [], None
        for batch in batches:
            row_keys = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = [
                0,
                *(np.flatnonzero((row_keys[1:] != row_keys[:-1]).any(axis=1)) + 1),
            ]
            results = []
            for start, end, group_key in zip(
                starts, [*starts[1:], len(batch)], row_keys[starts].tolist()
            ):
                if group_slices and group_key != current_key:
                    results.append(func(pa.Table.from_batches(group_slices)))
                    group_slices = []
                group_slices.append(batch.slice(start, end - start))
                current_key = group_key
            if results:
                yield from pa.concat_tables(results).combine_chunks().to_batches()
        if group_slices:
            yield from func(pa.Table.from_batches(group_slices)).to_batches()
        release_memory()

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise a worker stays at peak usage, even while idle in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the raw bytes of `values` in a binary array, split at the given element `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def binary_to_matrix(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    return (
        get_bytes_and_offsets(values.combine_chunks())[0]
        .view(dtype)
        .reshape(len(values), -1)
    )


def flatten_with_offsets(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the list offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.cumulative_sum(
        lengths, include_initial=True, dtype=np.int32
    )


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer, using its published constants."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
