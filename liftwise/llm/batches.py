"""Helpers for running NumPy code on size-limited Arrow record batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from liftwise import llm

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(llm)

Batches = Iterable[pa.RecordBatch]


def column_to_numpy(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def decode_strings(values: pa.Array) -> Iterator[str]:
    """Decode non-null binary values as UTF-8, replacing invalid sequences with U+FFFD."""
    return (value.as_py().decode(errors="replace") for value in values)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray, like: pa.Array) -> pa.Array:
    """Split a byte array into Arrow binary values of the given lengths, with the type of `like`."""
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        like.type
    )


def _split_batch(batch: pa.RecordBatch, starts: np.ndarray) -> list[pa.RecordBatch]:
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a binary column holds at most `max_bytes`, excluding its last value."""
    for batch in batches:
        if len(batch):
            yield from _split_batch(
                batch,
                find_run_starts(flatten_binary(batch[column])[1][:-1] // max_bytes),
            )


def _rebatch_by_key(
    batches: Batches, key: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        if len(batch):
            batch = pa.concat_batches([*pending, batch])
            group_starts = find_run_starts(column_to_numpy(batch, key))
            *complete, last = _split_batch(
                batch, group_starts[find_run_starts(group_starts // batch_rows)]
            )
            yield from complete
            pending = [last]
    yield from pending


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_rows: int,
) -> DataFrame:
    """Apply `func` to batches of about `batch_rows` rows, each holding whole groups in key order.

    Unlike `applyInArrow`, this handles thousands of small groups in one call. The caller must
    split large groups beforehand.
    """

    def process_partition(batches: Batches) -> Batches:
        return map(func, _rebatch_by_key(batches, key, batch_rows))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
