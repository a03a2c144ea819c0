"""Utilities for processing text within a Spark task in zero-copy slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 * 2**20


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based value offsets of a string or binary array."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a fixed-width array into binary values at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def release_freed_memory() -> None:
    """Release unused memory held by Arrow's allocator and the system allocator used by NumPy.

    Workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any value."""
    if len(values):
        _, offsets = bytes_and_offsets(values)
        yield from (
            slice(*bounds)
            for bounds in pairwise(run_offsets(offsets[:-1] // SLICE_BYTES))
        )
        release_freed_memory()


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: DataType | str
) -> Column:
    """Apply ``func`` to a non-null string or binary column, one bounded slice at a time."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    return apply(column)


class _PickleByValue:
    """Wrapper that pickles as the wrapped object, including its classes, without copying arrays."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        buffers = []
        payload = cloudpickle.dumps(self._value, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (payload,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to workers without this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
