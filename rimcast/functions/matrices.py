"""Executor-side helpers for treating an Arrow column of equal-length arrays as a NumPy matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), values.size // len(list_array))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def serialize_batch(batch: pa.RecordBatch, codec: str = "zstd") -> bytes:
    """Serialize a batch to compressed Arrow IPC bytes, avoiding per-value conversion in Spark."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    options.compression = codec
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch produced by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without risk of overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into slices of up to ``chunk_size`` (clamped to at least 1)."""
    chunk_size = max(chunk_size, 1)
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing rows in blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for block in chunk_slices(len(matrix), 256):
        transposed[:, block] = matrix[block].T
    return transposed


def group_cumcount(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    counts = np.empty(len(groups), np.int64)
    counts[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return counts
