"""Map-reduce passes over the training games, shared by many model fits.

The games stay in their partitions. A pass sends the fits' current state to the executors and sums
the per-partition statistics, so the number of jobs does not grow with the number of fits.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.matrices import chunk_slices, to_matrix
from rimcast.models.training import TrainingSet
from rimcast.operators.metrics import predicted_class
from rimcast.sources.folders import get_shared_dir

Block = dict[str, np.ndarray]

# Small enough for a block's working arrays to stay in the CPU cache.
GAMES_PER_BLOCK = 512

# Approximate fan-in of the tree reduction; more partitions add more levels.
_PARTIAL_SUMS = 16

# Collect partial sums on the driver if they hold at most this many values, saving a second stage.
FETCHED_SUMS = 2**21

# Limits how many updates must be recomputed after an executor is lost.
_UPDATES_PER_CHECKPOINT = 8

# A worker's garbage collector only tracks this many objects as a result of imports.
_GC_FREEZE_THRESHOLD = 20_000


def as_block(batch: pa.RecordBatch) -> Block:
    """Convert a record batch's columns to NumPy arrays. List columns become matrices."""
    return {
        name: to_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
        for name, column in zip(batch.column_names, batch.columns, strict=True)
    }


def whole_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a partition as a single block, or nothing if it is empty."""
    if non_empty := [batch for batch in batches if len(batch)]:
        yield as_block(pa.concat_batches(non_empty))


def fixed_size_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield blocks of ``GAMES_PER_BLOCK`` rows, then any remainder, regardless of batch sizes."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        aligned_length = len(rows) - len(rows) % GAMES_PER_BLOCK
        yield from (
            as_block(rows[chunk])
            for chunk in chunk_slices(aligned_length, GAMES_PER_BLOCK)
        )
        remainder = [rows[aligned_length:]]
    yield from whole_partition(iter(remainder))


def quantize_for_exact_sum(values: np.ndarray, max_terms: int) -> np.ndarray:
    """Round values in [-1, 1] just enough to sum up to ``max_terms`` exactly in any order."""
    step = 2.0 ** (int(max_terms).bit_length() - 52)
    return np.rint(values / step) * step


class PickledOnce:
    """Decorator that caches the serialized form of a function sent with hundreds of passes.

    Pickling it for every pass would take the driver longer than a short pass takes a worker.
    """

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __call__(self, *args: object):
        return self._function(*args)

    @cached_property
    def _packed(self) -> bytes:
        return cloudpickle.dumps(self._function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)


def freeze_gc() -> None:
    """Exclude imported modules from the garbage collection that runs after each worker task.

    Scanning them takes longer than a short pass. So does counting frozen objects, which is why
    only unfrozen objects are counted.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def to_block_rdd(rows: DataFrame, make_blocks: Callable) -> RDD:
    """Build an RDD of blocks by applying ``make_blocks`` to each partition's batches."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in make_blocks(batches):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    get_shared_dir(rows.sparkSession)
    return rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


@PickledOnce
def _measure_block(map_fn: Callable, block: Block) -> Sequence[np.ndarray]:
    freeze_gc()
    return map_fn(block)


def _added_up(sums: RDD, partitions: int) -> RDD:
    keyed_sums = sums.mapPartitionsWithIndex(
        lambda idx, parts: ((idx % partitions, part) for part in parts)
    )
    return keyed_sums.reduceByKey(
        lambda a, b: list(map(np.add, a, b)), partitions
    ).values()


class Blocks:
    """Context manager that caches a numeric DataFrame's partitions as NumPy arrays.

    Fits make hundreds of short passes, so an RDD is used to avoid repeated query planning and row
    conversion. Lost blocks are recomputed from the DataFrame or the last checkpoint.

    ``make_blocks`` splits a partition into blocks. A worker holds only the one it is processing.
    """

    def __init__(
        self, rows: DataFrame, make_blocks: Callable = whole_partition
    ) -> None:
        blocks = to_block_rdd(rows, make_blocks)
        self._cached: list[RDD] = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._depth = math.ceil(
            math.log(max(blocks.getNumPartitions(), 2), _PARTIAL_SUMS)
        )
        self._updates = 0

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def total(
        self,
        map_fn: Callable[[Block], Sequence[np.ndarray]],
        reduce_fn: np.ufunc = np.add,
    ) -> Sequence[np.ndarray]:
        """Apply ``map_fn`` to every block and reduce each resulting array, in one pass."""
        block_stats = self._cached[-1].map(partial(_measure_block, map_fn))
        totals = block_stats.treeReduce(
            lambda a, b: list(map(reduce_fn, a, b)), self._depth
        )
        self._release(keep=1)
        return totals

    def concluded(
        self,
        map_fn: Callable[[Block], Sequence[np.ndarray]],
        finalize_fn: Callable,
        size: float = math.inf,
    ):
        """Aggregate ``size`` sums in one pass and finalize, in a task if too large to collect."""
        partitions = self._cached[-1].getNumPartitions()
        if partitions > 1 and size * min(partitions, _PARTIAL_SUMS) <= FETCHED_SUMS:
            return finalize_fn(self.total(map_fn))
        sums = self._cached[-1].map(partial(_measure_block, map_fn))
        while (partitions := sums.getNumPartitions()) > 1:
            sums = _added_up(sums, math.ceil(partitions / _PARTIAL_SUMS))
        [result] = sums.map(finalize_fn).collect()
        self._release(keep=1)
        return result

    def listed(self, to_rows: Callable[[Block], Iterable[tuple]]) -> RDD:
        """Flat-map ``to_rows`` over the cached blocks."""
        return self._cached[-1].flatMap(partial(_measure_block, to_rows))

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Add or replace columns. The update is evaluated lazily as part of the next pass."""
        updated = self._cached[-1].map(lambda block: block | update_fn(block))
        self._cached.append(updated.persist(StorageLevel.MEMORY_AND_DISK))
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            updated.checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def judged(
    train: TrainingSet, predict_proba: Callable[[int, np.ndarray], Sequence]
) -> DataFrame:
    """Return the held-out predictions of all trials, computed in a single pass over the games.

    ``predict_proba(resample, inputs)`` returns each setting's probabilities for held-out games.
    """
    resamples = train.resamples

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for games in map(as_block, batches):
            for resample in range(resamples):
                held_out = np.flatnonzero(games["draws"][:, resample] == 0)
                for setting, pred in enumerate(
                    predict_proba(resample, games["inputs"][held_out]), 1
                ):
                    trial_ids = np.full(
                        (len(pred), 2), [setting, resample + 1], np.int32
                    ).T
                    yield pa.record_batch(
                        [*trial_ids, games["label"][held_out], pred], column_names
                    )

    column_names = ["setting", "resample", "label", "pred"]
    scored_df = train.rows.mapInArrow(
        score, "setting int, resample int, label int, pred double"
    )
    return scored_df.withColumn("prediction", predicted_class(F.col("pred"))).drop(
        "pred"
    )
