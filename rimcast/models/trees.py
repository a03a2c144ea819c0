"""Fitted tree ensembles, represented as a node table for scoring, persistence and explanation.

Each row is a ``node`` of a ``tree``, with node 1 as the root. A split tests ``feature``, at index
``position`` of the inputs: values up to and including ``threshold`` go to node ``low_child``, and
the rest to ``low_child + 1``. Leaves have nulls in those columns and a ``value`` instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.matrices import chunk_slices, to_matrix, blocked_transpose
from rimcast.models.paths import TreeTopLevels
from rimcast.operators.metrics import predicted_class
from rimcast.sources.frames import write_table

# Number of (game, tree) pairs per batch, sized to fit in the CPU cache.
PAIRS_PER_BATCH = 2**15

# Minimum batch size at which it is faster to evaluate each distinct split once for all games.
_LARGE_BATCH_GAMES = 2**9

# Chunk sizes, in games and trees, for traversing those large batches.
_GAMES_AT_ONCE, _TREES_AT_ONCE = 2**13, 16


def gini_decrease(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Compute the count-weighted decrease in Gini impurity from each child's class counts."""
    (low_0, low_1), (high_0, high_1) = np.asarray(low, float), np.asarray(high, float)
    low_count = low_0 + low_1
    high_count = high_0 + high_1
    imbalance = low_1 * high_0 - low_0 * high_1
    return (
        2
        * imbalance**2
        / np.maximum(low_count * high_count * (low_count + high_count), 1)
    )


def segment_argmax(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment, given the offsets ``starts``."""
    maxima = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
    )
    max_indices = np.flatnonzero(scores == maxima)
    return max_indices[np.searchsorted(max_indices, starts)]


def _traverse_top_levels(levels: TreeTopLevels, inputs: np.ndarray) -> np.ndarray:
    leaves = np.empty((len(inputs), len(levels.ends)), np.int32)
    ends = levels.ends.astype(np.int32)
    for rows in chunk_slices(len(inputs), _GAMES_AT_ONCE):
        split_results = levels.high_sides(blocked_transpose(inputs[rows]))
        for trees in chunk_slices(len(ends), _TREES_AT_ONCE):
            paths = levels.paths(split_results, trees, rows.stop - rows.start)
            leaves[rows, trees] = np.array([*map(np.take, ends[trees], paths)]).T
    return leaves


class NodeArrays(NamedTuple):
    """Ensemble nodes as parallel arrays. ``low`` indexes the low child; a leaf points to itself."""

    position: np.ndarray
    threshold: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> NodeArrays:
        """Build the arrays from a node table sorted by tree and node."""
        node_ids = nodes["node"].to_numpy()
        keys = np.cumsum(node_ids == 1) * (node_ids.max() + 1) + node_ids
        child_offsets = np.maximum(
            nodes["low_child"].fill_null(0).to_numpy() - node_ids, 0
        )
        return cls(
            nodes["position"].fill_null(0).to_numpy().astype(np.int64),
            nodes["threshold"].fill_null(np.inf).to_numpy(),
            np.searchsorted(keys, keys + child_offsets),
        )

    def descend(
        self, inputs: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each selected row of ``inputs`` reaches from its starting node."""
        values = inputs.ravel()
        offsets = row_indices * inputs.shape[1]
        while True:
            is_high = values.take(
                offsets + self.position.take(nodes)
            ) > self.threshold.take(nodes)
            nodes, previous_nodes = self.low.take(nodes) + is_high, nodes
            if np.array_equal(nodes, previous_nodes):
                return nodes

    def leaves(self, inputs: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return a matrix of leaf indices with one row per game and one column per root."""
        if (
            len(inputs) >= _LARGE_BATCH_GAMES
            and (levels := TreeTopLevels.of(self, roots)).are_whole
        ):
            return _traverse_top_levels(levels, inputs)
        inputs = np.ascontiguousarray(inputs)
        leaves = np.empty((len(inputs), len(roots)), np.int32)
        for rows in chunk_slices(len(inputs), PAIRS_PER_BATCH // len(roots)):
            leaves[rows] = self.descend(inputs, np.r_[rows][:, None], roots)
        return leaves

    def columns(
        self, node_ids: np.ndarray, features: Sequence[str]
    ) -> Mapping[str, pa.Array]:
        """Build the columns ``node`` to ``threshold``, given each node's id within its tree."""
        is_leaf = self.low == np.arange(len(self.low))
        position = pa.array(self.position.astype(np.int32), mask=is_leaf)
        return {
            "node": pa.array(node_ids),
            "low_child": pa.array(node_ids[self.low], mask=is_leaf),
            "position": position,
            "feature": pa.array(features, pa.string()).take(position),
            "threshold": pa.array(self.threshold, mask=is_leaf),
        }


def root_indices(nodes: pa.Table) -> np.ndarray:
    """Return the row index of each tree's root."""
    return np.flatnonzero(nodes["node"].to_numpy() == 1)


@dataclass(frozen=True)
class TreeEnsemble(ABC):
    """An ensemble of depth-limited trees, whose node ``table`` is small enough to broadcast."""

    table: pa.Table

    @abstractmethod
    def probability(self, leaf_sum: Column) -> Column:
        """Convert the sum of a game's leaf values to the probability of label 1."""

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return the node table as a DataFrame."""
        return spark.createDataFrame(self.table)

    def classify(self, encoded: DataFrame) -> DataFrame:
        """Add ``pred`` and ``prediction``. Needs no shuffle, so it also supports streaming."""
        values = self.table["value"].fill_null(0).to_numpy()
        model = (root_indices(self.table), values, *NodeArrays.of(self.table))
        broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("double")
        def sum_leaf_values(inputs: pa.Array) -> pa.Array:
            roots, values, *arrays = broadcast_model.value
            return pa.array(
                values[NodeArrays(*arrays).leaves(to_matrix(inputs), roots)].sum(axis=1)
            )

        scored = encoded.withColumn("pred", self.probability(sum_leaf_values("inputs")))
        return scored.withColumn("prediction", predicted_class(F.col("pred")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table as Parquet."""
        write_table(self.nodes(spark), folder)

    @classmethod
    def of(cls, nodes: DataFrame) -> TreeEnsemble:
        """Build an ensemble from a DataFrame of nodes."""
        return cls(sort_nodes(nodes.toArrow()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        """Load an ensemble written by ``save``."""
        return cls.of(spark.read.parquet(folder))


def sort_nodes(nodes: pa.Table) -> pa.Table:
    """Sort the table by tree and node, as ``NodeArrays`` requires."""
    return nodes.sort_by([("tree", "ascending"), ("node", "ascending")])


class Forest(TreeEnsemble):
    """An ensemble that averages its leaf values, each the fraction of rows with label 1.

    Nodes also store ``row_count``, ``positives`` and ``fall``, the split's impurity decrease.
    """

    def probability(self, leaf_sum: Column) -> Column:
        return leaf_sum / len(root_indices(self.table))


class BoostedTrees(TreeEnsemble):
    """An ensemble whose leaf values sum to log odds. Tree 0 is a single leaf holding the prior.

    The children of node k are 2k and 2k + 1. Nodes also store ``row_count``, ``residual_sum`` and
    ``weight_sum`` over their tree's subsample, and the ``log_loss`` on all games after that tree.
    """

    def probability(self, leaf_sum: Column) -> Column:
        return 1 / (1 + F.exp(-leaf_sum))

    def first(self, num_trees: int) -> BoostedTrees:
        """Return the model truncated to the first ``num_trees`` boosting iterations."""
        return BoostedTrees(
            self.table.filter(self.table["tree"].to_numpy() <= num_trees)
        )
