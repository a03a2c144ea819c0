"""Synthetic games with a known signal, for comparing models with brute-force references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rimcast.functions.matrices import to_lists
from rimcast.models.encoding import FeatureEncoding
from rimcast.models.training import TrainingSet
from rimcast.sources.folders import materialize

NUM_GAMES = 1500
FEATURES = ["strong", "weak", "noise", "rare", "constant"]

_rng = np.random.default_rng(7)
INPUTS = np.c_[
    _rng.integers(0, 4, (NUM_GAMES, 3)),
    _rng.random(NUM_GAMES) < 0.1,
    np.ones(NUM_GAMES),
]
LOG_ODDS = 1.2 * INPUTS[:, 0] - 0.5 * INPUTS[:, 1] + 2 * INPUTS[:, 3] - 1
LABELS = (_rng.random(NUM_GAMES) < 1 / (1 + np.exp(-LOG_ODDS))).astype(np.int32)


def make_training_set(spark, labels=LABELS, inputs=INPUTS, partitions=3):
    """Build a training set that keeps the given partition count regardless of data size."""
    columns = {
        "game_id": np.arange(len(labels)),
        "label": labels,
        "inputs": to_lists(inputs),
    }
    df = materialize(
        spark.createDataFrame(pa.table(columns)).repartition(partitions, "game_id")
    )
    return TrainingSet(
        df, FeatureEncoding(FEATURES, {}), len(labels), partition_bytes=1000
    ).whole()


def predict_probabilities(classifier, train):
    return (
        classifier.classify(train.rows).toArrow().sort_by("game_id")["pred"].to_numpy()
    )


def leaf_values(nodes, inputs, features, node_id=1, mask=None):
    """Return each game's leaf value for one tree, given as {node_id: node table row}."""
    mask = np.ones(len(inputs), bool) if mask is None else mask
    node = nodes[node_id]
    if node["feature"] is None:
        return mask * node["value"]
    goes_left = inputs[:, features.index(node["feature"])] <= node["threshold"]
    left_id = node.get("low_child", 2 * node_id)
    children = (left_id, mask & goes_left), (left_id + 1, mask & ~goes_left)
    return sum(leaf_values(nodes, inputs, features, *child) for child in children)


def group_nodes_by_tree(table):
    """Convert a node table to a nested dict of {tree: {node: row}}."""
    trees = {}
    for row in table.sort_by("tree").to_pylist():
        trees.setdefault(row["tree"], {})[row["node"]] = row
    return trees
