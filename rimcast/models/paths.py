"""Bit-parallel traversal of the top levels of many trees, with 64 games per machine word.

The games in a node are stored as a bitset, as are those on the high side of a split. A node's
children are then computed with two bitwise operations, without iterating over individual games.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# A game's path uses one bit per level and must fit in one byte.
TOP_LEVELS = 8


class TreeTopLevels(NamedTuple):
    """The top levels of a set of trees, padded to perfect binary trees.

    ``splits`` holds the distinct (position, threshold) pairs. A tree's row of ``uses`` holds each
    node's split index, with level k starting at column 2^k. Its row of ``ends`` holds the node at
    the end of each path. ``are_whole`` is true if all of those nodes are leaves.
    """

    splits: list[tuple[int, float]]
    uses: np.ndarray
    ends: np.ndarray
    are_whole: bool

    @classmethod
    def of(
        cls, node_arrays: tuple[np.ndarray, ...], roots: np.ndarray
    ) -> TreeTopLevels:
        """Extract the top levels of the trees at ``roots``. A leaf is treated as its own child."""
        position, threshold, low = node_arrays
        nodes = frontier = roots[:, None]
        while (is_split := low[frontier] != frontier).any() and frontier.shape[
            1
        ] < 2**TOP_LEVELS:
            nodes = np.hstack([nodes, frontier])
            frontier = np.hstack([low[frontier], low[frontier] + is_split])
        values, ranks = np.unique(threshold[nodes], return_inverse=True)
        keys, split_idx = np.unique(
            position[nodes] * len(values) + ranks, return_inverse=True
        )
        positions, ranks = np.divmod(keys, len(values))
        splits = list(zip(positions.tolist(), values[ranks].tolist(), strict=True))
        return cls(splits, split_idx, frontier, not is_split.any())

    def high_sides(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return a bitset of the games above each split. The input has one row per feature."""
        num_games = feature_matrix.shape[1]
        split_masks = np.zeros(
            (len(self.splits), 8 * math.ceil(num_games / 64)), np.uint8
        )
        unpadded = split_masks[:, : math.ceil(num_games / 8)]
        for mask, (position, threshold) in zip(unpadded, self.splits, strict=True):
            mask[:] = np.packbits(feature_matrix[position] > threshold)
        return split_masks.view(np.uint64)

    def paths(
        self, split_masks: np.ndarray, trees: np.ndarray | slice, num_games: int
    ) -> np.ndarray:
        """Return the column of ``ends`` reached per tree and game, given ``high_sides`` masks."""
        split_idx = self.uses[trees]
        paths = np.zeros((len(split_idx), num_games), np.uint8)
        node_masks = np.empty(
            (split_idx.shape[1], len(split_idx), split_masks.shape[1]), np.uint64
        )
        node_masks[0], width = ~np.uint64(0), 1
        while width < len(node_masks):
            low = node_masks[:width]
            high = node_masks[width : 2 * width]
            split_masks.take(
                split_idx.T[width : 2 * width], axis=0, out=high, mode="clip"
            )
            high &= low
            low ^= high
            is_high = np.unpackbits(
                np.bitwise_or.reduce(high).view(np.uint8), axis=1, count=num_games
            )
            paths += is_high * width
            width *= 2
        return paths
