"""Stochastic gradient boosting for log loss (Friedman, Comput. Stat. Data Anal. 38, 2002).

A model is initialised with the prior log odds. Each tree is fitted by least squares to the previous
trees' residuals on half of the games, and each leaf takes a Newton step scaled by the shrinkage.

All resamples of a setting share the same data passes, and most trees need one pass instead of one
per level. A pass builds residual histograms by feature and bin for the deepest nodes of a draft
(speculative) tree. Aggregating them up the tree gives the best split of every node. If these match
the draft, the tree is identical to one grown level by level; otherwise the revised draft is tried
next. The same pass extends the drafts of subsequent trees by one level, using the current residuals.

On large datasets, few features are ever selected at a root or anywhere above the last level, so
drafts only consider previously selected features. The pass that verifies a tree considers them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rimcast.functions.matrices import chunk_slices, sigmoid
from rimcast.functions.randomness import hash_keys
from rimcast.models.binning import BINS, NO_SPLIT, BinnedGames
from rimcast.models.passes import (
    Block,
    Blocks,
    PickledOnce,
    judged,
    quantize_for_exact_sum,
    whole_partition,
)
from rimcast.models.training import Learner, Setting, TrainingSet, TuningTrials
from rimcast.models.trees import PAIRS_PER_BATCH, BoostedTrees, NodeArrays, root_indices
from rimcast.parallel import side_by_side

# Finished trees are sent with every pass, and applied to the cached log odds after this many passes.
_MAX_PENDING_TREES = 10

# Number of games that justifies a separate task in each pass, if a core is available.
_GAMES_PER_TASK = 2**16

# At this size or above, an extra pass for a mispredicted root is cheaper than drafting on all features.
_LARGE_BLOCK_GAMES = 2**15

# Below the root, features can be selected by chance, so only this many recent trees are considered.
_RECENT_TREES = 24


def subsample_mask(sampling_keys: np.ndarray, tree: int, fraction: float) -> np.ndarray:
    """Return a mask of the games sampled to train a tree. Trees are numbered from 1."""
    return hash_keys(tree, sampling_keys) >> 32 < fraction * 2**32


def _to_feature_major(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Convert a partition to a single block whose ``bins`` array has one row per feature."""
    for games in whole_partition(batches):
        draws = np.asfortranarray(
            games["draws"], np.min_scalar_type(-1 - games["draws"].max())
        )
        yield games | {"bins": np.ascontiguousarray(games["bins"].T), "draws": draws}


def _node_indices_at_level(
    level: int, bins: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the index, within ``level``, of the node that each game reaches in each tree.

    Each row of ``splits`` holds feature * BINS + last left bin for node 1, its children 2 and 3, etc.
    As in ``paths``, node membership and the games above each split threshold are stored as bitsets.
    """
    node_indices = np.zeros((len(splits), bins.shape[1]), np.min_scalar_type(2**level))
    unique_splits, inverse = np.unique(splits[:, : 2**level], return_inverse=True)
    split_bins = (unique_splits % BINS).astype(bins.dtype)
    split_masks = np.packbits(bins[unique_splits // BINS] > split_bins[:, None], axis=1)
    node_masks = np.full((1, len(splits), split_masks.shape[1]), 255, np.uint8)
    for depth in range(level):
        right = node_masks & split_masks[inverse.T[2**depth : 2 ** (depth + 1)]]
        node_indices += node_indices
        node_indices += np.unpackbits(
            np.bitwise_or.reduce(right), axis=1, count=bins.shape[1]
        )
        node_masks = np.stack([node_masks ^ right, right], axis=1).reshape(
            2 * len(right), *right.shape[1:]
        )
    return node_indices


def _pack_feature_pairs(bins: np.ndarray) -> np.ndarray:
    """Pair the first half of the features with the second, encoding two bins as one integer."""
    half = math.ceil(len(bins) / 2)
    return bins[:half].astype(np.int16) * BINS + bins[-half:]


def _feature_histograms(
    bins: np.ndarray,
    sampled_rows: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    stats: Sequence,
) -> list[np.ndarray]:
    """Sum each statistic over the sampled games by feature, node and bin."""
    histograms = [np.zeros((len(bins), num_nodes, BINS), stat.dtype) for stat in stats]
    chunk_size = min(math.ceil(PAIRS_PER_BATCH / max(len(sampled_rows), 1)), len(bins))
    offsets = (np.arange(chunk_size)[:, None] * num_nodes + node_indices) * BINS
    stats = [np.tile(stat, chunk_size) for stat in stats]
    for chunk in chunk_slices(len(bins), chunk_size):
        keys = (
            bins[chunk].take(sampled_rows, axis=1) + offsets[: chunk.stop - chunk.start]
        ).ravel()
        for histogram, stat in zip(histograms, stats, strict=True):
            np.add.at(histogram[chunk].ravel(), keys, stat[: len(keys)])
    return histograms


def _pair_histograms(
    pairs: np.ndarray,
    sampled_rows: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    stats: Sequence,
) -> list[np.ndarray]:
    """Compute the same sums as ``_feature_histograms`` for the first and second feature of each pair.

    The joint histogram buffer is reused across pairs so that it stays in the CPU cache.
    """
    histograms = [
        np.empty((2, len(pairs), num_nodes, BINS), stat.dtype) for stat in stats
    ]
    buffers = [np.empty((num_nodes, BINS, BINS), stat.dtype) for stat in stats]
    offsets = node_indices.astype(np.min_scalar_type(-num_nodes * BINS**2)) * BINS**2
    ones = np.ones(BINS)
    for pair, codes in enumerate(pairs):
        keys = (codes.take(sampled_rows) + offsets).astype(np.intp)
        for (first, second), buffer, stat in zip(
            histograms, buffers, stats, strict=True
        ):
            buffer.view(np.uint8).fill(0)
            np.add.at(buffer.ravel(), keys, stat)
            first[pair] = (buffer.reshape(-1, BINS) @ ones).reshape(num_nodes, BINS)
            second[pair] = (ones @ buffer.view(float)).view(stat.dtype)
    return histograms


def _build_histograms(
    games: Block,
    sampled_rows: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    stats: np.ndarray,
) -> np.ndarray:
    """Build histograms of the sampled games, indexed by statistic, node, feature and bin.

    Scatter-adds dominate training time, so four are fused into one: the first two statistics are
    packed into a complex number, and two features share a joint histogram when games outnumber cells.
    """
    bins = games["bins"]
    stats = [stats[0] + 1j * stats[1], *stats[2:]]
    if len(sampled_rows) < num_nodes * BINS**2:
        packed, *rest = _feature_histograms(
            bins, sampled_rows, node_indices, num_nodes, stats
        )
    else:
        halves = _pair_histograms(
            games["pairs"], sampled_rows, node_indices, num_nodes, stats
        )
        packed, *rest = (
            np.vstack([first[: len(bins) // 2], second]) for first, second in halves
        )
    return np.array([packed.real, packed.imag, *rest]).swapaxes(1, 2)


@PickledOnce
def _apply_pending_trees(
    priors: np.ndarray, pending_trees: Sequence[tuple], games: Block
) -> Block:
    """Return ``log_odds`` per fit and game after applying the pending (fits, splits, values) trees."""
    log_odds = games.get("log_odds", priors[:, None]) + np.zeros(len(games["label"]))
    for fits, splits, values in pending_trees:
        leaves = _node_indices_at_level(
            values.shape[1].bit_length() - 1, games["bins"], splits
        )
        for fit, leaf_values, leaf_indices in zip(fits, values, leaves, strict=True):
            log_odds[fit] += leaf_values.take(leaf_indices)
    return {"log_odds": log_odds}


def _loss_and_gradients(
    log_odds: np.ndarray, label: np.ndarray, draws: np.ndarray, max_draws: int
):
    """Return one fit's log loss in two parts, and each game's draws, residual and Hessian p(1 - p)."""
    loss = np.zeros(2)
    stats = np.empty((3, len(label)))
    for chunk in chunk_slices(len(label), PAIRS_PER_BATCH // 4):
        logits, y, stats[0, chunk] = log_odds[chunk], label[chunk], draws[chunk]
        min_loss = np.log1p(np.exp(-np.abs(logits)))
        prob = np.exp(np.minimum(logits, 0) - min_loss)
        for row, stat in enumerate([y - prob, prob * (1 - prob)], 1):
            np.multiply(
                quantize_for_exact_sum(stat, max_draws),
                stats[0, chunk],
                out=stats[row, chunk],
            )
        # Sum the fractional and integer parts separately so that the total is exact in any order.
        losses = min_loss + np.maximum((1 - 2 * y) * logits, 0)
        int_part = np.floor(losses)
        loss += [
            part @ stats[0, chunk]
            for part in (quantize_for_exact_sum(losses - int_part, max_draws), int_part)
        ]
    return loss, stats


@PickledOnce
def _compute_block_stats(
    apply_pending: partial,
    fraction: float,
    max_draws: int,
    request: tuple,
    games: Block,
) -> list:
    """Return each fit's log loss, then each draft's histograms by fit, statistic, node, feature and bin.

    ``request`` holds the active fits, their next tree numbers, their upcoming drafts and the
    candidate features for each draft. The statistics are draw counts and residuals, plus Hessians
    for the first draft.
    """
    (fits, trees, drafts, candidate_features), bins, label = (
        request,
        games["bins"],
        games["label"].astype(float),
    )
    log_odds = apply_pending(games)["log_odds"]
    levels = range(len(candidate_features))[::-1]
    node_indices = [
        _node_indices_at_level(level, bins, drafts[:, draft])
        for draft, level in enumerate(levels)
    ]
    blocks = [
        {"bins": subset, "pairs": _pack_feature_pairs(subset)}
        for subset in (bins[ids] for ids in candidate_features)
    ]
    get_sample_mask = cache(lambda tree: subsample_mask(games["lot"], tree, fraction))

    def compute_fit_stats(fit: int) -> Iterator[np.ndarray]:
        draws = games["draws"][:, fits[fit]]
        loss, stats = _loss_and_gradients(log_odds[fits[fit]], label, draws, max_draws)
        yield loss
        for draft, level in enumerate(levels):
            sampled_rows = np.flatnonzero(
                get_sample_mask(trees[fit] + draft) & (draws > 0)
            )
            sampled_stats = stats[: 2 if draft else 3].take(sampled_rows, axis=1)
            yield _build_histograms(
                blocks[draft],
                sampled_rows,
                node_indices[draft][fit].take(sampled_rows),
                2**level,
                sampled_stats,
            )

    return [
        *map(
            np.array,
            zip(*([*compute_fit_stats(fit)] for fit in range(len(fits))), strict=True),
        )
    ]


def _best_splits(low: np.ndarray, min_leaf: int) -> np.ndarray:
    """Find each node's least-squares split from its cumulative histograms. Ties go to the first."""
    count, residual = low[:2]
    total_count, total_residual = low[:2, :, NO_SPLIT, None]
    gain = residual * total_count
    denominator = total_count - count
    gain -= total_residual * count
    gain *= gain
    gain *= np.minimum(count, denominator) >= min_leaf
    denominator *= count
    gain /= np.maximum(denominator, 1, out=denominator)
    best = gain.argmax(axis=1)
    return np.where(gain[np.arange(len(best)), best] > 0, best, NO_SPLIT)


@PickledOnce
def _revise_draft_trees(
    min_leaf: int,
    candidate_features: Sequence[np.ndarray],
    totals: Sequence[np.ndarray],
) -> tuple:
    """Return each fit's loss, its revised drafts and the leaf sums of its first draft."""
    loss, *draft_histograms = totals
    num_leaves = 2 ** len(draft_histograms)
    drafts = np.full((len(loss), len(draft_histograms), num_leaves), NO_SPLIT)
    leaf_sums = np.empty((len(loss), 3, num_leaves))
    for fit, (draft, histograms) in product(
        range(len(loss)), enumerate(draft_histograms)
    ):
        left_sums = deepest_sums = (
            histograms[fit].cumsum(axis=-1).reshape(*histograms.shape[1:3], -1)
        )
        while num_nodes := left_sums.shape[1]:
            column, split_bin = np.divmod(_best_splits(left_sums, min_leaf), BINS)
            drafts[fit, draft, num_nodes : 2 * num_nodes] = (
                candidate_features[draft][column] * BINS + split_bin
            )
            left_sums = left_sums[:2, :-1:2] + left_sums[:2, 1::2]
        if not draft:
            leaf_sums[fit, :, ::2] = deepest_sums[
                :, np.arange(num_leaves // 2), drafts[fit, 0, num_leaves // 2 :]
            ]
            leaf_sums[fit, :, 1::2] = (
                deepest_sums[..., NO_SPLIT] - leaf_sums[fit, :, ::2]
            )
    return loss.sum(axis=1), drafts, leaf_sums


class _BoostingState:
    """Finished and draft trees, with one fit per resample. Tree 0 is never split."""

    def __init__(self, fits: int, trees: int, levels: int, shrinkage: float) -> None:
        shape = fits, 1 + trees + levels
        self.levels, self.shrinkage = levels, shrinkage
        self.next_tree = np.ones(fits, np.int64)
        self.splits = np.full((*shape, 2**levels), NO_SPLIT)
        self.leaf_sums = np.zeros((*shape, 3, 2**levels))
        self.values = np.zeros((*shape, 2**levels))
        self.losses = np.zeros(shape)

    def window(self, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each fit's upcoming trees, one tree per level."""
        return fits[:, None], self.next_tree[fits, None] + np.arange(self.levels)

    def root_features(self) -> np.ndarray:
        """Return the features selected at any root, plus feature 0, which provides node totals."""
        return np.union1d(0, self.splits[..., 1] // BINS)

    def draft_features(self, fits: np.ndarray) -> list[np.ndarray]:
        """Return the candidate features for each draft after the first.

        These are the root features plus any recently selected at the levels the draft covers.
        """
        recent_trees = np.maximum(
            self.next_tree[fits, None] - np.arange(_RECENT_TREES), 0
        )
        splits = self.splits[fits[:, None], recent_trees]
        root_feature_ids = self.root_features()
        depths = range(self.levels - 1, 0, -1)
        return [
            np.union1d(root_feature_ids, splits[..., : 2**depth] // BINS)
            for depth in depths
        ]

    def adopt(
        self, fits: np.ndarray, drafts: np.ndarray, leaf_sums: np.ndarray
    ) -> tuple:
        """Store the revised drafts and return the newly finished trees as (fits, splits, values)."""
        trees = self.next_tree[fits]
        half = 2 ** (self.levels - 1)
        is_verified = (drafts[:, 0, :half] == self.splits[fits, trees, :half]).all(
            axis=1
        )
        newton_steps = leaf_sums[:, 1] / np.where(
            leaf_sums[:, 2] > 0, leaf_sums[:, 2], np.inf
        )
        self.values[fits, trees] = values = self.shrinkage * newton_steps
        self.splits[self.window(fits)], self.leaf_sums[fits, trees] = drafts, leaf_sums
        self.next_tree[fits] += is_verified
        return fits[is_verified], drafts[is_verified, 0], values[is_verified]

    def model(
        self, fit: int, trees: int, thresholds: np.ndarray, features: Sequence[str]
    ):
        """Export a fit's trees as a table. Unsplit nodes route games to their leftmost descendant."""
        num_leaves = 2**self.levels
        splits = np.c_[
            self.splits[fit, : trees + 1], np.full((trees + 1, num_leaves), NO_SPLIT)
        ]
        sums, values = (
            np.tile(array[fit, : trees + 1], 2)
            for array in (self.leaf_sums, self.values)
        )
        for node in range(num_leaves - 1, 0, -1):
            sums[..., node] = sums[..., 2 * node] + sums[..., 2 * node + 1]
            values[:, node] = values[:, 2 * node]
        exists = np.repeat(splits[:, :num_leaves] != NO_SPLIT, 2, axis=1) | (
            np.arange(2 * num_leaves) == 1
        )
        tree, node = np.nonzero(exists)
        row_index = np.cumsum(exists).reshape(exists.shape) - 1
        split = splits[exists]
        left_child = row_index[tree, np.where(split == NO_SPLIT, node, 2 * node)]
        count, residual, weight = sums[tree, :, node].T
        columns = {
            "tree": tree.astype(np.int32),
            **NodeArrays(split // BINS, thresholds.take(split), left_child).columns(
                node, features
            ),
            "row_count": count.astype(np.int64),
            "residual_sum": pa.array(residual, mask=tree == 0),
            "weight_sum": pa.array(weight, mask=tree == 0),
            "value": pa.array(values[exists], mask=split != NO_SPLIT),
            "log_loss": self.losses[fit, tree],
        }
        return BoostedTrees(pa.table(columns))


class _BoostingParams(NamedTuple):
    """A setting's hyperparameters, excluding the number of trees."""

    levels: int
    min_leaf: int
    shrinkage: float


def _boost(
    blocks: Blocks, run: _BoostingParams, trees: int, fraction: float, width: int
) -> _BoostingState:
    """Train the given number of trees for every resample. Each fit advances independently."""

    def sum_draws_by_label(games: Block) -> list[np.ndarray]:
        return [games["draws"][games["label"] == label].sum(axis=0) for label in (0, 1)]

    negatives, positives = blocks.total(sum_draws_by_label)
    # Give a label that never occurs a pseudocount of 0.5 to keep the log odds finite.
    priors = np.log(np.maximum(positives, 0.5) / np.maximum(negatives, 0.5))
    draws = negatives + positives
    state = _BoostingState(len(draws), trees, run.levels, run.shrinkage)
    state.values[:, 0, 0], state.leaf_sums[:, 0, 0, 0] = priors, draws

    fits, pending_trees = np.arange(len(draws)), []
    while len(fits):
        if len(pending_trees) == _MAX_PENDING_TREES:
            blocks.update(partial(_apply_pending_trees, priors, pending_trees))
            pending_trees = []
        next_trees = state.next_tree[fits]
        candidate_features = [np.arange(width)] * run.levels
        if draws.max() >= _LARGE_BLOCK_GAMES:
            candidate_features[1:] = state.draft_features(fits)
        request = fits, next_trees, state.splits[state.window(fits)], candidate_features
        apply_pending = partial(_apply_pending_trees, priors, pending_trees)
        compute_stats = partial(
            _compute_block_stats, apply_pending, fraction, draws.max(), request
        )
        num_histograms = sum(
            len(ids) * 2**level
            for level, ids in enumerate(reversed(candidate_features))
        )
        stats_size = (
            len(fits) * (2 * num_histograms + width * 2 ** (run.levels - 1)) * BINS
        )
        revise_drafts = partial(_revise_draft_trees, run.min_leaf, candidate_features)
        loss, drafts, leaf_sums = blocks.concluded(
            compute_stats, revise_drafts, stats_size
        )
        state.losses[fits, next_trees - 1] = loss / np.maximum(draws[fits], 1)
        pending_trees = [*pending_trees, state.adopt(fits, drafts, leaf_sums)]
        # Keep each fit active for one pass after its last tree to compute the final loss.
        fits = fits[next_trees <= trees]
    return state


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """Boosted trees, each trained on about ``share`` of the games, with at least ``min_leaf`` per leaf.

    ``depths`` is measured in splits, and a tree has half that many levels. All sums are exact, so
    the model does not depend on how the games are partitioned.
    """

    name = "gradient_boosting"
    tree_counts: Sequence[int] = (200, 250, 300)
    shrinkages: Sequence[float] = (0.0025, 0.001)
    depths: Sequence[int] = (4, 6, 8)
    min_leaf: int = 5
    share: float = 0.5
    seed: int = 1000

    def settings(self, train: TrainingSet) -> list[Setting]:
        grid = sorted(product(self.tree_counts, self.depths, self.shrinkages))
        return [
            {
                "trees": trees,
                "shrinkage": shrinkage,
                "depth": depth,
                "min_leaf": self.min_leaf,
            }
            for trees, depth, shrinkage in grid
        ]

    def default_setting(self, train: TrainingSet) -> Setting:
        """Return the shallowest setting that maximises trees * shrinkage.

        With shrinkages this small, none of the settings overfits.
        """
        return max(
            self.settings(train),
            key=lambda setting: setting["trees"] * setting["shrinkage"],
        )

    def fit_classifier(self, train: TrainingSet, setting: Setting) -> BoostedTrees:
        return self._fit_all(train, [setting])[0][_boosting_params(setting)]

    def trials(self, train: TrainingSet, settings: Sequence[Setting]) -> TuningTrials:
        """Evaluate the settings, refitting on the full training set in the same passes.

        Settings that differ only in tree count share one fit, truncated to each count.
        """
        *resample_models, full_models = self._fit_all(train.and_whole(), settings)
        sc = train.rows.sparkSession.sparkContext
        setting_params = [*map(_boosting_params, settings)]
        broadcast_models = sc.broadcast(
            [
                {run: _model_arrays(models[run]) for run in models}
                for models in resample_models
            ]
        )
        num_trees = [setting["trees"] for setting in settings]

        def predict_proba(resample: int, inputs: np.ndarray) -> list[np.ndarray]:
            staged_log_odds = {
                run: values[NodeArrays(*node_arrays).leaves(inputs, roots)].cumsum(
                    axis=1
                )[:, num_trees]
                for run, (roots, values, *node_arrays) in broadcast_models.value[
                    resample
                ].items()
            }
            return [
                sigmoid(staged_log_odds[run][:, i])
                for i, run in enumerate(setting_params)
            ]

        return TuningTrials(
            judged(train, predict_proba),
            lambda s: full_models[_boosting_params(s)].first(s["trees"]),
        )

    def _fit_all(self, train: TrainingSet, settings: Sequence[Setting]) -> list[dict]:
        """Return each resample's models, keyed by boosting parameters, at the largest tree count."""
        runs = sorted({*map(_boosting_params, settings)})
        cores_per_run = train.rows.sparkSession.sparkContext.defaultParallelism // len(
            runs
        )
        binned = BinnedGames.of(
            train, self.seed, min(cores_per_run, train.size // _GAMES_PER_TASK)
        )
        max_trees = max(setting["trees"] for setting in settings)

        def fit(run: _BoostingParams) -> list[BoostedTrees]:
            with Blocks(binned.rows, _to_feature_major) as blocks:
                state = _boost(
                    blocks, run, max_trees, self.share, len(binned.thresholds)
                )
            feature_metadata = binned.thresholds, train.encoding.features
            return [
                state.model(resample, max_trees, *feature_metadata)
                for resample in range(train.resamples)
            ]

        models_by_run = side_by_side(train.rows.sparkSession, fit, runs)
        return [
            dict(zip(runs, models, strict=True))
            for models in zip(*models_by_run, strict=True)
        ]


def _boosting_params(setting: Setting) -> _BoostingParams:
    return _BoostingParams(
        math.ceil(setting["depth"] / 2), setting["min_leaf"], setting["shrinkage"]
    )


def _model_arrays(model: BoostedTrees) -> tuple:
    return (
        root_indices(model.table),
        model.table["value"].to_numpy(),
        *NodeArrays.of(model.table),
    )
