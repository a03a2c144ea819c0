"""Surrogate splits for a decision tree, and the predictor importance derived from them.

A tree may use only one of two correlated predictors. A surrogate is the split on another predictor
that best agrees with the primary split. It is credited with the node's impurity decrease, scaled
by how much it improves on sending every game to the larger child.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.models.exact_splits import Counts, Criterion, Findings, SplitSearch
from rimcast.models.passes import Block
from rimcast.models.pruned_tree import Tree, exact_gini_fall
from rimcast.operators.ordering import score_desc, top_n_per_group
from rimcast.sources.frames import create_small_df

MAX_SURROGATES = 5
MIN_ROWS_PER_SIDE = 2

_SURROGATE_SCHEMA = (
    "node bigint, rank int, predictor string, threshold double, low_left boolean,"
    " left_levels array<string>, row_count bigint, agreement bigint, credit double"
)


class _SurrogateCandidate(NamedTuple):
    agreement: int
    predictor: int
    threshold: float | None = None
    low_left: bool | None = None
    left_levels: tuple[int, ...] | None = None


def _agreement_score(low_left, low_right, high_left, high_right):
    """Score a split by its agreement with the primary split, in whichever direction is better."""
    margin = low_left + high_right - low_right - high_left
    return margin * margin


def _surrogate_candidates(
    result: Findings, thresholds: np.ndarray, child_sizes: Counts
) -> Iterator[_SurrogateCandidate]:
    for predictor, (_, low_counts) in result.cuts.items():
        matches = low_counts[0] + child_sizes[1] - low_counts[1]
        threshold = float(thresholds[predictor])
        yield _SurrogateCandidate(
            max(matches, sum(child_sizes) - matches),
            predictor,
            threshold,
            2 * matches >= sum(child_sizes),
        )
    for predictor, levels in result.levels.items():
        left_levels = tuple(
            level for level, counts in levels.items() if counts[0] >= counts[1]
        )
        yield _SurrogateCandidate(
            sum(map(max, levels.values())), predictor, left_levels=left_levels
        )


def surrogate_splits(
    search: SplitSearch, tree: Tree, max_surrogates: int = MAX_SURROGATES
) -> DataFrame:
    """Return each internal ``node``'s primary split at ``rank`` 0, then its best surrogates.

    The left child is node 2k. A numeric split has a ``threshold`` and a ``low_left`` flag; a
    categorical one lists its ``left_levels``. ``agreement`` counts games routed as by the primary.
    """
    internal_nodes = sorted(tree.splits)

    def group_by_node(games: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node_rows = tree.reaching(games["inputs"], np.arange(len(games["inputs"])))
        return (
            (node_rows[n], tree.splits[n].goes_high(games["inputs"][node_rows[n]]))
            for n in internal_nodes
        )

    def rank_splits(
        node: int, result: Findings, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        split = tree.splits[node]
        child_sizes = sum(tree.counts[2 * node]), sum(tree.counts[2 * node + 1])
        num_games = sum(child_sizes)
        majority_count = max(child_sizes)
        gini_decrease = exact_gini_fall(tree.counts[2 * node], tree.counts[node])
        primary_rule = (
            (None, None, split.low_levels)
            if split.threshold is None
            else (split.threshold, True)
        )
        candidates = _surrogate_candidates(result, thresholds, child_sizes)
        alternatives = [
            candidate
            for candidate in candidates
            if candidate.predictor != split.predictor
        ]
        alternatives.sort(
            key=lambda candidate: (-candidate.agreement, candidate.predictor)
        )
        surrogates = [
            candidate
            for candidate in alternatives[:max_surrogates]
            if candidate.agreement > majority_count
        ]
        for rank, candidate in enumerate(
            [
                _SurrogateCandidate(num_games, split.predictor, *primary_rule),
                *surrogates,
            ]
        ):
            level_names = search.levels.get(candidate.predictor)
            left_levels = level_names and [
                level_names[level] for level in sorted(candidate.left_levels)
            ]
            importance = float(
                gini_decrease
                * (candidate.agreement - majority_count)
                / (num_games - majority_count)
            )
            rule = (
                search.names[candidate.predictor],
                candidate.threshold,
                candidate.low_left,
                left_levels,
            )
            yield node, rank, *rule, num_games, candidate.agreement, importance

    criterion = Criterion(_agreement_score, MIN_ROWS_PER_SIDE, each_predictor=True)
    results = search.findings(group_by_node, criterion) if internal_nodes else []
    split_values = [
        {predictor: cut.value for predictor, cut in result.cuts.items()}
        for result in results
    ]
    nodes = zip(
        internal_nodes,
        results,
        search.centred(group_by_node, split_values),
        strict=True,
    )
    rows = [row for node in nodes for row in rank_splits(*node)]
    return create_small_df(search.rows.sparkSession, rows, _SURROGATE_SCHEMA)


def top_predictors_by_importance(splits_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the predictors with the highest total ``credit`` over primary and surrogate splits."""
    importance_df = splits_df.groupBy("predictor").agg(F.sum("credit").alias("credit"))
    return top_n_per_group(importance_df, [score_desc("credit"), "predictor"], top_n)
