"""Test hard negative mining against a brute-force ranking per anchor. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimcast.llm import queries
from rimcast.llm.hard_negatives import mine_hard_negatives
from rimcast.llm.kronecker import PackedVectors, score_bound
from rimcast.llm.tables import read_table
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_hard_negatives(rows, anchor_stride):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (label, vector)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    for anchor in (
        row for row in valid_rows if row[0] is not None and row[0] % anchor_stride == 0
    ):
        scored = [
            (
                sum(a * b for a, b in zip(anchor[1], row[1], strict=False)),
                row[0],
                row[2],
            )
            for row in valid_rows
            if row is not anchor
        ]
        scored.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor[2]
        ][:5]:
            negatives = [row for row in scored if row[2] != anchor[2]]
            hard_negatives = [
                row
                for row in negatives
                if 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                hard_negatives[:5], 1
            ):
                yield anchor[
                    0
                ], positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize(
    ("largest", "fields"), [(0, 64), (1, 9), (40, 3), (2**12, 2), (2**27, 1)]
)
def test_packed_dot_products_are_exact_at_every_field_width(largest, fields):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (131, 48))
    vectors[:2] = [[largest], [-largest]]
    packed = PackedVectors.of(vectors, score_bound(vectors[:9], vectors))
    assert len(packed.words) == math.ceil(len(vectors) / fields)
    assert np.array_equal(packed.scores(vectors[:9]), vectors[:9] @ vectors.T)


def test_vector_components_can_exceed_score_field_width():
    vectors = np.array([[2**30, -(2**30)], [5, 7], [-3, 1]])
    anchors = np.zeros((1, 2), np.int64)
    assert (
        not PackedVectors.of(vectors, score_bound(anchors, vectors))
        .scores(anchors)
        .any()
    )


@pytest.mark.parametrize("tile_components", [1500, 2**22])
def test_triplets_match_brute_force_with_ties_and_skew(spark, tile_components):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (900, 5)) / 7
    vectors[::3] = vectors[0]
    labels = np.minimum(rng.geometric(0.4, 900), 12)
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))
    is_anchor = F.col("vec_id") % 3 == 0
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), is_anchor, tile_components=tile_components
    )
    assert len(expected := list(brute_force_hard_negatives(rows, 3))) > 5000
    assert_rows_equal(triplets_df, expected)


def test_negatives_are_limited_to_inclusive_score_range(spark):
    scores = {
        1: (10, 1),
        2: (11, 2),
        3: (10, 2),
        4: (8, 2),
        5: (7, 2),
        6: (-5, 1),
        7: (-5, 2),
    }
    rows = [
        (0, [1 / 256], 1),
        *[(n, [score / 256], label) for n, (score, label) in scores.items()],
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0
    )
    assert_rows_equal(triplets_df, [(0, 1, 1, 3, 10, 10), (0, 1, 2, 4, 10, 8)])


def test_edge_case_rows_match_brute_force(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    valid_vectors = [
        [],
        [0.0, 0.0],
        [1.0],
        [1.0, 0.1, 9.0],
        [1.0, 0.2],
        [-0.001, 0.9],
        [5e6, -4e6],
    ]
    vectors = invalid_vectors + valid_vectors
    rows = [
        (n, vectors[n % len(vectors)], n // len(vectors) % 2)
        for n in range(4 * len(vectors))
    ]
    rows += [
        rows[9],
        (None, [1.0, 0.2], 0),
        (None, [1.0, 0.2], 1),
        (-1, [1.0, 0.2], None),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    assert_rows_equal(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % 1 == 0),
        brute_force_hard_negatives(rows, 1),
    )


def test_report_matches_brute_force_on_medium_dataset(spark, medium_dir):
    rows = collect_rows(read_table(spark, medium_dir, "embeddings"))
    assert_rows_equal(
        queries.hard_negatives(spark, medium_dir), brute_force_hard_negatives(rows, 100)
    )


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    for rows in ([], [(1, [1.0], 1), (2, [1.0], 1), (3, [1.0], 2)]):
        assert (
            mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(False)).collect()
            == []
        )
