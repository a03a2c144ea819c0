"""Test embedding deduplication against all-pairs cosine similarity. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rimcast.llm import queries
from rimcast.llm.embedding_dedup import (
    RandomHyperplaneLsh,
    find_near_duplicate_vectors,
    build_member_sketches,
)
from rimcast.llm.expressions import with_fields
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    write_test_tables,
    connected_component_ids,
    with_conflicting_columns,
)


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    roots = connected_component_ids(len(unit_vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(roots)
    ]


def generate_clusters(sizes_and_spreads, dimension=32):
    rng = np.random.default_rng(3)
    clusters = [
        rng.standard_normal(dimension) + spread * rng.standard_normal((size, dimension))
        for size, spread in sizes_and_spreads
    ]
    return rng.permutation(np.concatenate(clusters)).astype(np.float32).astype(float)


def make_embedding_rows(vectors, labels):
    return list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )


def test_neighbor_counts_are_exact_across_families_and_tiles(spark):
    spreads = np.linspace(0, 0.45, 250)[:, None]
    vectors = generate_clusters(
        [(250, spreads), (40, 0), (60, 0.27), *[(3, 0.27)] * 30, (60, 9)]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    embeddings_df = make_embeddings_df(spark, make_embedding_rows(vectors, labels))
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-9, part_size=16
    )
    assert_rows_equal(result_df, brute_force_dedup(vectors, labels))


def test_report_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    vectors = generate_clusters([(2, 0.27)] * 700, dimension=64)
    labels = np.zeros(len(vectors), int)
    data_dir = write_test_tables(
        tmp_path, embeddings=make_embedding_rows(vectors, labels)
    )
    actual = np.array(
        sorted(collect_rows(queries.embedding_duplicates(spark, data_dir)))
    )[:, 1]
    expected = np.array(brute_force_dedup(vectors, labels))[:, 1]
    assert (
        expected.sum() > 500
        and (actual <= expected).all()
        and actual.sum() >= 0.99 * expected.sum()
    )


def test_invalid_vectors_never_match_and_equivalent_vectors_always_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons = [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings_df(spark, rows + singletons + duplicates)
        )
    )
    expected = [(row[0], 0, row[0], True) for row in rows + singletons]
    assert_rows_equal(
        result_df, expected + [(row[0], 3, 30, row[0] == 30) for row in duplicates]
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1.0, -1.0, -1.0, -1.000001]]
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)]
    )
    result_df = find_near_duplicate_vectors(embeddings_df, threshold=0.5)
    assert_rows_equal(result_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_sketch_size_does_not_grow_with_hash_table_count(spark):
    nodes_df = spark.range(1).selectExpr(
        "id node", "id label", "2 dimension", "id family"
    )
    nodes_df = nodes_df.selectExpr("*", "array(1d, 2d) AS vector")
    bytes_per_sketch = {}
    for num_vectors in (10**4, 10**6, 10**9):
        lsh = RandomHyperplaneLsh.sized_for(num_vectors, threshold=0.93, recall=0.999)
        sketches = build_member_sketches(
            with_fields(nodes_df, lsh.hashed("vector"))
        ).toArrow()
        bytes_per_sketch[len(sketches)] = sketches.nbytes / len(sketches)
    assert (
        max(bytes_per_sketch) > 8 * min(bytes_per_sketch)
        and max(bytes_per_sketch.values()) < 80
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_lsh_parameters_meet_target_recall_at_any_scale(vectors):
    lsh = RandomHyperplaneLsh.sized_for(vectors, threshold=0.93, recall=0.999)
    collision_prob = (1 - math.acos(0.93) / math.pi) ** lsh.bits
    assert (
        1 - (1 - collision_prob) ** lsh.tables >= 0.999 and vectors <= 16 * 2**lsh.bits
    )
