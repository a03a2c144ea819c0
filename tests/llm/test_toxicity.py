"""Tests for k-nearest-neighbour toxicity scoring. The texts and insults are synthetic."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rimcast.llm import queries
from rimcast.llm.block_max import BlockMaxIndex, SparseVector
from rimcast.llm.tables import read_table
from rimcast.llm.terms import TOXIC_TERM_BOOST, TfIdf, Vocabulary, fit_vocabulary
from rimcast.llm.toxicity import (
    MIN_DISTANCE,
    fit_toxicity,
    fit_platt_scaling,
    score_toxicity,
)
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    write_test_tables,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

INSULTS = ["snorkwad", "Snorkish", "blarg", "grumpkin!"]


def generate_toxic_text(seed):
    return " ".join(
        [generate_text(120, seed), *random.Random(seed).choices(INSULTS, k=3)]
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


TRAINING = [
    (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(120, n))
    for n in range(300)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [*TRAINING, TRAINING[0], (None, "x"), (300, None), (301, "!?")]
    )
    edge_case_labels = [(None, 1), (1, None), (0, 0), (300, 1), (301, 0), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(docs), labels(spark, LABELS + edge_case_labels)
    )


def sparse(row):
    return SparseVector(np.flatnonzero(row), row[row > 0] / np.linalg.norm(row))


@pytest.mark.parametrize("count", [1, 15, 5000])
def test_index_returns_exact_nearest_neighbours_with_stable_ties(count):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 3, (1100, 60)) * (
        rng.random((1100, 60)) < 0.6 / np.arange(1, 61)
    )
    dense = dense[dense.any(axis=1)]
    unit_vectors = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [sparse(row) for row in dense]
    nearest = BlockMaxIndex(vectors[100:], 60, np.arange(1000)).nearest(
        vectors[:100], count
    )
    for (neighbours, scores), cosines in zip(
        nearest, unit_vectors[:100] @ unit_vectors[100:].T, strict=True
    ):
        ranked = np.argsort(-cosines.round(10), kind="stable")
        expected = ranked[: min(count, np.count_nonzero(cosines))]
        assert neighbours.tolist() == expected.tolist() and np.allclose(
            scores, cosines[expected]
        )


def test_index_prunes_low_scoring_blocks(monkeypatch):
    rows = [np.array([1.0, n + 1.0]) ** 0.2 * [n < 50, 1] for n in range(12_800)]
    index = BlockMaxIndex(list(map(sparse, rows)), 2, np.arange(len(rows)))
    read_masks = []
    finish = index._finish
    monkeypatch.setattr(
        index,
        "_finish",
        lambda mask, *args: read_masks.append(mask) or finish(mask, *args),
    )
    [(neighbours, _)] = index.nearest([sparse(np.array([9.0, 1.0]))], 3)
    assert (
        neighbours.tolist() == [0, 1, 2]
        and sum(mask.mean() for mask in read_masks) < 1 / 10
    )


def test_tfidf_uses_full_corpus_and_includes_unknown_words_in_norm(spark):
    docs = make_documents_df(spark, enumerate(["Blarg, blargish x", "x y", "y", None]))
    tfidf = TfIdf.fit(Vocabulary(pa.array(["x", "blarg*", "unused"])), [1, 3, 1], docs)
    [vector] = tfidf.vectors(pa.array(["Blarg, blargish x"]))
    vocab_weights = [1 + math.log(5 / 3), 3 * (1 + math.log(2)) * (1 + math.log(5 / 2))]
    expected = sparse(
        np.array([*vocab_weights, 1 + math.log(5), 1 + math.log(5)])
    ).weights[:2]
    assert vector.terms.tolist() == [0, 1] and np.allclose(vector.weights, expected)


def test_scores_and_evidence_match_dense_cosine_reference(spark):
    def add_rare_words(text, seed):
        rng = random.Random(seed)
        return " ".join([text, *(f"Ü{rng.randrange(900)}-q" for _ in range(seed % 9))])

    train_rows = [(n, add_rare_words(text, n)) for n, text in TRAINING]
    test_rows = [
        (
            n,
            add_rare_words(
                generate_text(n % 90, n) if n % 3 else generate_toxic_text(n), n
            ),
        )
        for n in range(1000, 1040)
    ]
    corpus = [*train_rows, *test_rows, (2000, "zzzzqq")]
    toxic = np.array(LABELS)[:, 1]
    docs = make_documents_df(spark, corpus)
    vocabulary, boosts = fit_vocabulary(docs.join(labels(spark, LABELS), "doc_id"))
    toxic_terms = set(vocabulary.terms.filter(boosts > 1).to_pylist())
    assert {"blarg", "snork*"} <= toxic_terms and len(
        toxic_terms
    ) < vocabulary.size / 20

    def count_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        stems = (
            f"{word[:n]}*" for word in words for n in range(3, min(len(word), 7) + 1)
        )
        return Counter([*words, *(stem for stem in stems if stem in toxic_terms)])

    term_counters = [count_terms(text) for _, text in corpus]
    terms = sorted(set().union(*term_counters))
    counts = np.array([[counter[term] for term in terms] for counter in term_counters])
    doc_frequencies = (counts > 0).sum(axis=0) * counts[:300].any(axis=0)
    dense = (counts > 0) + np.log(np.maximum(counts, 1))
    dense *= 1 + np.log((1 + len(corpus)) / (1 + doc_frequencies))
    dense *= [TOXIC_TERM_BOOST if term in toxic_terms else 1 for term in terms]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = (dense @ dense[:300].T).round(10)

    def knn_vote(similarities):
        neighbours = np.argsort(-similarities, kind="stable")[
            : min(15, np.count_nonzero(similarities))
        ]
        weights = (1 - similarities[neighbours] + MIN_DISTANCE) ** -2
        return weights @ toxic[neighbours] / (weights.sum() or 1), neighbours

    leave_one_out_votes = np.array(
        [
            knn_vote(similarities)[0]
            for similarities in cosines[:300] * (1 - np.eye(300))
        ]
    )
    intercept, slope = fit_platt_scaling(leave_one_out_votes, toxic)
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels(spark, LABELS)), evidence=15
    )
    for row, similarities in zip(
        scored.orderBy("doc_id").collect(), cosines, strict=True
    ):
        vote, neighbours = knn_vote(similarities)
        assert [neighbour.doc_id for neighbour in row.evidence] == neighbours.tolist()
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            similarities[neighbours].tolist()
        )
        assert row.score == pytest.approx(
            similarities.any() / (1 + math.exp(-intercept - slope * vote))
        )
        assert row.doc_id < 300 or similarities.max() < 1


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(2)
    votes = rng.random(50_000)
    toxic = rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert np.allclose(fit_platt_scaling(votes, toxic), (-3, 5), atol=0.15)


def test_flags_unseen_insults_with_toxic_evidence_but_not_edge_case_rows(spark, model):
    rows = with_edge_case_rows(
        [
            generate_toxic_text(1000),
            generate_text(120, 1001) + " snorkers, SNORKY snorklet",
        ]
    )
    scored = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_rows_equal(
        scored.select("doc_id", "predicted"), [(n, int(n in (0, 1))) for n, _ in rows]
    )
    for row in scored.collect():
        assert 0 <= row.score <= 1
        if row.predicted:
            assert [neighbour.doc_id % 5 for neighbour in row.evidence] == [0, 0, 0]
        if not (row.text or "").strip():
            assert row.score == 0 and row.evidence == []


def test_training_examples_respect_count_and_byte_limits(spark):
    fitted = fit_toxicity(
        make_documents_df(spark, TRAINING), labels(spark, LABELS), most_examples=100
    )
    assert len(fitted.examples.value.doc_ids) == 100
    fitted = fit_toxicity(
        make_documents_df(spark, TRAINING), labels(spark, LABELS), most_bytes=20_000
    )
    sizes = [len(TRAINING[n][1].encode()) for n in fitted.examples.value.doc_ids]
    assert 18_000 < sum(sizes) <= 20_000


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    fitted = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert_rows_equal(
        score_toxicity(make_documents_df(spark, TRAINING[:1]), fitted).select("score"),
        [(0.0,)],
    )
    assert score_toxicity(make_documents_df(spark, []), fitted).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, medium_dir)
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_pdf = (
        scores.join(labels_df, "doc_id").where("held_out").toArrow().to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.95
    assert (
        (held_out_pdf.score - held_out_pdf.toxic) ** 2
    ).mean() < held_out_pdf.toxic.var() / 2

    held_out_ids = set(held_out_pdf.doc_id)
    flipped = [
        (n, quality, toxic ^ (n in held_out_ids))
        for n, quality, toxic in collect_rows(labels_df)
    ]
    docs = collect_rows(read_table(spark, medium_dir, "documents"))
    data_dir = write_test_tables(tmp_path, documents=docs[::-1], labels=flipped)
    assert_rows_equal(queries.toxicity_scores(spark, data_dir), collect_rows(scores))


def test_index_build_does_not_duplicate_all_postings_in_memory():
    num_examples, num_terms = 5120, 400
    vectors = (
        SparseVector(
            np.arange(num_terms, dtype=np.int32) * 50 + n % 50, np.ones(num_terms)
        )
        for n in range(num_examples)
    )
    tracemalloc.start()
    try:
        index = BlockMaxIndex(vectors, num_terms * 50, np.arange(num_examples))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    posting_bytes = 2 + 4 + 8
    assert peak < 2 * posting_bytes * num_examples * num_terms
    [(neighbours, cosines)] = index.nearest(
        [SparseVector(np.array([num_terms * 50 - 1]), np.ones(1))], 2
    )
    assert neighbours.tolist() == [49, 99] and cosines.tolist() == [0.05, 0.05]
