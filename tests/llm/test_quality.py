"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re

from rimcast.llm import queries, sql
from rimcast.llm.quality import (
    RULES,
    LazyMetrics,
    RuleProfile,
    Rule,
    evaluate_quality,
    profile_rules,
)
from rimcast.llm.tables import read_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_query,
    write_test_tables,
    make_documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, seed=1),
    "repetitive": " ".join(words(30, seed=2) * 3),
    "symbols": "$$ ".join(words(80, seed=3)),
    "digits": " ".join(str(1000 + 7 * n) for n in range(80)),
    "shouting": generate_text(80, seed=4).upper(),
    "short_words": " ".join(word[:2] for word in words(80, seed=5)),
    "long_words": " ".join(word * 4 for word in words(80, seed=6)),
    "repeated_lines": generate_text(60, seed=7).replace(
        "\n", f"\n{'navigation' * 8}\n"
    ),
}


def get_failed_rules(text):
    return [
        rule.name
        for rule in RULES
        if rule.rejects(LazyMetrics(utf8=(text or "").encode()))
    ]


def test_each_rule_rejects_only_its_target_text():
    assert {
        name: get_failed_rules(text) for name, text in LOW_QUALITY_TEXTS.items()
    } == {r.name: [r.name] for r in RULES}
    assert (
        get_failed_rules(generate_text(50, seed=8))
        == get_failed_rules(generate_text(40_000, seed=9))
        == []
    )


def test_cascade_matches_exhaustive_rule_evaluation(spark):
    rows = with_edge_case_rows(
        [generate_text(200, seed=1), *LOW_QUALITY_TEXTS.values()]
    )
    result_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        [(n, not get_failed_rules(text)) for n, text in rows],
    )
    assert all(
        row.rejected_by in (get_failed_rules(row.text) or [None])
        for row in result_df.collect()
    )
    plan = physical_plan(result_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_redundant_rule_is_ordered_last():
    outcomes = {
        frozenset({0, 1}): 50,
        frozenset({2}): 10,
        frozenset({3}): 30,
        frozenset(): 10,
    }
    assert RuleProfile([2, 1, 1, 10], outcomes).best_order() == [1, 2, 3, 0]
    assert RuleProfile([0, 0, 0], {}).best_order() == [0, 1, 2]


def test_rule_is_ordered_earlier_when_its_metric_is_cached(spark):
    outcomes = {frozenset({0}): 50, frozenset({1}): 10, frozenset({2}): 5}
    shared_costs = {0: {"words": 9}, 2: {"words": 9}}
    assert RuleProfile([10, 4, 10], outcomes).best_order() == [0, 1, 2]
    assert RuleProfile([10, 4, 10], outcomes, shared_costs).best_order() == [0, 2, 1]
    profile = profile_rules(make_documents_df(spark, [(1, generate_text(500, seed=1))]))
    assert set(profile.shared[0]) == {"words", "n_words"}
    assert 0 < sum(profile.shared[0].values()) <= profile.costs[0]


def test_counts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a", "b%", "é", "\xa0", " ", " ", "\n", "\n", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(100)]

    def reference_counts(text):
        tokens = re.findall(r"\S+", text, re.ASCII)
        lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
        trigrams = [tokens[n : n + 3] for n in range(len(tokens) - 2)]
        repeat_starts = [
            n for n, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
        ]
        return (
            len(tokens),
            sum(map(len, tokens)),
            text.count("%"),
            sum(line in lines[:n] for n, line in enumerate(lines)),
            sum(
                any(0 <= n - start < 3 for start in repeat_starts)
                for n in range(len(tokens))
            ),
        )

    report = queries.quality_results(
        spark, write_test_tables(tmp_path, documents=enumerate(texts))
    )
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert_rows_equal(report.drop("base_failed", "kept"), expected)


def test_expensive_rule_runs_only_on_sample_and_rows_passing_earlier_rules(spark):
    calls = spark.sparkContext.accumulator(0)
    costly = Rule("costly", lambda metrics: calls.add(1) or sum(range(200_000)) > 0)
    cheap = Rule("cheap", lambda metrics: not metrics["utf8"].endswith(b"0"))
    docs = spark.range(2000).selectExpr("string(id) AS text")
    assert profile_rules(docs, [costly, cheap], sample_rows=100).best_order() == [1, 0]
    profiling_calls = calls.value
    result_df = evaluate_quality(docs, [costly, cheap], sample_rows=100)
    assert_rows_equal(
        result_df.groupBy("rejected_by").count(), [("cheap", 1800), ("costly", 200)]
    )
    assert profiling_calls < 150 and calls.value == 2 * profiling_calls + 200


def test_report_matches_sql(spark, medium_dir, tmp_path):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    half_repeated = " ".join(words(25, seed=1) + words(50, seed=2) + words(25, seed=1))
    synthetic_dir = write_test_tables(
        tmp_path, documents=with_edge_case_rows([*texts, half_repeated])
    )
    for data_dir in (medium_dir, synthetic_dir):
        report = queries.quality_results(spark, data_dir)
        assert_matches_query(report, sql.BASE_QUALITY_COUNTS, data_dir)
        assert report.where("base_failed AND kept").isEmpty()


def test_results_match_labels_for_texts_meeting_min_length(spark, medium_dir):
    labelled = queries.quality_results(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    agreement = labelled.where("n_words >= 50").selectExpr(
        "avg(int(int(kept) = quality))"
    )
    assert agreement.first()[0] > 0.99


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
