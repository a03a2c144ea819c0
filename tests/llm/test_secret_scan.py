"""Compare incremental secret scanning with a reference regex scan. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from rimcast.llm import queries
from rimcast.llm.secret_scan import (
    BASE_RULES,
    ScanResultStore,
    find_secrets,
    redact_secrets,
)
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, configured, final_plan
from tests.llm.corpus import (
    write_test_tables,
    make_documents_df,
    uses_python_workers,
    with_conflicting_columns,
    with_edge_case_rows,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_report(doc_id, text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = [
        sum(rule_index == n for _, rule_index, _ in spans)
        for n in range(len(REFERENCE_RULES))
    ]
    serialized = ",".join(span for *_, span in sorted(spans))
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def make_history_df(spark, rows):
    return create_small_df(spark, rows, "path string, version int, text string")


def test_report_matches_reference_without_python_workers(spark, tmp_path):
    rng = random.Random(1)
    fragments = "token Secret API_KEY apikey ſecret toKen = = : \" ' abc é \U0001f600 AKIA".split()
    fragments += [" ", "\n", HEX, HEX[:23], ACCESS, ACCESS[:-1]]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    rows = with_edge_case_rows(
        [*texts, "secret: token: abcdefgh", f"é token={HEX} " * 20_000]
    )
    report = queries.secret_spans(spark, write_test_tables(tmp_path, documents=rows))
    assert_rows_equal(report, [reference_report(*row) for row in rows])
    assert not uses_python_workers(report)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f"\U0001f600 Token = '{HEX}' password=short")]
    [row] = queries.secret_spans(
        spark, write_test_tables(tmp_path, documents=rows)
    ).collect()
    assert row.spans == "assign:2:43,hex:11:43"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_store_separates_whole_match_and_value_only_results(spark, tmp_path):
    store = ScanResultStore(spark, str(tmp_path))
    docs = make_documents_df(spark, [(1, "token=abcdef")])
    for rule, start in (
        (BASE_RULES[0], 6),
        (replace(BASE_RULES[0], whole_match=True), 0),
    ):
        assert find_secrets(docs, store, [rule]).first().secrets == [
            ("assign", start, 12)
        ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    store = ScanResultStore(spark, str(tmp_path))
    initial_rows = [("a", 1, HEX), ("a", 2, "clean"), ("b", 1, HEX), ("c", 1, None)]
    updated_df = make_history_df(
        spark,
        [*initial_rows, ("a", 3, HEX), ("c", 2, ""), ("d", 1, f"{ACCESS} {HEX * 2}")],
    )
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], shortest=40)]

    def scan_and_count_rules(history_df, rules):
        return [len(entry.rules) for entry in store.update(history_df, rules).collect()]

    assert scan_and_count_rules(make_history_df(spark, initial_rows), BASE_RULES) == [
        3,
        3,
        3,
    ]
    assert scan_and_count_rules(updated_df, BASE_RULES) == [3]
    assert scan_and_count_rules(updated_df, stricter_rules) == [1, 1, 1, 1]
    assert scan_and_count_rules(updated_df, BASE_RULES) == []

    def find_leaks(rules):
        secrets_df = find_secrets(updated_df, store, rules).where(F.size("secrets") > 0)
        return secrets_df.select("path", "version", "secrets.kind")

    hex_leaks = [("a", 1, ["hex"]), ("a", 3, ["hex"]), ("b", 1, ["hex"])]
    assert_rows_equal(find_leaks(stricter_rules), [("d", 1, ["access", "hex"])])
    assert_rows_equal(find_leaks(BASE_RULES), [*hex_leaks, ("d", 1, ["access", "hex"])])


def test_already_scanned_texts_are_filtered_before_shuffle(spark, tmp_path):
    store = ScanResultStore(spark, str(tmp_path))
    scanned_rows = [("a", n, f"text {n}") for n in range(50)]
    store.update(make_history_df(spark, scanned_rows))
    updated_df = make_history_df(spark, [*scanned_rows, ("b", 1, HEX), ("c", 1, HEX)])
    plan = final_plan(store.due(updated_df))
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(store.due(updated_df).select("text"), [(HEX,)])


def test_rescans_after_incomplete_run(spark, tmp_path):
    store = ScanResultStore(spark, str(tmp_path))
    history_df = make_history_df(spark, [("a", 1, HEX)])
    store.update(history_df)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert store.update(history_df).count() == store.entries().count() == 1


def test_redacts_every_secret_kind_and_preserves_conflicting_columns(spark, tmp_path):
    expected_redactions = {
        f"\U0001f600 token = '{HEX}-x', {ACCESS}": "\U0001f600 token = '[SECRET]', [SECRET]",
        f"{HEX}{ACCESS} é": "[SECRET] é",
        f"-----BEGIN PRIVATE KEY-----\n{'Zz' * 30}\n--": "-----BEGIN PRIVATE KEY-----[SECRET]--",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}!": "[SECRET]!",
        f"Bearer {'z' * 20} ghp_{'z' * 36} xoxb-{'z' * 10}": "Bearer [SECRET] [SECRET] [SECRET]",
        "db://me:madeup@host, http://host:80/a@b": "db://me:[SECRET]@host, http://host:80/a@b",
        "the token is secret": "the token is secret",
        None: None,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(expected_redactions))
    )
    secrets_df = find_secrets(docs, ScanResultStore(spark, str(tmp_path)))
    assert secrets_df.columns == docs.columns
    assert_rows_equal(
        secrets_df.select("text", redact_secrets()), expected_redactions.items()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.secret_spans(spark, write_test_tables(tmp_path, documents=[])).collect()
        == []
    )


def test_incremental_scan_matches_full_scan(spark, medium_dir):
    expected = queries.secret_spans(spark, medium_dir).collect()
    assert sorted(
        queries.incremental_secret_spans(spark, medium_dir).collect()
    ) == sorted(expected)


def test_detects_url_password_of_any_length(spark, tmp_path):
    # A fake URL with a very long username and password.
    docs = make_documents_df(
        spark, [(1, f"ftp://{'u' * 300}:{'P' * 5000}@example.invalid")]
    )
    [row] = find_secrets(docs, ScanResultStore(spark, str(tmp_path))).collect()
    assert row.secrets == [("url_password", 307, 5307)]
