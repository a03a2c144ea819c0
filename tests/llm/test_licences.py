"""Compare the rare-word index with brute-force template alignment on synthetic texts."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pytest

from rimcast.llm import queries, sql
from rimcast.llm.licence_templates import (
    GRANT_TEMPLATES,
    TEMPLATES,
    WORD_PATTERN,
    Template,
)
from rimcast.llm.licences import (
    MAX_DRIFT,
    document_frequencies,
    find_licences,
    rare_word_postings,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_query,
    write_test_tables,
    make_documents_df,
    physical_plan,
    uses_python_workers,
    with_conflicting_columns,
    with_edge_case_rows,
)


def best_alignment(steps, words, start):
    """Return the minimum (edits, end) aligning steps (word, is_mandatory, has_gap) from start."""

    @cache
    def align(step, pos, edits):
        if (
            abs(pos - start - step) > MAX_DRIFT
            or pos > len(words)
            or edits > len(steps) // 5
        ):
            return math.inf, None
        if step == len(steps):
            return edits, pos
        word, is_mandatory, has_gap = steps[step]
        candidates = (
            [align(step + 1, pos + 1, edits)] if words[pos : pos + 1] == [word] else []
        )
        candidates += [
            align(step + 1, pos + consumed, edits + 1)
            for consumed in (0, 1)
            if not is_mandatory
        ]
        candidates += [align(step, pos + 1, edits + 1)] if has_gap else []
        return min(
            candidates, key=lambda c: (c[0], c[1] or 0), default=(math.inf, None)
        )

    return align(0, start, 0)


def reference_template_matches(text):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = []
    for template_id, template in enumerate(TEMPLATES):
        steps = list(
            zip(template.words, template.mandatory, template.gaps, strict=True)
        )
        for start in (start for start, word in enumerate(words) if word == steps[0][0]):
            edits, end = best_alignment(steps, words, start)
            if end is not None:
                score = (len(steps) - edits) / len(steps)
                matches.append((template_id, template.label, start, end, score))
    return len(words), sorted(matches, key=lambda match: (match[2], match[0]))


@pytest.fixture(scope="module")
def damaged_notices():
    rng = random.Random(3)

    def perturb(template):
        variants = ([w, w.upper(), f"{w}é", "", f"{w} the"] for w in template.words)
        sampled_words = [
            rng.choices(options, [20, 5, 1, 1, 1])[0] for options in variants
        ]
        return rng.choice([" ", "-", ",\n# "]).join(sampled_words)

    texts = [" ".join(map(perturb, rng.choices(TEMPLATES, k=3))) for _ in range(300)]
    return with_edge_case_rows(
        [*texts, "cc cc by by cc by", "MİT License", "mit license " * 3000]
    )


def test_matches_equal_brute_force_alignment(spark, damaged_notices):
    matches = find_licences(
        with_conflicting_columns(make_documents_df(spark, damaged_notices))
    )
    assert not uses_python_workers(matches) and "Exchange" not in physical_plan(matches)
    rows = matches.collect()
    assert len(rows) == len(damaged_notices)
    for row in rows:
        assert (row.n_words, row.licences) == reference_template_matches(row.text)
    assert any(match.score < 1 for row in rows for match in row.licences)
    matches = [match for row in rows for match in row.licences]
    assert {-1, 0, 1, 2} <= {
        m.end - m.start - len(TEMPLATES[m.template].words) for m in matches
    }


def test_labels_tags_headers_and_edited_grants_regardless_of_frequencies(spark):
    grant = next(
        template.wording for template in GRANT_TEMPLATES if template.label == "mit"
    )
    header = (
        "# under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or"
    )
    expected = [
        (grant.replace("any person", "any natural person"), ["mit"]),
        (grant.replace("associated ", ""), ["mit"]),
        (grant.replace("without restriction", "with one restriction"), []),
        ("// SPDX-License-Identifier: MIT", ["mit"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["gpl-2.0"]),
        (header, ["gpl", "gpl-3.0"]),
    ]
    docs = make_documents_df(spark, enumerate(text for text, _ in expected))
    for frequencies in (None, {}):
        matches_df = find_licences(docs, frequencies=frequencies)
        assert_rows_equal(matches_df.select("text", "licences.label"), expected)


def test_report_matches_sql(spark, damaged_notices, medium_dir, tmp_path):
    for data_dir in (
        medium_dir,
        write_test_tables(tmp_path, documents=damaged_notices),
    ):
        report = queries.licence_labels(spark, data_dir)
        assert_matches_query(report, sql.BASE_LICENCE_POSITIONS, data_dir)


def test_report_extends_base_labels_with_fine_grained_labels(spark, tmp_path):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (2, "All rights reserved."),
        (3, "No rights."),
    ]
    report = queries.licence_labels(spark, write_test_tables(tmp_path, documents=rows))
    assert_rows_equal(
        report.select("doc_id", "base_labels", "labels", "score"),
        [
            (1, "cc-by", "cc-by,cc-by-nc", 1),
            (2, "", "all-rights-reserved", 1),
            (3, "", "", 0),
        ],
    )


def test_indexes_words_with_lowest_document_frequency(spark):
    templates = [Template("made-up", "[the quaint old licence]")]
    docs = make_documents_df(
        spark, enumerate(["the old the", "The old licence", "the end"])
    )
    frequencies = document_frequencies(docs, templates)
    assert frequencies == {"the": 3, "old": 2, "licence": 1, "quaint": 0}
    assert list(rare_word_postings(templates, frequencies)) == ["quaint", "licence"]


def test_empty_input_returns_no_rows(spark):
    assert find_licences(make_documents_df(spark, [])).collect() == []
