"""Test conversation repair against exhaustive search over edits. All messages are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimcast.llm import derivations, queries
from rimcast.llm.conversation_repair import repair_conversations, build_repair_report
from rimcast.llm.derivations import GOAL, START, EditCosts
from rimcast.llm.tables import SCHEMAS, read_table
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, final_plan, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SPEAKERS = ("user", "assistant")


def messages(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["conversations"])


def brute_force_repair(outline):
    """Return the minimum (cost, audit) over edit sequences with up to two consecutive inserts."""
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for role_code, condition in outline:
        penalty = condition == derivations.TRUNCATED
        keep_or_relabel = [
            (penalty, "K", role_code),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [
            [
                (3, "D", ""),
                *(keep_or_relabel if condition != derivations.UNUSABLE else []),
            ],
            inserts,
        ]
    candidates = (tuple(zip(*edits, strict=True)) for edits in product(*choices))
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, role_codes in candidates
        if re.fullmatch("(s?(ua)+)?", "".join(role_codes))
    )


def recursive_repair(conversation):
    """Return (cost, audit, lines) for the optimal repair of (role, text, defect) messages.

    Uses memoized recursion, solving from the last message backwards.
    """

    @cache
    def repair_suffix(index, prev_role, num_inserted):
        candidates = (
            [(0, "", ())]
            if index == len(conversation) and prev_role in ("^", "a")
            else []
        )
        edits = [(2, "I", role, "", 0) for role in SPEAKERS if num_inserted < 2]
        if index < len(conversation):
            role, text, defect = conversation[index]
            cost, audit, lines = repair_suffix(index + 1, prev_role, 0)
            candidates.append((cost + 3, "D" + audit, lines))
            if defect in (None, "truncated"):
                edits += [(bool(defect), "K", role, text, 1)]
                edits += [
                    (2 + bool(defect), "R", new_role, text, 1) for new_role in SPEAKERS
                ]
        for edit_cost, edit_code, role, text, step in edits:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, audit, lines = repair_suffix(
                    index + step, role[0], 0 if step else num_inserted + 1
                )
                candidates.append(
                    (cost + edit_cost, edit_code + audit, (f"{role}:{text}", *lines))
                )
        return min(candidates, default=(10**9, "", ()))

    for index in reversed(range(len(conversation))):
        repair_suffix(index, "^", 0)
    return repair_suffix(0, "^", 0)


def reference_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        conversation, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
            defect_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
            defect_flags["truncated"] = last_char not in ".!?"
            conversation.append(
                (
                    role,
                    text,
                    next(
                        (defect for defect in defect_flags if defect_flags[defect]),
                        None,
                    ),
                )
            )
            seen.add((role, text))
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        defect_counts = [
            [defect for *_, defect in conversation].count(name) for name in defect_flags
        ]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(conversation)
        )
        cost, audit, lines = recursive_repair(conversation)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        yield conv_id, gaps, *defect_counts, invalid_transitions, cost, audit, digest


def generate_malformed_conversations(message_counts):
    rng = random.Random(5)
    roles = [*SPEAKERS * 5, "system", "tool", "", None, "\U0001f600"]
    endings = [".", ".", ".", "?\n", "! \x0b", "", ". "]
    for conv_id, num_messages in message_counts.items():
        for turn in range(num_messages):
            content = f"No. {rng.randrange(2 * num_messages)}{rng.choice(endings)}"
            text = rng.choice([content] * 12 + [None, "", " \t"])
            turn_number = rng.choice([turn, 2 * turn, 2 * turn, None])
            yield conv_id, turn_number, rng.choice(roles), text


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from("..~x")), max_size=3)
)
def test_agenda_search_matches_brute_force(outline):
    steps = [derivations.edit_spans(*message, EditCosts()) for message in outline]
    epsilon_spans = derivations.insertion_spans(EditCosts()), derivations.closing_spans(
        EditCosts()
    )
    derivation = derivations.lightest(steps, START, GOAL, *epsilon_spans)
    actual = sum(span.cost for span in derivation), "".join(
        span.audit for span in derivation
    )
    assert actual == brute_force_repair(outline)


@pytest.mark.parametrize("part_messages", [5, 256])
def test_malformed_conversations_get_optimal_repair_for_any_chunk_size(
    spark, part_messages
):
    rows = list(
        generate_malformed_conversations(
            {**{n: 1 + n % 12 for n in range(200)}, None: 7, 1000: 110}
        )
    )
    rows += [
        rows[3],
        (1001, 0, "user", generate_text(40_000, seed=1)),
        *[(1002, None, None, None)] * 12,
    ]
    messages_df = with_conflicting_columns(messages(spark, rows))
    repaired_df = repair_conversations(messages_df, part_messages=part_messages)
    assert_rows_equal(build_repair_report(repaired_df), reference_report(rows))


def test_repair_preserves_turn_numbers_and_breaks_ties_by_smallest_audit(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 3, "user", "Hi."),
        (1, 4, "user", "Hello"),
    ]
    rows += [
        (1, 4, "user", "Hello"),
        (2, 0, "assistant", "Yes."),
        (2, 1, "user", "So?"),
    ]
    repaired_df = repair_conversations(messages(spark, rows))
    expected_first = [
        (0, "system", "Be brief."),
        (3, "user", "Hi."),
        (4, "assistant", "Hello"),
    ]
    expected_second = [
        (None, "user", ""),
        *[row[1:] for row in rows[4:]],
        (None, "assistant", ""),
    ]
    assert sorted(repaired_df.collect()) == [
        (1, 0, 1, 2, 0, 1, 1, 2, 6, "KKRD", expected_first),
        (2, 0, 1, 0, 0, 0, 0, 0, 4, "IKKI", expected_second),
    ]


def test_edit_costs_determine_selected_repair(spark):
    messages_df = messages(spark, [(1, 0, "user", "Anyone?")])
    assert_rows_equal(
        repair_conversations(messages_df).select("cost", "audit"), [(2, "KI")]
    )
    assert_rows_equal(
        repair_conversations(messages_df, EditCosts(insert=9)).select("cost", "audit"),
        [(3, "D")],
    )


def test_short_conversations_are_scanned_and_shuffled_once(spark, medium_dir):
    report_df = queries.conversation_repairs(spark, medium_dir)
    assert_rows_equal(
        report_df,
        reference_report(collect_rows(read_table(spark, medium_dir, "conversations"))),
    )
    plan = final_plan(report_df)
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(repair_conversations(messages(spark, []))).collect() == []
    )
