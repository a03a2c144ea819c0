"""Compare quotation linking with a brute-force matcher. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap
from collections import Counter, defaultdict

import pytest

from rimcast.llm import queries
from rimcast.llm.quotations import (
    MAX_CONVERSATION_BYTES,
    group_into_chats,
    format_chats,
    link_quotations,
)
from rimcast.llm.quote_parsing import MatchConfig, parse_message
from rimcast.llm.tables import SCHEMAS, read_table
from rimcast.sources.frames import create_small_df
from tests.helpers import assert_rows_equal, configured, final_plan, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def messages(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["conversations"])


def quote(text):
    return textwrap.indent(text, "> ", lambda line: True)


def reference_parse(body):
    lines = body.replace("\r\n", "\n").split("\n")
    fences = 0
    levels = []
    direct_quotes = []
    for line in lines:
        fences = fences + line.startswith("```")
        words = line.encode().split()
        markers = b""
        while words and fences % 2 == 0 and not words[0].strip(b">"):
            markers += words.pop(0)
        levels.append(len(markers))
        direct_quotes += [b" ".join(words).decode()] if markers == b">" else []
    unquoted_lines = []
    for line, level, next_level in zip(lines, levels, [*levels[1:], 0], strict=True):
        if not level and next_level and line.endswith("wrote:"):
            end = max(line.rfind(f"{mark} ") for mark in ".!?") + 1
            unquoted_lines += [line[:end]] if end else []
        elif not level:
            unquoted_lines.append(line)
    return "\n".join(unquoted_lines).encode().strip().decode(), direct_quotes


def reference_links(rows, tokenize=MatchConfig(folded=False).words):
    """Yield (conv_id, turn, unquoted text, parent turn, position), assuming distinct turns."""
    threads = defaultdict(dict)
    for conv_id, turn, _, body in rows:
        threads[conv_id][turn] = reference_parse(body or "")
    for conv_id, thread in threads.items():
        prior_texts, paths = {}, {None: ()}
        for turn, (text, quotes) in sorted(thread.items()):
            scores = Counter()
            for quoted in (
                tokens for tokens in map(tokenize, quotes) if len(tokens) >= 3
            ):
                passage = f" {' '.join(quoted)} "
                scores.update(
                    {
                        n: len(quoted)
                        for n, prior in prior_texts.items()
                        if passage in prior
                    }
                )
            parent = max(scores, key=lambda n: (scores[n], n), default=None)
            prior_texts[turn], paths[turn] = f" {' '.join(tokenize(text))} ", (
                *paths[parent],
                turn,
            )
        for position, (*ancestors, turn) in enumerate(sorted(paths.values())[1:]):
            yield conv_id, turn, thread[turn][0], (
                ancestors[-1] if ancestors else None
            ), position


@pytest.mark.parametrize(
    ("text", "own_text", "levels"),
    [
        ("", "", set()),
        ("a > b\n\n    > indented", "a > b", {1}),
        (
            "Ann wrote:\r\n> Bo wrote:\n> > Why?\n> Because.\n\nAgreed.",
            "Agreed.",
            {1, 2},
        ),
        (">>> deep\nfirst\n> shallow\nsecond", "first\nsecond", {1, 3}),
        ("Here is what I wrote:\nplain", "Here is what I wrote:\nplain", set()),
        ("> only a quote", "", {1}),
        ("```\n>>> 1 + 1\n```\n> quoted", "```\n>>> 1 + 1\n```", {1}),
        ("```sh\n> never closed", "```sh\n> never closed", set()),
        (">= 5 items are needed", ">= 5 items are needed", set()),
        (
            "I disagree. Strongly! This is what A.B wrote:\n> No.",
            "I disagree. Strongly!",
            {1},
        ),
    ],
)
def test_strips_only_quotes_and_attributions(text, own_text, levels):
    stripped, quotes = parse_message(text)
    assert (
        stripped == own_text == reference_parse(text)[0]
        and {level for level, _ in quotes} == levels
    )


def test_links_partial_quotes_and_ignores_case_only_when_folded(spark):
    texts = [
        "The build is red. Shall we roll\nit back today?",
        "> we  roll it",
        "> RED shall we",
    ]
    messages_df = messages(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)]
    )
    for folded, expected_parent in [(True, 0), (False, None)]:
        linked = link_quotations(messages_df, matching=MatchConfig(folded=folded))
        assert_rows_equal(
            linked.select("turn", "parent_turn"),
            [(0, None), (1, 0), (2, expected_parent)],
        )


@pytest.mark.parametrize("conversation_bytes", [0, MAX_CONVERSATION_BYTES])
def test_links_for_common_and_rare_phrases_match_reference(spark, conversation_bytes):
    rng, rows = random.Random(2), []

    def make_line(max_words):
        return " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(1, max_words)))

    for turn in range(400):
        quotes = [
            rng.choice(["> ", "> ", "> > "]) + make_line(6)
            for _ in range(rng.randrange(5))
        ]
        rows.append(
            (
                int(turn % 5 == 0),
                turn,
                "user",
                "\n".join([make_line(9), *quotes, make_line(5)]),
            )
        )
    linked = link_quotations(messages(spark, rows), conversation_bytes)
    assert_rows_equal(
        linked.drop("role", "quoted_words", "depth"), reference_links(rows)
    )


def test_links_for_dataset_threads_match_reference(spark, medium_dir):
    posts = collect_rows(read_table(spark, medium_dir, "thread_messages"))
    authors = {msg_id: author for msg_id, _, _, author, _ in posts}
    rows = [
        (thread, (time, msg_id), author, body)
        for msg_id, thread, time, author, body in posts
    ]
    null_bodies = {msg_id: None for msg_id, *_, body in posts if body is None}
    expected = [
        (
            msg_id,
            thread,
            authors[msg_id],
            parent and parent[1],
            position + 1,
            null_bodies.get(msg_id, text),
        )
        for thread, (_, msg_id), text, parent, position in reference_links(rows)
    ]
    assert (
        null_bodies and sum(row[3] is not None for row in expected) > len(expected) / 3
    )
    assert_rows_equal(
        queries.quoted_conversations_as_chats(spark, medium_dir), expected
    )


def test_conversations_without_quotes_are_unchanged(spark, medium_dir):
    chats = queries.conversation_chats(spark, medium_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    original = collect_rows(read_table(spark, medium_dir, "conversations"))
    assert_rows_equal(chats.select("conv_id", "position", "role", "content"), original)


@pytest.mark.parametrize(
    ("batch_rows", "conversation_bytes"),
    [("7", 0), ("10000", 1000), ("7", MAX_CONVERSATION_BYTES)],
)
def test_random_threads_are_rebuilt_in_depth_first_order(
    spark, batch_rows, conversation_bytes
):
    rng, rows, expected = random.Random(7), [], []
    for conv_id, size in enumerate([1, 2, 9, 70]):
        # Reuse the same texts in every conversation to check that links never cross conversations.
        texts = [generate_text(20, seed=turn) for turn in range(size)]
        parents = [
            rng.choice([None, *range(max(turn - 4, 0), turn)]) for turn in range(size)
        ]
        bodies = []
        for turn, parent in enumerate(parents):
            quote_block = (
                ""
                if parent is None
                else f"Turn {parent} wrote:\n{quote(bodies[parent])}\n\n"
            )
            bodies.append(quote_block + texts[turn])
            rows.append((conv_id, turn, "user", bodies[turn]))

        def walk(parent, depth, parents=parents):
            for turn in (
                turn
                for turn, parent_turn in enumerate(parents)
                if parent_turn == parent
            ):
                yield turn, depth
                yield from walk(turn, depth + 1)

        for position, (turn, depth) in enumerate(walk(None, 0)):
            expected.append(
                (conv_id, turn, texts[turn], parents[turn], position, depth)
            )
    rng.shuffle(rows)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        linked = link_quotations(messages(spark, rows), conversation_bytes)
    columns = ["conv_id", "turn", "text", "parent_turn", "position", "depth"]
    assert_rows_equal(linked.select(columns), expected)

    parts = (
        group_into_chats(linked, messages_per_chat=32)
        .where("conv_id = 3")
        .orderBy("part")
        .collect()
    )
    assert [part.n_messages for part in parts] == [32, 32, 6]
    turns = [message.turn for part in parts for message in part.messages]
    assert turns == [turn for conv_id, turn, *_ in expected if conv_id == 3]
    chats = format_chats(messages(spark, rows), 32, conversation_bytes)
    assert sorted(chats.collect()) == sorted(group_into_chats(linked, 32).collect())


@pytest.mark.parametrize("conversation_bytes", [0, MAX_CONVERSATION_BYTES])
def test_handles_ties_nulls_duplicates_and_long_texts(spark, conversation_bytes):
    long_text = generate_text(40_000, seed=1)
    suffix = long_text[-500:].partition(" ")[2]
    rows = [
        (None, 0, None, "Alpha."),
        (None, 0, None, "Alpha."),
        (None, 1, "a", "Gamma."),
        (None, 1, "b", "Alpha."),
        (None, 2, "a", "> Alpha.\n> Gamma.\nboth"),
        (None, 3, "a", "> Alpha.\n> > Gamma.\n> Not yet said.\nnearer"),
        (None, None, "a", "Not yet said."),
        (1, 0, "a", None),
        (1, 1, "a", long_text),
        (1, 2, "a", quote(suffix)),
    ]
    messages_df = with_conflicting_columns(messages(spark, rows))
    config = MatchConfig(least_words=1)
    expected = [
        (None, 0, None, "Alpha.", None, 0, 0, 0),
        (None, 1, "a", "Gamma.", None, 0, 1, 0),
        (None, 1, "b", "Alpha.", None, 0, 2, 0),
        (None, 2, "a", "both", 1, 1, 3, 1),
        (None, 3, "a", "nearer", 1, 1, 4, 1),
        (None, None, "a", "Not yet said.", None, 0, 5, 0),
        (1, 0, "a", "", None, 0, 0, 0),
        (1, 1, "a", long_text, None, 0, 1, 0),
        (1, 2, "a", "", 1, len(suffix.split()), 2, 1),
    ]
    assert_rows_equal(
        linked := link_quotations(messages_df, conversation_bytes, config), expected
    )
    if conversation_bytes:
        assert_rows_equal(
            format_chats(messages_df, matching=config),
            collect_rows(group_into_chats(linked)),
        )


def test_small_conversations_are_shuffled_and_parsed_once(spark):
    rows = [(1, 0, "a", "Are you ready?"), (1, 1, "b", "> Are you ready?\nYes.")]
    chats = format_chats(messages(spark, rows))
    plan = final_plan(chats)
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1
    assert_rows_equal(
        chats.select("n_replies", "messages.content"), [(1, ["Are you ready?", "Yes."])]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_into_chats(link_quotations(messages(spark, []))).collect() == []
    assert format_chats(messages(spark, [])).collect() == []
