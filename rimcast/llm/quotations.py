"""Reconstruct reply threads from quoted text and format them as chats with the quotes removed.

Quotes are parsed with their nesting levels and stripped (``quote_parsing``). Passages are
normalised before hashing, so a quote still matches its source after rewrapping, case changes or
mid-sentence truncation (``quote_matching``). A message's parent is the message it quotes most, and
each conversation is ordered depth-first: every message is followed by its replies.

Conversations within the size limit are shuffled once and linked within a single task. Larger ones
are spread across all tasks and linked with distributed joins, which gives the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rimcast.llm.batches import apply_in_slices
from rimcast.llm.expressions import let, text_or_empty, with_fields
from rimcast.llm.quote_matching import find_parents_distributed, find_parents_local
from rimcast.llm.quote_parsing import MatchConfig
from rimcast.llm.skew import salted_join
from rimcast.operators.ordering import number_rows
from rimcast.sources.folders import materialize, new_work_dir
from rimcast.sources.frames import union_by_name, store

MESSAGES_PER_CHAT = 256

# Size limit for processing a conversation in a single task, and the estimated per-message overhead.
MAX_CONVERSATION_BYTES = 2**20
_MESSAGE_BYTES = 64

# Maximum number of messages per chunk when partitioning a large conversation across tasks.
_MESSAGES_PER_CHUNK = 2**16

_WORDS_TYPE = pa.list_(pa.string())
_PARSED_TYPE = pa.struct(
    {"text": pa.string(), "words": _WORDS_TYPE, "quotes": pa.list_(_WORDS_TYPE)}
)
_NUMERIC_COLUMNS = ("parent", "quoted_words", "position", "depth")
_LINKED_TYPE = pa.struct(
    {"text": pa.string(), **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())}
)


def _link_conversation(texts: list[str], matching: MatchConfig) -> list[tuple]:
    """Return the ``_LINKED_TYPE`` fields for each message of one conversation, in turn order."""
    bodies, words, quotes = zip(*map(matching.parsed, texts), strict=True)
    children, linked = defaultdict(list), []
    for index, (parent, score) in enumerate(
        find_parents_local(words, quotes, matching.least_words)
    ):
        children[parent].append(index)
        linked.append((bodies[index], parent, score))

    stack = [(index, 0) for index in reversed(children[None])]
    for position in range(len(texts)):
        index, depth = stack.pop()
        linked[index] += position, depth
        stack += [(child, depth + 1) for child in reversed(children[index])]
    return linked


def _link_within_tasks(messages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Link small conversations, returning one row each with an array of ``linked`` messages."""

    @F.arrow_udf(from_arrow_type(pa.list_(_LINKED_TYPE)))
    def link_conversations(conversations: pa.Array) -> pa.Array:
        linked = (
            _link_conversation(texts.as_py(), matching) for texts in conversations
        )
        return pa.array(linked, pa.list_(_LINKED_TYPE))

    sorted_messages = F.sort_array(
        F.collect_set(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    return (
        messages.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_messages.alias("sent"))
        .select(
            "conv_id",
            "sent.turn",
            "sent.role",
            link_conversations("sent.text").alias("linked"),
        )
        .selectExpr(
            "conv_id",
            """transform(linked, (own, n) -> struct(
                turn[n] AS turn, role[n] AS role, own.text AS text,
                get(turn, own.parent) AS parent_turn, own.quoted_words AS quoted_words,
                own.position AS position, own.depth AS depth
            )) AS linked""",
        )
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each conversation's Euler tour as a linked list of steps.

    Step ``id`` enters a message and step ``-id`` exits it. Each ``step`` has a pointer to its
    predecessor (``before``) and its ``position`` and ``depth`` deltas.
    """
    sibling_key = F.struct("conv_id", "parent").alias("siblings")
    ranked = number_rows(
        tree.select("id", "parent", sibling_key), ["siblings", "id"], "rank"
    )
    prev_siblings = ranked.selectExpr("siblings", "rank + 1 AS rank", "id AS elder")
    last_children = ranked.groupBy(F.col("parent").alias("id")).agg(
        F.max("id").alias("youngest")
    )
    enter_steps = ranked.join(prev_siblings, ["siblings", "rank"], "left").selectExpr(
        "siblings.conv_id",
        "id AS step",
        "coalesce(-elder, parent) AS before",
        "1L AS position",
        "1L AS depth",
    )
    exit_steps = ranked.join(last_children, "id", "left").selectExpr(
        "siblings.conv_id", "-id", "coalesce(-youngest, id)", "0L", "-1L"
    )
    return enter_steps.union(exit_steps)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress predecessor chains within each batch, summing the position and depth deltas."""
    for batch in batches:
        sums = np.column_stack([batch["position"], batch["depth"]])
        pointers = np.arange(len(batch))
        prev_indices = (
            pc.index_in(batch["before"], batch["step"]).fill_null(-1).to_numpy()
        )
        while (has_prev := prev_indices[pointers] >= 0).any():
            predecessors = prev_indices[pointers[has_prev]]
            sums[has_prev] += sums[predecessors]
            pointers[has_prev] = pointers[predecessors]
        columns = [batch["step"], batch["before"].take(pointers), *sums.T]
        yield pa.record_batch(columns, schema=batch.schema)


def _compute_positions_and_depths(tree: DataFrame) -> DataFrame:
    """Compute ``position`` and ``depth`` per ``id`` by pointer doubling over the Euler tour.

    A conversation contained in one batch is resolved locally. Otherwise, n messages take log n
    joins, which are free of skew because no two steps share a predecessor.
    """
    message_id = F.abs("step")
    tour = _build_euler_tour(tree).repartition(
        "conv_id", F.floor(message_id / _MESSAGES_PER_CHUNK)
    )
    tour = tour.drop("conv_id").sortWithinPartitions(message_id)
    resolved = []
    steps = materialize(tour.mapInArrow(_compress_paths, tour.schema))
    while True:
        resolved.append(steps.where(F.col("before").isNull()))
        pending = steps.where(F.col("before").isNotNull())
        if pending.isEmpty():
            enter_steps = union_by_name(resolved).where(F.col("step") > 0)
            return enter_steps.selectExpr(
                "step AS id", "position - 1 AS position", "depth - 1 AS depth"
            )
        predecessors = union_by_name([*resolved, pending]).toDF(
            "before", "further", "moved", "descended"
        )
        steps = materialize(
            pending.join(predecessors, "before").selectExpr(
                "step",
                "further AS before",
                "position + moved AS position",
                "depth + descended AS depth",
            )
        )


def _link_across_tasks(messages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Link conversations of any size without collecting them into a single task."""
    columns = messages.columns
    deduplicated = messages.distinct()
    numbered = number_rows(
        deduplicated, ["conv_id", F.asc_nulls_last("turn"), "role", "text"], "id"
    )
    parsed_fields = apply_in_slices(
        lambda texts: pa.array(map(matching.parsed, texts.to_pylist()), _PARSED_TYPE),
        F.col("text"),
        "text string, words array<string>, quotes array<array<string>>",
    )
    parsed = materialize(with_fields(numbered, parsed_fields))
    parents = materialize(find_parents_distributed(parsed, matching.least_words))
    links = salted_join(
        parents, parsed.selectExpr("id AS parent", "turn AS parent_turn"), "parent"
    )
    tree = materialize(parsed.select("id", *columns).join(links, "id", "left"))
    quoted_words = F.zeroifnull("quoted_words").alias("quoted_words")
    with_positions = tree.join(_compute_positions_and_depths(tree), "id")
    return with_positions.select(
        *columns, "parent_turn", quoted_words, "position", "depth"
    )


def _split_by_size(
    messages: DataFrame, max_conversation_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split messages into (small, large) by conversation size; large is None if there are none."""
    messages = messages.select(
        "conv_id", "turn", "role", text_or_empty("text").alias("text")
    )
    keyed = messages.withColumn("key", F.xxhash64("conv_id"))
    total_bytes = F.sum(F.octet_length("text").cast("bigint") + _MESSAGE_BYTES).alias(
        "bytes"
    )
    large = (
        keyed.groupBy("key")
        .agg(total_bytes)
        .where(F.col("bytes") > max_conversation_bytes)
    )
    # Store the table so that Spark knows its size and broadcasts it only if it is small.
    large = store(large, new_work_dir(messages.sparkSession, "large-conversations"))
    if large.isEmpty():
        return messages, None
    joined = salted_join(keyed, large, "key")
    is_small = F.isnull("bytes")
    return joined.where(is_small).drop(*large.columns), joined.where(~is_small).drop(
        *large.columns
    )


def link_quotations(
    messages: DataFrame,
    max_conversation_bytes: int = MAX_CONVERSATION_BYTES,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Strip quotes from messages (``conv_id``, ``turn``, ``role``, ``text``) and thread them.

    Each directly quoted line adds its word count to the score of every earlier message in the
    conversation whose unquoted text contains those words consecutively. The highest-scoring message
    is the parent, with ties going to the latest. Adds ``parent_turn``, the parent's score as
    ``quoted_words``, and the zero-based ``position`` and ``depth`` within the conversation. Root
    messages and siblings keep their turn order.

    ``turn`` may be any orderable type. Text is never truncated, and null text is treated as empty.
    Duplicate rows are removed; distinct messages with the same turn are all kept, ordered by role
    and text. Null turns sort last, and null ids form one conversation. Other columns are ignored,
    and empty input gives an empty result. ``max_conversation_bytes`` limits the size of a
    conversation processed in a single task and never affects the result.
    """
    small, large = _split_by_size(messages, max_conversation_bytes)
    linked = _link_within_tasks(small, matching).select("conv_id", F.inline("linked"))
    return (
        linked
        if large is None
        else linked.unionByName(_link_across_tasks(large, matching))
    )


def _chat_message(linked: Column) -> Column:
    names = ("position", "turn", "parent_turn", "depth", "role")
    return F.struct(
        *[linked[name].alias(name) for name in names], linked["text"].alias("content")
    )


def group_into_chats(
    linked: DataFrame, messages_per_chat: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Group linked messages into chats, each with a ``messages`` array in thread order.

    Conversations longer than ``messages_per_chat`` are split into multiple rows with a zero-based
    ``part`` number, which bounds row size without dropping messages.
    """
    message = _chat_message(F.struct(*linked.columns))
    part = F.floor(F.col("position") / messages_per_chat).alias("part")
    return linked.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("depth") > 0).alias("n_replies"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )


def format_chats(
    messages: DataFrame,
    messages_per_chat: int = MESSAGES_PER_CHAT,
    max_conversation_bytes: int = MAX_CONVERSATION_BYTES,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Link messages and group them into chats, without reshuffling already grouped conversations.

    Equivalent to ``link_quotations`` followed by ``group_into_chats``: text is never truncated,
    null text is treated as empty, ties go to the latest message, duplicate rows are removed, null
    turns sort last and null ids form one conversation. Other columns are ignored, and empty input
    gives an empty result.
    """

    def split_into_parts(ordered: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(ordered), F.lit(messages_per_chat))
        return F.transform(
            starts, lambda start: F.slice(ordered, start, messages_per_chat)
        )

    small, large = _split_by_size(messages, max_conversation_bytes)
    parts = F.posexplode(
        let(F.sort_array(F.transform("linked", _chat_message)), split_into_parts)
    )
    chats = (
        _link_within_tasks(small, matching)
        .select("conv_id", parts.alias("part", "messages"))
        .selectExpr(
            "conv_id",
            "bigint(part) AS part",
            "bigint(size(messages)) AS n_messages",
            "bigint(size(array_remove(messages.depth, 0L))) AS n_replies",
            "messages",
        )
    )
    if large is None:
        return chats
    return chats.unionByName(
        group_into_chats(_link_across_tasks(large, matching), messages_per_chat)
    )
