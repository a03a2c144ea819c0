"""Validate conversations and repair them with minimum-cost edits.

A valid conversation is an optional system message followed by user/assistant message pairs. Faults
are detected in Spark SQL. The edit search (``derivations``) receives only two characters per
message, so no text leaves the JVM, and the texts are shuffled once.

Long conversations are split into parts, each summarised by its minimum-cost repair for every pair
of states. A tree aggregation of the summaries determines each part's entry and exit state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from rimcast.functions.columns import pushdown_barrier
from rimcast.llm import derivations
from rimcast.llm.derivations import GOAL, START, EditCosts, Span
from rimcast.llm.expressions import let, text_or_empty, with_fields
from rimcast.llm.skew import salted_join
from rimcast.operators.ordering import number_rows
from rimcast.sources.folders import materialize, new_work_dir
from rimcast.sources.frames import store

# Maximum number of messages per part; also the fan-in of the tree aggregation.
MESSAGES_PER_PART = 256

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_SPAN_TYPE = pa.struct(
    zip(
        Span._fields,
        [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.string()],
        strict=True,
    )
)
_PICK_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "picks": pa.list_(_PICK_TYPE)}
)


def _diagnose_message(message: Column, is_duplicate: Column) -> Column:
    """Add a ``fault`` field holding the first matching fault type, or null if there is none."""

    def classify_fault(last_char: Column) -> Column:
        return (
            F.when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        )

    last_char = F.right(F.rtrim(message["text"], F.lit(_WHITESPACE)), F.lit(1))
    return message.withField("fault", let(last_char, classify_fault))


def _role_initial(message: Column) -> Column:
    return F.rpad(message["role"], 1, " ")


def _message_outline() -> Column:
    """Encode ``sent`` for the edit search as a role initial and a status code per message."""

    def encode_message(message: Column) -> Column:
        status = (
            F.when(message["fault"].isNull(), derivations.SOUND)
            .when(message["fault"] == "truncated", derivations.TRUNCATED)
            .otherwise(derivations.UNUSABLE)
        )
        return F.concat(_role_initial(message), status)

    return F.array_join(F.transform("sent", encode_message), "")


def _build_search_problem(
    outline: str, is_last: bool, costs: EditCosts
) -> tuple[list, list, list]:
    """Return a part's steps, the spans allowed between them, and those allowed after the last."""
    steps = [
        derivations.edit_spans(*pair, costs)
        for pair in zip(outline[::2], outline[1::2])
    ]
    return (
        steps,
        derivations.insertion_spans(costs),
        derivations.closing_spans(costs) if is_last else [],
    )


def _as_single_parts(messages: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""

    def diagnose_messages(msgs: Column) -> Column:
        def with_faults(dedup_keys: Column) -> Column:
            return F.transform(
                msgs,
                lambda msg, n: _diagnose_message(
                    msg, F.array_position(dedup_keys, dedup_keys[n]) <= n
                ),
            )

        return let(F.arrays_zip(msgs["role"], msgs["text"]), with_faults)

    diagnosed = let(F.sort_array(F.collect_list("message")), diagnose_messages)
    grouped = messages.repartition("key").groupBy("key").agg(diagnosed.alias("sent"))
    part_exprs = ["0L AS part", "1L AS parts", f"{START} AS entry", f"{GOAL} AS exit"]
    # Without the barrier, Spark may collapse the search UDF into the aggregate, where it can't run.
    return grouped.select("key", pushdown_barrier("sent")).selectExpr(
        "*", *part_exprs, "get(sent, -1) AS before"
    )


def _split_into_parts(messages: DataFrame, part_messages: int) -> DataFrame:
    """Split conversations of any length into parts without collecting a whole one into a row."""
    dedup_key = F.struct(
        "key", F.col("message.role"), F.sha2(F.col("message.text"), 256)
    )
    numbered = number_rows(messages, ["key", "message"], "n").withColumn(
        "content", dedup_key
    )
    first_seen = numbered.groupBy("content").agg(F.min("n").alias("first_use"))
    conv_stats = numbered.groupBy("key").agg(
        F.min("n").alias("opening"), F.ceil(F.count("*") / part_messages).alias("parts")
    )
    joined = salted_join(
        salted_join(numbered, first_seen, "content"),
        conv_stats,
        "key",
        keys_of=numbered,
    )
    diagnosed = _diagnose_message(
        F.col("message"), F.col("n") > F.col("first_use")
    ).alias("own")
    part = F.expr(f"(n - opening) div {part_messages}").alias("part")
    sorted_messages = F.sort_array(F.collect_list(F.struct("n", diagnosed)))["own"]
    return materialize(
        joined.groupBy("key", part, "parts").agg(sorted_messages.alias("sent"))
    )


def _compute_boundary_states(
    summaries: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` state in its conversation's optimal repair."""

    def to_steps(group: pa.ListScalar) -> list[list[Span]]:
        return [[Span(**span) for span in spans] for spans in group.as_py()]

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def summarize_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            (derivations.summarize_steps(to_steps(group)) for group in groups),
            pa.list_(_SPAN_TYPE),
        )

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find_best_spans(
        groups: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        states = entries.to_pylist(), exits.to_pylist()
        return pa.array(
            map(derivations.lightest, map(to_steps, groups), *states),
            pa.list_(_SPAN_TYPE),
        )

    sorted_steps = F.sort_array(F.collect_list(F.struct("part", "spans")))["spans"]
    groups = summaries.groupBy("key", F.expr(f"part div {fan_in}").alias("run"))
    groups = materialize(
        groups.agg(sorted_steps.alias("steps")).withColumnRenamed("run", "part")
    )
    if max_parts <= fan_in:
        with_states = groups.withColumns({"entry": F.lit(START), "exit": F.lit(GOAL)})
    else:
        parents = groups.select("key", "part", summarize_groups("steps").alias("spans"))
        with_states = groups.join(
            _compute_boundary_states(parents, -(-max_parts // fan_in), fan_in),
            ["key", "part"],
        )
    best_spans = F.posexplode(find_best_spans("steps", "entry", "exit")).alias(
        "place", "span"
    )
    return with_states.select("key", "part", best_spans).selectExpr(
        "key", f"part * {fan_in} + place AS part", "span.entry", "span.exit"
    )


def _split_long_conversations(
    messages: DataFrame, max_length: int, part_messages: int, costs: EditCosts
) -> DataFrame:
    """Return each part with its boundary states and the preceding message, ``before``."""

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def summarize_parts(outlines: pa.Array, is_last: pa.Array) -> pa.Array:
        pairs = zip(outlines.to_pylist(), is_last.to_pylist(), strict=True)
        summaries = (
            derivations.summarize_steps(*_build_search_problem(*pair, costs))
            for pair in pairs
        )
        return pa.array(summaries, pa.list_(_SPAN_TYPE))

    parts = _split_into_parts(messages, part_messages)
    spans = summarize_parts(_message_outline(), F.expr("part + 1 = parts")).alias(
        "spans"
    )
    max_parts = -(-max_length // part_messages)
    states = _compute_boundary_states(
        parts.select("key", "part", spans), max_parts, part_messages
    )
    prev_messages = parts.selectExpr(
        "key", "part + 1 AS part", "element_at(sent, -1) AS before"
    )
    return parts.join(states, ["key", "part"]).join(
        prev_messages, ["key", "part"], "left"
    )


def _find_min_cost_repair(
    outline: str, entry: int, goal: int, costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Return the cost, the audit, and each output message's source index and new role, if any."""
    steps, *optional_spans = _build_search_problem(outline, goal == GOAL, costs)
    path = derivations.lightest(steps, entry, goal, *optional_spans)
    source_indices = iter(range(len(steps)))
    message_refs = []
    for span in filter(lambda span: span.audit, path):
        source = None if span.audit == derivations.INSERT else next(source_indices)
        if span.audit != derivations.DELETE:
            message_refs.append((source, span.role))
    return (
        sum(span.cost for span in path),
        "".join(span.audit for span in path),
        message_refs,
    )


def _fault_counts() -> list[Column]:
    """Return columns counting a part's turn gaps, message faults and invalid role transitions."""
    prev_messages = F.slice(F.array_prepend("sent", F.col("before")), 1, F.size("sent"))

    def count_missing_turns(a: Column, b: Column) -> Column:
        return F.when(
            b["turn"] > a["turn"], F.try_subtract(b["turn"] - 1, a["turn"])
        ).otherwise(0)

    def is_invalid_pair(a: Column, b: Column) -> Column:
        return ~F.concat(_role_initial(a), _role_initial(b)).isin(*_VALID_ROLE_PAIRS)

    def count_matches(values: Column, target: object) -> Column:
        return F.size(F.filter(values, lambda value: value == target)).cast("bigint")

    gaps = F.aggregate(
        F.zip_with(prev_messages, "sent", count_missing_turns), F.expr("0L"), F.try_add
    )
    return [
        gaps.alias("gaps"),
        *[
            count_matches(F.col("sent.fault"), fault).alias(fault)
            for fault in FAULT_TYPES
        ],
        count_matches(F.zip_with(prev_messages, "sent", is_invalid_pair), True).alias(
            "illegal"
        ),
    ]


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def repair(outlines: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        cached_repair = cache(lambda *args: _find_min_cost_repair(*args, costs))
        arg_lists = (column.to_pylist() for column in (outlines, entries, exits))
        return pa.array(map(cached_repair, *arg_lists), _REPAIR_TYPE)

    def build_message(message_ref: Column) -> Column:
        source = F.get("sent", message_ref["source"])
        return F.struct(
            source["turn"].alias("turn"),
            F.coalesce(message_ref["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
        )

    messages = F.transform("picks", build_message).alias("messages")
    return with_fields(parts, repair(_message_outline(), "entry", "exit")).select(
        "key.conv_id", "part", "parts", *_fault_counts(), "cost", "audit", messages
    )


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Validate and repair conversations given as (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Each output row is one zero-based ``part`` of a conversation's ``parts``. It counts missing turn
    numbers (``gaps``), ``illegal`` role transitions, and each message's first fault: ``blank``,
    ``duplicate`` of an earlier role and text, or ``truncated`` mid-sentence. Blank and duplicate
    messages are deleted. ``audit`` encodes the edits as K(eep), R(erole), D(elete) and I(nsert),
    and ``cost`` is their total cost. Ties between repairs of the whole conversation are broken by
    the lexicographically smallest audit. ``messages`` holds the repaired messages; inserted ones
    have empty text and a null turn. Roles are compared by their first character.

    Messages are ordered by turn (nulls first), then role and text. Texts are never truncated. A
    null role or text is treated as empty, a repeated row counts as a duplicate, and null ids form
    one conversation. Other columns are ignored, and empty input returns an empty DataFrame.
    ``part_messages`` bounds output row size and per-task memory; it does not affect the repair.
    """
    if part_messages < 2 or costs.insert < 1 or min(costs) < 0:
        raise ValueError(
            "parts need two messages, insertions a cost, and no cost may be negative"
        )
    fields = [text_or_empty(name).alias(name) for name in ("role", "text")]
    keyed = messages.select(
        F.struct("conv_id").alias("key"),
        F.struct(F.col("turn").cast("bigint").alias("turn"), *fields).alias("message"),
    )
    sizes = keyed.groupBy("key").count().where(F.col("count") > part_messages)
    # A stored table has size statistics, so Spark broadcasts it only if it is small.
    long_convs = store(sizes, new_work_dir(messages.sparkSession, "long-conversations"))
    if not (max_length := long_convs.agg(F.max("count")).first()[0]):
        return _repair_parts(_as_single_parts(keyed), costs)
    with_sizes = salted_join(keyed, long_convs, "key")
    is_short = F.isnull("count")
    single_parts = _as_single_parts(with_sizes.where(is_short))
    split_parts = _split_long_conversations(
        with_sizes.where(~is_short).drop("count"), max_length, part_messages, costs
    )
    return _repair_parts(single_parts, costs).union(_repair_parts(split_parts, costs))


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Merge sorted parts into one record per conversation, holding one part's text at a time."""
    parts = (
        batch[n : n + 1].to_pylist()[0] for batch in batches for n in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        totals, audits, digest, sep = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conv_parts:
            totals = {
                name: _checked_add(totals[name], part[name]) for name in COUNT_COLUMNS
            }
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(sep + part["transcript"])
                sep = b"\n"
        result = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": conv_id, **totals, **result}


def _checked_add(a: int | None, b: int | None) -> int | None:
    return None if a is None or b is None or a + b >= 2**63 else a + b


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, full audit and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. SHA-256 is sequential, so the parts of a long
    conversation are streamed through a single task. ``gaps`` is null on 64-bit overflow.
    """
    lines = F.transform(
        "messages", lambda msg: F.concat(msg["role"], F.lit(":"), msg["text"])
    )
    transcript = F.array_join(lines, "\n").cast("binary")
    single_part = repaired.where("parts = 1").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2(transcript, 256).alias("repaired_sha256"),
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([record], schema)
            for record in _merge_parts(batches)
        )

    schema = to_arrow_schema(single_part.schema.toNullable())
    multi_part = (
        repaired.where("parts > 1")
        .select(
            "conv_id", "part", *COUNT_COLUMNS, "audit", transcript.alias("transcript")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(merge_partition, single_part.schema.toNullable())
    )
