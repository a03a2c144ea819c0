"""Find the earlier message that each message quotes most, locally or with distributed joins.

A quoted passage can be any contiguous sequence of words. To avoid hashing n-grams of every length,
the prefixes of the quoted passages identify candidate offsets and lengths, and only those spans are
hashed and joined to the quotes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.skew import salted_join
from rimcast.operators.ordering import running_totals
from rimcast.sources.folders import materialize

# A passage with more sources is a common phrase, and its quotes are not joined to every source.
MAX_SOURCES_PER_PASSAGE = 16

Words = tuple[str, ...]


def find_parents_local(
    texts: Sequence[Words], quotes: Sequence[Sequence[Words]], prefix_len: int
) -> Iterator[tuple[int | None, int]]:
    """Yield (parent index, quoted word count) for each message of one conversation, in order."""
    sources = {passage: set() for passages in quotes for passage in passages}
    lengths_by_prefix = defaultdict(set)
    for passage in sources:
        lengths_by_prefix[passage[:prefix_len]].add(len(passage))
    for index, words in enumerate(texts if sources else ()):
        for start, prefix in enumerate(
            zip(*(words[offset:] for offset in range(prefix_len)))
        ):
            for length in lengths_by_prefix.get(prefix, ()):
                if (passage := words[start : start + length]) in sources:
                    sources[passage].add(index)
    source_indices = {
        passage: np.fromiter(indices, np.int64) for passage, indices in sources.items()
    }
    for index, passages in enumerate(quotes):
        scores = np.zeros(len(texts) if passages else 0, np.int64)
        for passage in passages:
            scores[source_indices[passage]] += len(passage)
        max_score = int(scores[:index].max(initial=0))
        yield (
            int(np.flatnonzero(scores[:index] == max_score)[-1]) if max_score else None
        ), max_score


def _hash_passage(words: Column | str) -> Column:
    return F.xxhash64(F.isnull("conv_id"), "conv_id", words)


def _find_passage_sources(
    messages: DataFrame, quotes: DataFrame, prefix_len: int
) -> DataFrame:
    """Pair each quoted ``passage`` with every ``source`` whose unquoted text contains it."""
    lengths_by_prefix = quotes.groupBy("first").agg(
        F.collect_set("length").alias("lengths")
    )
    prefixes = F.transform(
        "words", lambda _, start: _hash_passage(F.slice("words", start + 1, prefix_len))
    )
    starts = messages.select("id", F.posexplode(prefixes).alias("start", "first"))
    spans = (
        salted_join(starts, lengths_by_prefix, "first", "inner")
        .select("id", "start", F.explode("lengths").alias("length"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    span_hashes = F.transform(
        "spans",
        lambda span: _hash_passage(F.slice("words", span["start"] + 1, span["length"])),
    )
    candidates = messages.join(spans, "id").select(
        "id", F.explode(F.array_distinct(span_hashes))
    )
    quoted_passages = quotes.select("passage").distinct()
    return salted_join(
        materialize(candidates.toDF("source", "passage")),
        quoted_passages,
        "passage",
        "inner",
    )


def _latest_source_by_kind(queries: DataFrame, source_kinds: DataFrame) -> DataFrame:
    """As-of join each (``id``, ``kind``) to the latest earlier ``source`` of that kind, if any."""
    events = source_kinds.selectExpr("kind", "source AS id", "1 AS holds").union(
        queries.selectExpr("kind", "id", "0")
    )
    running_counts = running_totals(
        events, ["kind"], ["id", "holds"], {"rank": F.col("holds")}
    )
    ranked = materialize(
        running_counts.select("id", "holds", F.struct("kind", "rank").alias("place"))
    )
    sources = ranked.where("holds = 1").selectExpr("place", "id AS source")
    return salted_join(ranked.where("holds = 0"), sources, "place", "inner").select(
        "id", "source"
    )


def _add_common_phrase_credits(
    scores: DataFrame, quotes: DataFrame, common_phrases: DataFrame
) -> DataFrame:
    """Add the word counts of quoted common phrases to the candidate parents' scores.

    Sources with the same set of common phrases (``kind``) tie on them, so only the latest needs to
    be added as a candidate.
    """
    phrases = F.sort_array(F.collect_list("passage"))
    source_kinds = common_phrases.groupBy("source").agg(
        phrases.alias("phrases"), F.xxhash64(phrases).alias("kind")
    )
    source_kinds = materialize(source_kinds)
    phrase_kinds = source_kinds.select(
        "kind", F.explode("phrases").alias("passage")
    ).distinct()
    latest_sources = _latest_source_by_kind(
        salted_join(quotes, phrase_kinds, "passage", "inner"), source_kinds
    )

    quotes_by_id = quotes.groupBy("id").agg(
        F.collect_list(F.struct("passage", "length")).alias("quoted")
    )
    candidates = materialize(
        scores.union(latest_sources.withColumn("credit", F.lit(0)))
    )
    matched_quotes = F.filter(
        "quoted", lambda quote: F.array_contains("phrases", quote["passage"])
    )
    total_score = F.aggregate(
        matched_quotes, F.col("credit"), lambda acc, quote: acc + quote["length"]
    )
    joined = salted_join(candidates, source_kinds, "source").join(quotes_by_id, "id")
    return joined.select("id", "source", total_score.alias("credit"))


def find_parents_distributed(messages: DataFrame, prefix_len: int) -> DataFrame:
    """Return ``parent`` and its ``quoted_words`` score for each ``id`` that has a parent.

    ``messages`` must have ``conv_id``, a chronologically increasing ``id``, ``words`` and ``quotes``.
    """
    quotes = messages.select(
        "conv_id", "id", F.explode("quotes").alias("words")
    ).select(
        "id",
        _hash_passage("words").alias("passage"),
        _hash_passage(F.slice("words", 1, prefix_len)).alias("first"),
        F.size("words").alias("length"),
    )
    sources = materialize(_find_passage_sources(messages, quotes, prefix_len))
    sources = materialize(
        salted_join(sources, sources.groupBy("passage").count(), "passage")
    )
    is_common = F.col("count") > MAX_SOURCES_PER_PASSAGE
    pairs = salted_join(quotes, sources.where(~is_common), "passage", "inner").where(
        "source < id"
    )
    scores = pairs.groupBy("id", "source").agg(F.sum("length").alias("credit"))
    if not sources.where(is_common).isEmpty():
        scores = _add_common_phrase_credits(scores, quotes, sources.where(is_common))
    best_match = F.max(F.struct("credit", "source"))
    return scores.groupBy("id").agg(
        best_match["source"].alias("parent"), best_match["credit"].alias("quoted_words")
    )
