"""Exact, size-aware Jaccard similarity self-join over shingle sets.

With shingles in a global order, rarest first, two similar sets share at least two prefix tokens.
This reduces the problem to an overlap join, solved following Deng, Tao and Li (SIGMOD 2018). Light
(small) sets enumerate the two-token subsets of their prefix and are joined on those subsets. Heavy
(large) sets scan the inverted lists of their prefix tokens for sets that occur at least twice. The
size boundary between light and heavy is chosen to minimise the estimated cost.

Only connected components are needed, so sets already known to be connected are not compared. Each
bucket's members are first verified against one leader, which resolves a large group of
near-duplicates in linear time. Only pairs that remain disconnected are then enumerated.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.components import connected_components, with_component_id
from rimcast.llm.expressions import unique_column_name, text_or_empty
from rimcast.llm.memory import materialize_and_release
from rimcast.llm.shingles import CLASSES_PER_DOUBLING, HASH_BITS, shared_shingles
from rimcast.llm.skew import salted_join, bucket_stats, assign_tiles

SHINGLE_WIDTH = 5
THRESHOLD = 0.8
PART_SIZE = 128

# Limits the per-size cost table that is collected to the driver to choose the boundary.
_MAX_LIGHT_SET_SIZE = 4096

# Appended to every set, so that sets with only one common shingle still share a two-token subset.
_SENTINEL_TOKEN = 2**63 - 1

# Leader verification repeats while the average number of unresolved pairs per member exceeds this.
_OPEN_PAIRS_PER_MEMBER = 64


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as the fraction ``top / bottom``, so checks use integer arithmetic."""

    top: int
    bottom: int

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the threshold."""
        return (self.top + self.bottom) * overlap.cast("bigint") >= self.top * (
            size + other_size
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return F.call_function(
            "div", self.top * size + self.bottom - 1, F.lit(self.bottom)
        )

    def reach(self, max_overlap: Column, size: Column) -> Column:
        """Return the maximum size of a similar set, given an upper bound on the overlap."""
        scaled = (self.top + self.bottom) * max_overlap.cast("bigint")
        return F.call_function("div", scaled, F.lit(self.top)) - size


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the minimum size at which a set is treated as heavy.

    The cost of a light set is its subset count, and the cost of a heavy set is the total length of
    the inverted lists it scans. To bound the shuffle, a set is never light if it would have more
    subsets than shingles.
    """
    prefix_length = F.size("leading").cast("bigint")
    scan_cost = F.aggregate(
        F.array_remove("leading", _SENTINEL_TOKEN),
        F.lit(0.0),
        lambda acc, token: acc
        + 2 ** (F.shiftright(token, HASH_BITS) / CLASSES_PER_DOUBLING),
    )
    num_subsets = prefix_length * (prefix_length - 1) / 2
    saving = F.when(num_subsets <= F.col("size"), scan_cost - num_subsets).otherwise(
        float("-inf")
    )
    by_size = (
        sets.where(F.col("size") <= _MAX_LIGHT_SET_SIZE)
        .groupBy("size")
        .agg(F.sum(saving))
    )
    savings = dict(sorted([(0, 0.0), *map(tuple, by_size.collect())]))
    cumulative_savings = dict(zip(savings, accumulate(savings.values()), strict=True))
    return max(cumulative_savings, key=cumulative_savings.get) + 1


def _assign_buckets(
    sets: DataFrame, similarity: JaccardThreshold, size_boundary: int
) -> DataFrame:
    """Assign each set to buckets keyed by subset or by token. A subset counts as two ``hits``.

    ``reach`` is the maximum size of a matching set, assuming the bucket's last token is the second
    token they share. Light sets that could match a heavy set are also added to the inverted lists.
    """
    size, position = F.col("size"), F.col("place")
    tokens = sets.select(
        "node",
        "size",
        "shared",
        "leading",
        F.posexplode("leading").alias("place", "token"),
    ).withColumn(
        "reach",
        similarity.reach(F.col("shared") - F.greatest(position - 1, F.lit(0)), size),
    )
    subsets = (
        tokens.where(size < size_boundary)
        .withColumn("earlier", F.explode(F.slice("leading", 1, position)))
        .withColumns({"bucket": F.xxhash64("earlier", "token"), "hits": F.lit(2)})
    )
    inverted_lists = tokens.where(
        (size >= size_boundary) | (F.col("reach") >= size_boundary)
    ).withColumns({"bucket": F.col("token"), "hits": F.lit(1)})
    columns = ["bucket", "node", "size", "reach", "hits"]
    return subsets.select(columns).union(inverted_lists.select(columns))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members that may still have a new match in their bucket, along with its ``leader``.

    The leader has the highest ``reach`` to ``size`` ratio. In a group of edited copies, this is the
    original document.
    """
    summary = (
        members.groupBy("bucket")
        .agg(
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.max(F.struct(F.col("reach") / F.col("size"), "node"))["node"].alias(
                "leader"
            ),
            (F.min("family") < F.max("family")).alias("is_mixed"),
        )
        .where("is_mixed AND smallest <= farthest")
    )
    joined = salted_join(members, summary, "bucket", "inner")
    in_range = joined.where("reach >= smallest AND size <= farthest")
    return materialize_and_release(in_range.select(*members.columns, "leader"))


def _remaining_candidate_pairs(
    members: DataFrame, stats: DataFrame, part_size: int
) -> DataFrame:
    """Return cross-component pairs that share a subset or at least two inverted lists."""
    tiles = materialize_and_release(
        assign_tiles(salted_join(members, stats, "bucket", "inner"), part_size)
    )
    cooccurrences = (
        tiles.alias("a")
        .join(tiles.alias("b"), ["bucket", "tile"])
        .where(
            "a.node < b.node AND a.family != b.family AND (a.diagonal OR a.part != b.part)"
        )
        .where("a.size <= b.reach AND b.size <= a.reach")
    )
    by_pair = cooccurrences.groupBy(
        F.col("a.node").alias("node"), F.col("b.node").alias("other")
    )
    return by_pair.agg(F.sum("a.hits").alias("hits")).where("hits >= 2").drop("hits")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full sets meet the similarity threshold."""
    left_sets = sets.select("node", "size", "tokens")
    right_sets = left_sets.toDF("other", "other_size", "other_tokens")
    pairs = materialize_and_release(pairs)
    joined = salted_join(
        salted_join(pairs, left_sets, "node"), right_sets, "other", keys_of=pairs
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    matches = joined.where(
        similarity.holds(overlap, F.col("size"), F.col("other_size"))
    )
    return matches.select("node", "other")


def _find_components(
    sets: DataFrame, similarity: JaccardThreshold, size_boundary: int, part_size: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` in the similarity graph."""
    members = _assign_buckets(sets, similarity, size_boundary).withColumn(
        "family", F.col("node")
    )
    roots = sets.select("node", F.col("node").alias("root")).limit(0)
    prev_pair_count = float("inf")
    while True:
        # The leader is compared with every other member, so it can be dropped from its bucket.
        non_leaders = _find_unresolved_members(members).where(
            F.col("node") != F.col("leader")
        )
        leader_pairs = non_leaders.select(
            "node", F.col("leader").alias("other")
        ).distinct()
        roots = connected_components(
            _verify_pairs(leader_pairs, sets, similarity).union(roots)
        )
        members = materialize_and_release(
            salted_join(non_leaders, roots, "node")
            .withColumn("family", F.coalesce("root", "node"))
            .drop("root", "leader")
        )
        stats = materialize_and_release(bucket_stats(members).where("outside > 0"))
        bucket_size = F.col("inside") + F.col("outside")
        pair_count, member_count = stats.select(
            F.sum(F.col("outside").cast("double") * bucket_size), F.sum(bucket_size)
        ).first()
        if not pair_count:
            return roots
        if not _OPEN_PAIRS_PER_MEMBER * member_count < pair_count < prev_pair_count / 2:
            remaining_pairs = _remaining_candidate_pairs(members, stats, part_size)
            return connected_components(
                _verify_pairs(remaining_pairs, sets, similarity).union(roots)
            )
        prev_pair_count = pair_count


def find_similar_documents(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = THRESHOLD,
    size_boundary: int | None = None,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. For each row, returns ``doc_id``,
    ``n_shingles`` and ``component_id`` (the smallest id in its component). ``threshold`` is
    inclusive. Barring 64-bit hash collisions, no match is missed at any text length. A text with
    fewer than ``width`` words forms one shingle, and a text that is null or has no words matches
    nothing. Duplicate rows are preserved, and a null id is matched normally but never chosen as a
    component id. Other columns are ignored, and empty input gives an empty result.
    ``size_boundary`` overrides the cost-based boundary; neither it nor ``part_size`` affects the
    result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold lie in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(10**6)
    similarity = JaccardThreshold(ratio.numerator, ratio.denominator)
    documents, sets = shared_shingles(docs, width, ratio)
    overlap_slack = F.size("tokens") - similarity.least_overlap(F.col("size"))
    prefix = F.slice(F.array_append("tokens", _SENTINEL_TOKEN), 1, overlap_slack + 2)
    sets = sets.withColumns({"shared": F.size("tokens"), "leading": prefix})
    size_boundary = (
        choose_size_boundary(sets) if size_boundary is None else size_boundary
    )
    roots = _find_components(sets, similarity, size_boundary, part_size)
    return with_component_id(documents, roots, "doc_id").select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def deduplicate_documents(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the full row with the smallest id from each ``find_similar_documents`` group.

    Null ids sort last. Different texts with the same id are separate documents, and rows with the
    same id and text are deduplicated.
    """
    join_key = unique_column_name(docs, "identity")
    composite_id = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty("text"))
    )
    components = find_similar_documents(
        docs.select(composite_id.alias("doc_id"), "text"), width, threshold
    )
    canonical_keys = components.selectExpr(
        f"string(component_id) AS {join_key}"
    ).distinct()
    # A flat string key lets the join reuse the partitioning from dropDuplicates.
    distinct_docs = docs.withColumn(
        join_key, composite_id.cast("string")
    ).dropDuplicates([join_key])
    return distinct_docs.join(canonical_keys, join_key, "semi").drop(join_key)
