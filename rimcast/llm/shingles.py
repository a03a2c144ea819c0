"""Build word shingle sets, keeping only the shingles that also occur in another set.

Nearly all shingles in a corpus occur in a single document and cannot contribute to an intersection.
They are filtered out with an exact count, which shuffles their 64-bit hashes in packed blocks, one
block per batch slice and hash group. The text itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimcast.llm.batches import (
    to_binary_array,
    bytes_and_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from rimcast.llm.expressions import text_or_empty
from rimcast.llm.skew import group_evenly
from rimcast.sources.folders import materialize

# Target number of (shingle, set) postings per group. Each posting takes 16 bytes.
POSTINGS_PER_GROUP = 2**20

_BLOCK_SCHEMA = "group bigint, values binary, nodes binary"

# A shingle is hot if at least this many sets in one slice contain it. The list is capped at 4 MB.
_HOT_SHINGLE_MIN_COUNT = 4
_MAX_HOT_SHINGLES = 2**18

# A token packs a frequency class (high bits) and a shingle hash (low bits) to sort rarest first.
HASH_BITS = 56
CLASSES_PER_DOUBLING = 3


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(split_texts.flatten()), 0)
    words = split_texts.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        split_texts.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]

    # Zero padding stops windows from crossing into the next text and fills out short texts.
    starts = np.cumsum(word_counts + width) - (word_counts + width)
    padded = np.zeros(len(hashes) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    windows = padded
    for step in range(1, width):
        windows = _splitmix64(windows[:-1]) + padded[step:]
    windows = _splitmix64(windows).view(np.int64)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(windows[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def _sets_by_slice(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, dict]]:
    """Yield each slice's document columns and the sets not yet seen by this task, keyed by ID."""
    seen = {None}
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            sets = shingle_sets(batch["text"][chunk], width)
            set_ids = [
                xxhash.xxh3_64_intdigest(s) - 2**63 if len(s) else None for s in sets
            ]
            new_sets = {
                set_id: s
                for set_id, s in zip(set_ids, sets, strict=True)
                if set_id not in seen
            }
            seen.update(new_sets)
            yield dict(
                doc_id=batch["doc_id"][chunk], node=set_ids, size=list(map(len, sets))
            ), new_sets


def _collect_shingle_stats(
    width: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with its set ID and size, and one per hot shingle with its count."""

    def make_batch(**columns) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["size"]), field.type) for field in schema
        }
        return pa.record_batch(null_columns | columns, schema=schema)

    for doc_columns, sets in _sets_by_slice(width, batches):
        yield make_batch(**doc_columns)
        if sets:
            shingles, counts = np.unique(
                np.concatenate(list(sets.values())), return_counts=True
            )
            is_hot = counts >= _HOT_SHINGLE_MIN_COUNT
            yield make_batch(shingle=shingles[is_hot], size=counts[is_hot])


@dataclass(frozen=True)
class _HotShingles:
    """Shingles already known to be shared, with the approximate number of sets containing each."""

    shingles: np.ndarray
    counts: np.ndarray

    def count_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the approximate count of each shingle, or 0 if it is not hot."""
        indices = (
            pc.index_in(shingles, pa.array(self.shingles)).fill_null(-1).to_numpy()
        )
        return np.append(self.counts, 0)[indices]


def _packed(
    values: np.ndarray, set_ids: np.ndarray, keys: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Partition (value, set ID) pairs by key and pack them into one block per group."""
    group_ids = keys % num_groups
    order = np.argsort(group_ids.astype(np.min_scalar_type(num_groups)), kind="stable")
    offsets = run_offsets(group_ids[order])
    blocks = [to_binary_array(column[order], offsets) for column in (values, set_ids)]
    return pa.record_batch(
        [group_ids[order[offsets[:-1]]], *blocks], ["group", "values", "nodes"]
    )


def _unpack_blocks(blocks: pa.Table) -> Iterator[np.ndarray]:
    for name in ("values", "nodes"):
        yield bytes_and_offsets(blocks[name].combine_chunks())[0].view(np.int64)


def _partition_postings(
    width: int, hot: _HotShingles, num_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of postings partitioned by shingle.

    Hot shingles do not need an exact count, so their keys are salted with the set ID.
    """
    for _, sets in _sets_by_slice(width, batches):
        if sets:
            shingles = np.concatenate(list(sets.values()))
            set_ids = np.repeat(
                np.array(list(sets), np.int64), list(map(len, sets.values()))
            )
            keys = np.where(hot.count_of(shingles), shingles ^ set_ids, shingles)
            yield _packed(shingles, set_ids, keys, num_groups)


def _filter_shared_shingles(
    hot: _HotShingles, num_groups: int, blocks: pa.Table
) -> pa.Table:
    """Count distinct sets per shingle and return blocks of shared tokens, partitioned by set ID."""
    shingles, set_ids = _unpack_blocks(blocks)

    def count_frequencies(sorted_shingles: np.ndarray) -> np.ndarray:
        offsets = run_offsets(sorted_shingles)
        hot_counts = hot.count_of(sorted_shingles[offsets[:-1]])
        return np.repeat(
            np.where(hot_counts, hot_counts, np.diff(offsets)), np.diff(offsets)
        )

    indices = np.argsort(shingles)
    indices = indices[count_frequencies(shingles[indices]) > 1]
    # Deduplicate postings, since copies of a text in different tasks each emit their own.
    indices = indices[np.lexsort([set_ids[indices], shingles[indices]])]
    indices = indices[run_offsets(shingles[indices], set_ids[indices])[:-1]]
    freq_classes = (
        CLASSES_PER_DOUBLING * np.log2(count_frequencies(shingles[indices]))
    ).astype(np.int64)
    tokens = (freq_classes << HASH_BITS | shingles[indices] & (2**HASH_BITS - 1))[
        freq_classes > 0
    ]
    token_set_ids = set_ids[indices][freq_classes > 0]
    order = np.argsort(token_set_ids)
    return pa.table(
        _packed(tokens[order], token_set_ids[order], token_set_ids[order], num_groups)
    )


def _build_token_sets(
    min_shared_ratio: Fraction, blocks: pa.Table, sets: pa.Table
) -> pa.Table:
    """Return the sets that share at least ``min_shared_ratio`` of their shingles, with sorted tokens."""
    tokens, set_ids = _unpack_blocks(blocks)
    set_ids = pc.index_in(set_ids, sets["node"]).to_numpy()
    counts = np.bincount(set_ids, minlength=len(sets))
    meets_threshold = (
        counts * min_shared_ratio.denominator
        >= sets["size"].to_numpy() * min_shared_ratio.numerator
    )
    tokens = tokens[meets_threshold[set_ids]]
    set_ids = set_ids[meets_threshold[set_ids]]
    offsets = np.append(0, np.cumsum(counts[meets_threshold]))
    tokens_by_set = pa.ListArray.from_arrays(
        offsets, tokens[np.lexsort([tokens, set_ids])]
    )
    return (
        sets.select(["node", "size"])
        .filter(meets_threshold)
        .append_column("tokens", tokens_by_set)
    )


def shared_shingles(
    docs_df: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    postings_per_group: int = POSTINGS_PER_GROUP,
) -> tuple[DataFrame, DataFrame]:
    """Return all documents (``doc_id``, ``node``, ``size``) and sets (``node``, ``size``, ``tokens``).

    ``node`` is the set ID: a 64-bit hash of the document's shingle set, or null if the set is empty.
    ``tokens`` encodes the shingles that also occur in a different set, in a global rarest-first
    order. A set is included only if these make up at least ``min_shared_ratio`` of its shingles.
    """
    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text"))
    stats_fields = StructType.fromDDL("node bigint, size bigint, shingle bigint")
    schema = StructType([texts_df.schema["doc_id"], *stats_fields]).toNullable()
    stats_df = materialize(
        texts_df.mapInArrow(
            partial(_collect_shingle_stats, width, to_arrow_schema(schema)), schema
        )
    )
    doc_stats_df = stats_df.where(F.col("shingle").isNull()).drop("shingle")
    top_shingles = (
        stats_df.where(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("size").alias("sets"))
        .orderBy(F.desc("sets"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot = _HotShingles(*(column.to_numpy() for column in top_shingles.columns))
    num_groups = math.ceil(
        (doc_stats_df.agg(F.sum("size")).first()[0] or 1) / postings_per_group
    )

    postings_df = texts_df.mapInArrow(
        partial(_partition_postings, width, hot, num_groups), _BLOCK_SCHEMA
    )
    shared_df = group_evenly(postings_df, "group").applyInArrow(
        lambda blocks: _filter_shared_shingles(hot, num_groups, blocks), _BLOCK_SCHEMA
    )
    sizes_df = doc_stats_df.select(
        "node", "size", F.pmod("node", F.lit(num_groups)).alias("group")
    ).dropna()
    sets_df = (
        shared_df.groupBy("group")
        .cogroup(sizes_df.distinct().groupBy("group"))
        .applyInArrow(
            lambda blocks, sets: _build_token_sets(min_shared_ratio, blocks, sets),
            "node bigint, size bigint, tokens array<bigint>",
        )
    )
    return doc_stats_df, materialize(sets_df)
