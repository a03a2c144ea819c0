"""Near-duplicate embedding detection using LSH, exact cosine similarity and connected components.

Each hash table maps a vector to its sign bits against random hyperplanes (Charikar, STOC 2002).
Only a fixed-length sketch, a prefix of the signature, is shuffled to the buckets, which are split
into tiles of bounded size. The full vector and signature are sent only to tiles where another
vector has a similar sketch, and are compared exactly there. Instead of emitting pairs, each tile
returns a link count per vector and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rimcast.functions.matrices import to_lists, to_matrix
from rimcast.llm.batches import to_binary_array, bytes_and_offsets
from rimcast.llm.components import connected_components
from rimcast.llm.expressions import with_fields
from rimcast.llm.skew import salted_join, bucket_stats, group_evenly, assign_tiles
from rimcast.sources.folders import materialize

THRESHOLD = 0.93

# Probability that a pair exactly at the threshold shares a bucket. It is higher for closer pairs.
RECALL = 0.999

PART_SIZE = 128
SKETCH_BYTES = 32

_MIN_BITS = 8
_VECTORS_PER_BUCKET = 16
_ROWS_PER_CELL = 4096

# The Hamming distance of a matching pair exceeds its mean by this many standard deviations with a
# probability of about one in ten million.
_STD_DEVIATIONS = 6

# Limits on the pivots sent to every task and on the oversized buckets that are broadcast. Above
# these limits, tiling and a shuffle join do the same work.
_MAX_PIVOTS = 1024
_MAX_BROADCAST_BUCKETS = 100_000

# Prevents rounding error from assigning a vector to a pivot that is just out of range.
_ROUNDING_TOLERANCE = 1e-9

_TILE_KEY = ["label", "dimension", "table", "code", "tile"]


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    # Scale first so that squaring very large or small components does not overflow or underflow.
    matrix = to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, _normalize_vectors(vectors.take(rows))


@dataclass(frozen=True)
class RandomHyperplaneLsh:
    """LSH with ``tables`` hash tables of ``bits`` bits, for cosine similarity >= ``threshold``."""

    threshold: float
    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> RandomHyperplaneLsh:
        """Choose enough bits to keep buckets small, then enough tables to reach ``recall``."""
        bits = max(_MIN_BITS, (num_vectors // _VECTORS_PER_BUCKET).bit_length())
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1,
            bits,
            seed,
        )

    def hashed(self, vector_col: str) -> Column:
        """Return a vector's bit-packed signature (``signs``) and per-table bucket ``codes``."""

        @F.arrow_udf("signs binary, codes array<bigint>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            signs = np.zeros((len(vectors), self.tables * self.bits), bool)
            for rows, unit_vectors in _normalize_by_dimension(vectors):
                shape = unit_vectors.shape[1], signs.shape[1]
                signs[rows] = (
                    unit_vectors
                    @ np.random.default_rng(self.seed).standard_normal(shape)
                    > 0
                )
            packed = np.packbits(signs, axis=1)
            offsets = np.arange(len(packed) + 1) * packed.shape[1]
            fields = [
                to_binary_array(packed.ravel(), offsets),
                to_lists(self._codes(signs)),
            ]
            return pa.StructArray.from_arrays(fields, ["signs", "codes"])

        return hash_vectors(vector_col)

    def candidates(self, members: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and candidate pair mask of each tile that has candidates.

        A pair is assigned to the first table in which it collides, so it is compared exactly once.
        Sketches cover only the first tables, so they yield extra candidates but never drop any.
        """
        packed = bytes_and_offsets(members["signs"].combine_chunks())[0].reshape(
            len(members), -1
        )
        signs = np.unpackbits(packed, axis=1)[:, : self.tables * self.bits]
        codes = self._codes(signs)
        sign_vectors = 2 * signs.astype(np.float32) - 1
        mean_distance = signs.shape[1] * math.acos(self.threshold) / math.pi
        min_agreement = signs.shape[1] - 2 * (
            mean_distance + _STD_DEVIATIONS * math.sqrt(mean_distance) + 1
        )

        row_indices = np.arange(len(members))
        cluster_ids = members["family"].fill_null(-1).to_numpy()
        cluster_ids = np.where(cluster_ids < 0, ~row_indices, cluster_ids)
        part, table, diagonal = (
            members[name].to_numpy() for name in ("part", "table", "diagonal")
        )
        indexed = members.select(_TILE_KEY).append_column("row", [row_indices])
        tiles = indexed.group_by(_TILE_KEY, use_threads=False).aggregate(
            [("row", "list")]
        )
        tiles = tiles["row_list"].combine_chunks()
        rows_by_tile = tiles.values.to_numpy()
        for start, end in pairwise(tiles.offsets.to_pylist()):
            rows = rows_by_tile[start:end]
            pair_mask = sign_vectors[rows] @ sign_vectors[rows].T >= min_agreement
            pair_mask &= cluster_ids[rows] != cluster_ids[rows, None]
            if pair_mask.any():
                pair_mask &= diagonal[rows] | (part[rows] != part[rows, None])
                for earlier_codes in codes[rows].T[: table[rows[0]]]:
                    pair_mask &= earlier_codes != earlier_codes[:, None]
                yield rows, pair_mask

    def _codes(self, signs: np.ndarray) -> np.ndarray:
        num_tables = signs.shape[1] // self.bits
        by_table = signs[:, : num_tables * self.bits].reshape(-1, num_tables, self.bits)
        return by_table @ (1 << np.arange(self.bits))


def _assign_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    exploded = nodes.select("*", F.posexplode("codes").alias("table", "code"))
    return exploded.select(F.struct(*_TILE_KEY[:-1]).alias("bucket"), "node", *columns)


def _cluster_by_pivot(nodes: DataFrame, threshold: float, part_size: int) -> DataFrame:
    """Add a cluster id (``family``) for vectors within half the threshold angle of a pivot.

    All members of a cluster are guaranteed to match each other. One pivot is sampled from each of
    the largest buckets, so a large group of near-duplicates needs no pairwise comparison.
    """
    pivot_candidates = (
        _assign_buckets(nodes)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min_by("node", F.xxhash64("node")).alias("node"),
        )
        .where(F.col("size") > part_size)
    )
    ranked = (
        pivot_candidates.groupBy("node")
        .agg(F.max("size").alias("size"))
        .orderBy(F.desc("size"), "node")
    )
    pivots = nodes.join(F.broadcast(ranked.limit(_MAX_PIVOTS)), "node").toArrow()
    pivots = pivots.sort_by(
        [("size", "descending"), ("node", "ascending")]
    ).combine_chunks()
    if not len(pivots):
        return nodes.withColumn("family", F.lit(None).cast("bigint"))
    pivot_vectors = [
        _normalize_vectors(pivots["vector"].chunk(0)[i : i + 1])[0]
        for i in range(len(pivots))
    ]
    pivot_labels = pivots["label"].to_pylist()
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    @F.arrow_udf("bigint")
    def find_first_matching_pivot(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        cluster_ids = np.full(len(vectors), -1)
        for rows, unit_vectors in _normalize_by_dimension(vectors):
            row_labels = labels.to_numpy(zero_copy_only=False)[rows]
            for i, pivot in reversed(list(enumerate(pivot_vectors))):
                if len(pivot) == unit_vectors.shape[1]:
                    cluster_ids[
                        rows[
                            (row_labels == pivot_labels[i])
                            & (unit_vectors @ pivot >= min_cosine)
                        ]
                    ] = i
        return pa.array(cluster_ids, mask=cluster_ids < 0)

    return materialize(
        nodes.withColumn("family", find_first_matching_pivot("label", "vector"))
    )


def _group_tiles_into_cells(tiles: DataFrame, total_rows: int) -> GroupedData:
    """Group whole tiles into cells of bounded size, based on the total row count."""
    cell = F.pmod(F.xxhash64(*_TILE_KEY), F.lit(total_rows // _ROWS_PER_CELL + 1))
    return group_evenly(tiles.withColumn("cell", cell), "cell")


def build_member_sketches(nodes: DataFrame) -> DataFrame:
    """Build one sketch row per vector and table. Row size is independent of the table count."""
    sketches = nodes.withColumn("signs", F.substring("signs", 1, SKETCH_BYTES))
    return _assign_buckets(sketches, "family", "signs")


def _find_candidate_members(
    nodes: DataFrame, lsh: RandomHyperplaneLsh, part_size: int
) -> DataFrame:
    """Return the members of each tile that belong to at least one candidate pair in it."""
    members = build_member_sketches(nodes)
    outside = F.col("outside")
    inside = F.col("inside")
    oversized_buckets = materialize(
        bucket_stats(members).where(outside + inside > part_size)
    )
    replicated_rows = F.zeroifnull(
        F.sum(F.ceil(outside / part_size) * (outside + 2 * inside))
    )
    num_buckets, extra_rows = oversized_buckets.agg(
        F.count("*"), replicated_rows
    ).first()
    if num_buckets <= _MAX_BROADCAST_BUCKETS:
        members = members.join(F.broadcast(oversized_buckets), "bucket", "left")
    else:
        members = salted_join(members, oversized_buckets, "bucket")
    tiles = with_fields(assign_tiles(members, part_size), F.col("bucket")).drop(
        "bucket"
    )

    def filter_candidates(cell: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(cell), bool)
        for rows, pair_mask in lsh.candidates(cell):
            has_candidate[rows] = pair_mask.any(axis=1)
        return cell.drop_columns(["cell", "task", "signs"]).filter(has_candidate)

    cells = _group_tiles_into_cells(tiles, nodes.count() * lsh.tables + extra_rows)
    return materialize(
        cells.applyInArrow(filter_candidates, tiles.drop("signs").schema)
    )


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable row index for each row of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, lsh: RandomHyperplaneLsh
) -> DataFrame:
    """Return each matched vector's ``name``, with its ``root`` and ``links`` count per tile."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("name").combine_chunks()
        copies, roots, link_counts = cell["copies"].to_numpy(), *np.zeros(
            (2, len(cell)), np.int64
        )
        for rows, pair_mask in lsh.candidates(cell):
            unit_vectors = _normalize_vectors(cell["vector"].chunk(0).take(rows))
            adjacency = np.triu(
                pair_mask & (unit_vectors @ unit_vectors.T >= lsh.threshold)
            )
            adjacency |= adjacency.T
            roots[rows], link_counts[rows] = (
                rows[_find_local_roots(adjacency)],
                adjacency @ copies[rows],
            )
        result = pa.table(
            {
                "name": cell["name"],
                "root": cell["name"].take(roots),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    with_vectors = candidates.join(
        nodes.select("node", "name", "copies", "vector", "signs"), "node"
    )
    schema = nodes.selectExpr("name", "name AS root", "copies AS links").schema
    return materialize(
        _group_tiles_into_cells(with_vectors, candidates.count()).applyInArrow(
            verify_cell, schema
        )
    )


def _assign_components(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct ``content`` hash."""
    clusters = nodes.groupBy("family").agg(
        F.sum("copies").alias("kin"), F.min("name").alias("head")
    )
    # Safe to broadcast: there is at most one cluster per pivot.
    clustered = nodes.join(F.broadcast(materialize(clusters)), "family", "left")
    roots = connected_components(
        verified.drop("links").union(clustered.select("name", "head"))
    )
    cross_cluster_links = (
        verified.groupBy("name.node").sum("links").toDF("node", "links")
    )
    return (
        clustered.join(cross_cluster_links, "node", "left")
        .join(roots.select("node.node", "root"), "node", "left")
        .select(
            "content",
            (F.coalesce("kin", "copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("root", "name")["vec_id"].alias("component_id"),
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``, ``label``) with cosine similarity >= ``threshold``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own).
    Only rows with the same label and dimension are compared. A row matches nothing if its label is
    null, or its vector is null, empty, zero or contains a null or non-finite value. The threshold
    is inclusive, and identical vectors always match, including in duplicate rows. A row with a null
    id is matched normally but never kept. Other columns are ignored, and empty input gives an empty
    result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    content_hash = F.struct(
        F.xxhash64(label, vector).alias("a"), F.xxhash64(vector, label).alias("b")
    )
    valid_rows = embeddings.where(is_valid).select(
        "vec_id", content_hash.alias("content"), label, vector.alias("vector")
    )
    max_label_count = (
        embeddings.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = RandomHyperplaneLsh.sized_for(max_label_count, threshold, recall, seed)

    # Sort by id with nulls last, so that each component's root provides its component id.
    sort_key = F.struct(F.isnull("vec_id").alias("nameless"), "vec_id", "node")
    distinct_vectors = (
        valid_rows.groupBy("content", "label")
        .agg(F.min("vec_id"), F.count("*"), F.first("vector"))
        .toDF("content", "label", "vec_id", "copies", "vector")
        .withColumn("node", F.monotonically_increasing_id())
        .withColumns({"name": sort_key, "dimension": F.size("vector")})
    )
    nodes = materialize(with_fields(distinct_vectors, lsh.hashed("vector")))
    nodes = _cluster_by_pivot(nodes, threshold, part_size)
    components = _assign_components(
        nodes,
        _verify_candidates(_find_candidate_members(nodes, lsh, part_size), nodes, lsh),
    )

    with_components = salted_join(
        valid_rows.select("vec_id", "content"), components, "content"
    ).drop("content")
    invalid_rows = embeddings.where(~is_valid.eqNullSafe(True)).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return with_components.union(invalid_rows).withColumn(
        "kept", F.expr("(vec_id = component_id) IS TRUE")
    )
