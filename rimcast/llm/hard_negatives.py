"""Hard negative mining: find rows of other labels that score close to an anchor's positives.

Vectors are quantised to integers, so every score is exact (see ``kronecker``). Anchors are scored
against all rows in tiles of bounded size, in two passes: one for positives and one for negatives in
a score band below each positive. Each tile returns only its top k rows per band, which Spark then
merges. Tiles are hash-partitioned by row id, so frequent labels and duplicate vectors cannot cause
skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.batches import concat_ranges, run_offsets
from rimcast.llm.kronecker import MAX_SQUARED_NORM, PackedVectors, score_bound
from rimcast.llm.skew import group_evenly
from rimcast.operators.ordering import top_n_per_group
from rimcast.sources.folders import materialize, new_work_dir
from rimcast.sources.frames import store

QUANTIZATION_SCALE = 256
POSITIVES = NEGATIVES = 5
SCORE_BAND = (0.8, 1.0)

# Vector components per side of a tile, and the maximum rows per side in one scoring batch.
TILE_COMPONENTS = 2**22
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 1024

_MATCH_SCHEMA = "anchor bigint, band int, row bigint, vec_id bigint, score bigint"


class _TileRows(NamedTuple):
    """A tile's rows: indices within the tile (``places``), row ids, label codes and vectors."""

    places: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    vectors: pa.ListArray

    @classmethod
    def of(cls, table: pa.Table, labels: pa.Array) -> _TileRows:
        label_codes = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        vectors = table["vector"].combine_chunks()
        return cls(np.arange(len(table)), table["row"].to_numpy(), label_codes, vectors)

    def take(self, indices: np.ndarray) -> _TileRows:
        return _TileRows(*(column.take(indices) for column in self))

    def matrix(self, width: int) -> np.ndarray:
        """Return the vectors as matrix rows, truncated or zero-padded to ``width`` components."""
        return _pad_to_matrix(pc.list_slice(self.vectors, 0, width), width, 0)


def _pad_to_matrix(lists: pa.ListArray, width: int, fill_value: int) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


def _growing_batches(num_rows: int) -> Iterator[np.ndarray]:
    """Yield index batches of increasing size.

    Small early batches raise the score cutoff, so most later rows are pruned before sorting.
    """
    start = 0
    while start < num_rows:
        end = min(start + min(max(start, 32), _CANDIDATES_AT_ONCE), num_rows)
        yield np.arange(start, end)
        start = end


def _top_k_per_band(
    anchors: _TileRows,
    candidates: _TileRows,
    bands: np.ndarray,
    k: int,
    exclusion_field: str,
) -> np.ndarray:
    """Return the anchor, band, candidate and score of the top ``k`` matches in each band.

    Pairs with equal values of ``exclusion_field`` are skipped. Ties go to the earlier candidate.
    """
    min_scores, max_scores = bands[:, anchors.places]
    width = max(1, pc.max(anchors.vectors.value_lengths()).as_py())
    queries = anchors.matrix(width)
    top_k = np.empty((3, 0), np.int64)
    for batch in map(candidates.take, _growing_batches(len(candidates.rows))):
        vectors = batch.matrix(width)
        scores = PackedVectors.of(vectors, score_bound(queries, vectors)).scores(
            queries
        )
        is_allowed = getattr(anchors, exclusion_field)[:, None] != getattr(
            batch, exclusion_field
        )
        anchor, candidate = np.nonzero(
            is_allowed & (scores >= min_scores.min(axis=1, keepdims=True))
        )
        score = scores[anchor, candidate, None]
        pair, band = np.nonzero(
            (min_scores[anchor] <= score) & (score <= max_scores[anchor])
        )
        new_matches = [
            anchor[pair] * min_scores.shape[1] + band,
            batch.places[candidate[pair]],
            score[pair, 0],
        ]
        top_k = np.c_[top_k, new_matches]
        top_k = top_k[:, np.lexsort([-top_k[2], top_k[0]])]
        offsets = run_offsets(top_k[0])
        rank = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        min_scores.flat[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1
        top_k = top_k[:, rank < k]
    anchor, band = np.divmod(top_k[0], min_scores.shape[1])
    return np.array([anchors.places[anchor], band, *top_k[1:]])


def _same_label_pairings(
    anchors: _TileRows, candidates: _TileRows
) -> Iterator[tuple[_TileRows, _TileRows, str]]:
    """Pair anchors with candidates of the same label, excluding self-matches."""
    anchor_order = np.argsort(anchors.labels, kind="stable")
    candidate_order = np.argsort(candidates.labels, kind="stable")
    offsets = np.searchsorted(
        candidates.labels[candidate_order], np.arange(anchors.labels.max() + 2)
    )
    for anchor_span, candidate_span in zip(
        pairwise(run_offsets(anchors.labels[anchor_order])), pairwise(offsets)
    ):
        yield anchors.take(anchor_order[slice(*anchor_span)]), candidates.take(
            candidate_order[slice(*candidate_span)]
        ), "rows"


def _cross_label_pairings(
    anchors: _TileRows, candidates: _TileRows
) -> Iterator[tuple[_TileRows, _TileRows, str]]:
    yield anchors, candidates, "labels"


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, pairing_fn: Callable, k: int
) -> pa.Table:
    candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    matches = [np.empty((4, 0), np.int64)]
    if len(anchors) and len(candidates):
        bounds = [anchors[name].combine_chunks() for name in ("lows", "highs")]
        num_bands = pc.max(bounds[0].value_lengths()).as_py()
        bands = np.array(
            [_pad_to_matrix(bound, num_bands, MAX_SQUARED_NORM + 1) for bound in bounds]
        )
        labels = anchors["label"].unique()
        for anchor_group, candidate_group, exclusion_field in pairing_fn(
            _TileRows.of(anchors, labels), _TileRows.of(candidates, labels)
        ):
            indices = np.arange(len(anchor_group.rows))
            for batch in np.split(indices, indices[_ANCHORS_AT_ONCE::_ANCHORS_AT_ONCE]):
                matches.append(
                    _top_k_per_band(
                        anchor_group.take(batch),
                        candidate_group,
                        bands,
                        k,
                        exclusion_field,
                    )
                )
    anchor, band, candidate, score = np.hstack(matches)
    anchor_columns = {
        "anchor": anchors["row"].take(anchor),
        "band": band.astype(np.int32),
    }
    candidate_columns = {
        name: candidates[name].take(candidate) for name in ("row", "vec_id")
    }
    return pa.table({**anchor_columns, **candidate_columns, "score": score})


class _Tiling(NamedTuple):
    """Tile grid dimensions: the number of anchor blocks and of candidate row blocks."""

    anchor_blocks: int
    row_blocks: int

    def search(
        self, anchors: DataFrame, candidates: DataFrame, pairing_fn: Callable, k: int
    ):
        """Return the top ``k`` rows per ``anchor`` and ``band``, with ``score`` and ``rank``."""

        def build_block_ids(num_blocks: int) -> tuple[Column, Column]:
            block_id = F.pmod(F.xxhash64("row"), F.lit(num_blocks))
            return block_id, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def group_by_tile(df: DataFrame, grid_row: Column, grid_col: Column):
            replicated = df.select(
                "*", grid_row.alias("down"), grid_col.alias("across")
            )
            tile = F.col("down").cast("bigint") * self.row_blocks + F.col("across")
            return group_evenly(
                replicated.select(*df.columns, tile.alias("tile")), "tile"
            )

        (anchor_block, all_anchor_blocks), (row_block, all_row_blocks) = map(
            build_block_ids, self
        )
        queries = anchors.select("row", "label", "vector", "lows", "highs")
        left = group_by_tile(queries, anchor_block, all_row_blocks)
        right = group_by_tile(
            candidates.select("row", "vec_id", "label", "vector"),
            all_anchor_blocks,
            row_block,
        )
        matches = left.cogroup(right).applyInArrow(
            lambda tile_anchors, tile_candidates: _search_tile(
                tile_anchors, tile_candidates, pairing_fn, k
            ),
            _MATCH_SCHEMA,
        )
        order_by = [F.desc("score"), F.asc_nulls_last("vec_id"), "row"]
        return top_n_per_group(matches, order_by, k, ["anchor", "band"])


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise valid embeddings to integers and store them, each with a unique ``row`` id."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The norm check also filters out vectors with a null or non-finite component.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    quantized = embeddings.where(
        F.col("label").isNotNull() & (squared_norm < float(MAX_SQUARED_NORM))
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        "label",
        F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return store(quantized, new_work_dir(embeddings.sparkSession, "quantised-vectors"))


def _scale_score(
    score: Column, factor: float, round_fn: Callable[[Column], Column]
) -> Column:
    ratio = Fraction(factor).limit_denominator(10_000)
    return round_fn(
        score.cast("decimal(19)") * ratio.numerator / ratio.denominator
    ).cast("bigint")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    score_band: tuple[float, float] = SCORE_BAND,
    scale: int = QUANTIZATION_SCALE,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Mine triplets from rows (``vec_id``, ``embedding``, ``label``) for each ``is_anchor`` row.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product
    with the anchor. An anchor's positives are the top-scoring other rows with the same label. The
    negatives for each positive are the top-scoring rows of other labels whose score lies within
    ``score_band``, given as inclusive fractions of the positive's score. Returns ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores. Ties go to the smaller id,
    with null ids last.

    A row is excluded if its label or vector is null, a component is null or non-finite, or the
    quantised vector's norm is 2^31 or more, since its scores would overflow 64 bits. Vectors with
    fewer dimensions, including empty ones, are zero-padded. Duplicate rows are treated as separate
    rows. Other columns are used only by ``is_anchor``, and empty input gives an empty result.
    ``tile_components`` limits memory per task and does not affect the result.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= score_band[0] <= score_band[1] <= 1
    ):
        raise ValueError(
            "there must be a positive and a negative, and a band within 0 to 1"
        )
    spark = embeddings.sparkSession
    quantized = _quantize_embeddings(embeddings, is_anchor, scale)
    row_size = F.size("vector").cast("bigint") + num_positives
    totals = quantized.agg(
        F.sum(F.when(F.col("is_anchor"), row_size)), F.sum(row_size)
    ).first()
    anchor_blocks, row_blocks = (
        math.ceil((total or 1) / tile_components) for total in totals
    )
    min_row_blocks = math.ceil(spark.sparkContext.defaultParallelism / anchor_blocks)
    tiling = _Tiling(anchor_blocks, max(row_blocks, min_row_blocks))

    anchors = materialize(quantized.where("is_anchor"))
    full_range = {
        "lows": F.lit([-MAX_SQUARED_NORM]),
        "highs": F.lit([MAX_SQUARED_NORM]),
    }
    positives = tiling.search(
        anchors.withColumns(full_range), quantized, _same_label_pairings, num_positives
    )
    sorted_positives = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    positives_by_anchor = positives.groupBy(F.col("anchor").alias("row")).agg(
        sorted_positives.alias("positives")
    )
    bounds = {
        "lows": F.transform(
            "positives.score", lambda score: _scale_score(score, score_band[0], F.ceil)
        ),
        "highs": F.transform(
            "positives.score", lambda score: _scale_score(score, score_band[1], F.floor)
        ),
    }
    anchors_with_bands = materialize(
        anchors.join(positives_by_anchor, "row").withColumns(bounds)
    )

    anchor_lookup = anchors_with_bands.selectExpr(
        "row AS anchor", "vec_id AS anchor_id", "positives"
    )
    return (
        tiling.search(
            anchors_with_bands, quantized, _cross_label_pairings, num_negatives
        )
        .join(anchor_lookup, "anchor")
        .selectExpr(
            "anchor_id",
            "positives[band].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[band].score AS positive_score",
            "score AS negative_score",
        )
    )
