"""Exact cosine nearest-neighbour search over sparse vectors using a block-max inverted index.

Examples are partitioned into blocks; a segment is the part of a term's posting list in one block.
Short segments are cheap and always scanned. Long segments store their maximum weight, an upper
bound on their contribution to any example in the block (Ding and Suel, SIGIR 2011). A search fully
scores the most promising blocks first, then prunes blocks whose bound is below the top-k threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rimcast.functions.matrices import chunk_slices
from rimcast.llm.batches import to_binary_array, concat_ranges, run_offsets

BLOCK_SIZE = 256

# Segments with at least this many postings are stored as dense rows, so that all queries scoring
# a block can share one matrix multiplication.
LONG_SEGMENT_THRESHOLD = 56

_POSTINGS_BATCH_SIZE = 2**17
_QUERY_BATCH_SIZE = 256
_INITIAL_BLOCKS = 3

# Cosines are compared at this precision so that summation order does not affect tie-breaking.
_DECIMALS = 10
_ROUNDING_TOLERANCE = 2 * 10.0**-_DECIMALS


class SparseVector(NamedTuple):
    """A sparse vector of distinct ``terms`` and their positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class _Block(NamedTuple):
    """A block's long-segment ``terms`` and their dense term-by-example ``weights`` matrix."""

    terms: np.ndarray
    weights: np.ndarray


_EMPTY_VECTOR = SparseVector(np.empty(0, np.int32), np.empty(0))


def _build_postings(
    vectors: Sequence[SparseVector],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten vectors into parallel (vector index, term, weight) arrays."""
    terms, weights = map(np.concatenate, zip(*vectors, strict=True))
    sizes = [len(vector.terms) for vector in vectors]
    return np.repeat(np.arange(len(vectors), dtype=np.int32), sizes), terms, weights


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k``-th largest value along the last axis, or the minimum if there are fewer."""
    index = max(values.shape[-1] - k, 0)
    return np.partition(values, index)[..., index, None]


def _build_impact_runs(
    blocks: Sequence[list], low: int, high: int
) -> tuple[np.ndarray, ...]:
    """Group the postings of terms in [low, high) into runs of equal term and weight.

    Returns the example ids in run order, and each run's term, weight and length.
    """
    chunks = []
    for block in blocks:
        start, stop = np.searchsorted(block[1], np.array([low, high], block[1].dtype))
        chunks.append([column[start:stop] for column in block])
    examples, terms, weights = map(np.concatenate, zip(*chunks, strict=True))
    keys = (
        terms.astype(np.int64) << 32
        | pa.array(weights).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    run_starts = order[offsets[:-1]]
    return examples[order], terms[run_starts], weights[run_starts], np.diff(offsets)


class _ShortSegments:
    """Short-segment postings per term, in runs of equal weight (Anh and Moffat, SIGIR 2006).

    Before L2 normalisation, a term's weight depends only on its frequency, so runs are long. Each
    posting then stores only an example id, and the posting lists mostly fit in the CPU cache.

    Each of ``blocks`` holds example ids, terms and weights, sorted by term. They are merged in
    batches of terms, since sorting all postings at once takes several times the index's memory.
    """

    def __init__(self, n_terms: int, blocks: Sequence[list]) -> None:
        offsets = np.zeros(n_terms + 1, np.int64)
        for _, terms, _ in blocks:
            np.add.at(offsets[1:], terms, 1)
        offsets = offsets.cumsum()
        term_ranges = pairwise(run_offsets(offsets // _POSTINGS_BATCH_SIZE))
        merged = zip(
            *(_build_impact_runs(blocks, *bounds) for bounds in term_ranges),
            strict=True,
        )
        examples, terms, self._weights, self._lengths = map(np.concatenate, merged)
        self._first_runs = np.searchsorted(
            terms, np.arange(n_terms + 1, dtype=terms.dtype)
        )
        self._examples = to_binary_array(examples, offsets)
        self._number_type = examples.dtype

    def products(self, query: SparseVector, size: int) -> np.ndarray:
        """Return the query's partial dot products with ``size`` examples over these postings."""
        first_runs = self._first_runs[query.terms]
        counts = self._first_runs[query.terms + 1] - first_runs
        runs = concat_ranges(first_runs, counts)
        impacts = (query.weights.repeat(counts) * self._weights[runs]).repeat(
            self._lengths[runs]
        )
        id_buffer = self._examples.take(query.terms).buffers()[2]
        return np.bincount(
            np.frombuffer(id_buffer, self._number_type, len(impacts)), impacts, size
        )


class BlockMaxIndex:
    """An inverted index over vectors with term ids below ``n_terms``; ``ranks`` break ties.

    The index normalises the vectors, so they need not have unit length.
    """

    def __init__(
        self, vectors: Iterable[SparseVector], n_terms: int, ranks: np.ndarray
    ) -> None:
        chunks = list(chunk_slices(max(len(ranks), 1), BLOCK_SIZE))
        vectors = iter(vectors)
        self._ranks = ranks
        self._blocks = []
        self._scales = np.empty((len(chunks), BLOCK_SIZE))
        short_postings = []
        id_dtype = np.min_scalar_type(len(ranks))
        for chunk, scales in zip(chunks, self._scales, strict=True):
            examples, terms, weights = _build_postings(
                [*islice(vectors, BLOCK_SIZE), _EMPTY_VECTOR]
            )
            squared_norms = np.bincount(examples, weights**2, BLOCK_SIZE)
            scales[:] = np.where(squared_norms, squared_norms, 1.0) ** -0.5
            distinct, segment, lengths = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            long_terms = distinct[lengths >= LONG_SEGMENT_THRESHOLD]
            is_long = lengths[segment] >= LONG_SEGMENT_THRESHOLD
            rows = np.zeros((len(long_terms), BLOCK_SIZE))
            rows[np.searchsorted(long_terms, terms[is_long]), examples[is_long]] = (
                weights[is_long]
            )
            self._blocks.append(_Block(long_terms, rows * scales))
            example_ids = (chunk.start + examples).astype(id_dtype)
            by_term = np.flatnonzero(~is_long)[np.argsort(terms[~is_long])]
            short_postings.append(
                [column[by_term] for column in (example_ids, terms, weights)]
            )
        self._short = _ShortSegments(n_terms, short_postings)

        # Terms with no long segment share the last slot, whose block maxima are 0.
        frequent_terms = np.unique(
            np.concatenate([block.terms for block in self._blocks])
        )
        self._slots = np.full(n_terms, len(frequent_terms), np.int32)
        self._slots[frequent_terms] = np.arange(len(frequent_terms))
        self._block_max = np.zeros((len(frequent_terms) + 1, len(self._blocks)))
        for block_id, block in enumerate(self._blocks):
            self._block_max[self._slots[block.terms], block_id] = block.weights.max(
                axis=1
            )
        self._so_far = np.empty((len(self._blocks), _QUERY_BATCH_SIZE, BLOCK_SIZE))

    def nearest(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the ids and cosines of up to ``k`` nearest examples for each unit-length query.

        Only examples sharing a term with the query match. Results are sorted by descending cosine,
        then ascending rank.
        """
        for batch in (
            queries[chunk] for chunk in chunk_slices(len(queries), _QUERY_BATCH_SIZE)
        ):
            query_ids, examples, scores = self._contenders(batch, k)
            order = np.argsort(query_ids, kind="stable")
            for start, stop in pairwise(
                np.searchsorted(query_ids[order], range(len(batch) + 1))
            ):
                if len(hits := order[start:stop]) > k:
                    hits = hits[
                        scores[hits]
                        > _kth_largest(scores[hits], k) - _ROUNDING_TOLERANCE
                    ]
                candidates = examples[hits]
                cosines = scores[hits].round(_DECIMALS)
                top_k = np.lexsort([self._ranks[candidates], -cosines])[:k]
                yield candidates[top_k], cosines[top_k]

    def _contenders(
        self, queries: Sequence[SparseVector], k: int
    ) -> Iterator[np.ndarray]:
        """Return candidate (query, example, cosine) arrays that include each query's top ``k``."""
        max_partial = np.empty((len(queries), len(self._blocks)))
        for query_id, query in enumerate(queries):
            products = self._short.products(query, self._scales.size)
            self._so_far[:, query_id] = scores = (
                products.reshape(-1, BLOCK_SIZE) * self._scales
            )
            max_partial[query_id] = scores.max(axis=1)

        posting_query_ids, terms, weights = _build_postings(queries)
        query_weights = np.zeros((len(self._block_max), len(queries)))
        query_weights[self._slots[terms], posting_query_ids] = weights
        block_ranks = np.argsort(np.argsort(-max_partial))
        is_initial = block_ranks < _INITIAL_BLOCKS
        initial_blocks = list(self._finish(is_initial, query_weights))
        initial_scores = np.zeros((len(queries), _INITIAL_BLOCKS, BLOCK_SIZE))
        for block_id, query_ids, cosines in initial_blocks:
            initial_scores[query_ids, block_ranks[query_ids, block_id]] = cosines
        # Pad so that the threshold falls back to 0 when the initial blocks have too few examples.
        initial_scores = np.pad(
            initial_scores.reshape(len(queries), -1), [(0, 0), (0, 1)]
        )
        thresholds = np.maximum(
            _kth_largest(initial_scores, k) - _ROUNDING_TOLERANCE, 0
        )

        needs_scoring = ~is_initial & (
            max_partial + query_weights.T @ self._block_max > thresholds
        )
        candidates = []
        for blocks in (initial_blocks, self._finish(needs_scoring, query_weights)):
            for block_id, query_ids, cosines in blocks:
                hits = np.flatnonzero(cosines > thresholds[query_ids])
                query_rows, example_ids = np.divmod(hits, BLOCK_SIZE)
                example_ids += block_id * BLOCK_SIZE
                candidates.append(
                    (query_ids[query_rows], example_ids, cosines.take(hits))
                )
        return map(np.concatenate, zip(*candidates, strict=True))

    def _finish(self, mask: np.ndarray, query_weights: np.ndarray) -> Iterator[tuple]:
        """Fully score the blocks selected by ``mask``, yielding (block id, query ids, cosines)."""
        for block_id in np.flatnonzero(mask.any(axis=0)):
            block = self._blocks[block_id]
            query_ids = np.flatnonzero(mask[:, block_id])
            cosines = (
                query_weights[self._slots[block.terms]].take(query_ids, axis=1).T
                @ block.weights
            )
            cosines += self._so_far[block_id, query_ids]
            yield block_id, query_ids, cosines
