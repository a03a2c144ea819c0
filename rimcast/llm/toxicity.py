"""Toxicity scoring with k-nearest neighbours, which are also returned as evidence.

A text's nearest labelled examples by exact TF-IDF cosine similarity cast distance-weighted votes.
Platt scaling (Platt, 1999), fitted on the examples' leave-one-out votes, converts the vote to a
probability. The examples are capped by count and size, so their compressed term counts can be
broadcast and indexed once per worker. The corpus is scored without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rimcast.functions.matrices import sigmoid
from rimcast.llm.batches import (
    broadcast,
    apply_in_slices,
    release_freed_memory,
    iter_slices,
)
from rimcast.llm.block_max import BlockMaxIndex
from rimcast.llm.expressions import text_or_empty, with_fields
from rimcast.llm.memory import release_driver_memory, materialize_and_release
from rimcast.llm.terms import TfIdf, fit_vocabulary

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 128 * 2**20
NEIGHBOURS = 15

# Added to each cosine distance so that an exact match does not dominate the vote.
MIN_DISTANCE = 0.02

_EXAMPLE_TYPE = pa.struct(
    {"commonest": pa.int32(), "size": pa.int32(), "counts": pa.binary()}
)
_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.int32()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "evidence": pa.list_(_EVIDENCE_TYPE),
    }
)


def _packed(term_counts: np.ndarray) -> bytes:
    term_ids, counts = term_counts[:, np.argsort(term_counts[0])]
    return zlib.compress(
        np.array([np.diff(term_ids, prepend=0), counts], np.int32).tobytes(), 1
    )


def _unpack_term_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zlib.decompress(packed), np.int32).reshape(2, -1)
    return deltas.cumsum(dtype=np.int32), counts


@dataclass
class Examples:
    """Packed term counts, IDs and labels of the examples. ``neighbours`` is the k in k-NN."""

    weighting: TfIdf
    counts: pa.ChunkedArray
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    _index: BlockMaxIndex | None = None

    def index(self) -> BlockMaxIndex:
        """Return the inverted index, building it lazily in the process that uses it."""
        if self._index is None:
            vectors = (
                self.weighting.weighted(*_unpack_term_counts(packed.as_py()))
                for packed in self.counts
            )
            self._index = BlockMaxIndex(
                vectors, self.weighting.vocabulary.size, self.doc_ids
            )
            release_freed_memory()
        return self._index

    def ballots(
        self, texts: pa.Array, exclude_ids: Sequence[int] | None = None
    ) -> Iterator[tuple[float, list[tuple]]]:
        """Yield each text's weighted toxic vote share and neighbours as (doc_id, cosine, toxic).

        For leave-one-out voting, pass each text's own document ID in ``exclude_ids``.
        """
        k = self.neighbours + (exclude_ids is not None)
        nearest = self.index().nearest(self.weighting.vectors(texts), k)
        for i, (indices, cosines) in enumerate(nearest):
            if exclude_ids is not None:
                selected = np.flatnonzero(self.doc_ids[indices] != exclude_ids[i])[
                    : self.neighbours
                ]
                indices, cosines = indices[selected], cosines[selected]
            weights, labels = (1 - cosines + MIN_DISTANCE) ** -2, self.toxic[indices]
            neighbour_columns = (
                column.tolist() for column in (self.doc_ids[indices], cosines, labels)
            )
            yield weights @ labels / weights.sum() if len(indices) else 0.0, list(
                zip(*neighbour_columns)
            )


class ToxicityModel(NamedTuple):
    """The broadcast ``Examples`` and the Platt scaling coefficients that map votes to scores."""

    examples: Broadcast
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, evidence: int) -> pa.Array:
        """Return each text's score, predicted class and up to ``evidence`` nearest neighbours."""
        votes, neighbour_lists = zip(*self.examples.value.ballots(texts), strict=True)
        scores = sigmoid(self.intercept + self.slope * np.array(votes)) * list(
            map(bool, neighbour_lists)
        )
        nearest = pa.array(
            [neighbours[:evidence] for neighbours in neighbour_lists],
            pa.list_(_EVIDENCE_TYPE),
        )
        predicted = (scores >= 0.5).astype(np.int32)
        return pa.StructArray.from_arrays(
            [scores, predicted, nearest], fields=list(_PREDICTION_TYPE)
        )


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope with damped Newton steps. Smoothed targets keep both finite."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - probabilities))[0]
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return tuple(coefficients.tolist())


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, most_examples: int, most_bytes: int
) -> DataFrame:
    """Sample labelled documents in ID hash order up to both limits, deduplicating by text."""
    id_hash = F.xxhash64("doc_id")
    sampled_labels_df = materialize_and_release(
        labels_df.where(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(id_hash)
        .limit(most_examples)
    )
    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text"))
    examples_df = materialize_and_release(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            F.max("toxic").alias("toxic"),
        )
    )
    sizes_df = examples_df.select("doc_id", F.octet_length("text").alias("bytes"))
    cumulative_df = sizes_df.select(
        "doc_id", F.sum("bytes").over(Window.orderBy(id_hash)).alias("bytes")
    )
    over_limit_ids = [
        row.doc_id for row in cumulative_df.where(F.col("bytes") > most_bytes).collect()
    ]
    return examples_df.where(~F.col("doc_id").isin(over_limit_ids))


def _vectorize_examples(
    examples_df: DataFrame, tfidf: TfIdf, num_neighbours: int
) -> Examples:
    """Collect packed term counts, sorted by most common word and length for tight block maxima."""
    tfidf_bc = broadcast(examples_df.sparkSession, tfidf)

    def encode_example(counts: np.ndarray) -> tuple:
        frequency_scores = (1 + np.log(counts[1])) / tfidf_bc.value.factors[counts[0]]
        return (
            counts[0, frequency_scores.argmax()] if len(frequency_scores) else None,
            len(frequency_scores),
            _packed(counts),
        )

    example = apply_in_slices(
        lambda texts: pa.array(
            map(encode_example, tfidf_bc.value.vocabulary.per_text(texts)),
            _EXAMPLE_TYPE,
        ),
        F.col("text"),
        from_arrow_type(_EXAMPLE_TYPE),
    )
    table = with_fields(examples_df, example).drop("text").toArrow().drop_null()
    tfidf_bc.destroy()
    table = table.sort_by(
        [(name, "ascending") for name in ("commonest", "size", "doc_id")]
    )
    ids_and_labels = (table[name].to_numpy() for name in ("doc_id", "toxic"))
    return Examples(tfidf, table["counts"], *ids_and_labels, num_neighbours)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    num_neighbours: int = NEIGHBOURS,
    most_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on a random sample of the labelled documents (``doc_id``, ``text``).

    The sample has at most ``most_examples`` whole texts, totalling at most ``most_bytes``. Document
    frequencies are computed over all documents. Labels (``doc_id``, ``toxic``) that are null or
    have no matching document are ignored, as are examples without words and extra columns.
    Duplicate rows count once, and conflicting labels for the same ID or text resolve to toxic.
    Empty inputs produce a model that classifies nothing as toxic.
    """
    examples_df = _sample_examples(docs_df, labels_df, most_examples, most_bytes)
    tfidf = TfIdf.fit(*fit_vocabulary(examples_df), docs_df)
    release_driver_memory(docs_df.sparkSession)
    examples_bc = broadcast(
        docs_df.sparkSession, _vectorize_examples(examples_df, tfidf, num_neighbours)
    )
    release_driver_memory(docs_df.sparkSession)

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            knn_results = examples_bc.value.ballots(
                rows["text"], rows["doc_id"].to_pylist()
            )
            yield pa.record_batch(
                {"vote": [vote for vote, _ in knn_results], "toxic": rows["toxic"]}
            )

    votes = examples_df.mapInArrow(leave_one_out, "vote double, toxic int").toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return ToxicityModel(
        examples_bc,
        *fit_platt_scaling(*(column.to_numpy() for column in votes.columns)),
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, evidence: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= 0.5) and the nearest neighbours as ``evidence``.

    The score depends only on the text, which is never truncated. Null and empty texts score 0, as
    do texts that share no term with any example. Ties between neighbours go to the smaller ID.
    Duplicate rows get the same score, other columns pass through even if null, existing columns
    with the output names are replaced, and an empty input produces an empty output.
    """
    prediction = apply_in_slices(
        lambda texts: model.judge(texts, evidence),
        text_or_empty(text_col),
        from_arrow_type(_PREDICTION_TYPE),
    )
    return with_fields(docs_df, prediction)
