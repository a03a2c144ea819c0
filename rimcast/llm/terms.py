"""Term extraction and TF-IDF weighting for toxicity scoring.

Every word in a text is a term and contributes to its norm. An insult is only a few words among
hundreds, so with plain TF-IDF the nearest neighbours merely share a language and a topic. Terms
associated with the label (Yang and Pedersen, ICML 1997) are therefore boosted. Word prefixes
associated with the label are added as extra terms to match other inflections.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.matrices import chunk_slices
from rimcast.llm.batches import broadcast, iter_slices
from rimcast.llm.block_max import SparseVector
from rimcast.llm.expressions import text_or_empty

# A stem is a word prefix of one of these lengths, stored with the marker appended.
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARKER = "*"

# A discriminative term has a G-test p < 0.0001 and is MIN_LIFT times as common in toxic texts.
MIN_G_STATISTIC = 15.14
MIN_LIFT = 8

# It must also score within this factor of the strongest term in at least two toxic examples.
MAX_DOMINANCE_RATIO = 4

# With this boost, one discriminative term weighs about as much as 256 other words combined.
TOXIC_TERM_BOOST = 16

_TERMS_PER_ROW = 2**14

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"


class TermCounts(NamedTuple):
    """Sparse (text index, term ID, count) entries. Term IDs index into ``spellings``."""

    owners: np.ndarray
    terms: np.ndarray
    occurrences: np.ndarray
    spellings: pa.Array


def _count_words(texts: pa.Array) -> TermCounts:
    """Count lowercased alphanumeric words, parsing each distinct whitespace-split token once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), _WORD_SEPARATOR_PATTERN
    )
    words = word_lists.flatten().dictionary_encode()
    token_word_ids = pa.ListArray.from_arrays(word_lists.offsets, words.indices).take(
        tokens.indices
    )
    text_indices = token_lists.value_parent_indices().to_numpy()[
        token_word_ids.value_parent_indices()
    ]
    term_ids = token_word_ids.flatten().to_numpy()
    is_word = term_ids != pc.index(words.dictionary, "").as_py()
    pairs, counts = np.unique(
        (text_indices << 32 | term_ids)[is_word], return_counts=True
    )
    return TermCounts(
        pairs >> 32, pairs & 0xFFFFFFFF, counts, words.dictionary.cast(pa.string())
    )


def _count_stems(
    word_counts: TermCounts, length: int, stems: pa.Array | None
) -> TermCounts:
    """Aggregate each text's word counts by prefix of the given length."""
    prefixes = pc.utf8_slice_codeunits(word_counts.spellings, 0, length)
    is_selected = pc.equal(pc.utf8_length(prefixes), length)
    if stems is not None:
        is_selected = pc.and_(is_selected, pc.is_in(prefixes, stems))
    encoded = prefixes.filter(is_selected).dictionary_encode()
    is_selected = np.asarray(is_selected)
    selected = np.flatnonzero(is_selected[word_counts.terms])
    term_ids = encoded.indices.to_numpy()[
        is_selected.cumsum()[word_counts.terms[selected]] - 1
    ]
    pairs, inverse = np.unique(
        word_counts.owners[selected] << 32 | term_ids, return_inverse=True
    )
    counts = np.bincount(inverse, word_counts.occurrences[selected]).astype(np.int64)
    terms = pc.binary_join_element_wise(encoded.dictionary, STEM_MARKER, "")
    return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts, terms)


def count_terms(texts: pa.Array, stems: pa.Array | None = None) -> TermCounts:
    """Count words and stems per text, optionally limiting stems to ``stems`` (without markers)."""
    word_counts = _count_words(texts)
    parts = [
        word_counts,
        *(_count_stems(word_counts, length, stems) for length in STEM_LENGTHS),
    ]
    text_indices, term_ids, counts, terms = zip(*parts, strict=True)
    term_ids = map(np.add, term_ids, np.cumsum([0, *map(len, terms)]))
    return TermCounts(
        *map(np.concatenate, (text_indices, [*term_ids], counts)),
        pa.concat_arrays(terms),
    )


class Vocabulary:
    """Maps distinct terms to IDs by position. The ID ``size`` marks out-of-vocabulary words."""

    def __init__(self, terms: pa.Array) -> None:
        self.terms, self.size = terms, len(terms)
        self._stems = pc.utf8_rtrim(
            terms.filter(pc.ends_with(terms, STEM_MARKER)), STEM_MARKER
        )

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, term ID, count) arrays. Out-of-vocabulary words are not merged."""
        term_counts = count_terms(texts, self._stems)
        local_ids = pc.index_in(self.terms, term_counts.spellings)
        vocab_ids = np.full(len(term_counts.spellings), self.size, np.int32)
        vocab_ids[local_ids.drop_null().to_numpy()] = np.flatnonzero(
            local_ids.is_valid()
        )
        return term_counts.owners, vocab_ids[term_counts.terms], term_counts.occurrences

    def per_text(self, texts: pa.Array) -> list[np.ndarray]:
        """Split ``counts`` into one array per text, with a row of term IDs and a row of counts."""
        text_indices, *counts = self.counts(texts)
        order = np.argsort(text_indices, kind="stable")
        boundaries = np.searchsorted(text_indices[order], np.arange(1, len(texts)))
        return np.split(np.array(counts, np.int32)[:, order], boundaries, axis=1)


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the number of toxic and clean texts containing each term, per batch slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            term_counts = count_terms(batch["text"][row_slice])
            is_toxic = batch["toxic"][row_slice].to_numpy()[term_counts.owners] == 1
            toxic_freq = np.bincount(
                term_counts.terms[is_toxic], minlength=len(term_counts.spellings)
            )
            doc_freq = np.bincount(
                term_counts.terms, minlength=len(term_counts.spellings)
            )
            columns = {
                "term": term_counts.spellings,
                "toxic": toxic_freq,
                "clean": doc_freq - toxic_freq,
            }
            yield pa.record_batch(columns).filter(doc_freq > 0)


def _score_terms(examples_df: DataFrame) -> pa.Table:
    """Score all words, plus the stems that are significantly more common in toxic examples.

    ``strength`` is the G statistic for terms associated with toxicity, and null for the rest.
    """
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            F.when(n > 0, n * F.ln(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    alt_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    g_statistic = F.round(
        2 * (alt_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)), 6
    )
    is_associated = (toxic * n_clean >= MIN_LIFT * clean * n_toxic) & (
        g_statistic >= MIN_G_STATISTIC
    )
    return (
        examples_df.mapInArrow(_label_counts, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(~F.col("term").endswith(STEM_MARKER) | is_associated)
        .select("term", F.when(is_associated, g_statistic).alias("strength"))
        .toArrow()
    )


def _select_discriminative_terms(
    examples_df: DataFrame, candidates: pa.Table
) -> pa.Array:
    """Select the candidate terms that are among the strongest in at least two toxic examples.

    This drops terms whose toxic examples are explained by far stronger terms. Such spurious
    correlations are common: every rare word in a toxic text with near-duplicates produces one.
    """
    vocabulary = Vocabulary(candidates["term"].combine_chunks())
    strengths = np.append(candidates["strength"], 0)

    def find_strong_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                text_indices, term_ids, _ = vocabulary.counts(batch["text"][row_slice])
                max_strengths = np.zeros(len(batch))
                term_strengths = strengths[term_ids]
                np.maximum.at(max_strengths, text_indices, term_strengths)
                is_strong = (term_strengths > 0) & (
                    term_strengths * MAX_DOMINANCE_RATIO >= max_strengths[text_indices]
                )
                yield pa.record_batch(
                    {"term": vocabulary.terms.take(term_ids[is_strong])}
                )

    counts_df = (
        examples_df.where("toxic = 1")
        .mapInArrow(find_strong_terms, "term string")
        .groupBy("term")
        .count()
    )
    return counts_df.where(F.col("count") > 1).toArrow()["term"].combine_chunks()


def fit_vocabulary(examples_df: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Fit a vocabulary on examples (``text``, ``toxic``) and return it with per-term boosts.

    The vocabulary contains all words and the discriminative stems.
    """
    scored_terms = _score_terms(examples_df)
    toxic_terms = _select_discriminative_terms(examples_df, scored_terms.drop_null())
    words = scored_terms.filter(~pc.ends_with(pc.field("term"), STEM_MARKER))[
        "term"
    ].combine_chunks()
    terms = pa.concat_arrays([words, toxic_terms]).unique().sort()
    return Vocabulary(terms), np.where(
        pc.is_in(terms, toxic_terms), TOXIC_TERM_BOOST, 1
    )


def _document_frequencies(vocabulary: Vocabulary, docs_df: DataFrame) -> np.ndarray:
    """Return each term's document frequency, with a trailing 0 for out-of-vocabulary words."""
    vocabulary_bc = broadcast(docs_df.sparkSession, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary_bc.value.size + 1, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(
                    totals, vocabulary_bc.value.counts(batch["text"][row_slice])[1], 1
                )
        for term_slice in chunk_slices(len(totals) - 1, _TERMS_PER_ROW):
            yield pa.record_batch(
                {"first": [term_slice.start], "texts": [totals[term_slice].tobytes()]}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for offset, packed_counts in zip(
                batch["first"].to_pylist(), batch["texts"], strict=True
            ):
                totals[offset] += np.frombuffer(packed_counts.as_buffer(), np.int64)
        for offset, total in totals.items():
            yield pa.record_batch({"first": [offset], "texts": [total.tobytes()]})

    texts_df = docs_df.select(text_or_empty("text").alias("text"))
    schema = "first bigint, texts binary"
    merged_rows = (
        texts_df.mapInArrow(count_partition, schema)
        .repartition("first")
        .mapInArrow(merge_counts, schema)
        .collect()
    )
    vocabulary_bc.destroy()
    return np.append(
        np.frombuffer(b"".join(row.texts for row in sorted(merged_rows)), np.int64), 0
    )


@dataclass(frozen=True)
class TfIdf:
    """A vocabulary with per-term ``factors``: smoothed inverse document frequency times boost.

    Out-of-vocabulary words match nothing, but contribute to a text's norm with the maximum IDF.
    """

    vocabulary: Vocabulary
    factors: np.ndarray

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, boosts: np.ndarray, docs_df: DataFrame
    ) -> TfIdf:
        """Fit IDF weights on the whole corpus, including unlabelled documents."""
        idf = 1 + np.log(
            (1 + docs_df.count()) / (1 + _document_frequencies(vocabulary, docs_df))
        )
        return cls(vocabulary, idf * np.append(boosts, 1))

    def weighted(self, term_ids: np.ndarray, counts: np.ndarray) -> SparseVector:
        """Return a text's unnormalized TF-IDF vector, using logarithmic term frequencies."""
        return SparseVector(term_ids, (1 + np.log(counts)) * self.factors[term_ids])

    def vector(self, term_ids: np.ndarray, counts: np.ndarray) -> SparseVector:
        """Return the in-vocabulary components of a text's L2-normalized vector."""
        weights = self.weighted(term_ids, counts).weights
        is_known = term_ids < self.vocabulary.size
        return SparseVector(
            term_ids[is_known], weights[is_known] / np.sqrt(weights @ weights)
        )

    def vectors(self, texts: pa.Array) -> list[SparseVector]:
        """Return the ``vector`` of each text."""
        return [self.vector(*counts) for counts in self.vocabulary.per_text(texts)]
