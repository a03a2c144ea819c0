"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word, and the highest-IDF words in
each template become its postings. The second pass looks up only those words in each document. Two
postings that roughly agree on a template's start position form a candidate. An alignment then
verifies its key phrases and computes the word-level edit distance. The index size is bounded by the
templates and it is passed as a literal, so no text is shuffled. Only built-in Spark SQL is used.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.expressions import typed_literal, let, text_or_empty, with_fields
from rimcast.llm.licence_templates import TEMPLATES, WORD_PATTERN, Template

# Maximum word substitutions, insertions and deletions per match, as a fraction of template length.
TOLERANCE = 0.2

# Maximum number of positions by which insertions and deletions may shift the rest of a match.
MAX_DRIFT = 4

_INFINITE_COST = 2**31

_TEMPLATE_TYPE = (
    "struct<label: string, edits: int, drift: int,"
    " steps: array<struct<offset: int, word: string, is_key: boolean, has_gap: boolean>>>"
)


def _extract_words(text: str) -> Column:
    lowered = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _allowed_edits(template: Template, tolerance: float) -> int:
    max_edits = min(template.mandatory.count(False), len(template.words) - 2)
    return min(math.floor(tolerance * len(template.words)), max_edits)


def document_frequencies(
    docs: DataFrame, templates: Sequence[Template], text: str = "text"
) -> dict[str, int]:
    """Count the documents containing each template word. A lower count means a higher IDF."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_words = F.array_distinct(
        F.filter(_extract_words(text), lambda word: word.isin(vocabulary))
    )
    counts = docs.select(F.explode(doc_words).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | dict(counts.collect())


def rare_word_postings(
    templates: Sequence[Template],
    frequencies: Mapping[str, int],
    tolerance: float = TOLERANCE,
) -> dict[str, list[dict[str, int]]]:
    """Map each indexed word to its list of (``template``, ``offset``) postings.

    A template that allows m edits indexes its m + 2 rarest words, so every match contains at least
    two of them. Frequencies therefore affect the cost of a scan, but never its results.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        rarest_first = sorted(
            enumerate(template.words), key=lambda x: frequencies.get(x[1], 0)
        )
        for offset, word in rarest_first[: _allowed_edits(template, tolerance) + 2]:
            postings[word].append({"template": template_id, "offset": offset})
    return dict(postings)


def _template_to_dict(template: Template, tolerance: float) -> dict:
    edits = _allowed_edits(template, tolerance)
    word_specs = enumerate(
        zip(template.words, template.mandatory, template.gaps, strict=True)
    )
    steps = [
        {"offset": offset, "word": word, "is_key": is_key, "has_gap": has_gap}
        for offset, (word, is_key, has_gap) in word_specs
    ]
    drift = min(edits, MAX_DRIFT)
    return {"label": template.label, "edits": edits, "drift": drift, "steps": steps}


def _find_candidates(
    words: Column, vocab: list[str], index: Column, catalogue: Column
) -> Column:
    """Return sorted, distinct (``start``, ``template``) pairs supported by two nearby postings."""

    def get_votes(word: Column, position: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            start = position - posting["offset"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.when(word.isin(vocab), F.transform(index[word], to_vote))

    def expand_pair(vote: Column, next_vote: Column) -> Column:
        template_id = vote["template"]
        start = vote["start"]
        template = catalogue[vote["template"]]
        window = F.sequence(start - template["drift"], start + template["drift"])
        starts = F.filter(
            window, lambda pos: F.get(words, pos) == template["steps"][0]["word"]
        )
        template_col = template_id.alias("template")
        candidates = F.transform(
            starts, lambda pos: F.struct(pos.alias("start"), template_col)
        )
        is_close = next_vote["start"] - start <= 2 * template["drift"]
        return F.when((next_vote["template"] == template_id) & is_close, candidates)

    def flatten_and_sort(arrays: Column) -> Column:
        return F.sort_array(F.flatten(F.array_compact(arrays)))

    def pair_adjacent_votes(votes: Column) -> Column:
        return flatten_and_sort(
            F.transform(votes, lambda v, i: expand_pair(v, F.get(votes, i + 1)))
        )

    def deduplicate(candidates: Column) -> Column:
        return F.filter(
            candidates, lambda x, i: ~x.eqNullSafe(F.get(candidates, i - 1))
        )

    return let(
        let(flatten_and_sort(F.transform(words, get_votes)), pair_adjacent_votes),
        deduplicate,
    )


def _edits_by_drift(words: Column, start: Column, template: Column) -> Column:
    """Return the edit distance between a template and the words from ``start``, per final drift."""
    drift = template["drift"]

    def update_costs(costs: Column, step: Column) -> Column:
        penalty = F.when(step["is_key"], _INFINITE_COST).otherwise(1)

        def compute_min_cost(cost: Column, i: Column) -> Column:
            insertion_costs = F.transform(
                F.slice(costs, 1, i + 1), lambda prev, j: prev + i - j
            )
            base_cost = F.when(step["has_gap"], F.array_min(insertion_costs)).otherwise(
                cost
            )
            word = F.get(words, start + step["offset"] + i - drift)
            sub_cost = F.when(word == step["word"], 0).when(
                word.isNull(), _INFINITE_COST
            )
            return F.least(
                base_cost + sub_cost.otherwise(penalty), F.get(costs, i + 1) + penalty
            )

        return F.transform(costs, compute_min_cost)

    initial = F.transform(
        F.sequence(-drift, drift), lambda shift: F.abs(shift) * _INFINITE_COST
    )
    return F.aggregate(template["steps"], initial, update_costs)


def _verify_candidate(words: Column, candidate: Column, catalogue: Column) -> Column:
    """Return the match for a candidate, or null if it fails verification."""
    start = candidate["start"]
    template = catalogue[candidate["template"]]
    length = F.size(template["steps"])

    def build_match(edits: Column) -> Column:
        min_edits = F.array_min(edits)
        drift = F.array_position(edits, min_edits) - 1 - template["drift"]
        match = F.struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            start.cast("bigint").alias("start"),
            (start + length + drift).alias("end"),
            ((length - min_edits) / length).alias("score"),
        )
        return F.when(min_edits <= template["edits"], match)

    return let(_edits_by_drift(words, start, template), build_match)


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    tolerance: float = TOLERANCE,
    text: str = "text",
    frequencies: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of all template matches in each document.

    A template matches where its key phrases appear intact and in order, and the word substitutions,
    insertions and deletions around them are within ``tolerance``. Each match has the ``template``
    index, its ``label``, zero-based ``start`` and ``end`` word offsets, and a ``score`` of 1 minus
    the edit rate. Ties resolve to the earliest end. Matches are sorted by start, then by template.
    Pass the ``document_frequencies`` of an earlier run to read the texts only once.

    Texts are never truncated. A null or empty text has no words and no matches. Duplicate rows get
    the same result, other columns pass through even if null, existing columns with the output names
    are overwritten, and an empty input gives an empty result.
    """
    if frequencies is None:
        frequencies = document_frequencies(docs, templates, text)
    postings = rare_word_postings(templates, frequencies, tolerance)
    index = typed_literal(
        postings, "map<string, array<struct<template: int, offset: int>>>"
    )
    specs = typed_literal(
        [_template_to_dict(t, tolerance) for t in templates], f"array<{_TEMPLATE_TYPE}>"
    )

    def scan(context: Column) -> Column:
        words = context["words"]
        catalogue = context["catalogue"]
        candidates = _find_candidates(
            words, list(postings), context["index"], catalogue
        )
        matches = F.transform(
            candidates, lambda candidate: _verify_candidate(words, candidate, catalogue)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.array_compact(matches).alias("licences"),
        )

    # Spark evaluates local relations before constant folding and would reparse literals per use.
    inputs = (
        _extract_words(text).alias("words"),
        index.alias("index"),
        specs.alias("catalogue"),
    )
    return with_fields(docs, let(F.struct(*inputs), scan))
