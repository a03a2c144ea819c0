"""Filter low-quality text with a rule cascade that runs cheap, selective rules first.

Each rule is profiled on a sample to measure its cost and its overlap with other rules. The cascade
short-circuits at a text's first failing rule. Rule order affects cost, but not whether it is kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rimcast.llm.batches import apply_in_slices
from rimcast.llm.expressions import text_or_empty, with_fields

SAMPLE_ROWS = 2000

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes, which are excluded when counting word characters.
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))

_TRIALS_TYPE = pa.list_(
    pa.struct(
        {
            "rejects": pa.bool_(),
            "cost": pa.int64(),
            "spent": pa.map_(pa.utf8(), pa.int64()),
        }
    )
)


def _count_characters(characters: bytes, text: LazyMetrics) -> int:
    return len(text["utf8"]) - len(text["utf8"].translate(None, characters))


def _count_repeated_words(text: LazyMetrics) -> int:
    words = text["words"]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


# Words are delimited by ASCII whitespace. Blank lines are not counted.
METRICS: dict[str, Callable] = {
    "words": lambda text: text["utf8"].split(),
    "lines": lambda text: [line for line in text["utf8"].split(b"\n") if line.strip()],
    "n_words": lambda text: len(text["words"]),
    "word_chars": lambda text: len(
        text["utf8"].translate(None, _SPACES_AND_CONTINUATIONS)
    ),
    "n_symbols": partial(_count_characters, _SYMBOLS),
    "n_digits": partial(_count_characters, string.digits.encode()),
    "n_capitals": partial(_count_characters, string.ascii_uppercase.encode()),
    "n_dup_lines": lambda text: len(text["lines"]) - len(set(text["lines"])),
    "dup_line_bytes": lambda text: sum(map(len, text["lines"]))
    - sum(map(len, set(text["lines"]))),
    "n_repeat_words": _count_repeated_words,
}


class LazyMetrics(dict):
    """The ``METRICS`` of one text, each computed on first access and cached."""

    def __missing__(self, name: str):
        self[name] = METRICS[name](self)
        return self[name]


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[LazyMetrics], bool]


TOO_SHORT = Rule("too_short", lambda text: text["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive", lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"]
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda text: 10 * text["n_symbols"] > text["n_words"]),
    Rule("digits", lambda text: 10 * text["n_digits"] > 3 * text["word_chars"]),
    Rule("shouting", lambda text: 2 * text["n_capitals"] > text["word_chars"]),
    Rule("short_words", lambda text: text["word_chars"] < 3 * text["n_words"]),
    Rule("long_words", lambda text: text["word_chars"] > 12 * text["n_words"]),
    Rule(
        "repeated_lines",
        lambda text: 10 * text["dup_line_bytes"] > 3 * len(text["utf8"]),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results from a sample, with rules identified by index.

    ``costs`` holds each rule's total time in nanoseconds, and ``shared`` holds the portion spent on
    each metric. ``outcomes`` counts texts by the set of rules that reject them.
    """

    costs: Sequence[float]
    outcomes: Mapping[frozenset[int], int]
    shared: Mapping[int, Mapping[str, float]] = field(default_factory=dict)

    def best_order(self, required_metrics: Iterable[str] = ()) -> list[int]:
        """Order rules greedily by remaining texts rejected per unit of marginal cost.

        A metric adds no cost if an earlier rule computed it or if it is in ``required_metrics``.
        """
        order, remaining, cached = [], dict(self.outcomes), set(required_metrics)

        def score_rule(rule: int) -> tuple[float, float]:
            n_rejected = sum(n for failed, n in remaining.items() if rule in failed)
            cost = self.costs[rule] - sum(
                self.shared.get(rule, {}).get(name, 0) for name in cached
            )
            return n_rejected / max(cost, 1), -cost

        while candidates := [
            rule for rule in range(len(self.costs)) if rule not in order
        ]:
            order.append(max(candidates, key=score_rule))
            remaining = {
                failed: n for failed, n in remaining.items() if order[-1] not in failed
            }
            cached.update(self.shared.get(order[-1], ()))
        return order


class _TimedMetrics(LazyMetrics):
    """Records the nanoseconds ``spent`` on each metric, excluding time in its dependencies."""

    def __init__(self, utf8: bytes) -> None:
        super().__init__(utf8=utf8)
        self.spent: dict[str, int] = {}

    def __missing__(self, name: str):
        start_ns = time.thread_time_ns() - sum(self.spent.values())
        value = super().__missing__(name)
        self.spent[name] = time.thread_time_ns() - sum(self.spent.values()) - start_ns
        return value


def _benchmark_rules(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    def time_rule(rule: Rule, utf8: bytes) -> tuple:
        metrics = _TimedMetrics(utf8)
        start_ns = time.thread_time_ns()
        return (
            bool(rule.rejects(metrics)),
            time.thread_time_ns() - start_ns,
            metrics.spent,
        )

    trials = [
        [time_rule(r, utf8) for r in rules]
        for utf8 in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(trials, _TRIALS_TYPE)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> RuleProfile:
    """Profile each rule independently on a uniform sample of about ``sample_rows`` texts."""
    sample = docs.sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    benchmark = partial(_benchmark_rules, rules)
    trials_col = apply_in_slices(
        benchmark, text_or_empty(text), from_arrow_type(_TRIALS_TYPE)
    )
    costs = [0] * len(rules)
    outcomes = Counter()
    metric_costs = defaultdict(Counter)
    for (trials,) in sample.select(trials_col).collect():
        outcomes[
            frozenset(rule for rule, trial in enumerate(trials) if trial.rejects)
        ] += 1
        for rule, trial in enumerate(trials):
            costs[rule] += trial.cost
            metric_costs[rule].update(trial.spent)
    return RuleProfile(costs, outcomes, metric_costs)


def _run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    results = []
    for utf8 in texts.cast(pa.binary()).to_pylist():
        metrics = LazyMetrics(utf8=utf8)
        reason = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        results.append((*(metrics[name] for name in report), reason is None, reason))
    fields = {
        **dict.fromkeys(report, pa.int64()),
        "kept": pa.bool_(),
        "rejected_by": pa.string(),
    }
    return pa.array(results, pa.struct(fields))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Add the metrics named in ``report``, then ``kept`` and ``rejected_by``, without a shuffle.

    A text is kept if no rule rejects it. ``rejected_by`` is the first failing rule in this run's
    order, which depends on timings; tied rules keep their input order. Texts are never truncated.
    A null or empty text has all counts 0 and is rejected as too short. Duplicate rows get the same
    result, other columns pass through even if null, existing columns with the output names are
    overwritten, and an empty input gives an empty result.
    """
    order = profile_rules(docs, rules, sample_rows, text).best_order(report)
    cascade = partial(_run_cascade, [rules[index] for index in order], report)
    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_fields(
        docs, apply_in_slices(cascade, text_or_empty(text), ", ".join(fields))
    )
