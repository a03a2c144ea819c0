"""Lightest-derivation search for the minimum-cost edits that make a role sequence valid.

The item (i, state) means that the first i steps can be repaired to end in that state. A deduction
extends an item with a span, which is either a single edit or the complete repair of consecutive
messages. Items are held in a priority queue (the agenda) and finalised as they are popped, lowest
weight first (Knuth, Information Processing Letters 6, 1977).

A weight is a (cost, audit) pair; a deduction sums the costs and concatenates the audit strings.
This is a superior function in Knuth's sense: it never decreases the weight, and it preserves the
order of two derivations, because at equal cost neither audit can be a prefix of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, GOAL = range(5)
STATES = range(GOAL)

KEEP, REROLE, DELETE, INSERT = "KRDI"

# A message is encoded as its role initial followed by one of these status codes.
SOUND, TRUNCATED, UNUSABLE = ".~x"

# State machine for valid sequences of role initials: (s?(ua)+)?
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for retaining a truncated message."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Span(NamedTuple):
    """A weighted transition from state ``entry`` to ``exit``. An edit may assign a ``role``."""

    entry: int
    exit: int
    cost: int
    audit: str
    role: str | None = None


def _expected_transition(state: int) -> tuple[int, str]:
    role = "assistant" if state == AFTER_USER else "user"
    return _TRANSITIONS[state, role[0]], role


def edit_spans(role_initial: str, status: str, costs: EditCosts) -> list[Span]:
    """Return all delete, rerole and keep transitions allowed for one message."""
    spans = [Span(state, state, costs.delete, DELETE) for state in STATES]
    if status != UNUSABLE:
        penalty = costs.truncated * (status == TRUNCATED)
        for state in STATES:
            target, role = _expected_transition(state)
            spans.append(Span(state, target, costs.rerole + penalty, REROLE, role))
            if (state, role_initial) in _TRANSITIONS:
                spans.append(
                    Span(state, _TRANSITIONS[state, role_initial], penalty, KEEP)
                )
    return spans


def insertion_spans(costs: EditCosts) -> list[Span]:
    """Return all transitions that insert an empty message."""
    expected = {state: _expected_transition(state) for state in STATES}
    return [
        Span(state, target, costs.insert, INSERT, role)
        for state, (target, role) in expected.items()
    ]


def closing_spans(costs: EditCosts) -> list[Span]:
    """Return the transitions allowed after the last message of a conversation."""
    return [
        *insertion_spans(costs),
        *(Span(state, GOAL, 0, "") for state in _ACCEPTING_STATES),
    ]


def find_min_cost_derivations(
    steps: Sequence[Sequence[Span]],
    entry: int,
    before_step: Sequence[Span] = (),
    after_last: Sequence[Span] = (),
) -> Iterator[tuple[Span, list[Span]]]:
    """Yield the minimum-cost derivation of each reachable end state as its item is finalised.

    A derivation uses one span per step, any number of ``before_step`` spans before each step, and
    any number of ``after_last`` spans at the end. Yields (combined span, constituent spans).
    """
    agenda = [(0, "", (0, entry), None, None)]
    backpointers = {}
    while agenda:
        cost, audit, item, prev_item, span = heapq.heappop(agenda)
        if item in backpointers:
            continue
        backpointers[item] = prev_item, span
        index, state = item
        if index == len(steps):
            yield Span(entry, state, cost, audit), _backtrack_spans(backpointers, item)
            rules = [(index, after_last)]
        else:
            rules = [(index, before_step), (index + 1, steps[index])]
        for next_index, spans in rules:
            for span in spans:
                if (
                    span.entry == state
                    and (next_item := (next_index, span.exit)) not in backpointers
                ):
                    weight = cost + span.cost, audit + span.audit
                    heapq.heappush(agenda, (*weight, next_item, item, span))


def _backtrack_spans(backpointers: dict, item: tuple[int, int]) -> list[Span]:
    spans = []
    while backpointers[item][0] is not None:
        item, span = backpointers[item]
        spans.append(span)
    return spans[::-1]


def lightest(
    steps: Sequence[Sequence[Span]],
    entry: int,
    goal: int,
    *optional_spans: Sequence[Span],
):
    """Return the spans of the minimum-cost path from ``entry`` to ``goal``, stopping once found."""
    results = find_min_cost_derivations(steps, entry, *optional_spans)
    return next(path for combined, path in results if combined.exit == goal)


def summarize_steps(
    steps: Sequence[Sequence[Span]], *optional_spans: Sequence[Span]
) -> list[Span]:
    """Collapse the steps into one that holds the minimum-cost span for each pair of states.

    Each audit is replaced by a single letter that preserves sort order, so summary size is fixed.
    """
    spans = (
        combined
        for entry in STATES
        for combined, _ in find_min_cost_derivations(steps, entry, *optional_spans)
    )
    by_audit = sorted(spans, key=lambda span: span.audit)
    return [
        span._replace(audit=chr(ord("a") + rank)) for rank, span in enumerate(by_audit)
    ]
