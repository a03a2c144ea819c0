"""Exact integer inner products, computed several at a time using Kronecker substitution.

Corresponding components of several vectors are biased to be non-negative and packed into one 64-bit
word. Multiplying that word by an anchor's component multiplies them all, and summing over the
components leaves one score in each bit field. Arithmetic wraps modulo 2^64, so intermediate values
may overflow into adjacent fields; fields only need to be wide enough for the final scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

WORD_BITS = 64

# The inner product of two vectors fits in a word if both squared norms are below this limit.
MAX_SQUARED_NORM = 2**62


def _max_squared_norm(vectors: np.ndarray) -> int:
    return int(np.einsum("ij,ij->i", vectors, vectors).max(initial=0))


def score_bound(anchors: np.ndarray, candidates: np.ndarray) -> int:
    """Return the Cauchy-Schwarz upper bound on the absolute value of any score."""
    return math.isqrt(_max_squared_norm(anchors) * _max_squared_norm(candidates))


@dataclass(frozen=True)
class PackedVectors:
    """``count`` vectors packed into ``width``-bit fields, with ``bias`` added to each component."""

    words: np.ndarray
    count: int
    bias: int
    bound: int
    width: int

    @classmethod
    def of(cls, vectors: np.ndarray, bound: int) -> PackedVectors:
        """Pack integer matrix rows into the narrowest fields that fit scores up to ``bound``."""
        width = max(1, (2 * bound).bit_length())
        bias = -int(vectors.min(initial=0))
        fields_per_word = WORD_BITS // width
        words = np.zeros(
            (-(-len(vectors) // fields_per_word), vectors.shape[1]), np.uint64
        )
        for field in range(fields_per_word):
            biased = (vectors[field::fields_per_word] + bias).astype(np.uint64)
            words[: len(biased)] += biased << np.uint64(field * width)
        return cls(words, len(vectors), bias, bound, width)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product of every anchor with every packed vector."""
        shifts = np.arange(WORD_BITS // self.width, dtype=np.uint64) * np.uint64(
            self.width
        )
        # Remove the bias contribution from each field and add the bound to keep it non-negative.
        correction = (self.bound - self.bias * anchors.sum(axis=1)).view(np.uint64)
        sums = np.einsum("ac,wc->aw", anchors.view(np.uint64), self.words)
        sums += (correction * (np.uint64(1) << shifts).sum())[:, None]
        fields = np.empty((*sums.shape, len(shifts)), np.uint64)
        for field, shift in enumerate(shifts):
            np.bitwise_and(
                sums >> shift, np.uint64(2**self.width - 1), out=fields[..., field]
            )
        return (
            fields.view(np.int64).reshape(len(anchors), -1)[:, : self.count]
            - self.bound
        )
