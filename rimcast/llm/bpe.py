"""Exact byte-level BPE encoding in linear time, and decoding with an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding the pair's bytes alone yields the same two tokens. Merges therefore need not be replayed.
The encoder greedily takes the longest token compatible with the previous one, backtracks on
failure, and never revisits a failed position.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.columns import quoted
from rimcast.llm.batches import to_binary_array, bytes_and_offsets, apply_in_slices
from rimcast.llm.expressions import text_or_empty, with_fields
from rimcast.llm.tokens import BYTES_TO_UNICODE, ID, TextEncoder, read_tokenizer

# The pair compatibility cache is filled lazily and cleared when it reaches this size.
_MAX_PAIRS = 2**19


class BacktrackingEncoder:
    """Encodes words with a fixed BPE vocabulary. Internal token ids follow merge order."""

    def __init__(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pieces = [*BYTES_TO_UNICODE, *(left + right for left, right in merges)]
        ranks = {piece: n for n, piece in enumerate(pieces)}
        self._halves = [None] * 256 + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: n for n, pair in enumerate(self._halves) if pair}
        if len(ranks) < len(pieces) or any(
            max(pair) > n for pair, n in self._merged.items()
        ):
            raise ValueError(
                "every token must come from one merge of two earlier tokens"
            )
        self._ids = [vocabulary[piece] for piece in pieces]
        self._lengths = [len(piece) for piece in pieces]
        self._compatible: dict[int, bool] = {}

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._reachable_tokens():
            self._automaton.add_word(pieces[token], token)
        self._automaton.make_automaton()
        self._next_shorter = [self._longest_prefix(piece[:-1]) for piece in pieces]

    def __call__(self, word: str) -> list[int]:
        lengths, size = self._lengths, len(word)
        # Matches are ordered by end offset, so the last one stored for each start is the longest.
        # Each entry falls back to shorter tokens on failure; None marks an exhausted position.
        candidates = [None] * size + [0]
        for last_index, token in self._automaton.iter(word):
            candidates[last_index + 1 - lengths[token]] = token
        tokens, position = [], 0
        while position < size:
            token = candidates[position]
            if token is None:
                position -= lengths[tokens.pop()]
                continue
            candidates[position] = self._next_shorter[token]
            end = position + lengths[token]
            if candidates[end] is not None and (
                not tokens or self._fits(tokens[-1], token)
            ):
                tokens.append(token)
                position = end
        return [self._ids[token] for token in tokens]

    def _fits(self, left: int, right: int) -> bool:
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge has priority.

        For merges of equal rank, the leftmost is applied first.
        """
        while self._merged.get((left, right), until) >= until:
            if not self._halves[max(left, right)]:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]
        return False

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. BPE never emits the rest."""
        reachable = set(range(256))
        for pair, token in self._merged.items():
            if reachable.issuperset(pair) and self._stay_apart(*pair, until=token):
                reachable.add(token)
        return reachable

    def _longest_prefix(self, piece: str) -> int | None:
        prefixes = (piece[:end] for end in range(len(piece), 0, -1))
        return next(
            (self._automaton.get(p) for p in prefixes if p in self._automaton), None
        )


def _token_to_bytes(piece: str) -> bytes:
    return bytes(map(BYTES_TO_UNICODE.index, piece))


class OffsetDecoder:
    """Decodes ids by gathering from a single offset-indexed buffer of token bytes."""

    def __init__(self, spec: dict) -> None:
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            id_: piece.encode() if piece in added_tokens else _token_to_bytes(piece)
            for piece, id_ in (spec["model"]["vocab"] | added_tokens).items()
        }
        # The extra last entry is an empty sentinel for out-of-range ids.
        self._table = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def __call__(self, packed: pa.Array) -> pa.Array:
        data, offsets = bytes_and_offsets(packed)
        if (offsets % ID.itemsize).any():
            raise ValueError(f"packed ids must have {ID.itemsize} bytes each")
        ids = np.minimum(data.view(ID), len(self._table) - 1)
        utf8, token_offsets = bytes_and_offsets(self._table.take(ids))
        texts = to_binary_array(utf8, token_offsets[offsets // ID.itemsize]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``: packed token ids matching the tokenizers library, with no special tokens added.

    Texts are never truncated, and no shuffle is required. Null or empty text yields no ids.
    Duplicate rows get the same ids, other columns pass through even if null, an existing
    ``ids`` column is replaced, and empty input returns an empty DataFrame.
    """
    spec = read_tokenizer(tokenizer_path)
    ids = apply_in_slices(
        TextEncoder(spec, BacktrackingEncoder(spec)),
        text_or_empty(text_column),
        "binary",
    )
    return with_fields(docs, F.struct(ids.alias("ids")))


def decode(
    df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` column, replacing it if it already exists.

    Null or empty ids yield an empty string. Special tokens are included and unknown ids skipped.
    Invalid UTF-8, such as at a truncation boundary, becomes U+FFFD. Sequences are never truncated,
    duplicate rows get the same text, and empty input returns an empty DataFrame.
    """
    packed = F.coalesce(F.col(quoted(ids_column)), F.lit(b""))
    decoded = apply_in_slices(
        OffsetDecoder(read_tokenizer(tokenizer_path)), packed, "string"
    )
    return with_fields(df, F.struct(decoded.alias("decoded")))
