"""Byte-level BPE tokenization that encodes each distinct word once.

Token IDs are stored as binary values of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. Read them with ``numpy.frombuffer(ids, ID)``.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from rimcast.llm.batches import to_binary_array, bytes_and_offsets

ID = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task clears its cache of encoded chunks once the cache exceeds this size.
_CACHE_BYTES = 48 * 2**20
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())

# Most chunks are a single word of Latin letters, which the pre-tokenizer would not split.
_LATIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"


def _bytes_to_unicode() -> str:
    """Build the vocabulary alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, count(0x100))
    latin_1 = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin_1
    )


BYTES_TO_UNICODE = _bytes_to_unicode()


def _to_byte_level_strings(values: pa.Array) -> pa.Array:
    data, offsets = bytes_and_offsets(values)
    utf8, utf8_offsets = bytes_and_offsets(pa.array(list(BYTES_TO_UNICODE)).take(data))
    return to_binary_array(utf8, utf8_offsets[offsets]).cast(pa.string())


def _build_safe_boundary_table() -> np.ndarray:
    """Build a lookup table of adjacent bytes that the pre-tokenizer splits in every context."""
    letters = list(string.ascii_letters.encode())
    visible = list(range(0x21, 0x7F))
    table = np.zeros((256, 256), bool)
    table[np.ix_(visible, list(b" \n"))] = True
    table[np.ix_(letters, list(b".,"))] = True
    return table


_SAFE_BOUNDARY_TABLE = _build_safe_boundary_table()


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)``, marking boundaries no token can span."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = _SAFE_BOUNDARY_TABLE.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    # Two-byte characters from U+00C0 up are never whitespace, so a space after one starts a chunk.
    is_start[2:-1] |= (data[:-2] >= 0xC3) & (data[2:] == ord(" "))
    return is_start


def read_tokenizer(path: str | None = None) -> dict:
    """Load a tokenizer file, by default ``DEFAULT_TOKENIZER`` in the TOKENIZER_DIR directory.

    Only the driver reads the file; executors need no copy. Raises ``ValueError`` for anything but
    plain byte-level BPE. Truncation and padding settings are ignored.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(file.read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_added_token, spec["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spec | {"truncation": None, "padding": None}


def _is_plain_added_token(token: dict) -> bool:
    spans_chunks = _chunk_starts(
        np.frombuffer(token["content"].encode(), np.uint8)
    ).any()
    return not (
        spans_chunks or token["single_word"] or token["lstrip"] or token["rstrip"]
    )


class TextEncoder:
    """Encodes whole texts, given a function that encodes one word in the byte-level alphabet.

    Texts are split into chunks only at boundaries no token can span, so the IDs match those of the
    unsplit text. An added token, such as the end-of-text token, gets its own ID.
    """

    def __init__(self, spec: dict, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word
        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known = self._known_ids = _EMPTY_BINARY_ARRAY

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = bytes_and_offsets(texts)
        is_start = _chunk_starts(data)
        is_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_start)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = bytes_and_offsets(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(chunk_offsets, offsets)])

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct chunks, encoding only cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = _EMPTY_BINARY_ARRAY
        chunk_indices = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string())
        word_mask = pc.match_substring_regex(texts, _LATIN_WORD)
        inputs = pc.if_else(word_mask, _to_byte_level_strings(chunks), texts).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for text, is_word in zip(
            inputs, word_mask.to_numpy(zero_copy_only=False), strict=True
        ):
            ids += self._encode_word(text) if is_word else self._split_and_encode(text)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID), np.array(offsets))

    def _split_and_encode(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for word, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self._encode_word(word)
        return ids
