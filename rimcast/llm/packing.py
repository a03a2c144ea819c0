"""Pack tokenized documents into fixed-length training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of bounded size in a single shuffle, and each group is packed independently.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from rimcast.llm.batches import iter_slices
from rimcast.llm.expressions import text_or_empty
from rimcast.llm.skew import group_evenly
from rimcast.llm.tokens import ID, TextEncoder, read_tokenizer

SEQUENCE_LENGTH = 1024
SEPARATOR = 0

# Target text size per group. Bounds task memory while leaving thousands of pieces to choose from.
GROUP_BYTES = 8 * 2**20

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "copy")
_PIECE_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
)


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and offset."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the bin and offset of each item. Items of equal size are placed in input order."""
    tree = CapacityTree(len(sizes), capacity)
    largest_first = sorted(range(len(sizes)), key=lambda item: -sizes[item])
    placements = {item: tree.place(sizes[item]) for item in largest_first}
    return [placements[item] for item in range(len(sizes))]


def _encode_with_library(model: Model, word: str) -> list[int]:
    return [token.id for token in model.tokenize(word)]


def _tokenize_and_split(
    encoder: TextEncoder, length: int, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents. ``copy`` salts rows with the same id to avoid skew."""
    suffix = separator.to_bytes(ID.itemsize, "little")
    width = ID.itemsize
    for batch in batches:
        counts = Counter()
        for row_slice in iter_slices(batch["text"]):
            pieces = []
            encoded = encoder(batch["text"][row_slice]).to_pylist()
            for doc_id, body in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                ids = body + suffix
                n_tokens = len(ids) // width
                counts[doc_id] += 1
                for start in range(0, n_tokens, length):
                    chunk = ids[start * width : (start + length) * width]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(chunk) // width,
                            n_tokens,
                            counts[doc_id],
                            chunk,
                        )
                    )
            yield pa.record_batch(
                list(zip(*pieces, strict=True)), schema=_PIECE_ARROW_SCHEMA
            )


def _pack_group(length: int, n_groups: int, group: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("lot")
    bins, offsets = zip(
        *first_fit_decreasing(pieces["length"].to_pylist(), length), strict=True
    )
    return (
        pieces.select(_PIECE_ARROW_SCHEMA.names)
        .append_column(
            "sequence_id", pa.array([bin_id * n_groups + group for bin_id in bins])
        )
        .append_column("offset", pa.array(offsets))
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``separator`` to each, and pack them.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its
    ``length`` and packed ``ids``, and its ``sequence_id`` and ``offset`` in that sequence. Every
    token is in exactly one piece, regardless of text length. A null or empty text yields only the
    separator. All rows are packed, including duplicates and those with a null id. Ties are broken
    by seeded hashes. Other columns are ignored, and an empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    row_bytes = F.octet_length("text") + 8 * len(_PIECE_ARROW_SCHEMA)
    n_groups = math.ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / group_bytes)

    spec = read_tokenizer(tokenizer_path)
    encoder = TextEncoder(
        spec, partial(_encode_with_library, Tokenizer.from_str(json.dumps(spec)).model)
    )
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, encoder, length, separator), _PIECE_SCHEMA
    )
    hashed = pieces.withColumn(
        "lot", F.xxhash64(F.lit(seed), *_PIECE_ARROW_SCHEMA.names)
    )
    grouped = group_evenly(
        hashed.withColumn("group", F.pmod("lot", F.lit(n_groups))), "group"
    )
    packed = grouped.applyInArrow(
        lambda key, table: _pack_group(length, n_groups, key[0].as_py(), table),
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )
    return packed.drop("copy")


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, padding: int = SEPARATOR
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``ids`` padded to ``length``, and ``offsets``.

    The offsets mark the start of each piece, for masking cross-document attention.
    """

    def concat_and_pad(chunks: Column) -> Column:
        ids = F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
        return F.rpad(
            ids, length * ID.itemsize, F.lit(padding.to_bytes(ID.itemsize, "little"))
        )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        concat_and_pad(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
