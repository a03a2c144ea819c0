"""Compare sequence packing with a linear first-fit search and check that token ids round-trip."""

from __future__ import annotations

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rimcast.llm import queries
from rimcast.llm.packing import assemble_sequences, first_fit_decreasing, pack_documents
from rimcast.llm.tables import read_table
from rimcast.llm.tokens import ID, read_tokenizer
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def cut():
    """Return a `tokenizers`-based splitter yielding (doc_id, start, length, ids, doc_tokens)."""
    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer()))

    def split_documents(rows, length):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID
            )
            for start in range(0, len(ids), length):
                piece = ids[start : start + length]
                yield doc_id, start, len(piece), piece.tobytes(), len(ids)

    return split_documents


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 20))) == expected


def test_packs_each_token_once_into_contiguous_padded_sequences(spark, cut):
    rng = random.Random(1)
    texts = [generate_text(rng.randrange(150), seed) for seed in range(200)]
    rows = with_edge_case_rows([*texts, " a" * 127, " a" * 128, "a<|endoftext|>b"])
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = pack_documents(docs, length=128, group_bytes=50_000)
    assert_rows_equal(
        pieces.select("doc_id", "start", "length", "ids", "doc_tokens"), cut(rows, 128)
    )

    ids = defaultdict(bytes)
    offsets = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.offset):
        assert piece.offset * 4 == len(ids[piece.sequence_id])
        assert piece.offset + piece.length <= 128
        ids[piece.sequence_id] += piece.ids
        offsets[piece.sequence_id].append(piece.offset)
    expected = [
        (n, len(ids[n]) // 4, ids[n].ljust(128 * 4, b"\0"), offsets[n]) for n in ids
    ]
    assert_rows_equal(assemble_sequences(pieces, length=128), expected)


def test_report_covers_all_documents_with_low_padding(spark, cut, medium_dir):
    rows = collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    report = collect_rows(queries.packed_pieces(spark, medium_dir))
    expected = [
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, ids, doc_tokens in cut(rows, 1024)
    ]
    assert sorted(row[:5] for row in report) == sorted(expected)
    assert sum(row[2] for row in report) > 0.99 * 1024 * len({row[5] for row in report})


def test_packing_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, seed=n)) for n in range(100)])
    packed = sorted(collect_rows(pack_documents(docs, group_bytes=9000)))
    assert packed == sorted(
        collect_rows(pack_documents(docs.repartition(3), group_bytes=9000))
    )
    assert packed != sorted(
        collect_rows(pack_documents(docs, group_bytes=9000, seed=1))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(pack_documents(make_documents_df(spark, []))).collect() == []
    )
