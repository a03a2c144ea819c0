"""Test the pipeline on a corpus with injected defects. The toxic terms and credential are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rimcast.llm import bpe
from rimcast.llm.tables import read_table
from rimcast.sources.folders import materialize
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    write_test_tables,
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

CLEAN_DOCS = [(n, generate_text(100, seed=n)) for n in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_text(100, seed=n)} snorkwad blarg") for n in range(100, 130)
]
LOW_QUALITY_DOCS = [
    (200, None),
    (201, ""),
    (202, "too short"),
    (203, " | ".join(generate_text(80, 203).split())),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1]),
    (301, f"{CLEAN_DOCS[1][1]} and more"),
    CLEAN_DOCS[2],
    (None, CLEAN_DOCS[3][1]),
]
SECRET_DOC = (400, f"{generate_text(100, seed=400)} password = madeup123 end")
EDGE_CASE_DOCS = [
    (None, generate_text(100, seed=500)),
    (501, generate_text(30_000, seed=501)),
]
MASKED_DOC = (400, SECRET_DOC[1].replace("madeup123", "[SECRET]"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        SECRET_DOC,
        *EDGE_CASE_DOCS,
    ]
    return write_test_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "made up", len(text or "")) for doc_id, text in rows
        ],
        labels=[(doc_id, 1, int(doc_id >= 100)) for doc_id in range(10, 120)],
    )


def test_each_stage_removes_expected_defects_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    expected_by_stage = [
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, SECRET_DOC, *EDGE_CASE_DOCS],
        [*CLEAN_DOCS, *DUPLICATE_DOCS, SECRET_DOC, *EDGE_CASE_DOCS],
        [*CLEAN_DOCS, SECRET_DOC, *EDGE_CASE_DOCS],
        [*CLEAN_DOCS, MASKED_DOC, *EDGE_CASE_DOCS],
    ]
    for (stage_name, stage), expected_docs in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        assert stage_name != "secret_scans" or not uses_python_workers(result_df)
        docs_df = materialize(result_df)
        expected_rows = [
            (doc_id, text, len(text or "")) for doc_id, text in expected_docs
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected_rows)


def test_packed_pieces_decode_to_cleaned_texts(spark, folder):
    pieces_df = bpe.decode(corpus_pipeline.run(spark, folder))
    unsplit_docs = collect_rows(
        pieces_df.where("length = doc_tokens").select("doc_id", "decoded")
    )
    assert set(unsplit_docs) == {
        (doc_id, f"{text}!")
        for doc_id, text in [*CLEAN_DOCS, MASKED_DOC, EDGE_CASE_DOCS[0]]
    }
    assert_rows_equal(
        pieces_df.where("length < doc_tokens").select("doc_id").distinct(), [(501,)]
    )


def test_downstream_stages_handle_null_and_empty_texts_with_conflicting_columns(
    spark, folder
):
    rows = [(1, None), (2, ""), (3, None), (None, " "), CLEAN_DOCS[5]]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_secrets):
        assert_rows_equal(stage(spark, docs_df, folder).select("doc_id", "text"), rows)
    pieces_df = corpus_pipeline.pack(spark, docs_df, folder).where("doc_id < 4")
    assert_rows_equal(pieces_df.select("doc_id", "length"), [(1, 1), (2, 1), (3, 1)])


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_test_tables(tmp_path, documents=[], labels=[])
    ).isEmpty()
