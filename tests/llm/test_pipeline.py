"""Tests for the pipeline on a synthetic corpus with one injected test case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlake.sources.scratch import stage
from tests.llm.support import SCHEMAS, junk, prose, write_corpus
from tests.support import make_df, collect_sorted_rows

# The password is a fake test value.
DEFECTIVE_TEXTS = {
    100: junk(100),
    101: f"{prose(1)} kata",
    102: f"{prose(102)} {prose(500, 20)}",
    103: f"{prose(103)} password=hunter22 {prose(104)}",
    104: prose(105, 100_000),
}
CLEAN_TEXTS = {doc_id: prose(doc_id) for doc_id in range(100) if doc_id % 10}
TEXTS = {
    **{doc_id: junk(doc_id) for doc_id in range(0, 100, 10)},
    **CLEAN_TEXTS,
    **DEFECTIVE_TEXTS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "ka", "web", len(text)) for doc_id, text in TEXTS.items()
        ],
        labels=[(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in range(100)],
        benchmark=[(1, prose(500, 20))],
    )


def test_handles_injected_defects_and_preserves_clean_documents(spark, folder):
    expected = {
        **CLEAN_TEXTS,
        103: f"{prose(103)} [SECRET] {prose(104)}",
        104: DEFECTIVE_TEXTS[104],
    }
    mix_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "text", "n_chars", "epoch"
    )
    assert collect_sorted_rows(mix_df) == [
        (doc_id, text, len(text), 0) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_classifier", [None, 1, 1, 2, 3]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("secret_scan", [None, 1, 1, 2, 3]),
        ("source_mixing", [1, 1, 2, 2]),
    ],
)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, survivors
):
    rows = 2 * [(7, prose(7), "ka", "web", 1)] + [
        (None, prose(8), None, None, 2),
        (7, "", "", "", 3),
        {},
    ]
    extra_columns = {
        column: F.lit("own") for column in ("score", "kept", "row", "secrets", "epoch")
    }
    docs = make_df(spark, rows, SCHEMAS["documents"]).withColumns(extra_columns)
    run_stage = dict(corpus_pipeline.STAGES)[name]
    result_df = run_stage(spark, docs, folder)
    assert (
        result_df.columns[: 5 if name == "source_mixing" else None]
        == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert collect_sorted_rows(result_df.select("n_chars")) == [
        (n_chars,) for n_chars in survivors
    ]
    assert run_stage(spark, stage(docs.limit(0)), folder).isEmpty()
