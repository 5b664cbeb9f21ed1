"""Tests for language identification on held-out documents and synthetic languages."""

import zlib

import pytest

from leadlake.llm import compression
from leadlake.llm.language import identify_languages, train_language_dictionaries
from leadlake.llm.queries import document_languages
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    read_shared_table,
    write_corpus,
)
from tests.support import data_dir, make_df, get_physical_plan


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(seed, lang=lang), lang) for seed in range(30) for lang in ("ka", "ro")
    ]
    invalid_rows = [(None, "none"), ("123 ?", "digits"), (prose(99), None)]
    return make_df(spark, rows + invalid_rows, "text string, lang string")


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_language_dictionaries(labelled)


def test_predicts_language_of_held_out_documents(spark):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_shared_table("documents")
    }
    rows = document_languages(spark, data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, prose(n), "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else "ka")
        for n in range(20)
    ]
    result_df = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert set(collect_by_doc_id(result_df, "lang_pred", "margin")) == {("ka", 1.0)}


def test_training_skips_rows_without_letters_or_language(dictionaries):
    assert list(dictionaries) == ["ka", "ro"]


def test_sample_is_bounded_and_independent_of_order_and_duplicates(labelled):
    sampled_dicts = train_language_dictionaries(labelled, sample_rows=3)
    assert sampled_dicts == train_language_dictionaries(
        labelled.union(labelled).repartition(5), sample_rows=3
    )
    assert all(len(content) < 3 * 1000 for content in sampled_dicts.values())


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    result_df = identify_languages(
        documents(spark, [None, "", "12 + 3\n", "😀"]), dictionaries
    )
    assert set(collect_by_doc_id(result_df, "lang_pred", "score", "lang_accepted")) == {
        ("und", 0.0, "und")
    }


def test_low_margin_is_rejected_but_keeps_top_prediction(spark, dictionaries):
    docs = documents(spark, [prose(50, lang="ro").upper(), "καλημέρα", "x"])
    result_df = identify_languages(docs, dictionaries)
    assert collect_by_doc_id(result_df, "lang_pred", "lang_accepted") == [
        ("ro", "ro"),
        *2 * [("ka", "und")],
    ]
    assert collect_by_doc_id(result_df, "score") == pytest.approx([1, 0.5, 0.5])
    assert "Exchange" not in get_physical_plan(result_df)


def test_long_text_is_not_truncated(spark, dictionaries):
    docs = documents(spark, [f"{prose(1, 5_000)} {prose(2, 60_000, 'ro')}"])
    assert collect_by_doc_id(identify_languages(docs, dictionaries), "lang_pred") == [
        "ro"
    ]


def test_empty_training_set_predicts_undetermined(spark, labelled):
    result_df = identify_languages(
        documents(spark, ["word"]), train_language_dictionaries(labelled.limit(0))
    )
    assert collect_by_doc_id(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_model_over_size_limit(labelled, monkeypatch):
    monkeypatch.setattr(compression, "MAX_MODEL_BYTES", 1024)
    with pytest.raises(ValueError, match="More than 1 labels"):
        train_language_dictionaries(labelled, dictionary_bytes=1024)
