"""Tests for the quality classifier on held-out documents and synthetic clean and corrupted texts."""

import zlib

import numpy as np
import pytest

from leadlake.llm.quality import (
    fit_isotonic_regression,
    train_quality_model,
    score_quality,
)
from leadlake.llm.queries import document_quality
from tests.llm.support import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    junk,
    prose,
    read_shared_table,
    write_corpus,
)
from tests.support import data_dir, make_df

TEXTS = [prose(doc_id) if doc_id % 5 else junk(doc_id) for doc_id in range(100)]
LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)]


def learned(spark, labels, **options):
    return train_quality_model(
        documents(spark, TEXTS), make_df(spark, labels, SCHEMAS["labels"]), **options
    )


def test_held_out_documents_get_calibrated_scores(spark):
    true_labels = {row["doc_id"]: row["quality"] for row in read_shared_table("labels")}
    rows = document_quality(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(read_shared_table("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_pairs = [
        (row.score, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    score, label = np.array(held_out_pairs).T
    assert (score[label == 1] >= 0.7).mean() > 0.95 and (
        score[label == 0] < 0.7
    ).mean() > 0.8
    assert ((score - label) ** 2).mean() < 0.3 * label.var()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 4 == 2)) for n, label in LABELS
    ]
    corpus_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("data"),
            documents=list(enumerate(TEXTS)),
            labels=labels,
        )
        for labels in (LABELS, flipped_labels)
    )
    baseline_scores, flipped_scores = (
        collect_by_doc_id(document_quality(spark, corpus_dir), "score")
        for corpus_dir in corpus_dirs
    )
    assert baseline_scores == flipped_scores


def test_ignores_invalid_labels_and_classifies_unseen_texts(spark):
    model = learned(
        spark,
        [*LABELS, *LABELS, (None, 0), (1, None), (2, 7), (999, 0)],
        sample_rows=30,
    )
    long_junk = f"{prose(200, 2_000)} {junk(201, 60_000)}"
    scored_df = score_quality(
        documents(spark, [prose(202), junk(203), long_junk, "", None]), model
    )
    assert collect_by_doc_id(scored_df, "predicted")[:3] == [1, 0, 0]
    *_, empty_score, null_score = collect_by_doc_id(scored_df, "score")
    assert 0 <= empty_score == null_score <= 1


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(1, 1), (2, 1)], 1.0), ([(0, 0), (5, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    scored_df = score_quality(
        documents(spark, [prose(1), junk(1), None]), learned(spark, labels)
    )
    assert collect_by_doc_id(scored_df, "score") == 3 * [score]


def test_trains_with_one_example_per_class(spark):
    scored_df = score_quality(documents(spark, TEXTS[:2]), learned(spark, LABELS[:2]))
    bad_score, good_score = collect_by_doc_id(scored_df, "score")
    assert bad_score < 0.5 < good_score


def test_calibration_curve_is_monotonic_and_matches_true_probability():
    rng = np.random.default_rng(0)
    x = rng.uniform(-0.5, 0.5, 20_000).round(3)
    knots, probabilities = fit_isotonic_regression(
        x, rng.random(len(x)) < x + 0.5, np.ones(len(x))
    )
    assert (np.diff(knots) >= 0).all() and (np.diff(probabilities) >= 0).all()
    assert np.interp([-0.3, 0, 0.3], knots, probabilities) == pytest.approx(
        [0.2, 0.5, 0.8], abs=0.05
    )
