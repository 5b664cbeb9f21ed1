"""Tests for sampling training data when most rows of a label are duplicates."""

from leadlake.llm.frames import sample_per_label
from leadlake.llm.language import train_language_dictionaries
from leadlake.llm.quality import train_quality_model
from tests.llm.support import SCHEMAS, documents, junk, prose
from tests.support import make_df, collect_sorted_rows


def test_duplicates_do_not_reduce_sample_size(spark, as_if_large):
    df = spark.range(60_000).selectExpr(
        "id % 2 AS label", "if(id < 100, id, id % 2) AS value"
    )
    sample = collect_sorted_rows(
        sample_per_label(df, 20).select("label", "draw", "count", "value")
    )
    assert [row[:3] for row in sample] == [
        (label, draw, 50) for label in (0, 1) for draw in range(1, 21)
    ]
    assert len({row[3] for row in sample}) == 40


def test_trains_language_with_only_duplicate_rows(spark):
    rows = [(prose(1, 10, "ro"), "ro")] * 5000 + [
        (prose(seed), "ka") for seed in range(20)
    ]
    dictionaries = train_language_dictionaries(
        make_df(spark, rows, "text string, lang string"), sample_rows=8
    )
    assert sorted(dictionaries) == ["ka", "ro"]


def test_duplicate_labels_do_not_affect_calibration(spark):
    docs = documents(spark, [(junk if seed % 2 else prose)(seed) for seed in range(60)])
    # Flip every fifth label so that the class weights affect the calibration curve.
    labels = [(seed, int((seed % 2 == 0) != (seed % 5 == 0))) for seed in range(60)]
    baseline_model, model_with_duplicates = (
        train_quality_model(docs, make_df(spark, rows, SCHEMAS["labels"]))
        for rows in (labels, labels + 500 * labels[:1])
    )
    assert (
        abs(baseline_model.probabilities - model_with_duplicates.probabilities).max()
        < 1e-9
    )
