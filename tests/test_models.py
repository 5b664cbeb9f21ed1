"""Test model accuracy on holdout data and model behavior on edge cases."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.plans.inputs import (
    load_answers,
    load_bookings,
    load_finished_submissions,
    load_identified_submissions,
)
from leadlake.plans.models import budget, forecast, propensity, segments, topics
from leadlake.plans.models.training import TRAIN_UNTIL
from leadlake.schemas import SILVER_ANSWERS
from leadlake.statements import render_statement
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    run_sql,
    collect_sorted_rows,
    parse_utc,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_propensity_auc_exceeds_threshold(spark):
    scored_pdf = to_pandas(propensity.booking_propensity(spark, data_dir("sf0.1")))
    num_positives = scored_pdf.booked.sum()
    num_negatives = (~scored_pdf.booked).sum()
    positive_ranks = scored_pdf.score.rank()[scored_pdf.booked]
    auc = (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
    assert auc > 0.68


def test_edge_case_leads_are_labelled_and_scored_by_saved_model(
    spark, odd_dir, tmp_path
):
    submissions_df = load_identified_submissions(
        spark, odd_dir, *propensity.FEATURE_QUESTIONS
    )
    model_dir = f"{tmp_path}/model"
    scored_df = propensity.backtest_propensity(
        submissions_df, load_bookings(spark, odd_dir), model_dir
    )
    assert_same_rows(
        scored_df.drop("score"), run_sql(render_statement("booking_labels"), odd_dir)
    )
    assert all(0 <= score <= 1 for _, _, score in collect_sorted_rows(scored_df))
    # These rows have no label, so matching scores rule out label leakage.
    holdout_df = submissions_df.where(F.col("submitted_at_ts") >= TRAIN_UNTIL)
    rescored_df = propensity.score_propensity(holdout_df, model_dir)
    assert_same_rows(
        rescored_df.select("landing_id", "score"), scored_df.drop("booked")
    )


def test_budget_estimates_beat_median_baseline(spark):
    estimates_pdf = to_pandas(
        budget.budget_estimate(spark, data_dir("sf0.01"))
    ).dropna()
    log_budgets = np.log(estimates_pdf.stated_budget)
    log_mae = (np.log(estimates_pdf.estimated_budget) - log_budgets).abs().mean()
    assert (
        len(estimates_pdf) > 200
        and log_mae < 0.7 * (log_budgets - log_budgets.median()).abs().mean()
    )


def test_budget_estimates_have_no_target_leakage(spark, odd_dir):
    answers_df = load_answers(spark, odd_dir)
    submissions_df = load_finished_submissions(spark, odd_dir)
    estimates_df = budget.estimate_budgets(answers_df, submissions_df).drop(
        "stated_budget"
    )
    holdout_ids, amounts = zip(*collect_sorted_rows(estimates_df))
    assert (
        len(holdout_ids)
        == submissions_df.where(F.col("submitted_at_ts") >= TRAIN_UNTIL).count()
    )
    assert min(amounts) > 0
    is_holdout_budget = F.col("landing_id").isin(*holdout_ids) & (
        F.col("question_ref") == "q15_budget"
    )
    masked_estimates_df = budget.estimate_budgets(
        answers_df.where(~is_holdout_budget.eqNullSafe(True)), submissions_df
    )
    assert [
        amount for _, _, amount in collect_sorted_rows(masked_estimates_df)
    ] == pytest.approx(amounts)


def test_segments_are_compact_and_ordered_by_budget(spark):
    leads_pdf = to_pandas(segments.lead_segments(spark, data_dir("sf0.01")))
    log_features = np.log(leads_pdf[["budget", "hours"]].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assignments = leads_pdf.segment.to_numpy() - 1
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (squared_distances.argmin(axis=1) == assignments).mean() > 0.95
    assert ((points - centroids[assignments]) ** 2).sum() < 0.4 * (points**2).sum()


@pytest.mark.parametrize("budgets", [[100], [1, 10, 100, 1000, 10000]])
def test_few_distinct_points_each_get_their_own_segment(spark, budgets):
    budget_answers = [
        *map(str, budgets),
        *[str(budgets[0])] * 50,
        "0",
        "-1",
        "ask",
        None,
    ]
    rows = [
        (str(key), None, "q15_budget", None, value)
        for key, value in enumerate(budget_answers)
    ]
    rows += [
        (str(key), None, "q22_hours", None, "7") for key in range(len(budget_answers))
    ]
    segments_df = segments.segment_leads(make_df(spark, rows, SILVER_ANSWERS)).select(
        "budget", "segment"
    )
    assert collect_sorted_rows(segments_df.distinct()) == [
        (amount, n) for n, amount in enumerate(budgets, 1)
    ]


def test_all_segments_are_used_despite_skew_and_extreme_outlier(spark):
    budget_answers = ["100"] * 500 + ["101", "102", "103", "104", "1e300"]
    rows = [
        (str(key), None, "q15_budget", None, value)
        for key, value in enumerate(budget_answers)
    ]
    rows += [
        (str(key), None, "q22_hours", None, "7") for key in range(len(budget_answers))
    ]
    segments_df = segments.segment_leads(make_df(spark, rows, SILVER_ANSWERS)).select(
        "budget", "segment"
    )
    segment_ids = [
        segment for _, segment in collect_sorted_rows(segments_df.distinct())
    ]
    assert (
        len(segment_ids) == 6
        and segment_ids == sorted(segment_ids)
        and set(segment_ids) == {1, 2, 3, 4, 5}
    )


def test_forecast_beats_per_source_mean_baseline(spark):
    input_dir = data_dir("sf0.1")
    forecast_pdf = to_pandas(forecast.submission_forecast(spark, input_dir))
    daily_pdf = run_sql(render_statement("daily_source_counts"), input_dir).to_pandas()
    is_holdout = daily_pdf.submitted_date > daily_pdf.submitted_date.max() - timedelta(
        days=14
    )
    source_means = daily_pdf[~is_holdout].groupby("source").submissions.mean()
    holdout_pdf = daily_pdf[
        is_holdout & (daily_pdf.source.map(source_means) > 0)
    ].merge(forecast_pdf, how="outer")
    assert (holdout_pdf.actual == holdout_pdf.submissions).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    baseline_error = (
        (forecast_pdf.source.map(source_means) - forecast_pdf.actual).abs().sum()
    )
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() < 0.9 * baseline_error


def test_forecast_follows_trend_despite_spike_and_outage(spark):
    counts = [20 + day for day in range(70)] + [1] * 14
    counts[30], counts[50] = 400, 0
    start_ts = parse_utc("2025-03-03")
    rows = [
        ("a", start_ts + timedelta(days=day))
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    rows.append(("only held out", start_ts + timedelta(days=80)))
    submissions_df = make_df(spark, rows, "source string, submitted_at_ts timestamp")
    predictions = [
        row[3]
        for row in collect_sorted_rows(forecast.backtest_forecast(submissions_df))
    ]
    assert predictions == pytest.approx([20 + day for day in range(70, 84)], rel=0.1)


def test_recovers_synthetic_topics(spark, tmp_path):
    topic_keywords = [
        "salary raise offer bonus promotion contract",
        "founder pitch launch customers brand funding",
        "stress sleep balance burnout family rest",
        "exam degree thesis course campus tutor",
    ]
    rng = random.Random(1)
    true_topics = {str(i): rng.choice([0, 0, 1, 2, 3]) for i in range(600)}
    templates = ["I want help with {} and {}.", "Mostly {}, a bit of {}!", "{}? {}?"]
    goals = {
        key: rng.choice(templates).format(
            *rng.sample(topic_keywords[true_topic].split(), 2)
        )
        for key, true_topic in true_topics.items()
    }
    goals |= {"blank": " ", "missing": None, "wordless": "?!"}
    rows = [(key, None, "q20_goal", "text", goal) for key, goal in goals.items()]
    topics_df = topics.goal_topics(
        spark, write_tables(tmp_path, form_answers=rows + rows[:50])
    )
    predicted_topics = dict(
        collect_sorted_rows(topics_df.select("landing_id", "topic"))
    )
    assert (
        predicted_topics.pop("wordless") is None
        and predicted_topics.keys() == true_topics.keys()
    )
    pair_counts = Counter(
        (true_topics[key], topic) for key, topic in predicted_topics.items()
    )
    assert (
        len(pair_counts) == len(set(predicted_topics.values())) == len(topic_keywords)
        and (0, 1) in pair_counts
    )


@pytest.mark.parametrize("themes, words, stray_share", [(8, 250, 0.0), (30, 10, 0.1)])
def test_vocabulary_size_and_topic_count_are_not_capped(
    spark, tmp_path, themes, words, stray_share
):
    rng = random.Random(1)
    vocabulary = [
        ["".join(rng.choices("bcdfgklm", k=12)) for _ in range(words)]
        for _ in range(themes)
    ]
    true_topics = {str(i): rng.randrange(themes) for i in range(20_000)}

    def generate_goal(true_topic):
        noise_words = rng.sample(rng.choice(vocabulary), rng.random() < stray_share)
        return " and ".join(rng.sample(vocabulary[true_topic], 3) + noise_words)

    goals = {key: generate_goal(true_topic) for key, true_topic in true_topics.items()}
    goals |= {"rare": f"unheard {vocabulary[0][0]}", "alone": "singular"}
    rows = [(key, None, "q20_goal", "text", text) for key, text in goals.items()]
    topics_df = topics.goal_topics(spark, write_tables(tmp_path, form_answers=rows))
    predicted_topics = dict(
        collect_sorted_rows(topics_df.select("landing_id", "topic"))
    )
    assert predicted_topics.pop("alone") == themes + 1
    pairs = {
        (true_topic, predicted_topics[key])
        for key, true_topic in (true_topics | {"rare": 0}).items()
    }
    assert len(pairs) == themes and {topic for _, topic in pairs} == set(
        range(1, themes + 1)
    )


def test_all_goals_with_tokens_get_a_topic_and_few_topics_dominate(spark):
    input_dir = data_dir("sf0.1")
    tokenized_df = topics.tokenize_goals(load_answers(spark, input_dir)).where(
        "size(words) > 0"
    )
    topics_df = topics.goal_topics(spark, input_dir).join(tokenized_df, "landing_id")
    topic_sizes = Counter(
        words for (words,) in collect_sorted_rows(topics_df.select("topic_words"))
    )
    assert None not in topic_sizes
    dominant_sizes = [
        size for size in topic_sizes.values() if size > 0.1 * topic_sizes.total()
    ]
    assert (
        len(dominant_sizes) == 6 and sum(dominant_sizes) > 0.9 * topic_sizes.total()
    ), topic_sizes
