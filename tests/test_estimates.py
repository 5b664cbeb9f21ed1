"""Check estimates against exact results, and Markov attribution against per-source linear solves."""

import itertools
import math

import numpy as np
import pytest

from leadlake.plans.journeys.markov import markov_attribution
from leadlake.plans.reports import estimates
from leadlake.statements import render_statement
from tests.support import data_dir, run_sql, collect_sorted_rows


@pytest.fixture(params=["odd", "shared"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def test_rolling_reach(spark, folder):
    approx = collect_sorted_rows(estimates.approx_rolling_reach(spark, folder))
    exact = collect_sorted_rows(
        run_sql(render_statement("exact_rolling_reach"), folder)
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row[3] for row in approx] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_source_overlap(spark, folder):
    approx = collect_sorted_rows(estimates.approx_source_overlap(spark, folder))
    exact = collect_sorted_rows(
        run_sql(render_statement("exact_source_overlap"), folder)
    )
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    for row, (_, _, union_size, intersection_size) in zip(approx, exact):
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.03 * union_size
        )


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_sketch_size(spark):
    submissions_df = spark.range(400_000).selectExpr(
        "if(id < 200000, 'a', 'b') AS source",
        "string(id % 350000) AS person",
        "timestamp_seconds(id % 20 * 86400) AS submitted_at_ts",
    )
    ((_, _, *overlap),) = collect_sorted_rows(
        estimates.estimate_overlap(submissions_df)
    )
    assert overlap == pytest.approx([350_000, 50_000], abs=0.03 * 350_000)
    reach = [
        row[3] for row in collect_sorted_rows(estimates.estimate_reach(submissions_df))
    ]
    assert reach == pytest.approx([10_000 * day for day in range(1, 21)] * 2, rel=0.03)


def test_completion_quantiles(spark, folder):
    approx = collect_sorted_rows(estimates.approx_completion_quantiles(spark, folder))
    exact = collect_sorted_rows(
        run_sql(render_statement("completion_durations"), folder)
    )
    assert [row[:2] for row in approx] == [
        (source, len(durations)) for source, durations in exact
    ]
    for (_, count, *quantiles), (_, durations) in zip(approx, exact):
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert quantile in durations[max(min_rank - 1, 0) : max_rank]


def test_markov_attribution(spark, folder):
    journeys = collect_sorted_rows(run_sql(render_statement("source_journeys"), folder))
    sources = sorted({source for path, _ in journeys for source in path})
    start, booked, lost = range(len(sources), len(sources) + 3)
    transition_counts = np.zeros((start + 1, lost + 1))
    for path, has_booked in journeys:
        states = [start, *map(sources.index, path), booked if has_booked else lost]
        for transition in itertools.pairwise(states):
            transition_counts[transition] += 1
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    def compute_booking_probability(*removed_states):
        transient_probs = transition_probs[:, :booked].copy()
        transient_probs[:, list(removed_states)] = 0
        return np.linalg.solve(
            np.eye(booked) - transient_probs, transition_probs[:, booked]
        )[start]

    probs_after_removal = np.array(
        [compute_booking_probability(state) for state in range(start)]
    )
    removal_effects = 1 - probs_after_removal / compute_booking_probability()
    actual_sources, *metrics = zip(
        *collect_sorted_rows(markov_attribution(spark, folder))
    )
    assert list(actual_sources) == sources
    assert np.array(metrics) == pytest.approx(
        np.array(
            [
                probs_after_removal,
                removal_effects,
                removal_effects / removal_effects.sum(),
            ]
        )
    )
