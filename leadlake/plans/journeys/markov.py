"""Markov chain attribution by removal effect, with sources as states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.bookings import with_invitee
from leadlake.operators.chains import compute_expected_visits
from leadlake.operators.groups import with_group_total
from leadlake.operators.ordered import POSITION_COLUMN, previous_non_null
from leadlake.plans.inputs import load_bookings, load_identified_submissions
from leadlake.plans.journeys.paths import source_journeys
from leadlake.sources.scratch import stage

# Source names are lowercase, so they cannot collide with these states.
START, BOOKED, LOST = "START", "BOOKED", "LOST"


def compute_transition_probabilities(
    submissions: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return the empirical probability (``weight``) of each ``origin`` to ``target`` transition."""
    journeys = source_journeys(submissions)
    source_transitions = journeys.scan(
        came_from=previous_non_null(F.col("source"))
    ).select(
        F.coalesce("came_from", F.lit(START)).alias("origin"),
        F.col("source").alias("target"),
    )
    booked_people = (
        with_invitee(bookings)
        .select("person", F.lit(BOOKED).alias("outcome"))
        .distinct()
    )
    terminal_transitions = (
        journeys.rows.groupBy("person")
        .agg(F.max_by("source", POSITION_COLUMN).alias("origin"))
        .join(booked_people, "person", "left")
        .select("origin", F.coalesce("outcome", F.lit(LOST)))
    )
    transition_counts = stage(
        source_transitions.union(terminal_transitions)
        .groupBy("origin", "target")
        .count()
    )
    return with_group_total(
        transition_counts, ["origin"], "count", "leaving"
    ).selectExpr("origin", "target", "count / leaving AS weight")


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each source's removal effect, treating journeys that reach it as lost.

    The chain is solved once rather than once per source. With N the matrix of expected visits, a
    journey reaches source s with probability N(start, s) / N(s, s). Removing s lowers the booking
    probability by that value times the probability of booking from s. Removing the start state
    loses all bookings, which gives the baseline probability.
    """
    expected_visits = compute_expected_visits(
        stage(transitions.filter(F.col("target") != LOST)), START, BOOKED
    )
    removal_losses = stage(
        expected_visits.selectExpr(
            "state", "from_start / from_itself * to_goal AS lost"
        )
    )
    source_losses = removal_losses.filter(~F.col("state").isin(START, BOOKED))
    baseline_probability = (
        removal_losses.filter(F.col("state") == START).select("lost").scalar()
    )
    return source_losses.select(
        F.col("state").alias("source"),
        F.greatest(baseline_probability - F.col("lost"), F.lit(0.0)).alias(
            "probability_without"
        ),
        F.try_divide("lost", baseline_probability).alias("removal_effect"),
        F.try_divide("lost", source_losses.agg(F.sum("lost")).scalar()).alias(
            "credit_share"
        ),
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bookings to sources by how many would be lost if each source were removed.

    A person's journey runs from the start state through the sources of their submissions, and ends
    as booked or lost. Returns one row per source: the booking probability without it, the share of
    bookings lost (``removal_effect``), and that effect normalized across all sources.
    """
    submissions = load_identified_submissions(spark, data_dir)
    bookings = load_bookings(spark, data_dir)
    return compute_removal_effects(
        compute_transition_probabilities(submissions, bookings)
    )
