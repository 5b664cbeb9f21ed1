"""Booking conversion funnel and time-to-booking analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.times import days_between
from leadlake.operators.bookings import get_latest_bookings, with_invitee
from leadlake.operators.joins import lookup_join
from leadlake.operators.people import get_person_visits
from leadlake.plans.inputs import (
    load_answers,
    load_bookings,
    load_identified_submissions,
    load_submissions,
)
from leadlake.sources.scratch import stage


def count_funnel(visits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count people who started, finished, booked and attended, grouped by first-visit source.

    Only the latest booking is needed to tell whether a person booked after finishing, so both
    sides are aggregated to one row per person before the join.
    """
    people = visits.groupBy("person").agg(
        F.expr(
            "min_by(source, (landed_at_ts IS NULL, landed_at_ts, landing_id)) AS source"
        ),
        F.expr("min(submitted_at_ts) AS finished_at"),
    )
    last_booking_times = (
        get_latest_bookings(bookings)
        .groupBy("person")
        .agg(
            F.expr("max(booked_at) AS last_booked"),
            F.expr(
                "max(booked_at) FILTER (WHERE status = 'attended') AS last_attended"
            ),
        )
    )
    return (
        people.join(last_booking_times, "person", "left")
        .groupBy("source")
        .agg(
            F.expr("count(*) AS started"),
            F.expr("count(finished_at) AS finished"),
            F.expr("count_if(last_booked >= finished_at) AS booked"),
            F.expr("count_if(last_attended >= finished_at) AS attended"),
        )
        .selectExpr("*", "attended / started AS conversion_rate")
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people at each step of the sales funnel, grouped by first-visit source.

    Returns one row per source, with the number of people who started the form, finished it, booked
    a call afterwards and attended one. ``conversion_rate`` is ``attended / started``.
    """
    visits = get_person_visits(
        load_answers(spark, data_dir), load_submissions(spark, data_dir)
    )
    return count_funnel(visits, load_bookings(spark, data_dir))


def estimate_booking_survival(submissions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unbooked share, by days since first submission.

    People without a booking are right-censored at the latest booking time in the dataset.
    """
    first_submissions = stage(
        submissions.groupBy("person").agg(F.min("submitted_at_ts").alias("start"))
    )
    first_bookings = (
        lookup_join(
            with_invitee(bookings).select("person", "booked_at"),
            first_submissions,
            ["person"],
            "inner",
        )
        .filter("booked_at >= start")
        .groupBy("person")
        .agg(F.min("booked_at").alias("first_booked"))
    )
    observation_end = F.coalesce(
        "first_booked", F.greatest("start", bookings.agg(F.max("booked_at")).scalar())
    )
    duration_counts = (
        first_submissions.join(first_bookings, "person", "left")
        .withColumn("days", days_between("start", observation_end))
        .groupBy("days")
        .agg(F.count("*").alias("ended"), F.count("first_booked").alias("booked"))
    )
    # The data is aggregated to one row per day, so these unpartitioned windows stay small.
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("days")))
    survival_probability = F.product(F.expr("1 - booked / at_risk")).over(
        Window.orderBy("days")
    )
    return duration_counts.select(
        "days", at_risk.alias("at_risk"), "booked", F.expr("ended - booked AS censored")
    ).withColumn("unbooked_share", survival_probability)


def time_to_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly leads book a call, treating those who have not booked as censored.

    Returns one row per duration, in whole days since a person's first submission, at which someone
    booked or was censored. ``unbooked_share`` is the Kaplan-Meier estimate of the share still
    without a booking.
    """
    return estimate_booking_survival(
        load_identified_submissions(spark, data_dir), load_bookings(spark, data_dir)
    )
