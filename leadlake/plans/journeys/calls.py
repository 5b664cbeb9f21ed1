"""Outcomes of booked calls and cost per booking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_campaign_tag
from leadlake.functions.times import days_between
from leadlake.operators.bookings import get_latest_bookings
from leadlake.operators.spend import get_latest_spend
from leadlake.plans.inputs import (
    load_ad_spend,
    load_bookings,
    load_identified_submissions,
)
from leadlake.plans.journeys.touches import match_last_touch

OUTCOMES = ("cancelled", "attended", "no_show")


def count_outcomes(bookings: DataFrame) -> DataFrame:
    """Count bookings by current status, grouped by the number of whole days booked in advance."""
    return (
        get_latest_bookings(bookings)
        .groupBy(days_between("booked_at", "call_at").alias("days_ahead"))
        .agg(
            F.count("*").alias("bookings"),
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in OUTCOMES
            ),
        )
        .selectExpr(
            "*", f"try_divide(attended, {' + '.join(OUTCOMES)}) AS attendance_rate"
        )
    )


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether calls booked further in advance are missed more often.

    Returns one row per number of days from booking to appointment. ``attendance_rate`` is the
    attended share of calls that have an outcome; upcoming calls only count toward ``bookings``.
    """
    return count_outcomes(load_bookings(spark, data_dir))


def compute_cost_per_booking(ad_spend: DataFrame, last_touches: DataFrame) -> DataFrame:
    """Compute cost per booking by source and campaign, as attributed by ``match_last_touch``."""
    utm_columns = [
        normalize_campaign_tag(f"utm_{name}").alias(name)
        for name in ("source", "campaign")
    ]
    attributed_bookings = last_touches.filter("landing_id IS NOT NULL").select(
        *utm_columns, "booking_id", "status"
    )
    return (
        get_latest_spend(ad_spend)
        .select(*utm_columns, "spend")
        .unionByName(attributed_bookings, allowMissingColumns=True)
        .groupBy("source", "campaign")
        .agg(
            F.zeroifnull(F.sum("spend")).alias("spend"),
            F.count("booking_id").alias("bookings"),
            F.count_if(F.col("status") == "attended").alias("attended"),
        )
        .selectExpr(
            "*",
            "try_divide(double(spend), bookings) AS cost_per_booking",
            "try_divide(double(spend), attended) AS cost_per_attended",
        )
    )


def campaign_booking_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's cost per booked call and per attended call.

    A low cost per submission is misleading if submissions do not convert to bookings. Returns one
    row per source and campaign that has spend or bookings, with each booking attributed to the last
    submission before it.
    """
    last_touches = match_last_touch(
        load_identified_submissions(spark, data_dir), load_bookings(spark, data_dir)
    )
    return compute_cost_per_booking(load_ad_spend(spark, data_dir), last_touches)
