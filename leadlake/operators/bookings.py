"""Transformations for booked calls, which join to submissions only by email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_text
from leadlake.functions.times import time_bucket, add_seconds
from leadlake.operators.groups import latest_per_key
from leadlake.operators.joins import lookup_join


def with_invitee(bookings: DataFrame) -> DataFrame:
    """Add the ``person`` join key: the invitee's email, normalized as it is for submissions."""
    return bookings.withColumn("person", normalize_text("invitee_email"))


def get_latest_bookings(bookings: DataFrame) -> DataFrame:
    """Return the latest record for each booking, with its ``person`` join key."""
    return with_invitee(latest_per_key(bookings, ["booking_id"], ["updated_at"]))


def label_booked(
    submissions: DataFrame, bookings: DataFrame, window_seconds: int
) -> DataFrame:
    """Add ``booked``: whether the ``person`` booked within ``window_seconds`` after submitting.

    Timestamps are bucketed by the window length. Only the last booking in the submission's bucket
    and the first in the next bucket can affect the label, so each submission joins to at most one
    row instead of every booking.
    """
    booking_bounds = (
        bookings.select(
            "person", "booked_at", time_bucket("booked_at", window_seconds).alias("own")
        )
        .selectExpr("*", "explode(array(own, own - 1)) AS _period")
        .groupBy("person", "_period")
        .agg(
            F.expr("max(booked_at) FILTER (WHERE own = _period) AS last_here"),
            F.expr("min(booked_at) FILTER (WHERE own > _period) AS first_next"),
        )
    )
    submitted_at = F.col("submitted_at_ts")
    is_booked = (F.col("last_here") >= submitted_at) | (
        F.col("first_next") <= add_seconds(submitted_at, window_seconds)
    )
    bucketed = submissions.withColumn(
        "_period", time_bucket(submitted_at, window_seconds)
    )
    return lookup_join(bucketed, booking_bounds, ["person", "_period"]).select(
        *submissions.columns, is_booked.eqNullSafe(True).alias("booked")
    )
