"""Last-touch and multi-touch attribution of bookings to preceding submissions.

Joining bookings to submissions would produce a per-person Cartesian product, which explodes for a
frequent email address. Instead, both are unioned into one timeline per person, and an ordered scan
propagates the required values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.times import SECONDS_PER_HOUR, add_seconds, seconds_between
from leadlake.operators.bookings import get_latest_bookings
from leadlake.operators.ordered import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    OrderedGroups,
    next_non_null,
    previous_non_null,
    exclusive_running_sum,
)
from leadlake.plans.inputs import load_bookings, load_identified_submissions
from leadlake.sources.scratch import stage

LOOKBACK_HOURS = 720

# Event types, in tie-break order for equal timestamps. This makes both window bounds inclusive.
_WINDOW_OPENS, _SUBMITTED, _BOOKED = range(3)

# Credit is added and later subtracted in a running sum. Doubles would leave rounding errors.
_CREDIT_TYPE = "decimal(38, 24)"


def _build_timelines(
    submissions: DataFrame, booking_events: DataFrame
) -> OrderedGroups:
    submission_events = submissions.withColumnRenamed("submitted_at_ts", "at")
    events = booking_events.unionByName(
        submission_events.withColumn("kind", F.lit(_SUBMITTED)),
        allowMissingColumns=True,
    )
    return OrderedGroups(events, ["person"], ["at", "kind", "landing_id", "booking_id"])


def match_last_touch(submissions: DataFrame, bookings: DataFrame) -> DataFrame:
    """As-of join each booking to the person's latest submission at or before it, if any."""
    touch_columns = ("landing_id", "utm_source", "utm_campaign")
    booking_events = get_latest_bookings(bookings).selectExpr(
        "person", "booked_at AS at", f"{_BOOKED} AS kind", "booking_id", "status"
    )
    timelines = _build_timelines(
        submissions.select("person", "submitted_at_ts", *touch_columns), booking_events
    )
    touch_struct = F.when(F.col("kind") == _SUBMITTED, F.struct("at", *touch_columns))
    return (
        timelines.scan(touch=previous_non_null(touch_struct))
        .filter(F.col("kind") == _BOOKED)
        .select(
            "booking_id",
            "status",
            F.col("at").alias("booked_at"),
            *(f"touch.{name}" for name in touch_columns),
            seconds_between("touch.at", "at").alias("wait_seconds"),
        )
    )


def booking_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each booking to the same person's latest preceding submission.

    Returns one row per booking with its current status, the submission's landing id and campaign,
    and the seconds between the two. All but the booking fields are null if there is no match.
    """
    return match_last_touch(
        load_identified_submissions(spark, data_dir), load_bookings(spark, data_dir)
    )


def attribute_bookings(
    submissions: DataFrame, bookings: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Compute first-touch, last-touch and linear (even-split) booking credit per source.

    Each booking's lookback window is represented by a start and an end event on the timeline. The
    first scan counts the n submissions between them. The second adds 1/n at the start and subtracts
    it at the end, so the running sum at a submission is its credit from all windows that contain it.
    """
    window_bounds = F.stack(
        F.lit(2),
        *(
            F.lit(_WINDOW_OPENS),
            add_seconds("booked_at", -lookback_hours * SECONDS_PER_HOUR),
        ),
        *(F.lit(_BOOKED), F.col("booked_at")),
    )
    identified_bookings = get_latest_bookings(bookings).filter("person IS NOT NULL")
    timelines = _build_timelines(
        submissions.select("person", "submitted_at_ts", "landing_id", "source"),
        identified_bookings.select(
            "person", "booking_id", window_bounds.alias("kind", "at")
        ),
    )
    lookback_windows = stage(_summarize_lookback_windows(timelines))

    credit_per_touch = (1 / F.col("touches")).cast(_CREDIT_TYPE)
    credit_deltas = (
        timelines.rows.filter(F.col("kind") == _SUBMITTED)
        .select(
            "person",
            SLICE_COLUMN,
            POSITION_COLUMN,
            F.lit(0).cast(_CREDIT_TYPE).alias("change"),
            "source",
        )
        .union(
            lookback_windows.select("person", "opens.*", credit_per_touch, F.lit(None))
        )
        .union(
            lookback_windows.select(
                "person", "closes.*", -credit_per_touch, F.lit(None)
            )
        )
    )
    linear_credits = (
        timelines.scan(credit_deltas, credit=exclusive_running_sum(F.col("change")))
        .filter("source IS NOT NULL AND credit > 0")
        .select("source", "credit")
    )
    first_last_touches = lookback_windows.selectExpr(
        "stack(2, earliest, 'first', latest, 'last') AS (source, side)"
    )
    return (
        linear_credits.unionByName(first_last_touches, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("count_if(side = 'first') AS first_touch"),
            F.expr("count_if(side = 'last') AS last_touch"),
            F.expr("double(sum(credit)) AS even_credit"),
        )
    )


def _summarize_lookback_windows(timelines: OrderedGroups) -> DataFrame:
    """Return the touch count, first and last source, and window bounds per booking with touches."""
    source = F.col("source")
    position = F.struct(SLICE_COLUMN, POSITION_COLUMN)
    is_window_start = F.col("kind") == _WINDOW_OPENS
    is_window_end = F.col("kind") == _BOOKED
    return (
        timelines.scan(
            seen=exclusive_running_sum(source.isNotNull().cast("int")),
            before=previous_non_null(source),
            after=next_non_null(source),
        )
        .filter(is_window_start | is_window_end)
        .groupBy("person", "booking_id")
        .agg(
            (F.max("seen") - F.min("seen")).alias("touches"),
            F.max(F.when(is_window_start, F.col("after"))).alias("earliest"),
            F.max(F.when(is_window_end, F.col("before"))).alias("latest"),
            F.min(position).alias("opens"),
            F.max(position).alias("closes"),
        )
        .filter("touches > 0")
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bookings to sources using first-touch, last-touch and linear models.

    A booking's touches are the person's submissions in the 30-day lookback window. Returns one row
    per source with at least one touch. All three models allocate the same total credit.
    """
    return attribute_bookings(
        load_identified_submissions(spark, data_dir), load_bookings(spark, data_dir)
    )
