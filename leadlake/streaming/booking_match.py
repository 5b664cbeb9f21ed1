"""Streaming join of leads to bookings.

A stream-stream outer join emits an unmatched lead only after the watermark has passed, and then
drops late bookings. This job instead writes each lead immediately, with null booking columns if it
has no match yet, and replaces its rows when a booking arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.text import normalize_text
from leadlake.functions.times import SECONDS_PER_HOUR, time_bucket, add_seconds
from leadlake.operators.bookings import label_booked, with_invitee
from leadlake.operators.joins import lookup_join, many_to_many_join
from leadlake.operators.silver import get_answered_submissions
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder, staged
from leadlake.sources.tables import stream_table
from leadlake.streaming.runner import (
    deduplicate_stream,
    period_partition_filter,
    start_stateful_stream,
)

MATCH_WINDOW_SECONDS = 72 * SECONDS_PER_HOUR

_LEAD_COLUMNS = ["landing_id", "submitted_at_ts", "person"]
_MATCH_SCHEMA = (
    "landing_id STRING, submitted_at_ts TIMESTAMP, person STRING, "
    "booking_id LONG, booked_at TIMESTAMP"
)

# Events are bucketed into periods the length of the match window, so a lead only needs to be
# joined to bookings in its own period and the next.
_JOIN_KEYS = ["person", "period"]


def match_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of matched and unmatched leads maintained by ``start_booking_match``."""
    return LayeredTable(spark, f"{folder}/matches", _LEAD_COLUMNS, _MATCH_SCHEMA)


def _build_bucketed_events(responses: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union leads and bookings by period, replicating each booking into the previous period."""
    leads = get_answered_submissions(responses, "email").withColumn(
        "person", normalize_text("email")
    )
    leads = leads.select(
        *_LEAD_COLUMNS,
        time_bucket("submitted_at_ts", MATCH_WINDOW_SECONDS).alias("period"),
    )
    period = time_bucket("booked_at", MATCH_WINDOW_SECONDS)
    booking_events = with_invitee(bookings).select(
        "person",
        "booking_id",
        "booked_at",
        F.explode(F.array(period - 1, period)).alias("period"),
    )
    return leads.dropna().unionByName(booking_events.dropna(), allowMissingColumns=True)


def _match_leads_to_bookings(events: DataFrame) -> DataFrame:
    leads = events.filter("booking_id IS NULL").select(*_LEAD_COLUMNS, "period")
    bookings = events.filter("booking_id IS NOT NULL").select(
        *_JOIN_KEYS, "booking_id", "booked_at"
    )
    submitted_at = F.col("submitted_at_ts")
    within_window = F.col("booked_at").between(
        submitted_at, add_seconds(submitted_at, MATCH_WINDOW_SECONDS)
    )
    matched = many_to_many_join(leads, bookings, _JOIN_KEYS, within_window).drop(
        "period"
    )
    unmatched = (
        label_booked(leads, bookings, MATCH_WINDOW_SECONDS)
        .filter("NOT booked")
        .select(*_LEAD_COLUMNS)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def start_booking_match(
    responses: DataFrame, bookings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that left-joins each lead to the bookings made within the next three days."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table = LayeredTable(
            batch_df.sparkSession, f"{folder}/events", partition_by=["period"]
        )
        events_table.add(batch_df, batch_id)
        candidates = events_table.read(
            period_partition_filter(batch_df, F.col("period"))
        )
        with staged(
            lookup_join(
                candidates,
                batch_df.select(*_JOIN_KEYS).distinct(),
                _JOIN_KEYS,
                "left_semi",
            )
        ) as affected:
            match_table(batch_df.sparkSession, folder).add(
                _match_leads_to_bookings(affected), batch_id
            )

    events = deduplicate_stream(_build_bucketed_events(responses, bookings))
    return start_stateful_stream(events, write_batch, folder, every)


def stream_booking_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the submission and booking streams, and return matched and unmatched leads.

    Returns one row per submission and call booked by the same person within three days. Submissions
    with no such booking get one row with null booking columns; these are the leads to follow up.
    """
    folder = new_scratch_folder(spark, "match-stream")
    responses = stream_table(spark, data_dir, "bronze_responses")
    bookings = stream_table(spark, data_dir, "call_bookings")
    start_booking_match(responses, bookings, folder).awaitTermination()
    return match_table(spark, folder).read()
