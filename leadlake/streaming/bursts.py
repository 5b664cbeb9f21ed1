"""Detect bursts of submissions from a single network, which indicate bots or shared devices.

Spark's session windows need a watermark to close a session, and shuffle all of a network's events
to one task. This job instead pre-aggregates events into time slots the length of the session gap.
A session boundary cannot fall inside a slot, so sessions can be built from slots, and even a bot
produces at most 48 slots per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.json_text import prevent_pushdown
from leadlake.functions.links import extract_metadata_field
from leadlake.functions.times import (
    SECONDS_PER_DAY,
    parse_instant,
    time_bucket,
    add_seconds,
    seconds_between,
)
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import stream_table
from leadlake.streaming.runner import (
    deduplicate_stream,
    period_partition_filter,
    start_stateful_stream,
)

SESSION_GAP_SECONDS = 30 * 60
MIN_BURST_SIZE = 3

# A session below the burst threshold lies entirely within this radius of any event that extends it.
_SEARCH_RADIUS_SECONDS = (MIN_BURST_SIZE - 1) * SESSION_GAP_SECONDS

_SPAN_SCHEMA = (
    "network_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, submissions LONG"
)


def burst_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of bursts maintained by ``start_network_bursts``."""
    return LayeredTable(spark, f"{folder}/bursts", ["network_id"], _SPAN_SCHEMA)


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return (
        spans.groupBy("network_id", group_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("submissions").alias("submissions"),
        )
        .drop(group_col)
    )


def _aggregate_time_slots(events: DataFrame) -> DataFrame:
    spans = events.selectExpr(
        "network_id", "at AS first_at", "at AS last_at", "1 AS submissions"
    )
    slots = _merge_spans(
        spans.withColumn("slot", time_bucket("first_at", SESSION_GAP_SECONDS)), "slot"
    )
    return slots.withColumn("day", time_bucket("first_at", SECONDS_PER_DAY))


def _nearby_days_filter(events: DataFrame) -> Column:
    day_bounds = [
        time_bucket(add_seconds("at", sign * _SEARCH_RADIUS_SECONDS), SECONDS_PER_DAY)
        for sign in (-1, 1)
    ]
    days = events.select(F.explode(F.sequence(*day_bounds)).alias("day"))
    return period_partition_filter(days, F.col("day"))


def _sessionize(
    bursts: DataFrame, old_slots: DataFrame, new_slots: DataFrame
) -> DataFrame:
    """Merge bursts and slots into sessions, without double-counting old slots inside a burst."""
    spans = (
        old_slots.withColumn("kind", F.lit("old"))
        .union(new_slots.withColumn("kind", F.lit("new")))
        .unionByName(
            bursts.withColumn("kind", F.lit("burst")), allowMissingColumns=True
        )
    )
    network_window = Window.partitionBy("network_id").orderBy("first_at", "kind")
    preceding_rows = network_window.rowsBetween(Window.unboundedPreceding, -1)
    last_burst_end = F.max(F.when(F.col("kind") == "burst", F.col("last_at"))).over(
        preceding_rows
    )
    is_already_counted = (F.col("kind") == "old") & (
        F.col("first_at") <= last_burst_end
    )
    flagged = spans.withColumns(
        {
            "submissions": F.when(is_already_counted, 0).otherwise(
                F.col("submissions")
            ),
            "opens": seconds_between(F.max("last_at").over(preceding_rows), "first_at")
            > SESSION_GAP_SECONDS,
        }
    )
    return _merge_spans(
        flagged.withColumn("session", F.count_if("opens").over(network_window)),
        "session",
    )


def start_network_bursts(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each network's sessions of ``MIN_BURST_SIZE`` or more submissions.

    Each batch is merged with the stored bursts for its networks and the slots from the days around
    its events. A late event can therefore merge two sessions, and other day partitions are pruned.
    """
    event = F.struct(
        extract_metadata_field(F.col("metadata"), "network_id").alias("network_id"),
        parse_instant(F.col("submitted_at")).alias("at"),
    )
    events = responses.withColumn("event", prevent_pushdown(event)).select(
        "landing_id", "event.*"
    )
    events = events.filter("network_id != '' AND at IS NOT NULL")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts = burst_table(batch_df.sparkSession, folder)
        slots = LayeredTable(
            batch_df.sparkSession,
            f"{folder}/slots",
            schema=f"{_SPAN_SCHEMA}, day LONG",
            partition_by=["day"],
        )
        nearby_slots = slots.read(_nearby_days_filter(batch_df))
        network_ids = batch_df.select("network_id").distinct()
        affected_dfs = [
            df.join(network_ids, "network_id", "left_semi")
            for df in (bursts.read(), nearby_slots)
        ]
        sessions = _sessionize(*affected_dfs, _aggregate_time_slots(batch_df))
        # Write bursts first so that a replayed batch never counts its own slots as old slots.
        bursts.add(sessions.filter(F.col("submissions") >= MIN_BURST_SIZE), batch_id)
        slots.add(_aggregate_time_slots(batch_df), batch_id)

    return start_stateful_stream(deduplicate_stream(events), write_batch, folder, every)


def stream_network_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in the response stream, and return them.

    Returns one row per session of three or more submissions from one network with no gap longer
    than 30 minutes, including its first and last timestamps.
    """
    folder = new_scratch_folder(spark, "burst-stream")
    responses = stream_table(spark, data_dir, "bronze_responses")
    start_network_bursts(responses, folder).awaitTermination()
    return burst_table(spark, folder).read()
