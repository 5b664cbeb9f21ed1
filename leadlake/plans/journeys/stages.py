"""End-of-day snapshots of the number of people in each sales stage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.times import utc_date
from leadlake.operators.bookings import with_invitee
from leadlake.operators.joins import lookup_join
from leadlake.plans.inputs import load_bookings, load_identified_submissions
from leadlake.sources.scratch import new_scratch_folder, stage
from leadlake.sources.tables import write_parquet

FIRST_STAGE = "submitted"


def _compute_daily_stages(submissions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each person's end-of-day ``stage`` on days of first submission or a booking update."""
    first_submissions = stage(
        submissions.groupBy("person").agg(F.min("submitted_at_ts").alias("first_at"))
    )
    booking_updates = (
        lookup_join(
            with_invitee(bookings),
            first_submissions,
            ["person"],
            "inner",
            spread_by=["booking_id"],
        )
        .filter("updated_at >= first_at")
        .selectExpr("person", "updated_at AS at", "status AS stage", "booking_id")
    )
    # A first submission has a null booking id, so it sorts before an update at the same timestamp.
    events = booking_updates.union(
        first_submissions.select("*", F.lit(FIRST_STAGE), F.lit(None))
    )
    return events.groupBy("person", utc_date("at").alias("day")).agg(
        F.max_by("stage", F.struct("at", "booking_id")).alias("stage")
    )


def count_stages(submissions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the headcount, entries, exits and mean days in stage per date and stage.

    To avoid a row for every person on every date, only stage transitions are counted and the rest
    is derived from running sums over the date range. A person has at most one row per day, which
    bounds the window partitions.
    """
    person_window = Window.partitionBy("person").orderBy("day")
    preceding_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_transitions = stage(
        _compute_daily_stages(submissions, bookings)
        .withColumn("before", F.lag("stage").over(person_window))
        .withColumn("moved", F.expr("bigint(NOT stage <=> before)"))
        .withColumn(
            "since", F.max(F.expr("if(moved = 1, day, null)")).over(preceding_window)
        )
        .selectExpr(
            "day AS snapshot_date",
            """stack(2, stage, moved, 0L, day, before, 0L, moved, since)
                AS (stage, entered, exited, entry)""",
        )
        .filter("stage IS NOT NULL")
        .groupBy("snapshot_date", "stage")
        .agg(
            F.expr("sum(entered) AS entered"),
            F.expr("sum(exited) AS exited"),
            F.expr("sum((entered - exited) * unix_date(entry)) AS entry_days"),
        )
    )
    date_range = daily_transitions.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    ).scalar()
    stages = daily_transitions.select("stage").distinct().withColumn("span", date_range)
    cumulative_window = Window.partitionBy("stage").orderBy("snapshot_date")
    total_days_in_stage = F.col("people") * F.unix_date("snapshot_date") - F.sum(
        "entry_days"
    ).over(cumulative_window)
    return (
        stages.select(F.explode("span").alias("snapshot_date"), "stage")
        .join(daily_transitions, ["snapshot_date", "stage"], "left")
        .fillna(0)
        .withColumn(
            "people", F.sum(F.col("entered") - F.col("exited")).over(cumulative_window)
        )
        .withColumn("mean_days_in_stage", F.try_divide(total_days_in_stage, "people"))
        .select(
            "snapshot_date",
            "stage",
            "people",
            "entered",
            "exited",
            "mean_days_in_stage",
        )
    )


def lead_stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily snapshots of the sales stages to Parquet.

    A person's stage is ``submitted`` from their first submission, and then the status of their
    latest booking update. Returns one row per UTC date and stage, with the end-of-day headcount,
    the number who entered and exited, and the mean days its current members have spent in it.
    """
    snapshots = count_stages(
        load_identified_submissions(spark, data_dir), load_bookings(spark, data_dir)
    )
    return write_parquet(snapshots, new_scratch_folder(spark, "stage-snapshots"))
