"""Path analysis of the sources across each person's submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from leadlake.operators.ordered import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    OrderedGroups,
    previous_non_null,
)
from leadlake.operators.people import SUBMISSION_ORDER
from leadlake.plans.inputs import load_identified_submissions


def source_journeys(submissions: DataFrame) -> OrderedGroups:
    """Return each person's submissions in order, with their ``source``."""
    touchpoints = submissions.select("person", "source", *SUBMISSION_ORDER)
    return OrderedGroups(touchpoints, ["person"], SUBMISSION_ORDER)


def count_paths(submissions: DataFrame) -> DataFrame:
    """Count people and submissions per path, collapsing consecutive duplicate sources.

    Duplicates are dropped and partial paths are built per slice, so the per-person aggregation
    only has to concatenate partial paths, even for a very long journey.
    """
    submitted_micros = F.unix_micros("submitted_at_ts")
    return (
        source_journeys(submissions)
        .scan(came_from=previous_non_null(F.col("source")))
        .withColumn("turn", F.nullif("source", "came_from"))
        .groupBy(SLICE_COLUMN, "person")
        .agg(
            F.expr(
                f"listagg(turn, ' > ') WITHIN GROUP (ORDER BY {POSITION_COLUMN}) AS piece"
            ),
            F.count("*").alias("steps"),
            F.min(submitted_micros).alias("began"),
            F.max(submitted_micros).alias("ended"),
        )
        .groupBy("person")
        .agg(
            F.expr(
                f"listagg(piece, ' > ') WITHIN GROUP (ORDER BY {SLICE_COLUMN}) AS path"
            ),
            F.sum("steps").alias("steps"),
            (
                (F.max("ended") - F.min("began"))
                / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
            ).alias("hours"),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("people"),
            F.sum("steps").alias("submissions"),
            F.avg("hours").alias("mean_span_hours"),
        )
    )


def source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lead journeys by source path.

    Returns one row per ``path``, such as "search > newsletter", with the number of people and
    submissions and the mean hours between a person's first and last submission.
    """
    return count_paths(load_identified_submissions(spark, data_dir))
