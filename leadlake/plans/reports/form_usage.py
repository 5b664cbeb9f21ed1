"""Form drop-off and completion reports, built from bronze responses to include unfinished visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import parse_answers
from leadlake.functions.links import parse_metadata
from leadlake.functions.text import null_if_empty, coalesce_unknown
from leadlake.functions.times import parse_instant, seconds_between
from leadlake.operators.groups import latest_per_key
from leadlake.operators.quantiles import exact_quantiles
from leadlake.plans.inputs import load_responses
from leadlake.schemas import make_struct, make_string_struct
from leadlake.sources.scratch import stage

_VISIT_ORDER = ("ingested_at", "submitted_at", "landed_at", "metadata", "answers")


def get_latest_visits(responses: DataFrame) -> DataFrame:
    """Return the latest ingested record for each visit, with an ``is_finished`` flag."""
    order_by = [name for name in _VISIT_ORDER if name in responses.columns]
    visits = latest_per_key(
        responses.filter("landing_id IS NOT NULL"), ["landing_id"], order_by
    )
    return visits.withColumn("is_finished", null_if_empty("submitted_at").isNotNull())


def count_dropoff(responses: DataFrame) -> DataFrame:
    """Count the visits that reached each question and those that dropped off after it."""
    answers = parse_answers(
        F.col("answers"), make_struct(field=make_string_struct("ref"))
    )
    return (
        get_latest_visits(responses)
        .select("is_finished", F.array_compact(answers["field"]["ref"]).alias("refs"))
        .selectExpr(
            "if(is_finished, null, try_element_at(refs, -1)) AS stopped_at", "refs"
        )
        .selectExpr("stopped_at", "explode(array_distinct(refs)) AS question_ref")
        .groupBy("question_ref")
        .agg(
            F.expr("count(*) AS reached"),
            F.expr("count_if(question_ref = stopped_at) AS stopped"),
        )
        .selectExpr("*", "stopped / reached AS stop_rate")
    )


def question_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions after which people abandon the form.

    Returns one row per question ref, with the visits that ``reached`` it and the unfinished visits
    that ``stopped`` there. Visits are deduplicated to their latest ingested record.
    """
    return count_dropoff(load_responses(spark, data_dir))


def compare_devices(responses: DataFrame) -> DataFrame:
    """Compute the completion rate and exact duration quantiles per platform and browser."""
    device_cols = ["platform", "browser"]
    duration = seconds_between(
        parse_instant(F.col("landed_at")), parse_instant(F.col("submitted_at"))
    )
    # Drop the answers: they are most of the data and only break ties between otherwise equal rows.
    histogram = stage(
        get_latest_visits(responses.drop("answers"))
        .withColumns(
            {
                "request": parse_metadata(F.col("metadata"), *device_cols),
                "took": duration,
            }
        )
        .groupBy(
            *(coalesce_unknown(f"request.{name}").alias(name) for name in device_cols),
            F.expr("if(took >= 0, took, null) AS seconds"),
        )
        .agg(F.count("*").alias("visits"), F.count_if("is_finished").alias("finished"))
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    return (
        histogram.groupBy(*device_cols)
        .agg(F.sum("visits").alias("visits"), F.sum("finished").alias("finished"))
        .selectExpr("*", "finished / visits AS completion_rate")
        .join(
            exact_quantiles(histogram, device_cols, "seconds", "visits", quantiles),
            device_cols,
            "left",
        )
    )


def completion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completion rate and time to complete across platforms and browsers.

    Returns one row per platform and browser in the request metadata, with total and finished visit
    counts and the exact median and 90th percentile of the completion time in seconds.
    """
    return compare_devices(load_responses(spark, data_dir))
