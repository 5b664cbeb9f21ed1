"""Per-person profiles and answer history, aggregated across submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import QUESTION_REFS
from leadlake.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    previous_non_null,
    exclusive_running_sum,
)
from leadlake.operators.people import SUBMISSION_ORDER
from leadlake.plans.inputs import load_identified_submissions
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import write_parquet

PROFILE_QUESTIONS = (
    "name",
    "phone",
    "city",
    "employment_status",
    "annual_income",
    "available_funding",
)
TRACKED_QUESTIONS = ("employment_status", "annual_income")


def build_profiles(submissions: DataFrame) -> DataFrame:
    """Return one row per person with the latest non-empty value of each field."""

    def order_if_non_empty(name: str) -> Column:
        return F.when(F.col(name) != "", F.col("order"))

    return (
        submissions.withColumn("order", F.struct(*SUBMISSION_ORDER))
        .groupBy("person")
        .agg(
            F.count("*").alias("submissions"),
            F.min("submitted_at_ts").alias("first_at"),
            F.max("submitted_at_ts").alias("last_at"),
            *(
                F.max_by(name, order_if_non_empty(name)).alias(name)
                for name in PROFILE_QUESTIONS
            ),
            F.min_by("utm_source", order_if_non_empty("utm_source")).alias(
                "first_source"
            ),
            F.max_by("utm_source", order_if_non_empty("utm_source")).alias(
                "last_source"
            ),
        )
    )


def lead_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one consolidated profile per person.

    Unlike the lead table, which keeps one whole submission, a profile takes each field from the
    latest submission that populated it. It also includes the person's submission count, first and
    last submission timestamps, and first and last source.
    """
    profiles = build_profiles(
        load_identified_submissions(spark, data_dir, *PROFILE_QUESTIONS)
    )
    return write_parquet(profiles, new_scratch_folder(spark, "lead-profiles"))


def build_answer_history(submissions: DataFrame) -> DataFrame:
    """Collapse consecutive identical answers into one version per person and tracked question."""
    tracked_cols = [
        F.col(question).alias(QUESTION_REFS[question]) for question in TRACKED_QUESTIONS
    ]
    answers = submissions.unpivot(
        ["person", *SUBMISSION_ORDER], tracked_cols, "question_ref", "answer_value"
    )
    ordered_answers = OrderedGroups(
        answers.filter("answer_value IS NOT NULL"),
        ["person", "question_ref"],
        SUBMISSION_ORDER,
    )
    one = F.lit(1)
    changes = ordered_answers.scan(
        was=previous_non_null(F.col("answer_value")),
        index=exclusive_running_sum(one),
        length=group_sum(one),
    ).filter("NOT was <=> answer_value")
    versions = ordered_answers.scan(
        changes,
        earlier=exclusive_running_sum(one),
        next=next_non_null(F.struct("index", "submitted_at_ts")),
    )
    return versions.selectExpr(
        "person",
        "question_ref",
        "int(earlier + 1) AS version",
        "answer_value",
        "coalesce(next.index, length) - index AS submissions",
        "submitted_at_ts AS valid_from",
        "next.submitted_at_ts AS valid_to",
    )


def lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each person's employment status and income band.

    One row per person, question and answer ``version``. A version is valid from the submission that
    changed the answer until the next change; ``valid_to`` is null for the current version.
    """
    return build_answer_history(
        load_identified_submissions(spark, data_dir, *TRACKED_QUESTIONS)
    )
