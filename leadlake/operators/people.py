"""Deduplicated submissions and persons for reports, counted once however often they were loaded.

Every table is aggregated to one row per key before it is joined. A replayed landing id is therefore
collapsed map-side and cannot skew a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.answers import QUESTION_REFS
from leadlake.functions.text import normalize_campaign_tag, normalize_text
from leadlake.operators.gold import pivot_answers
from leadlake.schemas import SILVER_SUBMISSIONS

SUBMISSION_ORDER = ("submitted_at_ts", "landing_id")


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Return one row per landing id, with each column's minimum and the normalized ``source``."""
    min_exprs = [
        F.expr(f"min({name}) AS {name}") for name in SILVER_SUBMISSIONS.names[1:]
    ]
    deduplicated = (
        submissions.filter("landing_id IS NOT NULL")
        .groupBy("landing_id")
        .agg(*min_exprs)
    )
    return deduplicated.withColumn("source", normalize_campaign_tag("utm_source"))


def pivot_standard_answers(answers: DataFrame, *questions: str) -> DataFrame:
    """Pivot the given standard questions to columns, with one row per landing id that answered any."""
    names_by_ref = {QUESTION_REFS[question]: question for question in questions}
    is_requested = F.col("landing_id").isNotNull() & F.col("question_ref").isin(
        *names_by_ref
    )
    return pivot_answers(answers.filter(is_requested), names_by_ref)


def get_person_visits(
    answers: DataFrame, submissions: DataFrame, *questions: str
) -> DataFrame:
    """Return submissions, completed or not, with ``person`` (normalized email) and requested answers."""
    pivoted = pivot_standard_answers(answers, "email", *questions).withColumn(
        "person", normalize_text("email")
    )
    identified = pivoted.filter("person IS NOT NULL").drop("email")
    return deduplicate_submissions(submissions).join(identified, "landing_id")


def get_person_submissions(
    answers: DataFrame, submissions: DataFrame, *questions: str
) -> DataFrame:
    """Return only the completed submissions from ``get_person_visits``."""
    return get_person_visits(answers, submissions, *questions).filter(
        "submitted_at_ts IS NOT NULL"
    )
