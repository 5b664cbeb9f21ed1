"""Loaders for shared query inputs, read from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.operators.gold import (
    LEAD_COLUMNS,
    latest_per_person,
    build_lead_candidates,
    get_standard_column_names,
)
from leadlake.operators.people import deduplicate_submissions, get_person_submissions
from leadlake.operators.silver import SilverTables, clean_questions
from leadlake.operators.sizing import repartition_if_small
from leadlake.sources.tables import read_table


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed response pages."""
    return repartition_if_small(read_table(spark, data_dir, "response_pages"))


def load_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed form definitions."""
    return read_table(spark, data_dir, "form_definitions")


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze responses."""
    return repartition_if_small(read_table(spark, data_dir, "bronze_responses"))


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze questions."""
    return read_table(spark, data_dir, "bronze_questions")


def load_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the bronze responses and questions."""
    return load_responses(spark, data_dir), load_questions(spark, data_dir)


def load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the answers fact table."""
    return read_table(spark, data_dir, "form_answers")


def load_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submissions fact table."""
    return read_table(spark, data_dir, "form_submissions")


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status changes of booked calls."""
    return read_table(spark, data_dir, "call_bookings")


def load_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily ad spend reports."""
    return read_table(spark, data_dir, "ad_spend")


def load_silver(spark: SparkSession, data_dir: str) -> SilverTables:
    """Load the stored fact tables, with the question dimension cleaned from bronze."""
    questions = clean_questions(load_questions(spark, data_dir))
    return SilverTables(
        load_answers(spark, data_dir), load_submissions(spark, data_dir), questions
    )


def load_lead_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lead per answered landing id in the fact tables, with the standard columns."""
    silver = load_silver(spark, data_dir)
    return build_lead_candidates(silver, get_standard_column_names(silver)).select(
        *LEAD_COLUMNS
    )


def load_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lead table from the fact tables. Spark pivots only the columns a report uses."""
    return latest_per_person(load_lead_candidates(spark, data_dir))


def load_finished_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per completed submission."""
    submissions = deduplicate_submissions(load_submissions(spark, data_dir))
    return submissions.filter("submitted_at_ts IS NOT NULL")


def load_identified_submissions(
    spark: SparkSession, data_dir: str, *questions: str
) -> DataFrame:
    """Load one row per completed submission that identifies a person, with the requested answers."""
    answers = load_answers(spark, data_dir)
    submissions = load_submissions(spark, data_dir)
    return get_person_submissions(answers, submissions, *questions)
