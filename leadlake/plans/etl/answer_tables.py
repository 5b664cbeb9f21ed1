"""Reporting tables derived from the answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import parse_answers
from leadlake.functions.text import parse_number
from leadlake.functions.times import parse_date, utc_date
from leadlake.operators.joins import lookup_join
from leadlake.operators.people import deduplicate_submissions
from leadlake.operators.silver import SilverTables, extract_choice_options
from leadlake.plans.inputs import (
    load_answers,
    load_questions,
    load_responses,
    load_silver,
)
from leadlake.schemas import MULTI_CHOICE_ANSWER
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import write_parquet


def enrich_answers(silver: SilverTables) -> DataFrame:
    """Join each answer to its question, submission date and campaign, preserving the row count."""
    questions = silver.questions.groupBy("question_id").agg(
        F.min("question_title").alias("question_title"),
        F.min("question_type").alias("question_type"),
    )
    submissions = deduplicate_submissions(silver.submissions).select(
        "landing_id",
        utc_date("submitted_at_ts").alias("submitted_date"),
        "utm_source",
        "utm_campaign",
    )
    # Join the titles last to keep them out of the shuffle.
    joined_df = lookup_join(silver.answers, submissions, ["landing_id"])
    return lookup_join(joined_df, questions, ["question_id"]).select(
        *silver.answers.columns, *questions.columns[1:], *submissions.columns[1:]
    )


def answers_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer as one denormalized, long-format table for reporting tools.

    One row per stored answer, with the title and type of its question and the date, source and
    campaign of its submission. These are null where the question or submission is unknown.
    """
    enriched_df = enrich_answers(load_silver(spark, data_dir))
    return write_parquet(enriched_df, new_scratch_folder(spark, "answers-labelled"))


def cast_answers(answers: DataFrame) -> DataFrame:
    """Cast number, boolean and date answers to typed columns and add a parse ``status``."""
    answer_type = F.col("answer_type")
    raw_value = F.col("answer_value")
    casts = {
        "number": parse_number(raw_value),
        "boolean": F.when(
            F.trim(raw_value).isin("true", "false"), F.trim(raw_value) == "true"
        ),
        "date": parse_date(raw_value),
    }
    return (
        answers.filter(answer_type.isin(*casts))
        .select("landing_id", "question_ref", answer_type, raw_value)
        .withColumns(
            {
                f"{name}_value": F.when(answer_type == name, expr)
                for name, expr in casts.items()
            }
        )
        .selectExpr(
            "*",
            """CASE WHEN answer_value IS NULL THEN 'missing'
                    WHEN number_value IS NULL AND boolean_value IS NULL AND date_value IS NULL
                    THEN 'invalid' ELSE 'ok' END AS status""",
        )
    )


def answers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize number, boolean and date answers into typed columns.

    One row per such answer, with the column for its type populated. ``status`` is ok, missing if
    the value is null, or invalid if the value cannot be parsed.
    """
    return cast_answers(load_answers(spark, data_dir))


def explode_selected_options(responses: DataFrame) -> DataFrame:
    """Explode the bronze multi-select answers into one row per selected or free-text option."""
    answer = F.explode(parse_answers(F.col("answers"), MULTI_CHOICE_ANSWER)).alias(
        "answer"
    )
    all_labels_sql = "concat(array(choices.other), coalesce(choices.labels, array()))"
    return (
        responses.select("landing_id", answer)
        .filter("answer.type = 'choices'")
        .selectExpr("landing_id", "answer.field.ref AS question_ref", "answer.choices")
        .selectExpr("*", f"posexplode({all_labels_sql}) AS (index, label)")
        .filter("label IS NOT NULL")
        .selectExpr("landing_id", "question_ref", "label", "index = 0 AS is_other")
        .distinct()
    )


def multi_choice_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the multi-select answers, whose value is null in the answers fact table.

    One row per landing id, question and selected ``label``. ``is_other`` flags a label that was
    entered as free text.
    """
    return explode_selected_options(load_responses(spark, data_dir))


def count_option_selections(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count the submissions that selected each option of the bronze questions."""
    selection_counts = (
        answers.filter("answer_type = 'choice'")
        .groupBy("question_id", F.col("answer_value").alias("label"))
        .agg(F.count_distinct("landing_id").alias("picked"))
    )
    options = extract_choice_options(questions)
    joined_df = options.join(selection_counts, ["question_id", "label"], "left")
    return joined_df.select(*options.columns, F.zeroifnull("picked").alias("picked"))


def question_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the choice option dimension, including options that were never selected.

    One row per question and option, numbered in display order. ``picked`` is the number of
    submissions that selected the option.
    """
    return count_option_selections(
        load_questions(spark, data_dir), load_answers(spark, data_dir)
    )
