"""Individual pipeline steps exposed as queries, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadlake.functions.answers import answer_value, parse_answers
from leadlake.functions.json_text import strip_outer_quotes, unescape_csv_quotes
from leadlake.functions.links import parse_metadata
from leadlake.operators.bronze import flatten_pages, filter_to_daily_window
from leadlake.operators.gold import (
    column_names_by_ref,
    pivot_answers,
    get_question_columns,
)
from leadlake.operators.naming import (
    collect_columns,
    assign_column_names,
    claim_unique_name,
    fill_null_refs,
)
from leadlake.operators.silver import explode_numbered_answers
from leadlake.plans.inputs import (
    load_answers,
    load_lead_candidates,
    load_pages,
    load_responses,
    load_silver,
)
from leadlake.schemas import ANSWER, BRONZE_RESPONSES


def daily_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze responses that the daily job loads on each run date."""
    responses = filter_to_daily_window(
        flatten_pages(load_pages(spark, data_dir), ["run_date"])
    )
    return responses.select("run_date", *BRONZE_RESPONSES.names)


def repair_doubled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw answers that quote repair would change, with their parsed answer counts.

    Some are valid JSON containing an empty string; cleaning parses these without the repair.
    """
    raw_answers = F.col("answers")
    repaired = strip_outer_quotes(unescape_csv_quotes(raw_answers))
    return (
        load_responses(spark, data_dir)
        .filter(repaired != raw_answers)
        .select(
            "landing_id",
            raw_answers,
            repaired.alias("repaired"),
            F.array_size(parse_answers(raw_answers)).alias("answers_read"),
        )
    )


def parse_answers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with all its typed schema fields and the single value kept in silver."""
    answer = F.explode(parse_answers(F.col("answers"))).alias("answer")
    fields = [
        F.col(f"answer.{'.'.join(path)}").alias("_".join(path))
        for field in ANSWER
        for path in _get_leaf_paths(field)
    ]
    value = answer_value(F.col("answer")).alias("answer_value")
    answers = load_responses(spark, data_dir).select("landing_id", answer)
    return answers.select("landing_id", *fields, value)


def _get_leaf_paths(field: StructField) -> list[tuple[str, ...]]:
    if isinstance(field.dataType, StructType):
        return [(field.name, child_name) for child_name in field.dataType.names]
    return [(field.name,)]


def parse_metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request metadata of each response, regardless of its serialization format."""
    request = parse_metadata(F.col("metadata")).alias("request")
    responses = load_responses(spark, data_dir).select("landing_id", request)
    return responses.select("landing_id", "request.*")


def first_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first answer and the one the lead table keeps, per submission and question."""
    sort_key = F.when(
        F.isnotnull("answer_value"), F.struct("answer_no", "answer_value")
    )
    return (
        explode_numbered_answers(load_responses(spark, data_dir))
        .groupBy("landing_id", "question_ref")
        .agg(
            F.min_by("answer_value", sort_key).alias("first_answer"),
            F.min("answer_value").alias("kept_answer"),
        )
    )


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the answers to one row per landing id and one column per ref, named after the ref.

    Refs that collide case-insensitively with each other or with the id column get a numeric
    suffix: Hours, hours_2.
    """
    answers = fill_null_refs(load_answers(spark, data_dir))
    refs = collect_columns(answers.select("question_ref").distinct())
    used_names = {"landing_id"}
    return pivot_answers(
        answers, {ref: claim_unique_name(ref, used_names) for (ref,) in refs}
    )


def gold_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead table's column name for each ref, with name collisions resolved.

    One row per ref that has answers. The short title used by the most forms is chosen from the
    ref's ``candidates``. Duplicate names get a numeric suffix, as in email_2.
    """
    silver = load_silver(spark, data_dir)
    return assign_column_names(silver.answers, silver.questions).drop("stored_name")


def rename_from_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the answers using column names from the question dimension."""
    silver = load_silver(spark, data_dir)
    return pivot_answers(
        fill_null_refs(silver.answers),
        column_names_by_ref(get_question_columns(silver)),
    )


def gold_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submission as a cleaned lead, before deduplicating to each person's latest."""
    return load_lead_candidates(spark, data_dir)
