"""Bronze-to-silver transforms: build two fact tables and the question dimension, shuffle-free."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.answers import QUESTION_REFS, answer_value, parse_answers
from leadlake.functions.json_text import parse_array, parse_json, prevent_pushdown
from leadlake.functions.links import (
    extract_metadata_field,
    extract_query_parameter,
    extract_query_string,
    get_tracked_parameters,
)
from leadlake.functions.times import parse_instant, parse_stamp
from leadlake.functions.titles import short_title
from leadlake.schemas import CHOICE_OPTION, SILVER_QUESTIONS, make_string_struct
from leadlake.session import run_concurrently
from leadlake.sources.scratch import stage


class SilverTables(NamedTuple):
    """The three tables of the silver layer."""

    answers: DataFrame
    submissions: DataFrame
    questions: DataFrame


def clean(
    responses: DataFrame, questions: DataFrame, extra_cols: Sequence[str] = ()
) -> SilverTables:
    """Build all silver tables from bronze. Here and below, ``extra_cols`` are passed through."""
    return SilverTables(
        clean_answers(responses, extra_cols),
        clean_submissions(responses, extra_cols),
        clean_questions(questions, extra_cols),
    )


def build_staged_silver(
    responses: DataFrame, questions: DataFrame, extra_cols: Sequence[str] = ()
) -> SilverTables:
    """Build and stage the silver tables, for jobs that reuse them without writing a silver layer.

    Both fact tables derive from one staged table, so the responses are read and parsed only once.
    """

    def stage_facts() -> DataFrame:
        answers = F.transform(
            parse_answers(F.col("answers")),
            lambda answer: F.struct(*_answer_fields(answer)),
        )
        nested_df = responses.withColumn("answers", answers)
        return stage(clean_submissions(nested_df, [*extra_cols, "answers"]))

    nested_df, question_dim = run_concurrently(
        responses.sparkSession,
        stage_facts,
        lambda: stage(clean_questions(questions, extra_cols)),
    )
    answers = nested_df.select(*extra_cols, "landing_id", F.inline("answers"))
    return SilverTables(answers, nested_df.drop("answers"), question_dim)


def _answer_fields(answer: Column) -> list[Column]:
    return [
        answer["field"]["id"].alias("question_id"),
        answer["field"]["ref"].alias("question_ref"),
        answer["type"].alias("answer_type"),
        answer_value(answer).alias("answer_value"),
    ]


def explode_numbered_answers(
    responses: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the answers fact table with ``answer_no``, the 1-based position in the order asked."""
    answers = F.posexplode(parse_answers(F.col("answers"))).alias("index", "answer")
    return responses.select(*extra_cols, "landing_id", answers).select(
        *extra_cols,
        "landing_id",
        F.expr("index + 1 AS answer_no"),
        *_answer_fields(F.col("answer")),
    )


def clean_answers(responses: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per answer with its value as a string. Malformed answers yield no rows."""
    return explode_numbered_answers(responses, extra_cols).drop("answer_no")


def clean_submissions(
    responses: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per response, with parsed timestamps and the referrer URL's campaign tags."""
    tracked_params = get_tracked_parameters(responses.sparkSession)
    query_string = extract_query_string(
        extract_metadata_field(F.col("metadata"), "referer")
    )
    return responses.withColumn("_query", query_string).select(
        *extra_cols,
        "landing_id",
        parse_instant(F.col("landed_at")).alias("landed_at_ts"),
        parse_instant(F.col("submitted_at")).alias("submitted_at_ts"),
        parse_stamp(F.col("ingested_at")).alias("ingested_at_ts"),
        *(
            extract_query_parameter(F.col("_query"), key).alias(name)
            for name, key in tracked_params.items()
        ),
    )


def get_answered_submissions(responses: DataFrame, *questions: str) -> DataFrame:
    """Return a submission per answered response, with a column for each given standard question.

    Rows are not grouped by landing id, so this needs no shuffle and works on streaming DataFrames.
    """

    def extract_answer(question: str) -> Column:
        matches = F.filter(
            "_answers", lambda answer: answer.field.ref == QUESTION_REFS[question]
        )
        return F.array_min(F.transform(matches, answer_value))

    parsed_df = responses.withColumn(
        "_answers", prevent_pushdown(parse_answers(F.col("answers")))
    )
    answered_df = parsed_df.filter("array_size(_answers) > 0")
    return clean_submissions(
        answered_df.withColumns({q: extract_answer(q) for q in questions}), questions
    )


def clean_questions(questions: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per bronze question, with its description and short title."""
    properties = parse_json(
        F.col("question_properties"), make_string_struct("description")
    )
    derived_cols = {
        "question_description": properties["description"],
        "question_title_short": short_title(F.col("question_title")),
    }
    return questions.withColumns(derived_cols).select(
        *extra_cols, *SILVER_QUESTIONS.names
    )


def extract_choice_options(questions: DataFrame) -> DataFrame:
    """Return the distinct options of the bronze questions, numbered from 1 in display order."""
    options = parse_array(F.col("question_properties"), CHOICE_OPTION, "choices")
    return (
        questions.select("question_id", F.posexplode(options).alias("index", "option"))
        .selectExpr(
            "question_id",
            "index + 1 AS choice_no",
            "option.id AS choice_id",
            "option.ref AS choice_ref",
            "option.label",
        )
        .distinct()
    )
