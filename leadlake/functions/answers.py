"""Column expressions for parsing submission answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from leadlake.functions.json_text import (
    evaluate_once,
    json_skeleton,
    parse_array,
    parse_json,
    strip_outer_quotes,
    unescape_csv_quotes,
)
from leadlake.functions.text import number_text
from leadlake.schemas import ANSWER, STRING, make_string_struct

# Maps the field names used in reports to the question refs of the standard lead form.
QUESTION_REFS = {
    "name": "q01_who",
    "email": "q02_mail",
    "phone": "q03_tel",
    "is_us_citizen": "q04_papers",
    "country": "q05_land",
    "country_other": "q06_land_text",
    "region": "q07_area",
    "state": "q08_district",
    "province": "q09_shire",
    "city": "q10_town",
    "location": "q11_venue",
    "career_status": "q12_stage",
    "employment_status": "q13_work",
    "annual_income": "q14_earnings",
    "available_funding": "q15_budget",
    "is_referred": "q16_told",
    "referrer_email": "q17_told_by",
    "heard_from": "q18_heard",
    "topics": "q19_topics",
    "goal": "q20_goal",
    "start_date": "q21_start",
    "weekly_hours": "q22_hours",
    "cv": "q23_cv",
}


def parse_answers(text: Column, element_type: DataType = ANSWER) -> Column:
    """Parse a submission's answers into an array in question order, or null if malformed.

    A single object is treated as one answer. Text with an extra level of CSV quoting is unescaped,
    but only as a fallback, because unescaping would corrupt empty strings in valid JSON.
    """
    return F.coalesce(
        *(
            _parse_array_or_object(candidate, element_type)
            for candidate in _parse_candidates(text)
        )
    )


def parse_answer_skeletons(text: Column) -> Column:
    """Parse each answer into a map from key to the value's ``json_skeleton``, to expose its type."""

    def parse_skeletons(candidate: Column) -> Column:
        is_parseable = _parse_array_or_object(
            candidate, make_string_struct("type")
        ).isNotNull()
        return F.when(
            is_parseable,
            evaluate_once(
                json_skeleton(candidate),
                lambda x: _parse_array_or_object(x, MapType(STRING, STRING)),
            ),
        )

    return F.coalesce(*map(parse_skeletons, _parse_candidates(text)))


def _parse_candidates(text: Column) -> tuple[Column, Column]:
    return text, strip_outer_quotes(unescape_csv_quotes(text))


def _parse_array_or_object(text: Column, element_type: DataType) -> Column:
    singleton_array = evaluate_once(
        parse_json(text, element_type), lambda x: F.when(x.isNotNull(), F.array(x))
    )
    return F.coalesce(parse_array(text, element_type), singleton_array)


def answer_value(answer: Column) -> Column:
    """Return an answer's value as a string, or null for answer types with no scalar value."""
    return F.coalesce(
        answer["text"],
        answer["email"],
        number_text(answer["number"]),
        answer["boolean"].cast("string"),
        answer["date"],
        answer["phone_number"],
        answer["file_url"],
        answer["choice"]["label"],
        answer["choice"]["other"],
    )


def is_choice_answer() -> Column:
    """Check whether an answers fact row is a complete answer to a choice or boolean question."""
    return (
        F.col("answer_type").isin("choice", "boolean")
        & F.col("landing_id").isNotNull()
        & F.col("question_ref").isNotNull()
        & F.col("answer_value").isNotNull()
    )
