"""Build the gold lead table from the silver tables: one wide, cleaned row per person."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadlake.operators.groups import latest_per_key
from leadlake.operators.naming import (
    FACT_COLUMNS,
    collect_columns,
    assign_column_names,
    fill_null_refs,
)
from leadlake.operators.silver import SilverTables
from leadlake.schemas import TIMESTAMP, STRING, make_struct

CONTACT_KEY = ("email", "phone")

# Answer columns that every lead table has, whether or not a form asked for them.
STANDARD_ANSWERS = (
    "name",
    "email",
    "phone",
    "is_us_citizen",
    "state",
    "province",
    "city",
    "location",
    "career_status",
    "employment_status",
    "annual_income",
    "available_funding",
    "is_referred",
)
LEAD_COLUMNS = ("landing_id", *STANDARD_ANSWERS, *FACT_COLUMNS[1:])
LEAD_SCHEMA = make_struct(
    **{name: TIMESTAMP if name.endswith("_ts") else STRING for name in LEAD_COLUMNS}
)

# The answer columns coalesced into country_final, in order of preference.
COUNTRY_ANSWERS = ("country", "country_other", "region")

MAX_PHONE_LENGTH = 100

# Sort order for picking a landing id's latest version. The later columns are only tie-breakers
# that keep the choice deterministic.
_VERSION_ORDER = (
    "submitted_at_ts",
    "ingested_at_ts",
    "landed_at_ts",
    "form_source",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)


def get_question_columns(silver: SilverTables) -> list[Row]:
    """Return the lead table's question columns from ``assign_column_names``, ordered by ref."""
    return collect_columns(assign_column_names(silver.answers, silver.questions))


def column_names_by_ref(columns: Sequence[Row]) -> dict[str, str]:
    """Map each question ref to its stored column name, as ``pivot_answers`` expects."""
    return {column.question_ref: column.stored_name for column in columns}


def get_standard_column_names(silver: SilverTables) -> dict[str, str]:
    """Return the ref-to-name mapping for only the questions that ``LEAD_COLUMNS`` requires."""
    is_standard = F.col("stored_name").isin(*STANDARD_ANSWERS, *COUNTRY_ANSWERS)
    standard_columns = assign_column_names(silver.answers, silver.questions).filter(
        is_standard
    )
    return column_names_by_ref(collect_columns(standard_columns))


def pivot_answers(
    answers: DataFrame, names_by_ref: Mapping[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Pivot answers to one row per landing id, with a column for each ref in ``names_by_ref``.

    Duplicate answers resolve to the minimum. This is independent of row order, and lets map-side
    aggregation reduce a landing id to one row before the shuffle, however often it was replayed.
    """
    keys = [*scope, "landing_id"]
    # A pivot compares every row with every pivot value, which is twice as fast on integers as on strings.
    ref_index = F.array_position(
        F.lit(list(names_by_ref)).cast("array<string>"), F.col("question_ref")
    )
    grouped = answers.withColumn("_slot", ref_index).groupBy(*keys)
    wide_df = grouped.pivot("_slot", list(range(1, len(names_by_ref) + 1))).agg(
        F.min("answer_value")
    )
    return wide_df.toDF(*keys, *names_by_ref.values())


def build_cleaned_fields(get_answer: Callable[[str], Column]) -> dict[str, Column]:
    """Build the cleaned field expressions, using ``get_answer`` to look up answers by column name."""
    return {
        "phone": F.substring(get_answer("phone"), 2, MAX_PHONE_LENGTH),
        "city": F.initcap(get_answer("city")),
        "country_final": F.coalesce(*map(get_answer, COUNTRY_ANSWERS)),
    }


def clean_contacts(wide_df: DataFrame) -> DataFrame:
    """Drop the phone's leading sign, capitalize the city and coalesce the country columns."""
    missing_columns = [
        name
        for name in (*STANDARD_ANSWERS, *COUNTRY_ANSWERS)
        if name not in wide_df.columns
    ]
    padded_df = wide_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return padded_df.withColumns(build_cleaned_fields(F.col)).drop(*COUNTRY_ANSWERS)


def with_submission_facts(
    wide_df: DataFrame, submissions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add submission timestamps and campaign columns to a table with one row per landing id.

    Only a landing id's latest version can become a lead, so submissions are deduplicated first.
    Both sides are then unique and co-partitioned, so the join neither fans out nor shuffles again.
    """
    keys = [*scope, "landing_id"]
    return wide_df.join(latest_per_key(submissions, keys, _VERSION_ORDER), keys, "left")


def build_lead_candidates(
    silver: SilverTables,
    names_by_ref: Mapping[str, str] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build one wide, cleaned row per landing id that has answers.

    Column names come from the question dimension unless ``names_by_ref`` is given.
    """
    names_by_ref = (
        column_names_by_ref(get_question_columns(silver))
        if names_by_ref is None
        else names_by_ref
    )
    wide_df = pivot_answers(fill_null_refs(silver.answers), names_by_ref, scope)
    return clean_contacts(with_submission_facts(wide_df, silver.submissions, scope))


def latest_per_person(candidates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest submission for each (email, phone) pair."""
    return latest_per_key(
        candidates, [*scope, *CONTACT_KEY], ["submitted_at_ts", "landing_id"]
    )


def build_leads(
    silver: SilverTables, names_by_ref: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the lead table, with a column for every answered question."""
    return latest_per_person(build_lead_candidates(silver, names_by_ref))
