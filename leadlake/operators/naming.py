"""Map questions to column names in the lead table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from leadlake.functions.titles import SHORT_TITLE_RULES
from leadlake.schemas import SILVER_SUBMISSIONS

# Columns of the lead table that do not come from a question.
FACT_COLUMNS = (*SILVER_SUBMISSIONS.names, "country_final")

# Additional columns in partitioned, exported and merged lead tables.
_METADATA_COLUMNS = ("run_date", "form_id", "action")

_SHORT_TITLES = sorted({short_title for _, short_title in SHORT_TITLE_RULES})


def fill_null_refs(answers: DataFrame) -> DataFrame:
    """Replace null question refs with the string 'null', so that those answers also get a column."""
    return answers.fillna({"question_ref": "null"})


def assign_column_names(
    answers: DataFrame, questions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per answered ref, with its assigned column name.

    ``column_name`` is the ref's ``short_title``, or the ref itself if it has none. Case-insensitive
    collisions get a numeric suffix in ref order: email, email_2. ``stored_name`` is the same, plus
    a checksum suffix in the rare cases where the name is still duplicated or reserved. With a
    ``scope``, such as the form or the run date, names are assigned independently within each scope.
    """
    base = F.coalesce("short_title", "question_ref")
    # A numeric suffix does not change the stem, so one shuffle co-locates all names that can collide.
    refs = _select_majority_titles(answers, questions, scope)
    refs = refs.withColumn("stem", F.rtrim(F.lower(base), F.lit("_0123456789")))

    def rank_duplicates(name: Column) -> Column:
        name_window = Window.partitionBy(*scope, "stem", F.lower(name))
        return F.row_number().over(name_window.orderBy("question_ref"))

    suffix = rank_duplicates(base) + F.lower(base).isin(*FACT_COLUMNS).cast("int")
    name = F.col("column_name")
    has_collision = (rank_duplicates(name) > 1) | _is_reserved(name)
    checksum = F.expr("lower(hex(crc32(binary(question_ref))))")
    return (
        refs.repartition(*scope, "stem")
        .withColumn("number", suffix)
        .withColumn("column_name", F.concat_ws("_", base, F.expr("nullif(number, 1)")))
        .withColumn(
            "stored_name", F.concat_ws("_", name, F.when(has_collision, checksum))
        )
        .drop("stem", "number")
    )


def _select_majority_titles(
    answers: DataFrame, questions: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each answered ref's number of title ``candidates`` and its most common ``short_title``.

    Forms may word the same question differently, so the title used by the most question ids is
    chosen. Answers are unioned in as rows with an empty title, which avoids a join.
    """
    ref_keys = [*scope, "question_ref"]
    titles = questions.selectExpr(
        *ref_keys, "question_id", "question_title_short AS title"
    )
    return (
        titles.filter("title != ''")
        .union(fill_null_refs(answers).selectExpr(*ref_keys, "''", "''"))
        .groupBy(*ref_keys, "title")
        .agg(F.expr("count(DISTINCT question_id) AS votes"))
        .groupBy(*ref_keys)
        .agg(
            F.expr("int(count_if(title != '')) AS candidates"),
            F.expr(
                "min_by(title, (-votes, title)) FILTER (WHERE title != '') AS short_title"
            ),
            F.expr("any(title = '') AS is_answered"),
        )
        .filter("is_answered")
        .drop("is_answered")
    )


def _is_reserved(name: Column) -> Column:
    """Check whether the name collides with a fixed or internal column, ignoring case as Spark does."""
    matches_reserved = F.lower(name).isin("", *_SHORT_TITLES, *_METADATA_COLUMNS)
    return (matches_reserved & ~name.isin(*_SHORT_TITLES)) | name.startswith("_")


def claim_unique_name(base: str, used_names: set[str]) -> str:
    """Return the first unused name of base, base_2, ... and add it, lowercased, to ``used_names``."""
    name, suffix = base, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base}_{suffix}"
    used_names.add(name.lower())
    return name


def collect_columns(columns_df: DataFrame) -> list[Row]:
    """Collect a table with one row per output column, raising if it exceeds the pivot limit."""
    max_columns = int(columns_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = columns_df.orderBy(columns_df.columns[0]).take(max_columns + 1)
    if len(rows) > max_columns:
        raise ValueError(
            f"More than {max_columns} different questions. Raise spark.sql.pivotMaxValues, "
            "or export one table per form."
        )
    return rows


def base_name(column: Row) -> str:
    """Return the name of an ``assign_column_names`` row before collisions are resolved."""
    return column.short_title or column.question_ref


def naming_problems(columns: Sequence[Row]) -> list[str]:
    """Return warnings for the form owner about name collisions and missing contact fields."""
    problems = [
        f"question {row.question_ref!r} is stored as {row.stored_name!r} because its name is taken"
        for row in columns
        if row.stored_name != base_name(row)
    ]
    stored_names = {row.stored_name for row in columns}
    return problems + [
        f"no answered question gives the {contact_field} column, so it cannot tell people apart"
        for contact_field in ("email", "phone")
        if contact_field not in stored_names
    ]
