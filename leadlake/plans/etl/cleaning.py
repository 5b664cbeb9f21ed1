"""Cleaning job: transform the bronze layer into the three silver tables."""

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.silver import (
    SilverTables,
    clean,
    clean_answers,
    clean_questions,
    clean_submissions,
)
from leadlake.plans.etl import layout
from leadlake.plans.inputs import load_questions, load_responses
from leadlake.schemas import BRONZE_QUESTIONS, BRONZE_RESPONSES
from leadlake.session import run_concurrently
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import write_csv, write_parquet


def write_bronze(responses: DataFrame, questions: DataFrame, bronze_dir: str) -> None:
    """Overwrite the CSV files in a bronze directory."""
    run_concurrently(
        responses.sparkSession,
        lambda: write_csv(
            responses, f"{bronze_dir}/{layout.RESPONSES}", BRONZE_RESPONSES
        ),
        lambda: write_csv(
            questions, f"{bronze_dir}/{layout.QUESTIONS}", BRONZE_QUESTIONS
        ),
    )


def write_silver(
    silver: SilverTables, silver_dir: str, side_by_side: bool = True
) -> SilverTables:
    """Overwrite the three tables in a silver directory and return the written tables."""
    write_tasks = [
        partial(write_parquet, table, f"{silver_dir}/{name}")
        for name, table in zip(layout.SILVER_TABLES, silver)
    ]
    if not side_by_side:
        return SilverTables(*(task() for task in write_tasks))
    return SilverTables(*run_concurrently(silver.answers.sparkSession, *write_tasks))


def build_silver(spark: SparkSession, bronze_dir: str, silver_dir: str) -> SilverTables:
    """Run the cleaning job: rebuild the silver tables from the bronze CSV files.

    Both fact tables derive from the responses, and CSV always requires a full scan, so the first
    write persists the rows on executor disks for the second. Concurrent writes would each scan the
    files.
    """
    responses, questions = layout.read_bronze(spark, bronze_dir)
    responses.persist(StorageLevel.DISK_ONLY)
    try:
        return write_silver(clean(responses, questions), silver_dir, side_by_side=False)
    finally:
        responses.unpersist()


def profile_silver(silver: SilverTables) -> DataFrame:
    """Compute row, null and distinct counts for every silver column, with one scan per table.

    All tables are unpivoted and aggregated together. A distinct count per column would instead
    duplicate each full-width row once for every column.
    """
    group_keys = ["table_name", "column_name"]
    unpivoted_df = reduce(
        DataFrame.union, map(_unpivot_table, layout.SILVER_TABLES, silver)
    )
    # An empty table unpivots to no rows, so add a null placeholder with count 0 for every column.
    placeholders = [
        F.struct(F.lit(name), F.lit(field), F.lit(None).cast("string"), F.lit(0))
        for name, table in zip(layout.SILVER_TABLES, silver)
        for field in table.columns
    ]
    placeholder_df = silver.answers.sparkSession.tvf.inline(F.array(*placeholders))
    return (
        unpivoted_df.groupBy(*group_keys, "value")
        .count()
        .union(placeholder_df)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )


def _unpivot_table(name: str, table: DataFrame) -> DataFrame:
    """Unpivot to strings. Timestamps use epoch microseconds, as local times repeat at DST end."""
    epoch_df = table.withColumns(
        {
            column: F.unix_micros(column)
            for column, dtype in table.dtypes
            if dtype == "timestamp"
        }
    )
    string_cols = [F.col(column).cast("string") for column in table.columns]
    string_df = epoch_df.select(F.lit(name).alias("table_name"), *string_cols)
    return string_df.unpivot("table_name", table.columns, "column_name", "value")


def silver_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the answers fact table: one row per answer, with its value as a string.

    The answers of each bronze response are parsed, after repairing any that were quoted twice.
    Numbers and booleans become strings. A response with malformed answers yields no rows and does
    not fail the job; ``bronze_quarantine`` lists those.
    """
    return clean_answers(load_responses(spark, data_dir))


def silver_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submissions fact table, with parsed timestamps and campaign tags.

    One row per bronze response, including duplicates. The tags are the raw query parameters of the
    referrer URL. A malformed timestamp or URL yields nulls.
    """
    return clean_submissions(load_responses(spark, data_dir))


def silver_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the question dimension, with descriptions and short titles.

    One row per bronze question. Forms word the same question differently, so keyword rules
    normalize each title to a stable name such as ``email``, later used as a lead table column name.
    """
    return clean_questions(load_questions(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as CSV, run the cleaning job on the files and profile its output.

    One row per column of the three written silver tables, with the table's row count and the
    column's null and distinct counts.
    """
    base_dir = new_scratch_folder(spark, "cleaning")
    bronze_dir = f"{base_dir}/{layout.BRONZE}"
    silver_dir = f"{base_dir}/{layout.SILVER}"
    write_bronze(
        load_responses(spark, data_dir), load_questions(spark, data_dir), bronze_dir
    )
    return profile_silver(build_silver(spark, bronze_dir, silver_dir))


def bronze_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze responses as CSV and read them back.

    Every row round-trips unchanged, including embedded JSON, quotes and line breaks, except that
    empty strings become null.
    """
    output_dir = new_scratch_folder(spark, layout.RESPONSES)
    return write_csv(load_responses(spark, data_dir), output_dir, BRONZE_RESPONSES)
