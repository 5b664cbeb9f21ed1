"""Backfill a range of run dates, with one lead table partition per date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.bronze import (
    nullify_empty_fields,
    get_daily_definitions,
    flatten_definitions,
    flatten_pages,
    filter_to_daily_window,
)
from leadlake.operators.gold import (
    LEAD_COLUMNS,
    LEAD_SCHEMA,
    latest_per_person,
    build_lead_candidates,
)
from leadlake.operators.joins import lookup_join
from leadlake.operators.naming import (
    collect_columns,
    assign_column_names,
    fill_null_refs,
)
from leadlake.operators.silver import SilverTables, build_staged_silver
from leadlake.plans.inputs import load_definitions, load_pages
from leadlake.schemas import BRONZE_QUESTIONS, BRONZE_RESPONSES
from leadlake.sources.ledger import TaskLedger
from leadlake.sources.scratch import new_scratch_folder, stage
from leadlake.sources.tables import empty_dataframe, write_parquet

# Larger batches mean fewer scans of the definitions, but more reprocessing after an interruption.
DATES_PER_PASS = 7

_DATE_KEY = ["run_date"]


def backfill(
    pages: DataFrame,
    definitions: DataFrame,
    table_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    redo: bool = False,
    dates_per_pass: int = DATES_PER_PASS,
) -> DataFrame:
    """Build the leads from ``start_date`` to ``end_date`` inclusive; return the standard columns.

    Each run date gets its own partition, with the rows that the daily job would produce. Dates are
    processed in batches and marked as finished after each batch, so a restart skips them and
    reprocesses the rest; ``redo`` rebuilds finished dates too. Questions can differ between dates,
    so read the table with ``mergeSchema`` to get the other columns.
    """
    spark = pages.sparkSession
    ledger = TaskLedger(spark, table_dir, "backfill")
    dates = list_run_dates(pages, start_date, end_date)
    pending_dates = [day for day in dates if redo or not ledger.is_finished(str(day))]
    for offset in range(0, len(pending_dates), dates_per_pass):
        batch = pending_dates[offset : offset + dates_per_pass]
        for day in batch:
            ledger.reopen(str(day))
        _write_date_partitions(pages, definitions, batch, table_dir)
        for day in batch:
            ledger.finish(str(day))

    schema = f"run_date DATE, {LEAD_SCHEMA.toDDL()}"
    leads = (
        spark.read.schema(schema).parquet(table_dir)
        if dates
        else empty_dataframe(spark, schema)
    )
    return leads.filter(F.col("run_date").isin(dates)).select("run_date", *LEAD_COLUMNS)


def list_run_dates(
    pages: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> list[date]:
    """Return the sorted, distinct run dates of the pages within the optional date range."""
    run_date = F.col("run_date")
    filtered_df = pages.filter(
        run_date.between(start_date or run_date, end_date or run_date)
    )
    return sorted(
        row.run_date for row in filtered_df.select(run_date).distinct().collect()
    )


def build_silver_for_dates(
    pages: DataFrame, definitions: DataFrame, dates: Sequence[date]
) -> SilverTables:
    """Build the daily job's silver tables for each date, with a ``run_date`` column."""
    pages = pages.filter(F.col("run_date").isin(*dates))
    responses = filter_to_daily_window(flatten_pages(pages, _DATE_KEY))
    questions = flatten_definitions(
        _get_definitions_as_of(definitions, dates), _DATE_KEY
    )
    return build_staged_silver(
        nullify_empty_fields(responses, BRONZE_RESPONSES),
        nullify_empty_fields(questions, BRONZE_QUESTIONS),
        _DATE_KEY,
    )


def _write_date_partitions(
    pages: DataFrame, definitions: DataFrame, dates: Sequence[date], table_dir: str
) -> None:
    silver = build_silver_for_dates(pages, definitions, dates)
    answers = fill_null_refs(silver.answers).drop("question_id", "answer_type")

    # A ref can map to a different column name on each date, so pivot on the name, not the ref.
    join_keys = [*_DATE_KEY, "question_ref"]
    name_mapping = assign_column_names(answers, silver.questions, _DATE_KEY)
    name_mapping = stage(
        name_mapping.select(
            *join_keys, "stored_name", F.lower("stored_name").alias("column")
        )
    )
    columns = collect_columns(
        name_mapping.groupBy("column").agg(
            F.min("stored_name"), F.collect_set("run_date")
        )
    )
    mapped_answers = lookup_join(answers, name_mapping, join_keys)
    candidates = build_lead_candidates(
        silver._replace(
            answers=mapped_answers.withColumn("question_ref", F.col("column"))
        ),
        {column: name for column, name, _ in columns},
        _DATE_KEY,
    )
    leads = latest_per_person(candidates, _DATE_KEY)
    writer = leads.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_DATE_KEY).parquet(table_dir)

    # Dynamic partition overwrite skips dates with no rows, so clear any stale data explicitly.
    for day in set(dates).difference(
        *(answered_dates for _, _, answered_dates in columns)
    ):
        write_parquet(leads.drop("run_date").limit(0), f"{table_dir}/run_date={day}")


def _get_definitions_as_of(definitions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each form's latest fetched definition as of each date."""
    snapshots = get_daily_definitions(
        definitions.filter(F.col("run_date") <= max(dates))
    )
    valid_to = F.coalesce(F.col("next_date") - 1, F.lit(max(dates)))
    effective_dates = F.filter(
        F.lit(list(dates)), lambda day: day.between(F.col("run_date"), valid_to)
    )
    return snapshots.select(F.explode(effective_dates).alias("run_date"), "body")


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lead table for every run date that has landed.

    One row per run date, email and phone. Dates are independent: each has the leads that
    ``daily_run`` would have built on it, with column names from the questions known at the time.
    """
    pages = load_pages(spark, data_dir)
    definitions = load_definitions(spark, data_dir)
    return backfill(pages, definitions, new_scratch_folder(spark, "backfill"))
