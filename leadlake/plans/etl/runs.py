"""Resumable pipeline runs across the bronze, silver and gold layers of a base folder."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.gold import LEAD_COLUMNS
from leadlake.operators.silver import clean
from leadlake.plans.etl import layout
from leadlake.plans.etl.cleaning import write_silver
from leadlake.plans.etl.extraction import ingest_questions, ingest_responses
from leadlake.plans.etl.lead_table import build_gold
from leadlake.plans.inputs import load_bronze, load_definitions
from leadlake.sources.ledger import TaskLedger
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import read_table

Bronze = tuple[DataFrame, DataFrame]


def _build_silver_gold_tasks(
    spark: SparkSession, base_dir: str, bronze: Bronze | None = None
) -> list[dict[str, Callable[[], object]]]:
    silver_dir = f"{base_dir}/{layout.SILVER}"

    def run_silver() -> None:
        tables = bronze or layout.read_bronze(spark, f"{base_dir}/{layout.BRONZE}")
        write_silver(clean(*tables), silver_dir)

    def run_gold() -> None:
        build_gold(spark, silver_dir, f"{base_dir}/{layout.GOLD}")

    return [{"silver": run_silver}, {"gold": run_gold}]


def refresh(
    spark: SparkSession, base_dir: str, bronze: Bronze | None = None
) -> DataFrame:
    """Rebuild silver and gold, and return the lead table.

    Reads the base folder's bronze CSV, unless ``bronze`` provides the responses and questions.
    """
    TaskLedger(spark, base_dir, "full refresh").resume(
        *_build_silver_gold_tasks(spark, base_dir, bronze)
    )
    return layout.read_gold(spark, f"{base_dir}/{layout.GOLD}")


def run_day(
    pages: DataFrame, definitions: DataFrame, run_date: str, base_dir: str
) -> DataFrame:
    """Run the daily job: load the submissions of the day before ``run_date`` and return the leads.

    ``run_date`` is an ISO string such as 2025-03-23; a time component, as passed by schedulers, is
    ignored. Submissions and questions are extracted concurrently, then cleaned and built into leads.
    """
    spark = pages.sparkSession
    parsed_date = parse_run_date(run_date)
    bronze_dir = f"{base_dir}/{layout.BRONZE}"
    daily_pages = pages.filter(F.col("run_date") == parsed_date)
    known_definitions = definitions.filter(F.col("run_date") <= parsed_date)
    extraction_tasks = {
        "responses": lambda: ingest_responses(
            daily_pages, bronze_dir, only_in_window=True
        ),
        "questions": lambda: ingest_questions(known_definitions, bronze_dir),
    }
    TaskLedger(spark, base_dir, f"run of {parsed_date}").resume(
        extraction_tasks, *_build_silver_gold_tasks(spark, base_dir)
    )
    return layout.read_gold(spark, f"{base_dir}/{layout.GOLD}")


def parse_run_date(text: str) -> date:
    """Parse an ISO date or timestamp into a date."""
    return datetime.fromisoformat(text).date()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from all bronze data, and return the leads.

    The result has the same rows and columns as ``gold_build`` on the cleaned bronze tables. Gold is
    built from the stored silver tables once all three are complete.
    """
    leads = refresh(
        spark, new_scratch_folder(spark, "refresh"), load_bronze(spark, data_dir)
    )
    return leads.select(*LEAD_COLUMNS)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest landed run date, and return its leads.

    Extracts the previous UTC day's submissions and the questions known as of the run date, writes
    bronze, silver and gold, and returns one row per email and phone across all forms.
    """
    pages = read_table(spark, data_dir, "response_pages")
    definitions = load_definitions(spark, data_dir)
    # With no pages, the fallback date is arbitrary: any date yields the same empty table.
    run_date = pages.agg(F.max("run_date")).first()[0] or date(1970, 1, 1)
    leads = run_day(
        pages, definitions, run_date.isoformat(), new_scratch_folder(spark, "daily")
    )
    return leads.select(F.lit(run_date).alias("run_date"), *LEAD_COLUMNS)
