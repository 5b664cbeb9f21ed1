"""Registry of stable question column names, so that batches of leads can be merged by name."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.naming import (
    FACT_COLUMNS,
    base_name,
    collect_columns,
    assign_column_names,
    claim_unique_name,
)
from leadlake.operators.silver import clean_answers
from leadlake.plans.etl.backfill import build_silver_for_dates, list_run_dates
from leadlake.plans.inputs import (
    load_definitions,
    load_pages,
    load_responses,
    load_silver,
)
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder, staged

_REGISTRY_SCHEMA = (
    "question_ref STRING, first_batch INT, base_name STRING, column_name STRING"
)


def registry_table(spark: SparkSession, table_dir: str) -> LayeredTable:
    """Return the registry table, with one immutable row per question ref."""
    return LayeredTable(spark, table_dir, schema=_REGISTRY_SCHEMA)


def register_names(
    spark: SparkSession,
    base_names: Mapping[str, str],
    table_dir: str,
    batch_number: int | None = None,
    reserved: Sequence[str] = FACT_COLUMNS,
) -> dict[str, str]:
    """Return the column name for each ref, registering any new refs in a single write.

    New refs get the first available name, in sorted order, and are recorded with ``batch_number``,
    which defaults to the highest recorded number plus one. The registry has one row per column of
    the lead table, so the same size limit applies.
    """
    table = registry_table(spark, table_dir)
    existing_entries = collect_columns(table.read())
    names = {entry.question_ref: entry.column_name for entry in existing_entries}
    used_names = {name.lower() for name in (*reserved, *names.values())}
    if batch_number is None:
        batch_number = (
            max((entry.first_batch for entry in existing_entries), default=0) + 1
        )
    new_entries = []
    for ref in sorted(base_names.keys() - names.keys()):
        names[ref] = claim_unique_name(base_names[ref], used_names)
        new_entries.append((ref, batch_number, base_names[ref], names[ref]))
    if new_entries:
        arrow_table = pa.table(
            [pa.array(column) for column in zip(*new_entries)], table.read().columns
        )
        table.add(
            spark.createDataFrame(arrow_table, _REGISTRY_SCHEMA).hint("rebalance")
        )
    return {ref: names[ref] for ref in base_names}


def register_batch(
    answers: DataFrame,
    questions: DataFrame,
    table_dir: str,
    batch_number: int | None = None,
) -> dict[str, str]:
    """Register the answers' question refs under their short titles. This is idempotent."""
    return _register_base_names(
        assign_column_names(answers, questions), table_dir, batch_number
    )


def _register_base_names(
    columns: DataFrame, table_dir: str, batch_number: int | None
) -> dict[str, str]:
    base_names = {
        column.question_ref: base_name(column) for column in collect_columns(columns)
    }
    return register_names(columns.sparkSession, base_names, table_dir, batch_number)


def gold_column_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question a column name that stays stable across batches.

    Registers the stored answers first, then the bronze answers, then each landed run date. Returns
    one row per ref, with its first batch, its base name in that batch, and its assigned name.
    """
    table_dir = new_scratch_folder(spark, "registry")
    stored = load_silver(spark, data_dir)
    pages = load_pages(spark, data_dir)
    register_batch(stored.answers, stored.questions, table_dir, 1)
    register_batch(
        clean_answers(load_responses(spark, data_dir)), stored.questions, table_dir, 2
    )
    if run_dates := list_run_dates(pages):
        daily_silver = build_silver_for_dates(
            pages, load_definitions(spark, data_dir), run_dates
        )
        with staged(
            assign_column_names(
                daily_silver.answers, daily_silver.questions, ["run_date"]
            )
        ) as columns:
            for batch_number, run_date in enumerate(run_dates, 3):
                _register_base_names(
                    columns.filter(F.col("run_date") == run_date),
                    table_dir,
                    batch_number,
                )
    return registry_table(spark, table_dir).read()
