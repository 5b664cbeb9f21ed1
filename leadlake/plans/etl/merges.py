"""Incremental merges of a batch into stored tables.

Each merge is idempotent and writes only the changed rows, as one atomic layer. It returns the full
table, with a column that records the merge outcome of each row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.gold import (
    CONTACT_KEY,
    COUNTRY_ANSWERS,
    LEAD_COLUMNS,
    LEAD_SCHEMA,
    build_leads,
    column_names_by_ref,
    get_question_columns,
)
from leadlake.operators.groups import latest_per_key
from leadlake.operators.joins import join_on, lookup_join, prune_to_batch_keys
from leadlake.operators.naming import base_name
from leadlake.operators.silver import (
    SilverTables,
    build_staged_silver,
    clean_submissions,
)
from leadlake.plans.etl import layout
from leadlake.plans.etl.registry import register_names
from leadlake.plans.inputs import (
    load_answers,
    load_bronze,
    load_responses,
    load_silver,
    load_submissions,
)
from leadlake.schemas import SILVER_ANSWERS, SILVER_SUBMISSIONS
from leadlake.session import run_concurrently
from leadlake.sources.layered import OUTCOME_COLUMN, LayeredTable
from leadlake.sources.scratch import new_scratch_folder, stage

QUARANTINE_TABLE = "submissions_without_id"
COLUMN_REGISTRY = "further_question_columns"

# Keep the most recently ingested version. The other columns break ties deterministically.
_SUBMISSION_ORDER_COLUMNS = (
    "ingested_at_ts",
    "submitted_at_ts",
    "landed_at_ts",
    "form_source",
    "utm_source",
    "utm_medium",
    "utm_campaign",
)


def submissions_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the store's submissions table, with one row per landing id."""
    table_dir = f"{store_dir}/{layout.SUBMISSIONS_FACT}"
    return LayeredTable(spark, table_dir, ["landing_id"], SILVER_SUBMISSIONS)


def answers_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the store's answers table, with one set of answers per landing id."""
    return LayeredTable(
        spark, f"{store_dir}/{layout.ANSWERS_FACT}", ["landing_id"], SILVER_ANSWERS
    )


def leads_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the store's leads table, with one row per email and phone."""
    return LayeredTable(
        spark, f"{store_dir}/{layout.LEAD_TABLE}", CONTACT_KEY, LEAD_SCHEMA
    )


def quarantine_table(spark: SparkSession, store_dir: str) -> LayeredTable:
    """Return the table of submissions that could not be merged because they lack a landing id."""
    return LayeredTable(
        spark, f"{store_dir}/{QUARANTINE_TABLE}", schema=SILVER_SUBMISSIONS
    )


def _filter_new_or_updated(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the batch rows to upsert. Both sides have one row per key, so there is no join skew."""
    # Inside a struct, a null sorts lowest and can be distinguished from a missing row.
    version = F.struct(*order_by)
    stored_versions = prune_to_batch_keys(
        stored.select(*keys, version.alias("_stored")), batch, keys
    )
    outcome = F.when(F.isnull("_stored"), "inserted").when(
        version > F.col("_stored"), "updated"
    )
    joined = join_on(batch, stored_versions, keys, "left", nulls_match=True)
    return (
        joined.withColumn(OUTCOME_COLUMN, outcome)
        .filter(F.isnotnull(OUTCOME_COLUMN))
        .drop("_stored")
    )


def merge_submissions(batch: DataFrame, store_dir: str) -> DataFrame:
    """Upsert the latest ingested version of each submission; stale rows never replace newer ones.

    Rows without a landing id cannot be merged and are written to the quarantine table.
    """
    spark = batch.sparkSession
    table = submissions_table(spark, store_dir)
    quarantine = quarantine_table(spark, store_dir)

    def upsert_valid_rows() -> None:
        latest = latest_per_key(
            batch.filter("landing_id IS NOT NULL"),
            ["landing_id"],
            _SUBMISSION_ORDER_COLUMNS,
        )
        table.add(
            _filter_new_or_updated(
                latest, table.read(), ["landing_id"], _SUBMISSION_ORDER_COLUMNS
            )
        )

    def quarantine_invalid_rows() -> None:
        invalid = batch.filter("landing_id IS NULL")
        existing = quarantine.read().distinct()
        quarantine.add(
            lookup_join(
                invalid, existing, existing.columns, "left_anti", nulls_match=True
            )
        )

    run_concurrently(spark, upsert_valid_rows, quarantine_invalid_rows)
    return table.read_outcomes("action", "kept")


def merge_answers(batch: DataFrame, store_dir: str, newer: DataFrame) -> DataFrame:
    """Insert the answers of new submissions, and replace those of the landing ids in ``newer``.

    A submission's answers are replaced as a set, so answers missing from the new set are removed.
    """
    table = answers_table(batch.sparkSession, store_dir)
    batch = batch.filter("landing_id IS NOT NULL")
    stored_ids = prune_to_batch_keys(
        table.read().select("landing_id"), batch, ["landing_id"]
    ).distinct()
    not_newer_ids = (
        batch.select("landing_id").distinct().join(newer, "landing_id", "left_anti")
    )
    stale_ids = stage(not_newer_ids.join(stored_ids, "landing_id"))
    changes = lookup_join(batch, stale_ids, ["landing_id"], "left_anti")
    table.add(changes.withColumn(OUTCOME_COLUMN, F.lit("batch")))
    return table.read_outcomes("origin", "stored")


def find_reingested_ids(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the landing ids ingested later in the batch than in the stored submissions."""

    def get_latest_ingestion_times(submissions: DataFrame, alias: str) -> DataFrame:
        return submissions.groupBy("landing_id").agg(
            F.max("ingested_at_ts").alias(alias)
        )

    return (
        get_latest_ingestion_times(batch, "new")
        .join(get_latest_ingestion_times(stored, "old"), "landing_id", "left")
        .filter("coalesce(new > old, new IS NOT NULL)")
        .select("landing_id")
    )


def build_batch_leads(silver: SilverTables, store_dir: str) -> DataFrame:
    """Build a batch's leads, mapping each non-standard question to its registered column.

    Standard columns are assigned to the questions that map to them in this batch. All other names
    come from the store's registry, so email_2 always refers to the same question, even if a batch
    lacks the other questions with that base name.
    """
    standard_names = (*LEAD_COLUMNS, *COUNTRY_ANSWERS)
    columns = get_question_columns(silver)
    extra_base_names = {
        row.question_ref: (
            base_name(row) if row.stored_name == row.column_name else row.stored_name
        )
        for row in columns
        if row.stored_name not in standard_names
    }
    spark = silver.answers.sparkSession
    registry_dir = f"{store_dir}/{COLUMN_REGISTRY}"
    registered_names = register_names(
        spark, extra_base_names, registry_dir, reserved=standard_names
    )
    return build_leads(silver, column_names_by_ref(columns) | registered_names)


def merge_leads(batch: DataFrame, store_dir: str) -> DataFrame:
    """Insert new leads, and replace the entire row of leads that have a later submission.

    New question columns in the batch are added to the schema and are null for older leads. Columns
    are matched by name, so build the batch with ``build_batch_leads``.
    """
    table = leads_table(batch.sparkSession, store_dir)
    table.add(
        _filter_new_or_updated(batch, table.read(), CONTACT_KEY, ["submitted_at_ts"])
    )
    return table.read_outcomes("action", "kept")


def merge_bronze(
    responses: DataFrame, questions: DataFrame, store_dir: str
) -> DataFrame:
    """Merge a bronze batch into the answers, submissions and leads of a store; return the leads.

    Answers are merged first, because detecting newer answers relies on the submissions as they
    were before the merge. If interrupted, repeating the call completes the merge.
    """
    silver = build_staged_silver(responses, questions)
    stored = submissions_table(responses.sparkSession, store_dir).read()
    merge_answers(
        silver.answers, store_dir, find_reingested_ids(silver.submissions, stored)
    )
    merge_submissions(silver.submissions, store_dir)
    return merge_leads(build_batch_leads(silver, store_dir), store_dir)


def silver_submissions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned bronze submissions into a copy of the stored submissions.

    Returns the latest ingested row per landing id. ``action`` indicates whether the row was
    inserted, updated or kept.
    """
    store_dir = new_scratch_folder(spark, "store")
    _, batch = run_concurrently(
        spark,
        lambda: merge_submissions(load_submissions(spark, data_dir), store_dir),
        lambda: stage(clean_submissions(load_responses(spark, data_dir))),
    )
    return merge_submissions(batch, store_dir)


def silver_answers_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned bronze answers into a copy of the stored answers.

    If a submission was re-ingested later, the batch's answers replace all of its stored answers.
    Returns the distinct answers, with ``origin`` set to stored or batch.
    """
    store_dir = new_scratch_folder(spark, "store")
    stored = load_answers(spark, data_dir).filter("landing_id IS NOT NULL")
    _, batch = run_concurrently(
        spark,
        lambda: answers_table(spark, store_dir).replace(stored),
        lambda: build_staged_silver(*load_bronze(spark, data_dir)),
    )
    reingested_ids = find_reingested_ids(
        batch.submissions, load_submissions(spark, data_dir)
    )
    return merge_answers(batch.answers, store_dir, reingested_ids).distinct()


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the leads built from bronze into the leads built from the stored fact tables.

    Returns one row per email and phone in either input; leads are never deleted. Only a later
    submission replaces a stored lead. ``action`` indicates whether it was inserted, updated or kept.
    """
    _, merged = build_stored_and_merged_leads(
        load_silver(spark, data_dir), *load_bronze(spark, data_dir)
    )
    return merged.select(*LEAD_COLUMNS, "action")


def build_stored_and_merged_leads(
    stored: SilverTables, responses: DataFrame, questions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build a new lead table from silver; return it before and after merging a bronze batch."""
    spark = responses.sparkSession
    store_dir = new_scratch_folder(spark, "store")
    table = leads_table(spark, store_dir)
    _, batch = run_concurrently(
        spark,
        lambda: table.replace(build_batch_leads(stored, store_dir)),
        lambda: build_staged_silver(responses, questions),
    )
    return table.read(), merge_leads(
        stage(build_batch_leads(batch, store_dir)), store_dir
    )
