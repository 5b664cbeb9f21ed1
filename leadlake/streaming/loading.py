"""Streaming loads for the bronze, silver and latest-lead tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.times import parse_instant, utc_date
from leadlake.operators.bronze import get_failed_requests, flatten_pages, parse_pages
from leadlake.operators.gold import CONTACT_KEY, build_cleaned_fields
from leadlake.operators.groups import top_n_per_key
from leadlake.operators.silver import (
    get_answered_submissions,
    clean_answers,
    clean_submissions,
)
from leadlake.operators.sizing import repartition_if_small
from leadlake.plans.etl import layout
from leadlake.schemas import (
    BRONZE_RESPONSES,
    RESPONSE_PAGES,
    SILVER_ANSWERS,
    SILVER_SUBMISSIONS,
)
from leadlake.session import run_concurrently
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder, staged
from leadlake.sources.tables import stream_table
from leadlake.streaming.runner import (
    period_partition_filter,
    start_stateful_stream,
    start_stream,
)

_SUBMISSION_COLUMNS = ["form_id", "landing_id", "landed_at", "submitted_at"]

_LEAD_QUESTIONS = ("name", "annual_income", "available_funding")
_LEAD_ORDER = ("submitted_at_ts", "landing_id", *_LEAD_QUESTIONS, "utm_source")
_LEAD_SCHEMA = (
    "email STRING, phone STRING, landing_id STRING, submitted_at_ts TIMESTAMP, name STRING, "
    "annual_income STRING, available_funding STRING, utm_source STRING"
)


def bronze_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the responses table written by ``start_bronze_ingest``, partitioned by landing date."""
    schema = f"form_id STRING, {BRONZE_RESPONSES.toDDL()}, landed_date DATE"
    path = f"{folder}/{layout.RESPONSES}"
    return LayeredTable(spark, path, schema=schema, partition_by=["landed_date"])


def failed_pages_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of pages quarantined by ``start_bronze_ingest``, each with a ``reason``."""
    schema = f"{RESPONSE_PAGES.toDDL()}, reason STRING"
    return LayeredTable(spark, f"{folder}/{layout.FAILED_PAGES}", schema=schema)


def start_bronze_ingest(
    pages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends deduplicated submissions to bronze and quarantines failed pages.

    Batches are deduplicated against the table itself. All duplicates of a submission share a
    landing date, so each batch is only anti-joined to the keys in the date partitions it touches.
    """

    def append_new_submissions(parsed_pages: DataFrame, batch_id: int) -> None:
        table = bronze_table(parsed_pages.sparkSession, folder)
        items = flatten_pages(parsed_pages, ["form_id", "page_id"], opened=True)
        items = items.withColumn(
            "landed_date", utc_date(parse_instant(F.col("landed_at")))
        )
        deduplicated = top_n_per_key(
            items, _SUBMISSION_COLUMNS, ["ingested_at", "page_id", "item_no"], 1, "copy"
        )
        incoming = deduplicated.select(
            "form_id", *BRONZE_RESPONSES.names, "landed_date"
        )
        # Use epoch days because an item may be dated year 0, which Python dates cannot represent.
        existing = table.read(
            period_partition_filter(items, F.unix_date("landed_date"))
        )
        table.add(incoming.join(existing, _SUBMISSION_COLUMNS, "left_anti"), batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        failed_pages = failed_pages_table(batch_df.sparkSession, folder)
        with staged(parse_pages(repartition_if_small(batch_df))) as parsed_pages:
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_new_submissions(parsed_pages, batch_id),
                lambda: failed_pages.add(get_failed_requests(parsed_pages), batch_id),
            )

    return start_stream(pages, write_batch, folder, every)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response pages as a stream, and return the bronze table.

    Returns one row per form, landing id, landing time and submission time, regardless of how often
    or how far apart the item was fetched. The first record to arrive is kept.
    """
    folder = new_scratch_folder(spark, "bronze-stream")
    start_bronze_ingest(
        stream_table(spark, data_dir, "response_pages"), folder
    ).awaitTermination()
    return bronze_table(spark, folder).read().drop("landed_date")


def fact_tables(spark: SparkSession, folder: str) -> tuple[LayeredTable, LayeredTable]:
    """Return the answers and submissions fact tables written by ``start_silver_facts``."""
    return (
        LayeredTable(spark, f"{folder}/{layout.ANSWERS_FACT}", schema=SILVER_ANSWERS),
        LayeredTable(
            spark, f"{folder}/{layout.SUBMISSIONS_FACT}", schema=SILVER_SUBMISSIONS
        ),
    )


def start_silver_facts(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start one stream that appends to both fact tables. Replays are idempotent for each table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers, submissions = fact_tables(batch_df.sparkSession, folder)
        run_concurrently(
            batch_df.sparkSession,
            lambda: answers.add(
                clean_answers(repartition_if_small(batch_df)), batch_id
            ),
            lambda: submissions.add(clean_submissions(batch_df), batch_id),
        )

    return start_stream(responses, write_batch, folder, every)


def summarize_facts(answers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Summarize the two fact tables by landing id."""
    flagged_submissions = submissions.withColumn("is_submission", F.lit(True))
    return (
        flagged_submissions.unionByName(answers, allowMissingColumns=True)
        .groupBy("landing_id")
        .agg(
            F.expr("count(is_submission) AS submission_rows"),
            F.expr("count_if(is_submission IS NULL) AS answer_rows"),
            F.expr("count(answer_value) AS valued_answers"),
            F.expr("max(submitted_at_ts) AS last_submitted_at_ts"),
            F.expr("min(utm_source) AS utm_source"),
        )
    )


def stream_silver_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze responses as a stream, and summarize the two fact tables.

    Returns one row per landing id, with its row count in each table, number of non-null answers,
    latest submission time and source.
    """
    folder = new_scratch_folder(spark, "silver-stream")
    start_silver_facts(
        stream_table(spark, data_dir, "bronze_responses"), folder
    ).awaitTermination()
    return summarize_facts(*(table.read() for table in fact_tables(spark, folder)))


def latest_lead_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of leads maintained by ``start_latest_lead``."""
    return LayeredTable(spark, f"{folder}/leads", CONTACT_KEY, _LEAD_SCHEMA)


def start_latest_lead(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest submission per email and phone, by event time."""
    latest_leads = (
        get_answered_submissions(responses, *CONTACT_KEY, *_LEAD_QUESTIONS)
        .groupBy("email", build_cleaned_fields(F.col)["phone"].alias("phone"))
        .agg(F.max(F.struct(*_LEAD_ORDER)).alias("latest"))
        .select(*CONTACT_KEY, "latest.*")
        .select(
            *CONTACT_KEY,
            "landing_id",
            "submitted_at_ts",
            *_LEAD_QUESTIONS,
            "utm_source",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_lead_table(batch_df.sparkSession, folder).add(
            batch_df.hint("rebalance"), batch_id
        )

    return start_stateful_stream(latest_leads, write_batch, folder, every)


def stream_latest_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert leads from the response stream, and return the lead table.

    Returns one row per email and phone, with the name, income, budget and source of the latest
    submission. Responses are processed independently: answers are not merged by landing id.
    """
    folder = new_scratch_folder(spark, "lead-stream")
    start_latest_lead(
        stream_table(spark, data_dir, "bronze_responses"), folder
    ).awaitTermination()
    return latest_lead_table(spark, folder).read()
