"""Streaming counts. Events are deduplicated in state, and each batch adds only the new ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.answers import is_choice_answer
from leadlake.functions.text import normalize_campaign_tag
from leadlake.operators.groups import with_group_total
from leadlake.operators.joins import join_on, lookup_join
from leadlake.plans.inputs import load_questions
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder, staged
from leadlake.sources.tables import stream_table
from leadlake.streaming.runner import deduplicate_stream, start_stateful_stream

_TALLY_SCHEMA = "question_ref STRING, answer_value STRING, submissions LONG"
_WINDOW_COUNTS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, source STRING, submissions LONG"
)


def _increment_counts(
    table: LayeredTable,
    events: DataFrame,
    batch_id: int,
    read_filter: Column | None = None,
) -> None:
    """Add the events to the stored per-group counts, upserting only the affected groups."""
    group_cols = events.columns
    with staged(
        events.groupBy(*group_cols).agg(F.count("*").alias("submissions"))
    ) as batch_counts:
        stored_counts = join_on(
            table.read(read_filter),
            batch_counts.select(*group_cols),
            group_cols,
            "left_semi",
            nulls_match=True,
        )
        grouped = batch_counts.unionByName(stored_counts).groupBy(*group_cols)
        table.add(grouped.agg(F.sum("submissions").alias("submissions")), batch_id)


def tally_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of answer counts maintained by ``start_answer_tally``."""
    return LayeredTable(
        spark, f"{folder}/tally", ["question_ref", "answer_value"], _TALLY_SCHEMA
    )


def start_answer_tally(
    answers: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts submissions per answer, ignoring duplicates however late."""
    choice_answers = answers.filter(is_choice_answer()).select(
        "landing_id", "question_ref", "answer_value"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _increment_counts(
            tally_table(batch_df.sparkSession, folder),
            batch_df.drop("landing_id"),
            batch_id,
        )

    return start_stateful_stream(
        deduplicate_stream(choice_answers), write_batch, folder, every
    )


def format_tally(tally: DataFrame, questions: DataFrame) -> DataFrame:
    """Add the question title and each answer's share of the question total to the tally."""
    titles = questions.groupBy("question_ref").agg(
        F.min("question_title").alias("question_title")
    )
    totals = with_group_total(tally, ["question_ref"], "submissions", "total")
    return lookup_join(totals, titles, ["question_ref"]).selectExpr(
        "question_ref",
        "answer_value",
        "question_title",
        "submissions",
        "submissions / total AS share",
    )


def stream_answer_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the choice and yes/no answers as a stream, and return the results.

    Returns one row per question and answer, with the question title, the number of submissions
    that chose the answer and their share of the question total.
    """
    folder = new_scratch_folder(spark, "tally-stream")
    start_answer_tally(
        stream_table(spark, data_dir, "form_answers"), folder
    ).awaitTermination()
    return format_tally(
        tally_table(spark, folder).read(), load_questions(spark, data_dir)
    )


def window_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table of windowed counts maintained by ``start_source_windows``."""
    key_cols = ["window_start", "window_end", "source"]
    return LayeredTable(spark, f"{folder}/windows", key_cols, _WINDOW_COUNTS_SCHEMA)


def start_source_windows(
    submissions: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts submissions per source in 24-hour windows sliding by six hours."""
    events = submissions.select(
        "landing_id",
        "submitted_at_ts",
        normalize_campaign_tag("utm_source").alias("source"),
    ).dropna()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = batch_df.select(
            "source", F.window("submitted_at_ts", "24 hours", "6 hours")
        )
        windowed_events = windows.selectExpr(
            "window.start window_start", "window.end window_end", "source"
        )
        start_micros = F.unix_micros("window_start")
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in windowed_events.agg(
                F.min(start_micros), F.max(start_micros)
            ).first()
        )
        window_filter = F.col("window_start").between(*bounds)
        _increment_counts(
            window_table(batch_df.sparkSession, folder),
            windowed_events,
            batch_id,
            window_filter,
        )

    return start_stateful_stream(deduplicate_stream(events), write_batch, folder, every)


def stream_source_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submission stream in sliding windows, and return the counts.

    Returns one row per source and 24-hour window of submission time, with a six-hour slide.
    Re-ingested rows are counted once, and late rows are still counted.
    """
    folder = new_scratch_folder(spark, "window-stream")
    submissions = stream_table(spark, data_dir, "form_submissions")
    start_source_windows(submissions, folder).awaitTermination()
    return window_table(spark, folder).read()
