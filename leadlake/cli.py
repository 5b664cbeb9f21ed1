"""The command line: one command per job, for a scheduler to call. A failure exits non-zero."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlake.catalog import discover_queries
from leadlake.operators.gold import LEAD_COLUMNS
from leadlake.plans.etl import layout
from leadlake.plans.etl.backfill import DATES_PER_PASS, backfill
from leadlake.plans.etl.cleaning import build_silver
from leadlake.plans.etl.exports import export_forms
from leadlake.plans.etl.lead_table import build_gold
from leadlake.plans.etl.merges import leads_table, merge_bronze
from leadlake.plans.etl.question_versions import update_history
from leadlake.plans.etl.registry import register_batch
from leadlake.plans.etl.retention import parse_cutoff, purge
from leadlake.plans.etl.runs import parse_run_date, refresh, run_day
from leadlake.plans.etl.warehouse import load_star
from leadlake.plans.inputs import load_definitions, load_pages
from leadlake.plans.reports.publishing import publish_reports
from leadlake.session import build_session
from leadlake.sources.landing import land_api_responses
from leadlake.sources.scratch import scratch_space
from leadlake.sources.tables import stream_table
from leadlake.streaming.booking_match import start_booking_match
from leadlake.streaming.bursts import start_network_bursts
from leadlake.streaming.counts import start_answer_tally, start_source_windows
from leadlake.streaming.loading import (
    start_bronze_ingest,
    start_latest_lead,
    start_silver_facts,
)

# Maps each stream name to its start function and source tables.
STREAMS = {
    "bronze-ingest": (start_bronze_ingest, "response_pages"),
    "silver-facts": (start_silver_facts, "bronze_responses"),
    "latest-lead": (start_latest_lead, "bronze_responses"),
    "answer-tally": (start_answer_tally, "form_answers"),
    "source-windows": (start_source_windows, "form_submissions"),
    "network-bursts": (start_network_bursts, "bronze_responses"),
    "booking-match": (start_booking_match, "bronze_responses", "call_bookings"),
}

_DIR_ARG_HELP = {
    "payload_dir": "holds the saved replies below responses/ and definitions/",
    "data_dir": "holds the input tables, each as <name>.parquet",
    "base_dir": "holds bronze/, silver/, gold/ and the record of finished tasks",
    "bronze_dir": "holds the CSV files below responses/ and questions/",
    "silver_dir": "holds the two fact tables and the question dimension",
    "gold_dir": "holds the lead table",
    "table_dir": "the table that the job keeps",
    "store_dir": "holds the merged answers, submissions and leads",
    "star_dir": "holds the lead fact and its three dimensions",
    "stored_dir": "holds form_answers, form_submissions, call_bookings and leads as <name>.parquet",
    "purged_dir": "gets the same tables without the inactive people, and an account",
    "export_dir": "gets one table per form, and their manifest",
    "report_dir": "gets one table per report",
    "stream_dir": "holds the stream's checkpoint and tables",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *dir_args: str, choices: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="%(choices)s"
            )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=_DIR_ARG_HELP[dir_arg])
        return subparser

    land_parser = add_command(
        "land", "collect saved JSON replies into tables", "payload_dir", "data_dir"
    )
    land_parser.add_argument("--date", type=parse_run_date, help="only this run date")

    daily_parser = add_command(
        "daily", "extract, clean and build one run date", "data_dir", "base_dir"
    )
    daily_parser.add_argument(
        "--date", required=True, type=parse_run_date, help="like 2025-03-23"
    )

    backfill_parser = add_command(
        "backfill", "build the leads of many run dates", "data_dir", "table_dir"
    )
    backfill_parser.add_argument(
        "--first", type=parse_run_date, help="default: the first that has landed"
    )
    backfill_parser.add_argument(
        "--last", type=parse_run_date, help="default: the last that has landed"
    )
    backfill_parser.add_argument(
        "--redo", action="store_true", help="rebuild finished dates too"
    )
    backfill_parser.add_argument(
        "--per-pass", type=int, default=DATES_PER_PASS, help="dates at a time"
    )

    add_command(
        "silver", "clean bronze CSV into the silver tables", "bronze_dir", "silver_dir"
    )
    add_command(
        "gold", "build the lead table from the silver tables", "silver_dir", "gold_dir"
    )
    add_command(
        "refresh", "rebuild silver and gold from a base folder's bronze", "base_dir"
    )
    add_command(
        "merge",
        "merge bronze CSV into the tables of a store",
        "bronze_dir",
        "store_dir",
    )
    add_command(
        "register",
        "fix the column names of a silver layer's refs",
        "silver_dir",
        "table_dir",
    )
    add_command(
        "star",
        "load a store's leads into a star for reporting tools",
        "store_dir",
        "star_dir",
    )
    add_command("export", "write one lead table per form", "data_dir", "export_dir")
    add_command(
        "reports", "write the reports on a stored lead table", "gold_dir", "report_dir"
    )

    history_parser = add_command(
        "history", "update the history of the questions", "data_dir", "table_dir"
    )
    history_parser.add_argument(
        "--since", type=parse_run_date, help="skip earlier run dates"
    )

    purge_parser = add_command(
        "purge", "rewrite tables without inactive people", "stored_dir", "purged_dir"
    )
    purge_parser.add_argument(
        "--cutoff", required=True, type=parse_cutoff, help="like 2025-06-01, UTC"
    )

    stream_parser = add_command(
        "stream", "run a stream", "data_dir", "stream_dir", choices=list(STREAMS)
    )
    stream_parser.add_argument(
        "--every", help='go on after catching up, at an interval like "5 minutes"'
    )

    query_names = sorted(discover_queries())
    add_command("list", "list the queries")
    add_command("describe", "say what a query returns", choices=query_names)
    query_parser = add_command(
        "query", "run a query and show its first rows", "data_dir", choices=query_names
    )
    query_parser.add_argument(
        "--output", help="store all rows in this new folder instead, as Parquet"
    )
    return parser


def _load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_pages(spark, data_dir), load_definitions(spark, data_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "land":
            land_api_responses(spark, args.payload_dir, args.data_dir, args.date)
        case "daily":
            run_day(
                *_load_raw_tables(spark, args.data_dir),
                args.date.isoformat(),
                args.base_dir,
            )
        case "backfill":
            raw_tables = _load_raw_tables(spark, args.data_dir)
            backfill(
                *raw_tables,
                args.table_dir,
                args.first,
                args.last,
                args.redo,
                args.per_pass,
            )
        case "silver":
            build_silver(spark, args.bronze_dir, args.silver_dir)
        case "gold":
            build_gold(spark, args.silver_dir, args.gold_dir)
        case "refresh":
            refresh(spark, args.base_dir)
        case "merge":
            merge_bronze(*layout.read_bronze(spark, args.bronze_dir), args.store_dir)
        case "register":
            silver = layout.read_silver(spark, args.silver_dir)
            register_batch(silver.answers, silver.questions, args.table_dir)
        case "star":
            load_star(leads_table(spark, args.store_dir).read(), args.star_dir)
        case "export":
            export_forms(*_load_raw_tables(spark, args.data_dir), args.export_dir)
        case "reports":
            leads_df = layout.read_gold(spark, args.gold_dir).select(*LEAD_COLUMNS)
            publish_reports(leads_df, args.report_dir)
        case "history":
            update_history(
                load_definitions(spark, args.data_dir), args.table_dir, args.since
            )
        case "purge":
            purge(spark, args.cutoff, args.stored_dir, args.purged_dir)
        case "stream":
            start_stream, *table_names = STREAMS[args.name]
            source_dfs = [
                stream_table(spark, args.data_dir, table_name)
                for table_name in table_names
            ]
            start_stream(*source_dfs, args.stream_dir, args.every).awaitTermination()
        case "query":
            result_df = discover_queries()[args.name](spark, args.data_dir)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(discover_queries()[args.name]))
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("leadlake").setLevel(logging.INFO)
        spark = SparkSession.getActiveSession() or build_session(
            f"leadlake {args.command}"
        )
        with scratch_space(spark):
            _run(spark, args)
