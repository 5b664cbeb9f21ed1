"""Extraction job: flatten landed API payloads into bronze CSV files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.json_text import MAX_NESTING_DEPTH, is_nested_too_deeply
from leadlake.operators.bronze import (
    FETCH_ORDER,
    get_failed_requests,
    flatten_definitions,
    flatten_pages,
    parse_form_fields,
    filter_to_daily_window,
    get_latest_definitions,
    parse_definitions,
    parse_pages,
)
from leadlake.operators.groups import latest_per_key
from leadlake.operators.sizing import repartition_if_small
from leadlake.plans.etl import layout
from leadlake.plans.inputs import load_definitions, load_pages
from leadlake.schemas import BRONZE_QUESTIONS, BRONZE_RESPONSES
from leadlake.session import run_concurrently
from leadlake.sources.scratch import new_scratch_folder, stage, staged
from leadlake.sources.tables import write_csv, write_parquet

log = logging.getLogger(__name__)

_MAX_LOGGED_STATUSES = 10

_FIELDS_KEY = '"fields"'
_NODE_SCHEMA = (
    "STRUCT<path STRING, depth INT, question_id STRING, question_ref STRING, "
    "question_title STRING, question_type STRING, parent_id STRING, inside STRING>"
)


def report_failures(parsed_df: DataFrame, path: str) -> None:
    """Write the failed requests with status and reason, and log the most frequent statuses."""
    failed_df = write_parquet(get_failed_requests(parsed_df), path)
    status_counts = (
        failed_df.groupBy("http_status")
        .count()
        .orderBy(F.desc("count"))
        .take(_MAX_LOGGED_STATUSES)
    )
    if status_counts:
        log.warning(
            "Unusable requests by HTTP status: %s. See %s", dict(status_counts), path
        )


def ingest_responses(
    pages: DataFrame, bronze_dir: str, only_in_window: bool = False
) -> DataFrame:
    """Overwrite the bronze responses with the page items; return them with page id and run date.

    Failed pages are written to a report in the same directory. ``only_in_window`` filters out
    items outside the day that their run requested.
    """
    parsed_df = stage(parse_pages(pages))
    items = flatten_pages(parsed_df, ["page_id", "run_date"], opened=True)
    responses = filter_to_daily_window(items) if only_in_window else items
    run_concurrently(
        pages.sparkSession,
        lambda: write_csv(
            responses, f"{bronze_dir}/{layout.RESPONSES}", BRONZE_RESPONSES
        ),
        lambda: report_failures(parsed_df, f"{bronze_dir}/{layout.FAILED_PAGES}"),
    )
    return responses


def ingest_questions(definitions: DataFrame, bronze_dir: str) -> DataFrame:
    """Overwrite the bronze questions from each form's latest definition and return them.

    Failed fetches are written to a report in the same directory.
    """
    with staged(parse_definitions(repartition_if_small(definitions))) as parsed_df:
        latest_df, _ = run_concurrently(
            definitions.sparkSession,
            lambda: stage(
                latest_per_key(
                    parsed_df.filter("reason IS NULL"), ["form_id"], FETCH_ORDER
                )
            ),
            lambda: report_failures(
                parsed_df, f"{bronze_dir}/{layout.FAILED_DEFINITIONS}"
            ),
        )
    questions = flatten_definitions(latest_df, ["form_id"], opened=True)
    write_csv(questions, f"{bronze_dir}/{layout.QUESTIONS}", BRONZE_QUESTIONS)
    return questions


def extract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all landed response pages into bronze responses.

    One row per item of every valid page, keyed by page id and ``item_no``; an item that was fetched
    twice appears twice. Metadata and answers remain JSON strings, and the fetch time becomes the
    ingestion timestamp. The rows are also written as CSV, along with a report of the failed pages.
    """
    responses = ingest_responses(
        load_pages(spark, data_dir), new_scratch_folder(spark, layout.BRONZE)
    )
    return responses.select("page_id", "item_no", "run_date", *BRONZE_RESPONSES.names)


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each form's latest definition into bronze questions.

    One row per top-level field of the form's latest valid fetch, with ``[]`` for missing
    attributes. The rows are also written as CSV, along with a report of the failed fetches.
    """
    return ingest_questions(
        load_definitions(spark, data_dir), new_scratch_folder(spark, layout.BRONZE)
    )


def flatten_groups(definitions: DataFrame) -> DataFrame:
    """Flatten all questions and groups, at any depth, giving each a ``path`` such as 24.2.1.

    A form's tree is contained in one row, so it is expanded breadth-first without a shuffle.
    A form with more than about 330 levels of nested groups cannot be parsed and fails the job.
    """

    def expand_level(nodes: Column, depth: Column) -> Column:
        groups = F.filter(
            nodes, lambda node: (node.depth == depth) & node.inside.isNotNull()
        )
        return F.concat(
            nodes, F.flatten(F.array_compact(F.transform(groups, _child_nodes)))
        )

    def add_descendant_count(node: Column) -> Column:
        descendant_paths = F.filter(
            "tree.path", lambda path: path.startswith(F.concat(node.path, F.lit(".")))
        )
        count = F.when(node.inside.isNull(), 0).otherwise(F.size(descendant_paths))
        return node.dropFields("inside").withField("descendants", count)

    root = F.expr("(null, 0, null, null, null, null, null, body)").cast(_NODE_SCHEMA)
    # The number of "fields" keys is an upper bound on the tree depth.
    depths = F.sequence(F.lit(0), F.regexp_count("body", F.lit(_FIELDS_KEY)))
    error_message = F.format_string(
        f"Form %s nests more than {MAX_NESTING_DEPTH} brackets.", "form_id"
    )

    def raise_if_too_deep(tree: Column) -> Column:
        is_too_deep = (F.size(tree) == 1) & is_nested_too_deeply(F.col("body"))
        return F.when(is_too_deep, F.raise_error(error_message)).otherwise(tree)

    return (
        definitions.withColumn(
            "tree", F.aggregate(depths, F.array(root), expand_level, raise_if_too_deep)
        )
        .select("form_id", F.inline(F.transform("tree", add_descendant_count)))
        .filter("depth > 0")
    )


def _child_nodes(group: Column) -> Column:
    """Return a node's direct children. ``inside`` holds the JSON of their own children, if any."""

    def build_node(field: Column, index: Column) -> Column:
        return F.struct(
            F.concat_ws(".", group.path, (index + 1).cast("string")),
            group.depth + 1,
            *(field[key] for key in ("id", "ref", "title", "type")),
            group.question_id,
            F.when(field.properties.contains(_FIELDS_KEY), field.properties),
        ).cast(_NODE_SCHEMA)

    return F.transform(parse_form_fields(group.inside), build_node)


def nested_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all questions, including those nested in groups, which the bronze questions omit.

    One row per field or group of each form's latest definition, with its position as a dotted
    ``path``, its ``depth``, the id of its parent group and its number of descendants.
    """
    return flatten_groups(
        get_latest_definitions(load_definitions(spark, data_dir), however_deep=True)
    )
