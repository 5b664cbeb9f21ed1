"""Flatten raw payloads into the bronze layer: one row of strings per submission or question."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.functions.json_text import is_nested_too_deeply, parse_array, parse_json
from leadlake.functions.text import null_if_empty
from leadlake.functions.times import format_stamp, parse_instant, utc_date
from leadlake.operators.groups import latest_per_key
from leadlake.schemas import FORM_FIELD, PAGE_HEADER, PAGE_ITEM

HTTP_OK = 200

# Default bronze value for a JSON subtree or question attribute missing from the payload.
MISSING_JSON_DEFAULT = "[]"

REASON_TOO_DEEP = "nested_too_deeply"

FETCH_ORDER = ("run_date", "fetched_at", "fetch_id")


def parse_payload_header() -> Column:
    """Parse a payload's top-level counts; null unless the response is complete and successful."""
    return F.when(
        F.col("http_status") == HTTP_OK, parse_json(F.col("body"), PAGE_HEADER)
    )


def parse_requests(requests: DataFrame, elements: Column) -> DataFrame:
    """Add the parsed ``elements`` to pages or definitions, or a failure ``reason`` if unusable.

    Only failed requests retain their body. Stage the result so that a job parses each payload only
    once.
    """
    reason = (
        F.when(F.isnotnull("elements") | parse_payload_header().isNotNull(), None)
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(is_nested_too_deeply(F.col("body")), REASON_TOO_DEEP)
        .otherwise("malformed_body")
    )
    parsed = requests.withColumn("elements", elements).withColumn("reason", reason)
    return parsed.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Apply ``parse_requests`` to response pages, using their items as the elements."""
    return parse_requests(pages, parse_page_items())


def parse_definitions(definitions: DataFrame) -> DataFrame:
    """Apply ``parse_requests`` to form definitions, using top-level fields as the elements."""
    fields = F.when(F.col("http_status") == HTTP_OK, parse_form_fields(F.col("body")))
    return parse_requests(definitions, fields)


def get_failed_requests(opened: DataFrame) -> DataFrame:
    """Return the rows of a ``parse_requests`` result that have a failure ``reason``."""
    return opened.filter("reason IS NOT NULL").drop("elements")


def parse_page_items(item_schema: StructType = PAGE_ITEM) -> Column:
    """Parse the items of a response page using ``item_schema``; null if the request failed."""
    subtrees = [name for name in ("metadata", "answers") if name in item_schema.names]
    items = parse_array(F.col("body"), item_schema, "items", subtrees)
    return F.when(F.col("http_status") == HTTP_OK, items)


def parse_form_fields(json_text: Column) -> Column:
    """Parse the top-level questions of a form definition or of a group's properties."""
    return parse_array(json_text, FORM_FIELD, "fields", ["properties"])


def _with_default(source_col: str, default: str, alias: str) -> Column:
    return F.coalesce(source_col, F.lit(default)).alias(alias)


def flatten_pages(
    pages: DataFrame, keep_cols: Sequence[str] = (), opened: bool = False
) -> DataFrame:
    """Explode pages into one bronze response per item, preceded by ``keep_cols`` and ``item_no``.

    Set ``opened`` if the pages have already been through ``parse_pages``.
    """
    elements = F.col("elements") if opened else parse_page_items()
    items = pages.select(
        *keep_cols,
        format_stamp("fetched_at").alias("ingested_at"),
        F.posexplode(elements).alias("index", "item"),
    )
    return items.select(
        *keep_cols,
        (F.col("index") + 1).alias("item_no"),
        *(
            _with_default(f"item.{key}", "", key)
            for key in ("landing_id", "landed_at", "submitted_at")
        ),
        "ingested_at",
        *(
            _with_default(f"item.{key}", MISSING_JSON_DEFAULT, key)
            for key in ("metadata", "answers")
        ),
    )


def flatten_definitions(
    definitions: DataFrame, keep_cols: Sequence[str] = (), opened: bool = False
) -> DataFrame:
    """Explode top-level fields into bronze questions, preceded by ``keep_cols`` and ``field_no``.

    Set ``opened`` if the definitions have already been through ``parse_definitions``.
    """
    elements = F.col("elements") if opened else parse_form_fields(F.col("body"))
    fields = definitions.select(
        *keep_cols, F.posexplode(elements).alias("index", "field")
    )
    required = F.when(F.col("field.validations.required"), "True").otherwise("False")
    return fields.select(
        *keep_cols,
        (F.col("index") + 1).alias("field_no"),
        *(
            _with_default(f"field.{key}", MISSING_JSON_DEFAULT, f"question_{key}")
            for key in ("id", "title", "ref", "properties")
        ),
        required.alias("question_required"),
        _with_default("field.type", MISSING_JSON_DEFAULT, "question_type"),
    )


def get_latest_definitions(
    definitions: DataFrame, however_deep: bool = False
) -> DataFrame:
    """Return the latest successful fetch for each form.

    Payloads that exceed the parser's nesting limit are excluded unless ``however_deep`` is set.
    """
    is_valid = parse_payload_header().isNotNull()
    if however_deep:
        is_valid |= (F.col("http_status") == HTTP_OK) & is_nested_too_deeply(
            F.col("body")
        )
    return latest_per_key(definitions.filter(is_valid), ["form_id"], FETCH_ORDER)


def get_daily_definitions(definitions: DataFrame) -> DataFrame:
    """Return each form's latest successful fetch per run date.

    ``next_date`` is the run date of the form's next snapshot.
    """
    valid_definitions = definitions.filter(parse_payload_header().isNotNull())
    snapshots = latest_per_key(
        valid_definitions, ["form_id", "run_date"], FETCH_ORDER[1:]
    )
    # Deduplication leaves one row per form per day, which bounds the window partition size.
    form_window = Window.partitionBy("form_id").orderBy("run_date")
    return snapshots.withColumn("next_date", F.lead("run_date").over(form_window))


def days_outside_window() -> Column:
    """Return the signed offset in days of ``submitted_at`` from the UTC day before ``run_date``."""
    return F.datediff(utc_date(parse_instant(F.col("submitted_at"))), "run_date") + 1


def filter_to_daily_window(responses: DataFrame) -> DataFrame:
    """Keep responses submitted in their run's daily window (start inclusive, end exclusive)."""
    return responses.filter(days_outside_window() == 0)


def nullify_empty_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert empty bronze fields to null, for jobs that build silver without persisting bronze."""
    return df.withColumns({name: null_if_empty(name) for name in schema.names})
