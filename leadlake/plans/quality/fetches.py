"""Data quality checks for the raw response pages in the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from leadlake.functions.json_text import evaluate_once, parse_json
from leadlake.operators.bronze import HTTP_OK, days_outside_window, parse_page_items
from leadlake.plans.inputs import load_pages
from leadlake.schemas import STRING, make_struct, make_string_struct


def audit_fetch_windows(pages: DataFrame) -> DataFrame:
    """Count the items inside and outside the requested one-day window per run date.

    An item outside its run's window is ``never_loaded`` unless another run fetched it in-window.
    """
    offset = F.col("offset")
    items = pages.select(
        "run_date",
        F.inline(parse_page_items(make_string_struct("landing_id", "submitted_at"))),
    )
    item_counts = (
        items.groupBy(*items.columns)
        .count()
        .withColumn("offset", days_outside_window())
    )
    # There is now one row per item and run date, so the number of run dates bounds this window.
    item_window = Window.partitionBy("landing_id", "submitted_at")
    is_loaded = F.isnotnull("landing_id") & F.bool_or(offset == 0).over(item_window)
    metric_conditions = {
        "items": F.lit(True),
        "in_window": offset == 0,
        "before_window": offset < 0,
        "after_window": offset > 0,
        "undated": offset.isNull(),
        "never_loaded": (offset != 0) & ~F.col("is_loaded"),
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    return (
        item_counts.withColumn("is_loaded", is_loaded).groupBy("run_date").agg(*totals)
    )


def daily_slice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's items against its one-day window.

    One row per run date, counting the items that are inside, before or after the requested day, or
    undated. ``never_loaded`` counts the out-of-window items that no other run loads either, and
    that are therefore missing from every daily lead table.
    """
    return audit_fetch_windows(load_pages(spark, data_dir))


def _parse_page_counts() -> Column:
    """Extract a successful page's ``total_items`` and ``received`` count, usually in one parse."""

    def parse_counts(item_type: DataType, require_items: bool) -> Column:
        def extract_counts(page: Column) -> Column:
            counts = F.struct(
                page.total_items.alias("total_items"),
                F.array_size(page.items).alias("received"),
            )
            return F.when((page.items if require_items else page).isNotNull(), counts)

        schema = make_struct(total_items=DoubleType(), items=ArrayType(item_type))
        return evaluate_once(parse_json(F.col("body"), schema), extract_counts)

    # Non-object items only parse as strings. That copies every item, so it is just the fallback.
    page_counts = F.coalesce(
        parse_counts(make_string_struct("landing_id"), True),
        parse_counts(STRING, False),
    )
    return F.when(F.col("http_status") == HTTP_OK, page_counts)


def compare_item_counts(pages: DataFrame) -> DataFrame:
    """Compare expected and received items per form and run date. A refetched page counts once."""
    total_items = F.col("header.total_items")
    expected_items = F.when(
        total_items == F.rint(total_items), total_items.try_cast("long")
    )
    fetch_order = F.when(F.isnotnull("header"), F.struct("fetched_at", "page_id"))
    return (
        pages.withColumn("header", _parse_page_counts())
        .groupBy("form_id", "run_date", "page_no")
        .agg(
            F.count("*").alias("tries"),
            F.count("header").alias("successes"),
            F.max_by(expected_items, fetch_order).alias("announced"),
            F.max_by("header.received", fetch_order).alias("received"),
        )
        .groupBy("form_id", "run_date")
        .agg(
            F.expr("sum(tries) AS requests"),
            F.expr("sum(tries - successes) AS failed"),
            F.expr("max(announced) AS announced_items"),
            F.expr("coalesce(sum(received), 0) AS received_items"),
        )
        .selectExpr(
            "*",
            """CASE WHEN failed = requests THEN 'failed'
                    WHEN received_items < announced_items THEN 'short'
                    ELSE 'complete' END AS status""",
        )
    )


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forms and run dates whose extraction failed or was incomplete.

    One row per form and run date, with the request count and the expected and received item counts.
    ``status`` is failed if no page was usable, short if items are missing, and otherwise complete.
    """
    return compare_item_counts(load_pages(spark, data_dir))
