"""Report how changes to a question's wording or required flag affect its answer rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.answers import parse_answers
from leadlake.functions.json_text import prevent_pushdown
from leadlake.functions.times import parse_instant, utc_date
from leadlake.operators.bronze import flatten_pages
from leadlake.operators.groups import latest_per_key
from leadlake.operators.joins import join_on
from leadlake.plans.etl.question_versions import build_version_history
from leadlake.plans.inputs import load_definitions, load_pages
from leadlake.schemas import make_struct, make_string_struct
from leadlake.session import run_concurrently
from leadlake.sources.scratch import stage

_QUESTION_KEY = ["form_id", "question_id"]
_VERSION_COLUMNS = [*_QUESTION_KEY, "version", "question_title", "is_required"]


def _count_daily_visits(pages: DataFrame) -> DataFrame:
    """Count visits per form, day and answered question. A null question holds the total visits."""
    question_ids = parse_answers(
        F.col("answers"), make_struct(field=make_string_struct("id"))
    ).field.id
    fetch_cols = ["fetched_at", "page_id"]
    items = flatten_pages(pages, ["form_id", *fetch_cols]).filter("landing_id != ''")
    parsed_items = items.withColumn(
        "asked", prevent_pushdown(F.array_compact(question_ids))
    )
    ids_with_null = F.expr(
        "array_append(array_distinct(coalesce(asked, array())), null)"
    )
    return (
        latest_per_key(
            parsed_items, ["form_id", "landing_id"], [*fetch_cols, "item_no"]
        )
        .withColumn("question_id", F.explode(ids_with_null))
        .groupBy(
            *_QUESTION_KEY, utc_date(parse_instant(F.col("landed_at"))).alias("day")
        )
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("count_if(submitted_at != '') AS finished"),
            F.expr(
                "count_if(submitted_at = '' AND try_element_at(asked, -1) = question_id) AS last"
            ),
        )
    )


def compute_version_answer_rates(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute visit counts and the answer rate for each question version's validity period.

    Visits are pre-aggregated by day, so each version joins to one row per day, not one per visit.
    """
    daily_counts, versions = run_concurrently(
        pages.sparkSession,
        lambda: stage(_count_daily_visits(pages)),
        lambda: stage(versions),
    )
    is_effective = F.expr("day >= valid_from AND (valid_to IS NULL OR day < valid_to)")
    daily_totals = daily_counts.filter("question_id IS NULL").drop("question_id")
    visit_counts = join_on(
        versions, daily_totals, ["form_id"], "left", condition=is_effective
    ).selectExpr(
        *_VERSION_COLUMNS,
        "seen AS visits",
        "0 AS answered",
        "finished AS skipped",
        "0 AS stopped"
    )
    answer_counts = join_on(
        versions, daily_counts, _QUESTION_KEY, "inner", condition=is_effective
    ).selectExpr(*_VERSION_COLUMNS, "0", "seen", "-finished", "last")
    agg_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in visit_counts.columns[len(_VERSION_COLUMNS) :]
    ]
    version_window = Window.partitionBy(*_QUESTION_KEY).orderBy("version")
    return (
        visit_counts.union(answer_counts)
        .groupBy(*_VERSION_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("answer_rate", F.try_divide("answered", "visits"))
        .withColumn("previous_rate", F.lag("answer_rate").over(version_window))
    )


def question_version_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answer rates across a question's versions.

    Returns one row per form, question and version, counting the visits that landed during its
    validity period and how many answered it, finished without answering it, or dropped off right
    after it. Visits are deduplicated to their latest fetched record. ``previous_rate`` is the
    answer rate of the previous version.
    """
    versions = build_version_history(load_definitions(spark, data_dir))
    return compute_version_answer_rates(load_pages(spark, data_dir), versions)
