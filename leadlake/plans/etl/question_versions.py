"""Type 2 slowly changing dimension (SCD2) of questions: each version with its validity period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.operators.bronze import get_daily_definitions, parse_form_fields
from leadlake.operators.groups import top_n_per_key
from leadlake.operators.joins import lookup_join
from leadlake.plans.inputs import load_definitions
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder

_QUESTION_KEY = ("form_id", "question_id")
_TRACKED_COLUMNS = ("question_title", "question_ref", "question_type", "is_required")


def update_history(
    definitions: DataFrame, table_dir: str, since: date | None = None
) -> DataFrame:
    """Apply the definitions from run date ``since`` onward to the stored history, and return it.

    Closes the current version of changed or removed questions and inserts new versions. Earlier
    definitions are not reprocessed, and the update is idempotent.
    """
    table = LayeredTable(definitions.sparkSession, table_dir)
    if since is not None:
        definitions = definitions.filter(F.col("run_date") >= since)
    snapshots = get_daily_definitions(definitions)
    periods = _build_snapshot_periods(snapshots)
    if table.exists():
        periods = periods.unionByName(_truncate_stored_periods(table.read(), snapshots))
    table.replace(_merge_adjacent_periods(periods))
    return table.read()


def build_version_history(definitions: DataFrame) -> DataFrame:
    """Build the version history from the definitions without storing it."""
    return _merge_adjacent_periods(
        _build_snapshot_periods(get_daily_definitions(definitions))
    )


def _build_snapshot_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per question and snapshot, valid until the form's next snapshot."""
    fields = snapshots.select(
        "*", F.posexplode(parse_form_fields(F.col("body"))).alias("index", "field")
    )
    periods = fields.filter("field.id IS NOT NULL").selectExpr(
        "form_id",
        *(f"field.{key} AS question_{key}" for key in ("id", "title", "ref", "type")),
        "coalesce(field.validations.required, false) AS is_required",
        "run_date AS valid_from",
        "next_date AS valid_to",
        "index",
    )
    deduplicated = top_n_per_key(
        periods, [*_QUESTION_KEY, "valid_from"], ["index"], 1, "rank"
    )
    return deduplicated.drop("index", "rank")


def _truncate_stored_periods(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Truncate the stored versions at the date of their form's first new snapshot."""
    cutoffs = snapshots.groupBy("form_id").agg(F.min("run_date").alias("cut"))
    return (
        lookup_join(history, cutoffs, ["form_id"])
        .filter("cut IS NULL OR valid_from < cut")
        .withColumn("valid_to", F.least("valid_to", "cut"))
        .drop("cut", "version")
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with equal tracked values. A question has at most one period per day."""
    window = Window.partitionBy(*_QUESTION_KEY).orderBy("valid_from")
    is_unchanged = F.lag(F.struct(*_TRACKED_COLUMNS)).over(window) == F.struct(
        *_TRACKED_COLUMNS
    )
    is_same_version = is_unchanged & (
        F.lag("valid_to").over(window) == F.col("valid_from")
    )
    return (
        periods.withColumn("is_new", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("is_new").over(window).cast("int"))
        .groupBy(*_QUESTION_KEY, "version", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def question_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the question history before the latest run date, then apply that date incrementally.

    Returns one row per form, question and ``version``. A version is valid from ``valid_from`` until
    the first run date on which the question's title, ref, type or required flag changes, or the
    question is removed. ``valid_to`` is null for current versions.
    """
    definitions = load_definitions(spark, data_dir)
    table_dir = new_scratch_folder(spark, "question-history")
    latest_run_date = definitions.agg(F.max("run_date")).first()[0]
    update_history(
        definitions.filter(F.col("run_date") < F.lit(latest_run_date)), table_dir
    )
    return update_history(definitions, table_dir, since=latest_run_date)
