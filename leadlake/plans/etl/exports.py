"""Export one lead table per form, with that form's questions as columns.

The number of forms grows with the data, so all forms share one query plan instead of a job each,
with a lead's answers held in a map column. The tables are written as JSON Lines, the only format
in which a single write can give each partition its own schema. A manifest lists their columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leadlake.functions.times import format_stamp
from leadlake.operators.bronze import (
    nullify_empty_fields,
    flatten_definitions,
    flatten_pages,
    get_latest_definitions,
)
from leadlake.operators.gold import (
    COUNTRY_ANSWERS,
    LEAD_SCHEMA,
    build_cleaned_fields,
    latest_per_person,
    with_submission_facts,
)
from leadlake.operators.joins import lookup_join
from leadlake.operators.naming import FACT_COLUMNS, assign_column_names, fill_null_refs
from leadlake.operators.silver import SilverTables, build_staged_silver
from leadlake.operators.sizing import get_shuffle_partitions
from leadlake.plans.inputs import load_definitions, load_pages
from leadlake.schemas import BRONZE_QUESTIONS, BRONZE_RESPONSES, TIMESTAMP, STRING
from leadlake.sources.scratch import new_scratch_folder, stage
from leadlake.sources.tables import write_parquet

TABLES_DIR = "tables"
MANIFEST_DIR = "manifest"

_FORM_KEY = ["form_id"]
_QUESTION_KEY = ["form_id", "question_ref"]


def export_forms(
    pages: DataFrame, definitions: DataFrame, export_dir: str
) -> DataFrame:
    """Overwrite the exports and return the manifest of each form's lead count and columns.

    Column naming, cleaning and deduplication follow the lead table, but are applied per form. A
    form without any answers gets no table.
    """
    responses = flatten_pages(pages, _FORM_KEY)
    questions = flatten_definitions(get_latest_definitions(definitions), _FORM_KEY)
    silver = build_staged_silver(
        nullify_empty_fields(responses, BRONZE_RESPONSES),
        nullify_empty_fields(questions, BRONZE_QUESTIONS),
        _FORM_KEY,
    )
    name_mapping = assign_column_names(silver.answers, silver.questions, _FORM_KEY)
    name_mapping = stage(name_mapping.select(*_QUESTION_KEY, "stored_name"))
    leads = stage(_to_json_lines(_build_form_leads(silver, name_mapping)))

    # Range partitioning writes a small form to one file and splits a large form across many.
    lines = leads.repartitionByRange(
        get_shuffle_partitions(leads), "form_id", "landing_id"
    )
    writer = lines.drop("landing_id").write.option("partitionOverwriteMode", "static")
    writer.mode("overwrite").partitionBy("form_id").text(f"{export_dir}/{TABLES_DIR}")

    lead_counts = leads.groupBy("form_id").agg(F.count("*").alias("leads"))
    return write_parquet(
        lead_counts.join(_aggregate_form_columns(name_mapping), "form_id"),
        f"{export_dir}/{MANIFEST_DIR}",
    )


def read_form_export(spark: SparkSession, export_dir: str, form_id: str) -> DataFrame:
    """Read one form's lead table, using the columns listed in the manifest."""
    form_filter = F.col("form_id") == form_id
    manifest_row = (
        spark.read.parquet(f"{export_dir}/{MANIFEST_DIR}").filter(form_filter).first()
    )
    if manifest_row is None:
        raise KeyError(f"No leads were exported for form {form_id}")
    dtypes = {field.name: field.dataType for field in LEAD_SCHEMA}
    schema = StructType(
        [
            StructField(name, dtypes.get(name, STRING))
            for name in manifest_row.column_names
        ]
    )
    lines = spark.read.schema("line STRING, form_id STRING").text(
        f"{export_dir}/{TABLES_DIR}"
    )
    return lines.filter(form_filter).select(
        F.inline(F.array(F.from_json("line", schema)))
    )


def _build_form_leads(silver: SilverTables, name_mapping: DataFrame) -> DataFrame:
    """Return one row per form and person, with an ``answers`` map of one entry per question."""
    deduped_answers = (
        fill_null_refs(silver.answers)
        .groupBy(*_QUESTION_KEY, "landing_id")
        .agg(F.min("answer_value").alias("answer_value"))
    )
    answer_maps = (
        lookup_join(deduped_answers, name_mapping, _QUESTION_KEY)
        .groupBy("form_id", "landing_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list((stored_name, answer_value))) AS answers"
            )
        )
    )
    get_answer = F.col("answers").getItem
    cleaned_df = answer_maps.withColumns(
        {"email": get_answer("email"), **build_cleaned_fields(get_answer)}
    )
    return latest_per_person(
        with_submission_facts(cleaned_df, silver.submissions, _FORM_KEY), _FORM_KEY
    )


def _to_json_lines(leads: DataFrame) -> DataFrame:
    """Serialize each lead to a JSON ``line``, omitting null fields."""
    fixed_cols = ("phone", "city", *FACT_COLUMNS)
    values = [
        (
            F.concat(F.translate(format_stamp(name), " ", "T"), F.lit("Z"))
            if LEAD_SCHEMA[name].dataType == TIMESTAMP
            else F.col(name)
        )
        for name in fixed_cols
    ]
    fields = F.map_concat(
        F.map_from_arrays(F.lit(list(fixed_cols)), F.array(*values)),
        F.map_filter(
            "answers", lambda name, _: ~name.isin(*fixed_cols, *COUNTRY_ANSWERS)
        ),
    )
    non_null_fields = F.map_filter(fields, lambda _, value: value.isNotNull())
    return leads.select(
        "form_id", "landing_id", F.to_json(non_null_fields).alias("line")
    )


def _aggregate_form_columns(name_mapping: DataFrame) -> DataFrame:
    is_exported = ~F.col("stored_name").isin(*COUNTRY_ANSWERS)
    questions = F.collect_list(
        F.when(is_exported, F.struct("question_ref", "stored_name"))
    )
    columns = F.concat(
        F.lit(list(FACT_COLUMNS[:1])),
        F.sort_array(questions)["stored_name"],
        F.lit(list(FACT_COLUMNS[1:])),
    )
    return name_mapping.groupBy("form_id").agg(columns.alias("column_names"))


def form_wide_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one lead table per form and return a summary of the exported tables.

    One row per form that has answers, with its lead count, its column count and its column names
    as a JSON array.
    """
    pages = load_pages(spark, data_dir)
    definitions = load_definitions(spark, data_dir)
    return export_forms(
        pages, definitions, new_scratch_folder(spark, "exports")
    ).selectExpr(
        "form_id",
        "leads",
        "size(column_names) AS column_count",
        "to_json(column_names) AS column_names",
    )
