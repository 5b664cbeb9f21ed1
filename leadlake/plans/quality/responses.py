"""Data quality checks for the bronze responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import (
    answer_value,
    parse_answer_skeletons,
    parse_answers,
)
from leadlake.functions.json_text import prevent_pushdown
from leadlake.functions.links import (
    extract_hostname,
    extract_metadata_field,
    parse_metadata,
    extract_query_string,
    get_tracked_parameters,
)
from leadlake.functions.text import null_if_empty
from leadlake.functions.times import parse_instant, parse_stamp, utc_date
from leadlake.operators.bronze import MISSING_JSON_DEFAULT
from leadlake.plans.inputs import load_bronze, load_responses
from leadlake.schemas import ANSWER, make_string_struct
from leadlake.session import run_concurrently
from leadlake.sources.scratch import new_scratch_folder, staged
from leadlake.sources.tables import write_parquet

# JSON type names, keyed by a declared field's Spark type and by a value skeleton's first character.
_SPARK_TO_JSON_TYPE = {
    "struct": "object",
    "string": "string",
    "double": "number",
    "boolean": "boolean",
}
_JSON_TYPE_BY_PREFIX = {
    "{": "object",
    "[": "array",
    "": "string",
    "t": "boolean",
    "f": "boolean",
}


def with_quarantine_reasons(responses: DataFrame) -> DataFrame:
    """Add the ``reasons`` why a row would lose data in cleaning; empty for a valid row."""
    landed_at = parse_instant(F.col("landed_at"))
    submitted_at = parse_instant(F.col("submitted_at"))
    checks = {
        "no_landing_id": null_if_empty("landing_id").isNull(),
        "bad_landed_at": landed_at.isNull(),
        "bad_submitted_at": (F.col("submitted_at") != "") & submitted_at.isNull(),
        "bad_ingested_at": parse_stamp(F.col("ingested_at")).isNull(),
        "time_order": submitted_at < landed_at,
        "bad_metadata": parse_metadata(F.col("metadata")).isNull(),
        "bad_answers": parse_answers(
            F.col("answers"), make_string_struct("type")
        ).isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in checks.items())
    )
    return responses.withColumn("reasons", prevent_pushdown(reasons))


def quarantine_responses(
    responses: DataFrame, accepted_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite the accepted and quarantine tables, and return the quarantined rows."""
    with staged(with_quarantine_reasons(responses)) as validated:
        quarantined, _ = run_concurrently(
            responses.sparkSession,
            lambda: write_parquet(validated.filter("reasons != ''"), quarantine_dir),
            lambda: write_parquet(
                validated.filter("reasons = ''").drop("reasons"), accepted_dir
            ),
        )
    return quarantined


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze responses that would silently lose data, and record the reasons.

    Valid and invalid rows are written to separate tables. The result lists the invalid rows: those
    with no id, unparseable or out-of-order timestamps, or malformed metadata or answers.
    """
    output_dir = new_scratch_folder(spark, "validated")
    responses = load_responses(spark, data_dir)
    quarantined = quarantine_responses(
        responses, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return quarantined.select("landing_id", "submitted_at", "ingested_at", "reasons")


def profile_answer_keys(responses: DataFrame) -> DataFrame:
    """List each answer key and JSON type, when it was seen, and whether it matches the schema.

    If an answer has duplicate keys, the last value is used, as it is in cleaning.
    """

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        keys = F.map_keys("answer")
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry.key)

    first_char = F.left("value", F.lit(1))
    type_cases = [
        F.when(first_char == prefix, type_name)
        for prefix, type_name in _JSON_TYPE_BY_PREFIX.items()
    ]
    json_type = F.when(first_char.isNull(), "null").otherwise(
        F.coalesce(*type_cases, F.lit("number"))
    )
    declared_type = F.create_map(
        *(
            F.lit(part)
            for f in ANSWER
            for part in (f.name, _SPARK_TO_JSON_TYPE[f.dataType.typeName()])
        )
    )[F.col("key_name")]
    status = (
        F.when(declared_type.isNull(), "unknown_key")
        .when(F.col("json_type").isin(declared_type, "null"), "ok")
        .otherwise("wrong_type")
    )
    return (
        responses.withColumn("seen", utc_date(parse_stamp(F.col("ingested_at"))))
        .select(
            "seen", F.explode(parse_answer_skeletons(F.col("answers"))).alias("answer")
        )
        .select("seen", F.inline(F.filter(F.map_entries("answer"), is_last_occurrence)))
        .groupBy(F.col("key").alias("key_name"), json_type.alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def answer_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing observed answer keys and types with the declared schema.

    One row per key and JSON type found in the answer objects, with its count and the first and last
    ingestion date. ``status`` is ok, unknown_key or wrong_type; cleaning drops the values of
    unknown keys.
    """
    return profile_answer_keys(load_responses(spark, data_dir))


def measure_field_type_coverage(
    responses: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count the values lost in cleaning per field type, answer type and declared type."""
    answer = F.col("answer")
    question_counts = (
        responses.select(F.explode(parse_answers(F.col("answers"))).alias("answer"))
        .groupBy(
            answer.field.id.alias("question_id"),
            answer.field.type.alias("field_type"),
            answer.type.alias("answer_type"),
        )
        .agg(F.count("*").alias("given"), F.count(answer_value(answer)).alias("valued"))
    )
    declared_types = (
        questions.filter(F.col("question_type") != MISSING_JSON_DEFAULT)
        .groupBy("question_id")
        .agg(F.min("question_type").alias("declared_type"))
    )
    types_match = F.col("field_type") == F.col("declared_type")
    return (
        question_counts.join(declared_types, "question_id", "left")
        .groupBy("field_type", "answer_type", "declared_type")
        .agg(
            F.expr("sum(given) AS answers"),
            F.expr("sum(given - valued) AS without_value"),
            F.expr("count(question_id) AS questions"),
        )
        .withColumn(
            "status",
            F.when(types_match, "agrees")
            .when(~types_match, "differs")
            .otherwise("unknown"),
        )
    )


def field_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which form field types lose their value in cleaning.

    One row per field type reported by the answer, answer type, and type declared in the question
    dimension. It counts the answers, those without a value in silver, and their questions.
    ``status`` says whether the reported and declared types agree or differ, or one is unknown.
    """
    return measure_field_type_coverage(*load_bronze(spark, data_dir))


def profile_query_parameters(responses: DataFrame) -> DataFrame:
    """Profile the query parameters of the referer URLs per host."""
    url = F.col("link")
    tracked_params = get_tracked_parameters(responses.sparkSession).values()
    return (
        responses.select(
            extract_metadata_field(F.col("metadata"), "referer").alias("link")
        )
        .groupBy(url)
        .count()
        .select(
            "count",
            extract_hostname(url).alias("host"),
            extract_query_string(url).alias("query"),
        )
        .selectExpr(
            "count",
            "host",
            "explode(if(host IS NULL, null, split(query, '&'))) AS piece",
        )
        .filter("piece != ''")
        .groupBy(
            "host",
            F.expr("substring_index(piece, '=', 1) AS parameter"),
            F.expr("nullif(get(split(piece, '=', 2), 1), '') AS value"),
        )
        .agg(F.sum("count").alias("pieces"))
        .groupBy("host", "parameter")
        .agg(
            F.expr("sum(pieces) AS occurrences"),
            F.expr("sum(if(value IS NULL, pieces, 0)) AS empty_values"),
            F.expr("count(value) AS distinct_values"),
        )
        .withColumn("is_tracked", F.col("parameter").isin(*tracked_params))
    )


def referer_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracking parameters in referer URLs that the submissions fact does not capture.

    One row per host and query parameter, with its occurrence, empty value and distinct value
    counts. ``is_tracked`` flags the parameters that already populate a column.
    """
    return profile_query_parameters(load_responses(spark, data_dir))
