"""Ingest the JSON files saved by the form service's API client into the two landing tables.

The client stores each raw API response in a folder partitioned by form and run date::

    responses/form_id=F1/run_date=2025-03-23/1.json     one file per page, named by page number
    definitions/form_id=F1/run_date=2025-03-23/1.json
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import TABLES

# Source folder for each landing table.
TABLE_FOLDERS = {"response_pages": "responses", "form_definitions": "definitions"}


def read_api_responses(spark: SparkSession, payload_dir: str, table: str) -> DataFrame:
    """Read one row per file, treating each as a successful request made at its modification time.

    Bodies are not parsed here, so truncated files are reported during extraction like any other
    malformed response.
    """
    reader = spark.read.schema("body STRING, form_id STRING, run_date DATE")
    raw_df = reader.text(
        f"{payload_dir}/{TABLE_FOLDERS[table]}", wholetext=True, pathGlobFilter="*.json"
    )
    file_name = F.col("_metadata.file_name")
    request_id = F.xxhash64("form_id", "run_date", file_name)
    page_no = F.regexp_extract(file_name, r"(\d+)\.json", 1).try_cast("int")
    return raw_df.select(
        "*",
        request_id.alias(TABLES[table].names[0]),
        F.coalesce(page_no, F.lit(1)).alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
    ).select(*TABLES[table].names)


def land_api_responses(
    spark: SparkSession, payload_dir: str, data_dir: str, run_date: date | None = None
) -> None:
    """Load the files for one run date, or for all dates, into the landing tables in ``data_dir``.

    The tables are partitioned by run date, so a daily run reads only its own partition. Reloading
    a date overwrites that partition and leaves the others unchanged.
    """
    for table in TABLE_FOLDERS:
        responses = read_api_responses(spark, payload_dir, table)
        if run_date is not None:
            responses = responses.filter(F.col("run_date") == run_date)
        writer = responses.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("run_date").parquet(f"{data_dir}/{table}.parquet")
