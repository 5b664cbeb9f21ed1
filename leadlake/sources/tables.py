"""Readers and writers for Parquet tables and bronze CSV. Reads always use an explicit schema."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.schemas import TABLES
from leadlake.sources.files import is_file, publish_path

# Bronze CSV dialect: every file has a header, and quotes are escaped by doubling them.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}

# Multi-line CSV is not splittable (one task reads each file), so keep the files small.
CSV_ROWS_PER_FILE = 50_000

BYTES_PER_MICRO_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The streaming file source accepts a folder or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLES[name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema."""
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def publish_parquet(rows: DataFrame, path: str) -> None:
    """Create a new Parquet table atomically. An interrupted write can leave a temporary folder."""
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    rows.write.parquet(temp_path)
    publish_path(rows.sparkSession, temp_path, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read bronze CSV from a file or folder. Fields may span lines; empty fields are null.

    A header that does not match the schema fails the job, rather than silently dropping a row or
    misaligning columns.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False)


def write_csv(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Overwrite the CSV files at ``path`` with the schema's columns and read them back."""
    rows.select(*schema.names).write.mode("overwrite").options(
        **CSV_OPTIONS,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(path)
    return read_csv(rows.sparkSession, path, schema)
