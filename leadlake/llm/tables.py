"""Input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.operators.sizing import repartition_if_small

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
    "conversations": ["conv_id", "turn", "role", "text"],
}

# Tables of long texts are usually written in row groups of at least this size.
ROW_GROUP_BYTES = 16 * 1024**2


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns the jobs need from ``<data_dir>/<name>.parquet`` (a file or directory)."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])
    return repartition_if_small(df, ROW_GROUP_BYTES)
