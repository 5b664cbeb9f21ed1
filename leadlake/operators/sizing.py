"""Broadcast and partitioning decisions based on estimated DataFrame size.

PySpark has no public accessor for the size that ``explain("cost")`` prints, nor for the parsed
value of a size config. This is the only module that reads them from the JVM.
"""

import math

from pyspark.sql import DataFrame

# Minimum compressed input size that justifies a separate task.
MIN_TASK_BYTES = 64 * 1024

# Compressed text expands about 100x in the hash table of a high-cardinality aggregation.
GROUPING_TASK_BYTES = 3 * 1024**2

# Guards against inflated size estimates, such as those for joins.
MAX_GROUPING_TASKS = 20_000


def _size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _size_in_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def grouping_tasks(df: DataFrame) -> int:
    """Return an aggregation task count, scaled to the input so each partition fits in memory."""
    size_bytes = _size_in_bytes(df)
    if size_bytes >= _get_sql_conf(df).defaultSizeInBytes():
        return get_shuffle_partitions(df)
    num_tasks = min(math.ceil(size_bytes / GROUPING_TASK_BYTES), MAX_GROUPING_TASKS)
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, row_group_bytes: int = 1) -> DataFrame:
    """Repartition a table whose scan yields too few splits, ahead of expensive parsing.

    Text compresses so well that a few megabytes of Parquet can keep one task busy while the other
    cores idle. A table that already yields enough splits is not shuffled. A split is never smaller
    than a row group, so pass ``row_group_bytes`` for tables with large row groups.
    """
    size_bytes = _size_in_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    num_splits = math.ceil(
        size_bytes / max(_get_sql_conf(df).filesOpenCostInBytes(), row_group_bytes)
    )
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df
