"""Skew-safe top-N selection and group totals that never shuffle a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.joins import lookup_join


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans a filter on a row number as a group limit on both sides of the shuffle: each map
    task emits only its local top rows per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``. Nulls rank last; null keys compare equal."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col``, the sum of ``value_col`` over the row's group.

    The input is read twice, so it should be stored or staged. Unlike a window function, this
    supports groups of any size.
    """
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(total_col))
    return lookup_join(df, totals, keys, nulls_match=True)


def deal(df: DataFrame, num_partitions: int, keys: Sequence[Column | str]) -> DataFrame:
    """Hash-partition the rows by ``keys`` and record each row's partition id in column ``_task``.

    Any later grouping that includes ``_task`` needs no further shuffle, whatever its other keys are.
    """
    partition_id = F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")
