"""Exact quantiles for groups with arbitrarily many distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.ordered import OrderedGroups, group_sum, exclusive_running_sum


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, and one column per named quantile.

    ``histogram`` has one row per group and value; null values are ignored. For n sorted values,
    quantile p is the linearly interpolated value at position p * (n - 1). The built-in ``percentile``
    gives the same result, but holds all of a group's distinct values in the memory of one task.
    """
    weight = F.col(frequency_col)
    values = histogram.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, frequency_col
    )
    ranked = OrderedGroups(values, keys, [value_col]).scan(
        smaller=exclusive_running_sum(weight), size=group_sum(weight)
    )

    def value_at(index: Column) -> Column:
        contains_index = (F.col("smaller") <= index) & (
            index < F.col("smaller") + weight
        )
        return F.max(F.when(contains_index, F.col(value_col).cast("double")))

    def quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + F.max(position - F.floor(position)) * (high - low)

    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )
