"""Lead budget distribution and price sensitivity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.text import parse_number
from leadlake.operators.joins import lookup_join
from leadlake.operators.quantiles import exact_quantiles
from leadlake.plans.inputs import load_leads
from leadlake.sources.scratch import stage

PRICES = range(250, 10_001, 250)

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def with_budget(leads: DataFrame) -> DataFrame:
    """Add a ``budget`` column; null if the amount is missing, unparseable or negative."""
    amount = parse_number(F.col("available_funding"))
    return leads.withColumn("budget", F.when(amount >= 0, amount))


def describe_budgets(leads: DataFrame) -> DataFrame:
    """Compute the mean budget, exact quartiles and count above Tukey's fence per income band."""
    group_keys = ["annual_income"]
    histogram = stage(with_budget(leads).groupBy(*group_keys, "budget").count())
    quartiles = stage(
        exact_quantiles(histogram, group_keys, "budget", "count", _QUARTILES)
    )
    return (
        lookup_join(histogram, quartiles, group_keys, nulls_match=True)
        .groupBy(*group_keys, *_QUARTILES)
        .agg(
            F.expr("sum(count) AS leads"),
            F.expr("sum(if(budget IS NULL, 0, count)) AS with_budget"),
            F.expr("sum(budget * count) AS total"),
            F.expr("sum(if(budget > p75 + 1.5D * (p75 - p25), count, 0)) AS outliers"),
        )
        .withColumn("mean_budget", F.try_divide("total", "with_budget"))
        .select(
            *group_keys, "leads", "with_budget", "mean_budget", *_QUARTILES, "outliers"
        )
    )


def budget_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the budget distribution of each income band.

    One row per income band in the lead table, with the number of leads that state a budget, its
    mean and exact quartiles, and the number of ``outliers`` more than 1.5 interquartile ranges
    above the third quartile.
    """
    return describe_budgets(load_leads(spark, data_dir))


def demand_curve(leads: DataFrame, prices: Sequence[int] = PRICES) -> DataFrame:
    """Compute demand per employment status and price, and flag the revenue-maximizing price."""
    prices = sorted({int(price) for price in prices})
    demand_entries_sql = ", ".join(
        f"{price}, count_if(budget >= {price})" for price in prices
    )
    # This window runs after aggregation, so each partition has only one row per price.
    revenue_window = Window.partitionBy("employment_status").orderBy(
        F.desc("revenue"), "price"
    )
    return (
        with_budget(leads)
        .groupBy("employment_status")
        .agg(
            F.count("budget").alias("leads"),
            F.expr(f"map({demand_entries_sql}) AS demand"),
        )
        .filter("leads > 0")
        .selectExpr(
            "employment_status", "explode(demand) AS (price, can_afford)", "leads"
        )
        .selectExpr("*", "can_afford / leads AS share", "price * can_afford AS revenue")
        .drop("leads")
        .withColumn("is_best", F.row_number().over(revenue_window) == 1)
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many leads could afford each price from 250 to 10,000.

    One row per employment status and price, with the number of leads whose budget covers the price
    and the revenue if they all paid it. ``is_best`` flags each status's revenue-maximizing price.
    """
    return demand_curve(load_leads(spark, data_dir))
