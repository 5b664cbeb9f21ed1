"""Acquisition trend reports.

Window functions here run over daily or weekly aggregates, so their size is bounded by the date
range rather than the number of submissions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_campaign_tag
from leadlake.functions.times import utc_date, week_start
from leadlake.operators.series import daily_source_counts
from leadlake.operators.spend import get_latest_spend
from leadlake.plans.inputs import (
    load_ad_spend,
    load_finished_submissions,
    load_identified_submissions,
)

BASELINE_WINDOW_DAYS = 28
SPIKE_DEVIATIONS = 3
MIN_SPIKE_COUNT = 5


def compute_daily_acquisition(submissions: DataFrame) -> DataFrame:
    """Compute gap-filled daily submissions, new and returning people, and running metrics."""
    first_day = F.min("day").over(Window.partitionBy("person"))
    date_window = Window.orderBy("submitted_date")
    fill_end_date = F.coalesce(F.lead("day").over(Window.orderBy("day")) - 1, "day")
    zero_filled_counts = [
        f"if(submitted_date = day, {name}, 0) AS {name}"
        for name in ("submissions", "new_people", "returning_people")
    ]
    return (
        submissions.groupBy("person", utc_date("submitted_at_ts").alias("day"))
        .count()
        .withColumn("is_new", F.col("day") == first_day)
        .groupBy("day")
        .agg(
            F.expr("sum(count) AS submissions"),
            F.expr("count_if(is_new) AS new_people"),
            F.expr("count_if(NOT is_new) AS returning_people"),
        )
        .withColumn("until", fill_end_date)
        .withColumn("submitted_date", F.explode(F.sequence("day", "until")))
        .selectExpr("submitted_date", *zero_filled_counts)
        .withColumn("total_people", F.sum("new_people").over(date_window))
        .withColumn(
            "mean_7d", F.avg("submissions").over(date_window.rowsBetween(-6, 0))
        )
    )


def acquisition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily client acquisition.

    Returns one row per UTC day, including days without submissions, with counts of submissions and
    of new and returning people, a running total of people and a 7-day moving average of submissions.
    """
    return compute_daily_acquisition(load_identified_submissions(spark, data_dir))


def compute_weekly_cohorts(submissions: DataFrame) -> DataFrame:
    """Compute weekly retention, with people grouped into cohorts by week of first submission."""
    cohort_size = F.max("people").over(Window.partitionBy("cohort_week"))
    return (
        submissions.groupBy("person")
        .agg(F.collect_set(week_start(utc_date("submitted_at_ts"))).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(F.count("*").alias("people"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "people / cohort_size AS share")
    )


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by weekly cohort.

    A cohort is the people whose first submission falls in the same week. Returns one row per cohort
    and week in which any of them submitted, with their count and share of the cohort.
    """
    return compute_weekly_cohorts(load_identified_submissions(spark, data_dir))


def flag_spikes(submissions: DataFrame) -> DataFrame:
    """Flag outliers in daily source counts using the prior four weeks' mean and standard deviation.

    The comparison uses integer arithmetic, scaled by the baseline length, so rounding errors never
    flag a count that lies exactly on a threshold.
    """
    baseline_window = (
        Window.partitionBy("source")
        .orderBy("submitted_date")
        .rowsBetween(-BASELINE_WINDOW_DAYS, -1)
    )
    count = F.col("submissions").cast("decimal(14, 0)")
    baseline_sum = F.sum(count).over(baseline_window)
    scaled_diff = count * BASELINE_WINDOW_DAYS - baseline_sum
    scaled_variance = (
        F.sum(count * count).over(baseline_window) * BASELINE_WINDOW_DAYS
        - baseline_sum * baseline_sum
    )
    is_outlier = (
        scaled_diff * scaled_diff > scaled_variance * SPIKE_DEVIATIONS**2
    ) & (F.abs(scaled_diff) >= MIN_SPIKE_COUNT * BASELINE_WINDOW_DAYS)
    flagged = daily_source_counts(submissions).select(
        "source",
        "submitted_date",
        "submissions",
        (baseline_sum.cast("double") / BASELINE_WINDOW_DAYS).alias("baseline"),
        (F.sqrt(scaled_variance) / BASELINE_WINDOW_DAYS).alias("deviation"),
        F.when(~is_outlier, "normal")
        .when(scaled_diff > 0, "spike")
        .otherwise("drop")
        .alias("flag"),
        "days_before",
    )
    return flagged.filter(F.col("days_before") >= BASELINE_WINDOW_DAYS).drop(
        "days_before"
    )


def source_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a source delivers far more or fewer submissions than usual.

    Returns one row per source and day with four weeks of history. ``flag`` is spike or drop if the
    count is more than three standard deviations, and at least five submissions, away from the mean
    of those weeks.
    """
    return flag_spikes(load_finished_submissions(spark, data_dir))


def compute_weekly_cost(ad_spend: DataFrame, submissions: DataFrame) -> DataFrame:
    """Aggregate spend and submissions by week, source and campaign, using each ad's latest daily report."""
    utm_cols = [
        normalize_campaign_tag(f"utm_{name}").alias(name)
        for name in ("source", "campaign")
    ]
    spend_df = get_latest_spend(ad_spend).select(
        week_start("spend_date").alias("week_start"),
        *utm_cols,
        "spend",
        "impressions",
        "link_clicks",
    )
    conversions_df = submissions.select(
        week_start(utc_date("submitted_at_ts")).alias("week_start"),
        *utm_cols,
        "landing_id",
    )
    return (
        spend_df.unionByName(conversions_df, allowMissingColumns=True)
        .groupBy("week_start", "source", "campaign")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in spend_df.columns[3:]),
            F.count("landing_id").alias("submissions"),
        )
        .selectExpr(
            "*", "try_divide(double(spend), submissions) AS cost_per_submission"
        )
    )


def campaign_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly ad spend with finished submissions.

    Returns one row per week, source and campaign that has spend or submissions, with impressions,
    clicks and cost per submission. A restated ad report replaces the earlier one.
    """
    return compute_weekly_cost(
        load_ad_spend(spark, data_dir), load_finished_submissions(spark, data_dir)
    )
