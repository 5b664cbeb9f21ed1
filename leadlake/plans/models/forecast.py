"""Forecast daily submissions per source from a linear trend and weekday seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.operators.series import daily_source_counts
from leadlake.plans.inputs import load_finished_submissions

HORIZON_DAYS = 14

# Pseudo-count, in submissions, that shrinks each weekday factor towards 1.
_WEEKDAY_PRIOR = 10

# A day is an outlier (spike or outage) if it differs from the rolling median for its weekday, over
# _NEARBY_WEEKS on either side, by more than _OUTLIER_DEVIATIONS Poisson standard deviations plus
# _OUTLIER_SHARE of the median.
_NEARBY_WEEKS = 3
_OUTLIER_DEVIATIONS = 3
_OUTLIER_SHARE = 0.25


def backtest_forecast(
    submissions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the ``actual`` count and out-of-sample ``forecast`` for the last ``horizon_days``.

    The forecast is a linear trend times a seasonal factor per weekday. Outliers are replaced with
    the rolling median before either is fitted. All sources are fitted at once, using window
    functions over one row per source and day.
    """
    source_window = Window.partitionBy("source")
    weekday_window = Window.partitionBy("source", F.weekday("submitted_date"))
    rolling_window = weekday_window.orderBy("submitted_date").rowsBetween(
        -_NEARBY_WEEKS, _NEARBY_WEEKS
    )
    is_held_out = F.col("days_after") < horizon_days

    train_count = F.col("known")
    median = F.col("median")
    outlier_threshold = (
        _OUTLIER_DEVIATIONS * F.sqrt(median + 1) + _OUTLIER_SHARE * median
    )
    cleaned_count = F.when(
        F.abs(train_count - median) > outlier_threshold, median
    ).otherwise(train_count)

    observed_total = F.zeroifnull(F.sum("ordinary").over(weekday_window))
    expected_total = F.avg("ordinary").over(source_window) * F.count("ordinary").over(
        weekday_window
    )

    deseasonalized = F.col("ordinary") / F.col("factor")
    slope = F.zeroifnull(
        F.regr_slope(deseasonalized, "days_before").over(source_window)
    )
    mean_day_index = F.regr_avgx(deseasonalized, "days_before").over(source_window)
    trend = F.avg(deseasonalized).over(source_window) + slope * (
        F.col("days_before") - mean_day_index
    )
    return (
        daily_source_counts(submissions)
        .withColumn("known", F.when(~is_held_out, F.col("submissions")))
        .withColumn("history", F.sum(train_count).over(source_window))
        .withColumn("median", F.percentile(train_count, 0.5).over(rolling_window))
        .withColumn("ordinary", cleaned_count)
        .withColumn(
            "factor",
            (observed_total + _WEEKDAY_PRIOR) / (expected_total + _WEEKDAY_PRIOR),
        )
        .withColumn("forecast", F.greatest(trend, F.lit(0.0)) * F.col("factor"))
        .filter(is_held_out & (F.col("history") > 0))
        .selectExpr("source", "submitted_date", "submissions AS actual", "forecast")
    )


def submission_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of daily submissions per source on the last two weeks.

    Returns one row per source and held-out day. The forecast uses only earlier days, so its
    difference from ``actual`` is the out-of-sample error.
    """
    return backtest_forecast(load_finished_submissions(spark, data_dir))
