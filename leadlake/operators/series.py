"""Gap-filled daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.times import utc_date
from leadlake.sources.scratch import stage


def daily_source_counts(submissions: DataFrame) -> DataFrame:
    """Count ``submissions`` per source and day, zero-filled over the date range of all sources.

    ``days_before`` and ``days_after`` are the number of days in that range before and after the row.
    """
    submitted_date = utc_date("submitted_at_ts").alias("submitted_date")
    counts = stage(submissions.groupBy("source", submitted_date).count())
    date_range = counts.agg(
        F.sequence(F.min("submitted_date"), F.max("submitted_date"))
    ).scalar()
    return (
        counts.select("source")
        .distinct()
        .withColumn("span", date_range)
        .selectExpr("source", "size(span) AS days", "span")
        .selectExpr(
            "source", "days", "posexplode(span) AS (days_before, submitted_date)"
        )
        .join(counts, ["source", "submitted_date"], "left")
        .selectExpr(
            "source",
            "submitted_date",
            "coalesce(count, 0) AS submissions",
            "days_before",
            "days - days_before - 1 AS days_after",
        )
    )
