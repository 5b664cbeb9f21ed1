"""Ad spend deduplication for reporting."""

from pyspark.sql import DataFrame

from leadlake.operators.groups import latest_per_key


def get_latest_spend(ad_spend: DataFrame) -> DataFrame:
    """Return the latest record per ad and day, since platforms restate their figures."""
    return latest_per_key(ad_spend, ["ad_id", "spend_date"], ["reported_at"])
