"""Row count reconciliation between stored submissions and leads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import normalize_campaign_tag
from leadlake.operators.silver import SilverTables
from leadlake.plans.inputs import load_leads, load_silver


def reconcile_row_counts(silver: SilverTables, leads: DataFrame) -> DataFrame:
    """Count the submissions fact rows per source, broken down by their outcome in the lead table.

    The three tables are unioned and aggregated once by landing id, which avoids joins.
    """
    tagged_rows = (
        silver.submissions.selectExpr("landing_id", "utm_source", "'stored' AS seen")
        .union(silver.answers.selectExpr("landing_id", "null", "'answered'"))
        .union(leads.selectExpr("landing_id", "null", "'kept'"))
    )
    return (
        tagged_rows.filter("landing_id IS NOT NULL OR seen = 'stored'")
        # Rows with a null id are distinct submissions, so each counts under its own source.
        .groupBy("landing_id", F.expr("if(landing_id IS NULL, utm_source, null)"))
        .agg(
            F.expr("min(utm_source) AS utm_source"),
            F.expr("count_if(seen = 'stored') AS versions"),
            F.expr("any(seen = 'answered') AS is_answered"),
            F.expr("any(seen = 'kept') AS is_kept"),
        )
        .filter("versions > 0")
        .groupBy(normalize_campaign_tag("utm_source").alias("source"))
        .agg(
            F.expr("sum(versions) AS stored_rows"),
            F.expr("sum(if(landing_id IS NULL, versions, 0)) AS without_id"),
            F.expr("sum(if(landing_id IS NULL, 0, versions - 1)) AS repeated"),
            F.expr(
                "count_if(landing_id IS NOT NULL AND NOT is_answered) AS unanswered"
            ),
            F.expr("count_if(is_answered AND NOT is_kept) AS superseded"),
            F.expr("count_if(is_kept) AS leads"),
        )
    )


def lead_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored submissions with leads per source.

    Each of the ``stored_rows`` counts in exactly one of the other columns: it has no landing id,
    has a duplicate id, has no answers, was superseded by a later submission, or became a lead.
    """
    return reconcile_row_counts(
        load_silver(spark, data_dir), load_leads(spark, data_dir)
    )
