"""Lead breakdowns by acquisition source, geography and income."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.text import (
    normalize_campaign_tag,
    normalize_text,
    null_if_empty,
    coalesce_unknown,
)
from leadlake.operators.groups import top_n_per_key, with_group_total
from leadlake.operators.people import pivot_standard_answers, deduplicate_submissions
from leadlake.plans.inputs import load_answers, load_leads, load_submissions
from leadlake.sources.scratch import stage


def roll_up_sources(leads: DataFrame) -> DataFrame:
    """Count leads by source, medium and campaign, with subtotals at each rollup ``depth``."""
    levels = ("source", "medium", "campaign")
    counts = stage(
        leads.withColumns(
            {level: normalize_campaign_tag(f"utm_{level}") for level in levels}
        )
        .rollup(*levels)
        .agg(
            F.expr("count(*) AS leads"),
            F.expr("count_if(is_referred = 'true') AS referred_leads"),
        )
        .withColumn("depth", F.size(F.array_compact(F.array(*levels))))
        .withColumn(
            "parent", F.slice(F.array(*levels), 1, F.expr("greatest(depth - 1, 0)"))
        )
    )
    return with_group_total(
        counts, ["depth", "parent"], "leads", "parent_leads"
    ).selectExpr(
        "depth",
        *levels,
        "leads",
        "referred_leads",
        "leads / parent_leads AS share_of_parent",
    )


def leads_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down leads by acquisition source, with subtotals.

    One row per source, medium and campaign (``depth`` 3), plus subtotals up to the grand total
    (``depth`` 0). Each row has its lead count, referred lead count and share of its parent's total.
    """
    return roll_up_sources(load_leads(spark, data_dir))


def count_areas(leads: DataFrame) -> DataFrame:
    """Count leads per country and state or province, with country and overall shares."""
    counts = stage(
        leads.groupBy(
            coalesce_unknown(normalize_text("country_final")).alias("country"),
            coalesce_unknown(normalize_text(F.coalesce("state", "province"))).alias(
                "area"
            ),
        ).agg(
            F.expr("count(*) AS leads"),
            F.expr("count_if(is_us_citizen = 'true') AS citizens"),
        )
    )
    total_leads = counts.agg(F.sum("leads")).scalar()
    return with_group_total(counts, ["country"], "leads", "country_leads").select(
        *counts.columns,
        F.expr("leads / country_leads AS share_of_country"),
        (F.col("leads") / total_leads).alias("share_of_all"),
    )


def lead_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the geographic distribution of leads.

    One row per lowercased country and state or province, with the lead count, the US citizen count,
    and the area's share of its country's leads and of all leads.
    """
    return count_areas(load_leads(spark, data_dir))


def rank_cities(leads: DataFrame, per_country: int = 10) -> DataFrame:
    """Return each country's top cities by lead count, with their cumulative share of its leads."""
    locations = leads.select(
        normalize_text("country_final").alias("country"),
        null_if_empty(F.trim("city")).alias("city"),
    )
    counts = stage(
        locations.dropna().groupBy("country", "city").agg(F.count("*").alias("leads"))
    )
    totals = counts.groupBy("country").agg(F.sum("leads").alias("country_leads"))
    ranked = top_n_per_key(
        counts, ["country"], [F.desc("leads"), "city"], per_country, "city_rank"
    )
    running_total = F.sum("leads").over(
        Window.partitionBy("country").orderBy("city_rank")
    )
    share = (running_total / F.col("country_leads")).alias("cumulative_share")
    return ranked.join(totals, "country").select(
        "country", "city", "city_rank", "leads", share
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten cities with the most leads in each country.

    Leads without a country or city are excluded, and ties are broken by city name.
    ``cumulative_share`` is the share of the country's leads covered up to and including each rank.
    """
    return rank_cities(load_leads(spark, data_dir))


def cube_demographics(leads: DataFrame) -> DataFrame:
    """Cube lead counts by income, employment and career stage; a null dimension means all values."""
    dimensions = ("annual_income", "employment_status", "career_status")
    counts = stage(
        leads.groupBy(
            *(coalesce_unknown(null_if_empty(name)).alias(name) for name in dimensions)
        ).count()
    )
    cube = counts.cube(*dimensions).agg(F.sum("count").alias("leads"))
    return cube.withColumn(
        "share", F.col("leads") / counts.agg(F.sum("count")).scalar()
    )


def income_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by income band, employment and career stage, with all subtotals.

    A null dimension represents all of its values, so dashboards have a precomputed row for any
    combination of filters. ``share`` is relative to all leads.
    """
    return cube_demographics(load_leads(spark, data_dir))


def compare_sources(answers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Cross-tabulate tracked against stated source. A ``lift`` of 1 means they are independent."""
    stated_sources = pivot_standard_answers(answers, "heard_from").withColumn(
        "stated", normalize_text("heard_from")
    )
    counts = stage(
        deduplicate_submissions(submissions)
        .join(stated_sources.filter("stated IS NOT NULL"), "landing_id")
        .groupBy("source", "stated")
        .agg(F.count("*").alias("submissions"))
    )
    marginals = with_group_total(counts, ["source"], "submissions", "of_source")
    marginals = with_group_total(marginals, ["stated"], "submissions", "of_stated")
    total_submissions = counts.agg(F.sum("submissions")).scalar()
    return marginals.select(
        *counts.columns,
        F.expr("submissions / of_source AS share_of_source"),
        (F.expr("double(of_source) * of_stated") / total_submissions).alias("expected"),
    ).selectExpr("*", "submissions / expected AS lift")


def stated_vs_tracked_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submission's self-reported source with the source tracked in its URL.

    One row per tracked source and stated answer, with the observed submission count and the count
    ``expected`` if the two were independent.
    """
    return compare_sources(
        load_answers(spark, data_dir), load_submissions(spark, data_dir)
    )
