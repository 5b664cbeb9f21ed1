"""Publish all reports on a persisted lead table for downstream reporting tools."""

from functools import partial

from pyspark.sql import DataFrame

from leadlake.plans.quality.facts import measure_reachability
from leadlake.plans.reports import audience, budgets
from leadlake.session import run_concurrently
from leadlake.sources.tables import write_parquet

LEAD_REPORTS = {
    "leads_by_source": audience.roll_up_sources,
    "lead_geography": audience.count_areas,
    "top_cities": audience.rank_cities,
    "income_demographics": audience.cube_demographics,
    "budget_by_income": budgets.describe_budgets,
    "price_sensitivity": budgets.demand_curve,
    "contact_quality": measure_reachability,
}


def publish_reports(leads: DataFrame, report_dir: str) -> None:
    """Overwrite one Parquet table per report, reading the persisted leads without rebuilding them."""

    def write_report(name: str) -> None:
        write_parquet(LEAD_REPORTS[name](leads), f"{report_dir}/{name}")

    run_concurrently(
        leads.sparkSession, *(partial(write_report, name) for name in LEAD_REPORTS)
    )
