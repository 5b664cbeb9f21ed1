"""Star schema of leads for reporting: a fact table and dimensions with stable surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.joins import join_on, lookup_join
from leadlake.plans.etl.merges import build_stored_and_merged_leads
from leadlake.plans.inputs import load_bronze, load_silver
from leadlake.schemas import make_string_struct
from leadlake.session import run_concurrently
from leadlake.sources.layered import LayeredTable
from leadlake.sources.scratch import new_scratch_folder, staged

MEASURES = ("email", "phone", "landing_id", "submitted_at_ts", "available_funding")
DIMENSIONS = {
    "campaign": ("form_source", "utm_source", "utm_medium", "utm_campaign"),
    "place": ("country_final", "state", "province", "city"),
    "profile": ("career_status", "employment_status", "annual_income"),
}


def fact_table(spark: SparkSession, star_dir: str) -> LayeredTable:
    """Return the fact table: one row per lead, with a surrogate key for each dimension."""
    return LayeredTable(spark, f"{star_dir}/lead_fact")


def dimension_table(spark: SparkSession, star_dir: str, name: str) -> LayeredTable:
    """Return a dimension table: one row and surrogate key per attribute combination ever loaded."""
    schema = make_string_struct(*DIMENSIONS[name]).add(f"{name}_key", "long")
    return LayeredTable(spark, f"{star_dir}/{name}", schema=schema)


def load_star(leads: DataFrame, star_dir: str) -> None:
    """Insert new dimension members from the leads, then overwrite the fact table.

    This order ensures that an interrupted load never leaves orphaned fact rows. Attributes are
    matched null-safely. New surrogate keys are greater than all existing ones, but not consecutive.
    """
    spark = leads.sparkSession
    attribute_columns = [
        column for columns in DIMENSIONS.values() for column in columns
    ]
    with staged(leads.select(*MEASURES, *attribute_columns)) as staged_leads:
        dimension_tasks = (
            partial(_extend_dimension, staged_leads, star_dir, name)
            for name in DIMENSIONS
        )
        fact = staged_leads
        for columns, dimension in zip(
            DIMENSIONS.values(), run_concurrently(spark, *dimension_tasks)
        ):
            counts = staged_leads.groupBy(*columns).count()
            fact = lookup_join(
                fact, dimension, columns, nulls_match=True, counts=counts
            )
        fact_table(spark, star_dir).replace(fact.drop(*attribute_columns))


def _extend_dimension(leads: DataFrame, star_dir: str, name: str) -> DataFrame:
    table = dimension_table(leads.sparkSession, star_dir, name)
    existing = table.read()
    columns = DIMENSIONS[name]
    key = f"{name}_key"
    unmatched = join_on(
        leads.select(*columns).distinct(), existing, columns, "left_anti", True
    )
    with staged(unmatched) as new_members:
        if not new_members.isEmpty():
            max_key = existing.agg(F.max(key)).first()[0] or 0
            table.add(
                new_members.withColumn(
                    key, F.monotonically_increasing_id() + max_key + 1
                )
            )
    return table.read()


def read_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """Read the fact table joined to its dimensions, with each key followed by its attributes."""
    fact = leads = fact_table(spark, star_dir).read()
    output_columns = list(MEASURES)
    for name, columns in DIMENSIONS.items():
        dimension = dimension_table(spark, star_dir, name).read()
        key = f"{name}_key"
        leads = lookup_join(leads, dimension, [key], counts=fact.groupBy(key).count())
        output_columns += [key, *columns]
    return leads.select(*output_columns)


def lead_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored leads into a star schema, reload after merging bronze, and read it back.

    Returns one row per merged lead, with the keys and attributes of its campaign, place and profile.
    Dimension members from the first load keep their surrogate keys in the second.
    """
    star_dir = new_scratch_folder(spark, "star")
    for leads in build_stored_and_merged_leads(
        load_silver(spark, data_dir), *load_bronze(spark, data_dir)
    ):
        load_star(leads, star_dir)
    return read_star(spark, star_dir)
