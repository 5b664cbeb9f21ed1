"""The lead table job, plus views of its pivoted input and the duplicates it drops."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.answers import QUESTION_REFS
from leadlake.operators.gold import (
    CONTACT_KEY,
    LEAD_COLUMNS,
    build_leads,
    column_names_by_ref,
    pivot_answers,
    get_question_columns,
)
from leadlake.operators.joins import one_to_many_join
from leadlake.operators.naming import naming_problems
from leadlake.operators.ordered import OrderedGroups, group_first, exclusive_running_sum
from leadlake.operators.silver import SilverTables
from leadlake.plans.etl import layout
from leadlake.plans.inputs import (
    load_answers,
    load_lead_candidates,
    load_silver,
    load_submissions,
)
from leadlake.sources.files import write_text
from leadlake.sources.scratch import new_scratch_folder
from leadlake.sources.tables import write_parquet

log = logging.getLogger(__name__)


def write_gold(silver: SilverTables, gold_dir: str) -> DataFrame:
    """Overwrite the lead table in a gold directory and return the written table.

    Column name collisions and missing contact questions do not fail the job. They are logged and
    listed in a report in the same directory.
    """
    try:
        columns = get_question_columns(silver)
        problems = naming_problems(columns)
        if problems:
            log.warning("Lead table: %s", "; ".join(problems))
        report = "".join(f"{problem}\n" for problem in problems)
        write_text(
            silver.answers.sparkSession, f"{gold_dir}/{layout.NAMING_REPORT}", report
        )
        leads = build_leads(silver, column_names_by_ref(columns))
        return write_parquet(leads, f"{gold_dir}/{layout.LEAD_TABLE}")
    except Exception as exc:
        log.error("The lead table in %s could not be built: %s", gold_dir, exc)
        raise


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Run the lead table job: rebuild the gold layer from the silver tables."""
    return write_gold(layout.read_silver(spark, silver_dir), gold_dir)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lead table, one cleaned row per person, and return its standard columns.

    Answers are pivoted to one column per question and joined to the submission's timestamps and
    campaign. The phone's first character is stripped, the city is capitalized, and three country
    sources are merged into ``country_final``. Rows are deduplicated by email and phone, keeping the
    latest submission. The written table also has a column for every other answered question.
    """
    leads = write_gold(
        load_silver(spark, data_dir), new_scratch_folder(spark, layout.GOLD)
    )
    return leads.select(*LEAD_COLUMNS)


def pivot_responses(answers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Pivot the standard questions to columns, with one row per stored version of a submission."""
    pivoted_df = pivot_answers(answers, {ref: ref for ref in QUESTION_REFS.values()})
    return one_to_many_join(pivoted_df, submissions, ["landing_id"])


def responses_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the answers and join the submission facts, before any cleaning or deduplication.

    The standard questions become columns named by their refs. Duplicate submissions are preserved,
    submissions without answers are excluded, and answers without a matching submission get null
    fact columns.
    """
    return pivot_responses(
        load_answers(spark, data_dir), load_submissions(spark, data_dir)
    )


def rank_superseded_submissions(candidates: DataFrame) -> DataFrame:
    """Rank all but the latest submission per email and phone, adding the retained submission."""
    submission_cols = ("landing_id", *CONTACT_KEY, "submitted_at_ts")
    sort_order = [F.desc("submitted_at_ts"), F.desc("landing_id")]
    ranked_df = OrderedGroups(
        candidates.select(*submission_cols), CONTACT_KEY, sort_order
    ).scan(
        newer=exclusive_running_sum(F.lit(1)),
        kept=group_first(F.struct("landing_id", "submitted_at_ts")),
    )
    return ranked_df.filter("newer > 0").selectExpr(
        *submission_cols,
        "newer + 1 AS recency_rank",
        "kept.landing_id AS kept_landing_id",
        "kept.submitted_at_ts AS kept_submitted_at_ts",
        "email IS NULL AND phone IS NULL AS no_contact",
    )


def superseded_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the submissions that the lead table drops as duplicates.

    One row per dropped landing id, with its recency rank among those with the same email and phone,
    and the submission that was retained instead. ``no_contact`` flags rows with neither email nor
    phone, which were deduplicated together although they may be different people.
    """
    return rank_superseded_submissions(load_lead_candidates(spark, data_dir))
