"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from leadlake.catalog import discover_queries
from leadlake.operators.gold import build_leads
from leadlake.operators.joins import lookup_join
from leadlake.operators.silver import get_answered_submissions
from leadlake.plans.inputs import (
    load_identified_submissions,
    load_responses,
    load_silver,
)
from leadlake.plans.quality.responses import with_quarantine_reasons
from tests.support import configured, get_physical_plan

QUESTION_COLUMN_NAMES = {
    "q02_mail": "email",
    "q03_tel": "phone",
    "q10_town": "city",
    "q20_goal": "goal",
}


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the plan."""
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


@pytest.mark.parametrize(
    "name",
    [
        "daily_slice",
        "silver_answers",
        "silver_submissions",
        "silver_questions",
        "answers_typed",
    ],
)
def test_cleaning_uses_no_shuffle_or_python_udf(spark, odd_dir, name, as_if_large):
    plan = get_physical_plan(discover_queries()[name](spark, odd_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_build_leads_shuffles_each_fact_table_and_the_leads_once(
    spark, odd_dir, as_if_large
):
    plan = get_physical_plan(
        build_leads(load_silver(spark, odd_dir), QUESTION_COLUMN_NAMES)
    )
    assert get_shuffle_keys(plan) == ["email, phone", "landing_id", "landing_id"]
    assert "partial_min" in plan and plan.count("row_number(), 1, Partial") == 2
    assert "question_id" not in plan and "answer_type" not in plan


def test_unused_pivot_columns_are_pruned(spark, odd_dir):
    plan = get_physical_plan(
        build_leads(load_silver(spark, odd_dir), QUESTION_COLUMN_NAMES).select("city")
    )
    assert plan.count("partial_min") == 3


def test_identified_submissions_use_filter_pushdown_and_copartitioned_join(
    spark, odd_dir, as_if_large
):
    plan = get_physical_plan(
        load_identified_submissions(spark, odd_dir).select("person", "source")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(question_ref,q02_mail\)", plan)
    assert (
        get_shuffle_keys(plan) == ["landing_id", "landing_id"]
        and "utm_campaign" not in plan
    )


def test_filters_do_not_reparse_json(spark, odd_dir):
    responses_df = load_responses(spark, odd_dir)
    for df in (
        with_quarantine_reasons(responses_df).filter("reasons = ''"),
        get_answered_submissions(responses_df),
    ):
        conditions = re.findall(r"Condition : .*", get_physical_plan(df))
        assert conditions and not any(
            "from_json" in condition for condition in conditions
        )


def test_columns_are_pruned_through_salted_join(spark, odd_dir, as_if_large):
    silver = load_silver(spark, odd_dir)
    joined_df = lookup_join(
        silver.answers, silver.submissions, ["landing_id"], "left_anti"
    )
    plan = get_physical_plan(joined_df.select("landing_id"))
    assert "_salt" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {"struct<landing_id:string>"}


def test_source_pairs_are_partitioned_by_tile_pair(spark, odd_dir, as_if_large):
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
        plan = get_physical_plan(
            discover_queries()["approx_source_overlap"](spark, odd_dir)
        )
    assert get_shuffle_keys(plan).count("tile_a, tile_b") == 2


@pytest.mark.parametrize(
    "name, table, column",
    [
        ("extract_submissions", "response_pages", "body"),
        ("extract_questions", "form_definitions", "body"),
        ("daily_run", "response_pages", "body"),
        ("daily_run", "form_definitions", "body"),
        ("fetch_completeness", "response_pages", "body"),
        ("bronze_quarantine", "bronze_responses", "answers"),
        ("question_profile", "form_answers", "landing_id"),
    ],
)
def test_job_scans_largest_input_once(spark, odd_dir, monkeypatch, name, table, column):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(
            lambda df: plans.append(get_physical_plan(df)) or original_write_getter(df)
        ),
    )
    plans.append(get_physical_plan(discover_queries()[name](spark, odd_dir)))
    scan_pattern = (
        rf"{table}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: .*\b{column}:"
    )
    assert len(re.findall(scan_pattern, "".join(plans))) == 1
