"""Test the question profile on input that spans many partitions. All answers are synthetic."""

import random
import re

import pytest

from leadlake.operators import sizing
from leadlake.operators.groups import deal
from leadlake.plans.quality import facts
from leadlake.sources.scratch import stage
from leadlake.statements import render_statement
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    run_sql,
    collect_sorted_rows,
    write_tables,
)

# The bot's landing_id appears in every input split, with both duplicate and distinct answers.
SKEWED_ANSWERS = [("bot", "town", f"Town {i % 50:02}") for i in range(200)]
OTHER_ANSWERS = [
    ("a", "town", "Town 07"),
    ("a", "town", None),
    ("b", "town", ""),
    ("c", None, None),
]
ANSWERS = [
    *OTHER_ANSWERS,
    *SKEWED_ANSWERS,
    *OTHER_ANSWERS,
    (None, "town", "Nowhere at all"),
]


@pytest.fixture
def data(tmp_path) -> str:
    rows = [(landing_id, "q", ref, "text", value) for landing_id, ref, value in ANSWERS]
    return write_tables(tmp_path, form_answers=rows)


@pytest.fixture
def shuffled(monkeypatch) -> list:
    """Capture the DataFrame after each shuffle of the answers. The profile itself is left empty."""
    shuffled_dfs = []
    monkeypatch.setattr(facts, "grouping_tasks", lambda _: 16)
    monkeypatch.setattr(
        facts,
        "deal",
        lambda *args: shuffled_dfs.append(deal(*args)) or shuffled_dfs[-1],
    )
    monkeypatch.setattr(facts, "stage", lambda df: df.limit(0))
    return shuffled_dfs


def test_duplicates_across_input_splits_are_counted_once(spark, data, as_if_large):
    assert collect_sorted_rows(facts.question_profile(spark, data)) == [
        (None, 1, 0.25, 1, 0, 0, None, None, None),
        ("town", 3, 0.75, 1, 1, 51, 7, "Town 07", 2),
    ]


def test_shuffle_partition_count_scales_with_input_size(spark, data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        facts,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or stage(df.limit(0)),
    )
    for gigabytes in (3, 30):
        monkeypatch.setattr(
            sizing, "_size_in_bytes", lambda _, size=gigabytes * 1024**3: size
        )
        facts.question_profile(spark, data)
    plan_nodes = re.findall(r"^\(\d+\) \w*(Exchange|Aggregate)", plans[0], re.MULTILINE)
    assert plan_nodes[0] == "Exchange"
    # Skip the last shuffle, which carries only one row per question_ref and task.
    small_counts, large_counts = (
        re.findall(r"(\d+)\), [A-Z_]+, \[plan_id", plan)[:-1] for plan in plans
    )
    assert small_counts and [int(count) for count in large_counts] == [
        10 * int(count) for count in small_counts
    ]


def test_distinct_answers_are_shuffled_once_and_colocated_by_landing_id(
    spark, shuffled
):
    answers_df = spark.range(0, 200, 1, 1).selectExpr(
        "string(id div 20) AS landing_id",
        "string(id % 10) AS question_ref",
        "'yes' AS answer_value",
    )
    facts.profile_answers(answers_df)
    task_assignments = collect_sorted_rows(shuffled[-1].select("landing_id", "_task"))
    assert (len(task_assignments), len(set(task_assignments))) == (100, 10)


def test_landing_id_with_many_distinct_values_is_distributed_across_tasks(
    spark, shuffled
):
    answers_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 'bot', string(id)) AS landing_id",
        "'goal' AS question_ref",
        "string(id) AS answer_value",
    )
    facts.profile_answers(answers_df)
    assert largest_task_share(shuffled[-1]) < 0.1


@pytest.mark.parametrize("together", [1, 3, facts.VALUES_KEPT_TOGETHER])
def test_values_distributed_across_tasks_are_counted_once(
    spark, tmp_path, monkeypatch, together, as_if_large
):
    monkeypatch.setattr(facts, "VALUES_KEPT_TOGETHER", together)
    choice = random.Random(7).choice
    landing_ids = [None, "", *["bot"] * 12, *["kiosk"] * 4, *map(str, range(30))]
    refs = [None, "", "town", "goal"]
    values = [None, "", *"abcdefgh"]
    rows = [
        (choice(landing_ids), "q", choice(refs), "text", choice(values))
        for _ in range(600)
    ]
    input_dir = write_tables(tmp_path, form_answers=rows)
    expected = run_sql(render_statement("question_profile"), input_dir)
    assert_same_rows(facts.question_profile(spark, input_dir), expected)
