"""Test the cleaning job from bronze CSV files to silver tables. All responses are synthetic."""

import pytest

from leadlake import schemas
from leadlake.operators.silver import clean
from leadlake.plans.etl import cleaning, layout
from leadlake.plans.etl.cleaning import build_silver, write_bronze
from leadlake.sources.tables import write_parquet
from tests.support import (
    Stop,
    assert_same_rows,
    make_df,
    get_physical_plan,
    stop,
    collect_sorted_rows,
)

ANSWERS_JSON = (
    '[{"field": {"id": "q", "ref": "town"},\n"type": "text", "text": "Oslo"}]'
)
RESPONSES = [
    {"landing_id": "a", "landed_at": "2025-06-01T08:00:00Z", "answers": ANSWERS_JSON},
    {"landing_id": "a", "landed_at": "2025-06-01T08:00:00Z", "answers": ANSWERS_JSON},
    {"landing_id": "", "answers": ANSWERS_JSON},
    {"landing_id": "broken", "landed_at": "soon", "answers": ANSWERS_JSON[:-5]},
    {},
]


def land(spark, bronze_dir, response_rows) -> None:
    questions_df = make_df(
        spark, [("q", "Your city", "town")], schemas.BRONZE_QUESTIONS
    )
    write_bronze(
        make_df(spark, response_rows, schemas.BRONZE_RESPONSES),
        questions_df,
        bronze_dir,
    )


@pytest.fixture
def bronze(spark, tmp_path) -> str:
    land(spark, f"{tmp_path}/bronze", RESPONSES)
    return f"{tmp_path}/bronze"


def test_both_fact_tables_are_built_from_single_bronze_read(
    spark, bronze, tmp_path, monkeypatch
):
    def write_and_truncate_responses(df, path):
        stored_df = write_parquet(df, path)
        for csv_path in (tmp_path / "bronze" / layout.RESPONSES).glob("part-*.csv"):
            csv_path.write_text("")
        return stored_df

    expected_tables = [df.toArrow() for df in clean(*layout.read_bronze(spark, bronze))]
    assert [table.num_rows for table in expected_tables] == [3, 5, 1]
    monkeypatch.setattr(cleaning, "write_parquet", write_and_truncate_responses)
    for actual_df, expected_table in zip(
        build_silver(spark, bronze, f"{tmp_path}/silver"), expected_tables
    ):
        assert_same_rows(actual_df, expected_table)


def test_build_silver_clears_cache_after_failure_and_success(
    spark, bronze, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(cleaning, "write_parquet", stop)
        build_silver(spark, bronze, f"{tmp_path}/silver")
    assert "InMemoryRelation" not in get_physical_plan(
        layout.read_bronze(spark, bronze)[0]
    )
    build_silver(spark, bronze, f"{tmp_path}/silver")
    assert "InMemoryRelation" not in get_physical_plan(
        layout.read_bronze(spark, bronze)[0]
    )
    land(spark, bronze, [])
    silver = build_silver(spark, bronze, f"{tmp_path}/silver")
    assert (
        collect_sorted_rows(silver.answers)
        == collect_sorted_rows(silver.submissions)
        == []
    )
