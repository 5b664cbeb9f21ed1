"""Tests for job outputs, failure recovery and idempotent reruns."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadlake.operators.gold import LEAD_COLUMNS
from leadlake.plans.etl import backfill, layout, merges, runs
from leadlake.plans.etl.exports import export_forms, read_form_export
from leadlake.plans.etl.extraction import flatten_groups
from leadlake.plans.etl.question_versions import update_history
from leadlake.plans.inputs import (
    load_bronze,
    load_definitions,
    load_pages,
    load_responses,
)
from leadlake.plans.quality.responses import quarantine_responses
from leadlake.schemas import (
    BRONZE_QUESTIONS,
    BRONZE_RESPONSES,
    FORM_DEFINITIONS,
    RESPONSE_PAGES,
)
from leadlake.sources.ledger import TaskLedger
from leadlake.statements import render_statement
from tests.odd_tables import RUN_DATES
from tests.support import (
    Stop,
    assert_same_rows,
    make_df,
    run_sql,
    stop,
    collect_sorted_rows,
    parse_utc,
)


@pytest.fixture
def landed(spark, odd_dir):
    return load_pages(spark, odd_dir), load_definitions(spark, odd_dir)


def list_data_files(directory) -> set[Path]:
    """List part files. Each write uses new file names, so an unchanged set means no writes."""
    return set(Path(directory).rglob("part-*"))


def expected_daily_leads(run_dates, directory):
    """Return the combined results of the daily job's reference SQL for the given run dates."""
    pages_cte = "WITH response_pages AS (FROM response_pages WHERE run_date <= '{}')"
    daily_queries = [
        f"({pages_cte.format(run_date)} FROM ({render_statement('daily_run')}))"
        for run_date in run_dates
    ]
    return run_sql(" UNION ALL ".join(daily_queries), directory)


def test_daily_job_resumes_from_failed_task(
    spark, landed, odd_dir, tmp_path, monkeypatch
):
    run_date = RUN_DATES[1]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(runs, "write_silver", stop)
        runs.run_day(*landed, str(run_date), str(tmp_path))
    bronze_files = list_data_files(tmp_path / layout.BRONZE)
    assert bronze_files and not (tmp_path / layout.GOLD).exists()

    leads_df = runs.run_day(*landed, f"{run_date}T00:00:00+00:00", str(tmp_path))
    assert list_data_files(tmp_path / layout.BRONZE) == bronze_files
    assert_same_rows(
        leads_df.select(*LEAD_COLUMNS),
        expected_daily_leads([run_date], odd_dir).drop(["run_date"]),
    )

    failed_pages_df = spark.read.parquet(
        f"{tmp_path}/{layout.BRONZE}/{layout.FAILED_PAGES}"
    )
    failed_pages_sql = f"""SELECT page_id, http_status
        FROM (FROM response_pages EXCEPT ({render_statement("good_pages")})) WHERE run_date = '{run_date}'"""
    assert_same_rows(
        failed_pages_df.select("page_id", "http_status"),
        run_sql(failed_pages_sql, odd_dir),
    )

    previous_files = list_data_files(tmp_path)
    leads_df = runs.run_day(*landed, str(RUN_DATES[2]), str(tmp_path))
    assert not list_data_files(tmp_path) & previous_files
    assert leads_df.count() == expected_daily_leads(RUN_DATES[2:3], odd_dir).num_rows


def test_refresh_does_not_rebuild_silver_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    bronze = load_bronze(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(runs, "build_gold", stop)
        runs.refresh(spark, str(tmp_path), bronze)
    silver_files = list_data_files(tmp_path / layout.SILVER)
    assert {file.parent.name for file in silver_files} == set(layout.SILVER_TABLES)

    leads_df = runs.refresh(spark, str(tmp_path), bronze)
    assert list_data_files(tmp_path / layout.SILVER) == silver_files
    assert_same_rows(
        leads_df.select(*LEAD_COLUMNS),
        run_sql(render_statement("full_refresh"), odd_dir),
    )


def test_backfill_matches_daily_job_for_each_date(spark, odd_dir, as_if_large):
    assert_same_rows(
        backfill.daily_backfill(spark, odd_dir),
        expected_daily_leads(RUN_DATES, odd_dir),
    )


def test_backfill_reprocesses_only_incomplete_dates(
    landed, odd_dir, tmp_path, monkeypatch
):
    def list_partition_files():
        return [
            list_data_files(tmp_path / f"run_date={run_date}") for run_date in RUN_DATES
        ]

    def get_unchanged_flags(previous_files):
        return [old == new for old, new in zip(previous_files, list_partition_files())]

    def fail_after_two_dates(ledger, task, finish=TaskLedger.finish):
        if task > str(RUN_DATES[1]):
            stop()
        finish(ledger, task)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(TaskLedger, "finish", fail_after_two_dates)
        backfill.backfill(*landed, str(tmp_path), dates_per_pass=3)
    previous_files = list_partition_files()
    backfill.backfill(*landed, str(tmp_path))
    assert get_unchanged_flags(previous_files) == [True, True, False, False]

    # All pages for this date are now marked as failed, so reprocessing must clear its partition.
    pages_df, definitions_df = landed
    previous_files, run_date = list_partition_files(), RUN_DATES[0]
    failed_pages_df = pages_df.withColumn("http_status", F.lit(500))
    backfill.backfill(
        failed_pages_df, definitions_df, str(tmp_path), run_date, run_date, redo=True
    )
    assert get_unchanged_flags(previous_files) == [False, True, True, True]
    assert_same_rows(
        backfill.backfill(*landed, str(tmp_path)),
        expected_daily_leads(RUN_DATES[1:], odd_dir),
    )


def test_incremental_history_matches_full_rebuild(landed, odd_dir, tmp_path):
    _, definitions_df = landed
    for run_date in [*RUN_DATES, RUN_DATES[-1]]:
        definitions_to_date_df = definitions_df.filter(F.col("run_date") <= run_date)
        history_df = update_history(
            definitions_to_date_df, str(tmp_path), since=run_date
        )
    assert_same_rows(history_df, run_sql(render_statement("question_history"), odd_dir))


def test_form_export_matches_single_form_lead_table(spark, landed, odd_dir, tmp_path):
    manifest = collect_sorted_rows(export_forms(*landed, str(tmp_path)))
    assert [form_id for form_id, _, _ in manifest] == ["007", "F1", "F2"]
    for form_id, lead_count, columns in manifest:
        single_form_sql = f"""WITH
            response_pages AS (FROM response_pages WHERE form_id = '{form_id}'),
            form_definitions AS (FROM form_definitions WHERE form_id = '{form_id}'),
            bronze_responses AS (
                SELECT nullif(COLUMNS(*)::TEXT, '') FROM ({render_statement("extract_submissions")})),
            bronze_questions AS (
                SELECT nullif(COLUMNS(*)::TEXT, '') FROM ({render_statement("extract_questions")}))
            FROM ({render_statement("full_refresh")})"""
        export_df = read_form_export(spark, str(tmp_path), form_id)
        standard_columns = [name for name in LEAD_COLUMNS if name in columns]
        expected = run_sql(single_form_sql, odd_dir)
        assert export_df.columns == columns and lead_count == expected.num_rows
        assert all(
            column.null_count == lead_count
            for column in expected.drop(standard_columns).columns
        )
        assert_same_rows(
            export_df.select(*standard_columns), expected.select(standard_columns)
        )


def test_export_contains_only_own_questions_despite_name_collisions(spark, tmp_path):
    titles_by_form = {"a/1": ["Hours", "Hours", "Hours_2"], "b": ["Pet"]}
    pages, definitions = [], []
    for request_id, (form_id, titles) in enumerate(titles_by_form.items()):
        fields = [
            {"ref": f"r{index}", "title": title} for index, title in enumerate(titles)
        ]
        answers = [{"field": field, "text": field["ref"]} for field in fields]
        page = json.dumps({"items": [{"landing_id": "L", "answers": answers}]})
        request = (request_id, form_id, RUN_DATES[0])
        fetch_metadata = (parse_utc("2025-11-01"), 200)
        pages.append((*request, 1, *fetch_metadata, page))
        definitions.append((*request, *fetch_metadata, json.dumps({"fields": fields})))
    inputs = make_df(spark, pages, RESPONSE_PAGES), make_df(
        spark, definitions, FORM_DEFINITIONS
    )
    export_forms(*inputs, str(tmp_path))

    (hours_row,), (pet_row,) = (
        read_form_export(spark, str(tmp_path), form_id).collect()
        for form_id in titles_by_form
    )
    assert hours_row[:4] == ("L", "r0", "r1", "r2") and "Pet" not in hours_row.asDict()
    assert pet_row.Pet == "r0" and "Hours" not in pet_row.asDict()


def test_deeply_nested_groups_are_flattened(spark):
    field = {"id": "deepest"}
    for _ in range(60):
        field = {"id": "group", "properties": {"fields": [{}, field]}}
    form_df = make_df(
        spark, [("F", json.dumps({"fields": [field]}))], "form_id string, body string"
    )
    rows_by_path = {row.path: row for row in flatten_groups(form_df).collect()}
    assert len(rows_by_path) == 121 and rows_by_path["1"].descendants == 120
    deepest = rows_by_path["1" + ".2" * 60]
    assert (deepest.depth, deepest.question_id, deepest.parent_id) == (
        61,
        "deepest",
        "group",
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    responses_df = load_responses(spark, odd_dir)
    for _ in range(2):
        quarantined_df = quarantine_responses(
            responses_df, f"{tmp_path}/good", f"{tmp_path}/bad"
        )
    accepted_df = spark.read.parquet(f"{tmp_path}/good")
    assert_same_rows(accepted_df.union(quarantined_df.drop("reasons")), responses_df)


def make_response(landing_id, day, **answers):
    answer_items = [
        {"field": {"ref": ref}, "text": text} for ref, text in answers.items()
    ]
    timestamps = f"2025-03-{day}T10:00:00Z", f"2025-03-{day} 11:00:00"
    return landing_id, None, *timestamps, "{}", json.dumps(answer_items)


def test_failed_merge_completes_on_rerun(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path)

    def merge(*responses):
        bronze = make_df(spark, responses, BRONZE_RESPONSES), make_df(
            spark, [], BRONZE_QUESTIONS
        )
        return merges.merge_bronze(*bronze, store_dir)

    merge(
        make_response("1", 20, email="a", city="x"), make_response("2", 20, email="b")
    )
    batch = [
        make_response("1", 21, email="a", pet="cat"),
        make_response("2", 19, email="b", city="stale"),
        make_response("3", 21, email="c"),
        make_response(None, 21),
    ]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(merges, "merge_leads", stop)
        merge(*batch)

    assert collect_sorted_rows(
        merge(*batch).select("email", "city", "pet", "action")
    ) == [
        ("a", None, "cat", "updated"),
        ("b", None, None, "kept"),
        ("c", None, None, "inserted"),
    ]
    answers_df = (
        merges.answers_table(spark, store_dir)
        .read()
        .select("landing_id", "answer_value")
    )
    assert collect_sorted_rows(answers_df) == [
        ("1", "a"),
        ("1", "cat"),
        ("2", "b"),
        ("3", "c"),
    ]
    submissions = collect_sorted_rows(merges.submissions_table(spark, store_dir).read())
    assert [(row[0], row[2].day) for row in submissions] == [
        ("1", 21),
        ("2", 20),
        ("3", 21),
    ]
    assert merges.quarantine_table(spark, store_dir).read().count() == 1


def test_column_names_for_duplicate_titles_are_stable_across_batches(spark, tmp_path):
    questions_df = make_df(
        spark, [(ref, "Hours", ref) for ref in ("sleep", "work")], BRONZE_QUESTIONS
    )
    for row in (
        make_response("1", 20, email="a", sleep="8", work="40"),
        make_response("2", 21, email="b", work="20"),
    ):
        leads_df = merges.merge_bronze(
            make_df(spark, [row], BRONZE_RESPONSES), questions_df, str(tmp_path)
        )
    assert collect_sorted_rows(leads_df.select("email", "Hours", "Hours_2")) == [
        ("a", "8", "40"),
        ("b", None, "20"),
    ]
