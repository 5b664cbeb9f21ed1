"""Tests for the lead table's business rules, using small synthetic datasets."""

import pytest

from leadlake.operators.gold import LEAD_COLUMNS, build_leads
from leadlake.operators.silver import SilverTables, clean_questions, clean_submissions
from leadlake.plans.etl import layout, steps
from leadlake.plans.etl.lead_table import build_gold, write_gold
from leadlake.schemas import (
    BRONZE_QUESTIONS,
    BRONZE_RESPONSES,
    SILVER_ANSWERS,
    SILVER_SUBMISSIONS,
)
from leadlake.statements import render_statement
from tests.support import (
    configured,
    make_df,
    run_sql,
    collect_sorted_rows,
    parse_utc,
    write_tables,
)

CONTACT_TITLES = [("e", "Email"), ("p", "Phone")]
MONDAY = parse_utc("2025-03-24")
TUESDAY = parse_utc("2025-03-25")


def silver(spark, titles, answers, submissions=()):
    """Build silver tables from (ref, title), (landing_id, ref, value) and (landing_id, time) tuples."""
    question_rows = [
        (str(index), title, ref) for index, (ref, title) in enumerate(titles)
    ]
    answer_rows = [
        (landing_id, None, ref, None, value) for landing_id, ref, value in answers
    ]
    return SilverTables(
        make_df(spark, answer_rows, SILVER_ANSWERS),
        make_df(
            spark,
            [
                (landing_id, None, submitted_at)
                for landing_id, submitted_at in submissions
            ],
            SILVER_SUBMISSIONS,
        ),
        clean_questions(make_df(spark, question_rows, BRONZE_QUESTIONS)),
    )


def test_contact_and_location_columns_are_normalized(spark):
    titles = [*CONTACT_TITLES, ("c", "City"), ("o", "Other country"), ("r", "Region")]
    answers = [("1", "p", "+9991"), ("1", "c", "nEW  lake-side"), ("1", "r", "North")]
    answers += [("2", "p", "9992"), ("2", "o", ""), ("2", "r", "South")]
    leads_df = build_leads(silver(spark, titles, answers))
    assert sorted(leads_df.columns) == sorted(LEAD_COLUMNS)
    assert collect_sorted_rows(
        leads_df.select("landing_id", "phone", "city", "country_final")
    ) == [
        ("1", "9991", "New  Lake-side", "North"),
        ("2", "992", None, ""),
    ]


def test_deduplicates_by_email_and_phone_keeping_latest_submission(spark):
    emails = {
        "old": "a",
        "new": "a",
        "undated": "a",
        "tie1": "b",
        "tie2": "b",
        "upper": "A",
    }
    emails |= {"nobody1": None, "nobody2": None}
    submissions = [
        (landing_id, MONDAY)
        for landing_id in ("old", "new", "tie1", "tie2", "nobody1", "unanswered")
    ]
    answers = [(landing_id, "e", email) for landing_id, email in emails.items()]
    leads_df = build_leads(
        silver(spark, CONTACT_TITLES, answers, [*submissions, ("new", TUESDAY)])
    )
    assert collect_sorted_rows(
        leads_df.select("email", "landing_id", "submitted_at_ts")
    ) == [
        (None, "nobody1", MONDAY),
        ("A", "upper", None),
        ("a", "new", TUESDAY),
        ("b", "tie2", MONDAY),
    ]


def test_every_answered_ref_is_written_regardless_of_title(spark, tmp_path, caplog):
    titles = [
        ("e1", "Email"),
        ("e2", "Other email"),
        ("s", "UTM_source"),
        ("d", "`a`.b, c?"),
    ]
    titles += [
        ("w", "_rank"),
        ("h1", "Hours"),
        ("h2", "hours"),
        ("h3", "hours_2"),
        ("t", None),
    ]
    refs = [ref for ref, _ in titles] + ["unknown", "City", "", None]
    answers = [("1", ref, f"to {ref}") for ref in refs]
    (lead,) = (
        write_gold(silver(spark, titles, answers), str(tmp_path)).toArrow().to_pylist()
    )

    assert sorted(filter(None, lead.values())) == sorted(
        ["1", *(f"to {ref}" for ref in refs)]
    )
    refs_by_column = {
        "email": "e1",
        "email_2": "e2",
        "UTM_source_2": "s",
        "`a`.b, c?": "d",
        "null": None,
    }
    assert all(lead[name] == f"to {ref}" for name, ref in refs_by_column.items())
    report = (tmp_path / layout.NAMING_REPORT).read_text()
    assert "'e2' is stored as 'email_2'" in report and "phone column" in report
    assert "email_2" in caplog.text


def test_column_name_uses_most_frequent_title(spark):
    titles = [("r", "Who?"), ("r", "Your name"), ("r", "Full name")]
    leads_df = build_leads(silver(spark, titles, [("1", "r", "Ada")]))
    assert collect_sorted_rows(leads_df.select("name")) == [("Ada",)]


@pytest.mark.parametrize("query", [steps.pivot_wide, steps.rename_from_dim])
def test_pivot_keeps_min_answer_per_submission_and_ref(spark, odd_dir, query):
    naming_rows = collect_sorted_rows(
        run_sql(render_statement("gold_column_names"), odd_dir)
    )
    columns_by_ref = {
        ref: ref if query is steps.pivot_wide else name
        for ref, _, _, name in naming_rows
    }
    expected = {}
    for landing_id, ref, value in collect_sorted_rows(
        run_sql(render_statement("smallest_answers"), odd_dir)
    ):
        expected.setdefault(landing_id, dict.fromkeys(columns_by_ref))[
            ref or "null"
        ] = value
    wide_df = query(spark, odd_dir)
    assert wide_df.columns == ["landing_id", *columns_by_ref.values()]
    assert {
        landing_id: dict(zip(columns_by_ref, values))
        for landing_id, *values in collect_sorted_rows(wide_df)
    } == expected


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark, tmp_path, caplog):
    tables = silver(spark, [], [("1", ref, "x") for ref in "abc"])
    with configured(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError
    ):
        write_gold(tables, str(tmp_path))
    assert "More than 2 different questions" in caplog.text


def test_missing_silver_tables_fail_the_job(spark, tmp_path):
    with pytest.raises(Exception, match=layout.ANSWERS_FACT):
        build_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")
    assert not (tmp_path / "gold").exists()


def test_form_source_query_parameter_is_configurable(spark):
    metadata = '{"referer": "https://a.example/?form-source=usual&our.source=own"}'
    responses_df = make_df(spark, [{"metadata": metadata}], BRONZE_RESPONSES)
    with configured(spark, {"spark.leadlake.parameter.form_source": "our.source"}):
        assert collect_sorted_rows(
            clean_submissions(responses_df).select("form_source")
        ) == [("own",)]


def test_pivot_suffixes_refs_that_collide_by_case_or_with_landing_id(spark, tmp_path):
    rows = [
        ("L", None, ref, "text", f"of {ref}")
        for ref in ("Hours", "hours", "landing_id")
    ]
    wide_df = steps.pivot_wide(spark, write_tables(tmp_path, form_answers=rows))
    wide_df.write.parquet(f"{tmp_path}/wide")
    assert wide_df.columns == ["landing_id", "Hours", "hours_2", "landing_id_2"]
    assert collect_sorted_rows(wide_df) == [
        ("L", "of Hours", "of hours", "of landing_id")
    ]
