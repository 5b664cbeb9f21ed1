"""End-to-end CLI tests, from saved API responses to reports. All personal data is synthetic."""

import json
from pathlib import Path

import pytest

from leadlake.catalog import discover_queries
from leadlake.cli import main
from leadlake.plans.etl import exports, layout, warehouse
from leadlake.plans.reports.publishing import LEAD_REPORTS
from leadlake.statements import render_statement
from tests.support import assert_same_rows, run_sql, collect_sorted_rows, parse_utc

ANSWERS = {
    "Your email": {"email": "ada@mail.example"},
    "Phone number": {"phone_number": "+9991234567"},
    "Which city?": {"text": "port ELM"},
    "Country": {"choice": {"label": "Norland"}},
    "Funding": {"number": 500},
    "Any pets?": {"boolean": True},
}


def save_api_responses(directory: Path) -> None:
    fields = [
        {"id": title, "ref": f"ref of {title}", "title": title} for title in ANSWERS
    ]
    answers = [{"field": field, **ANSWERS[field["title"]]} for field in fields]
    metadata = {"referer": "https://forms.example/f?utm_source=video"}
    items = [
        {
            "landing_id": time,
            "submitted_at": f"{time}Z",
            "metadata": metadata,
            "answers": answers,
        }
        for time in (
            "2025-03-22T00:00:00",
            "2025-03-22T23:59:59",
            "2025-03-23T00:00:00",
        )
    ]
    for endpoint, payload in {
        "responses": {"items": items},
        "definitions": {"fields": fields},
    }.items():
        path = directory / endpoint / "form_id=F1" / "run_date=2025-03-23" / "1.json"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(payload, indent=2))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> Path:
    """Return a directory with API responses landed in data/ and the daily job's output in lake/."""
    base_dir = tmp_path_factory.mktemp("commands")
    save_api_responses(base_dir / "replies")
    main(["land", f"{base_dir}/replies", f"{base_dir}/data"])
    main(["daily", f"{base_dir}/data", f"{base_dir}/lake", "--date", "2025-03-23"])
    return base_dir


def test_daily_builds_lead_from_saved_api_responses(spark, base):
    (lead,) = layout.read_gold(spark, f"{base}/lake/gold").toArrow().to_pylist()
    assert lead.pop("ingested_at_ts")
    assert {name: value for name, value in lead.items() if value is not None} == {
        "landing_id": "2025-03-22T23:59:59",
        "submitted_at_ts": parse_utc("2025-03-22T23:59:59"),
        "email": "ada@mail.example",
        "phone": "9991234567",
        "city": "Port Elm",
        "country_final": "Norland",
        "available_funding": "500.0",
        "Any pets?": "true",
        "utm_source": "video",
    }


def test_reports_are_written_and_checkpoints_are_cleaned_up(spark, base, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    main(["reports", f"{base}/lake/gold", str(tmp_path)])
    assert {report.name for report in tmp_path.iterdir()} == set(LEAD_REPORTS)
    cities_df = spark.read.parquet(f"{tmp_path}/top_cities")
    assert collect_sorted_rows(cities_df) == [("norland", "Port Elm", 1, 1, 1.0)]
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


@pytest.mark.parametrize(
    "command, source, table, rows",
    [
        ("silver", "lake/bronze", layout.ANSWERS_FACT, 2 * len(ANSWERS)),
        ("gold", "lake/silver", layout.LEAD_TABLE, 1),
        ("merge", "lake/bronze", layout.SUBMISSIONS_FACT, 2),
        ("register", "lake/silver", "", len(ANSWERS)),
        ("backfill", "data", "run_date=2025-03-23", 1),
        ("history", "data", "", len(ANSWERS)),
        ("export", "data", exports.MANIFEST_DIR, 1),
        ("stream bronze-ingest", "data", layout.RESPONSES, 3),
    ],
)
def test_command_writes_output_table(
    spark, base, tmp_path, command, source, table, rows
):
    main([*command.split(), f"{base}/{source}", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == rows


def test_merged_leads_are_loaded_into_star_schema(spark, base, tmp_path):
    main(["merge", f"{base}/lake/bronze", f"{tmp_path}/store"])
    main(["star", f"{tmp_path}/store", f"{tmp_path}/star"])
    star_df = warehouse.read_star(spark, f"{tmp_path}/star")
    assert collect_sorted_rows(star_df.select("email", "city")) == [
        ("ada@mail.example", "Port Elm")
    ]


def test_query_writes_result_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    command = ["query", "source_spikes", odd_dir, "--output", f"{tmp_path}/spikes"]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    output_df = spark.read.parquet(f"{tmp_path}/spikes")
    assert_same_rows(output_df, run_sql(render_statement("source_spikes"), odd_dir))


def test_queries_are_listed_and_described(capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())
    main(["describe", "gold_build"])
    assert "country_final" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["query nothing data", "daily data base --date 2025-02-30"]
)
def test_invalid_arguments_exit_with_error(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
