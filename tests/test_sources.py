"""Tests for CSV I/O, layered tables, the task ledger, scratch space and API response landing."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from leadlake.schemas import BRONZE_RESPONSES, make_string_struct
from leadlake.sources import layered, tables
from leadlake.sources.files import publish_text, read_text
from leadlake.sources.landing import land_api_responses
from leadlake.sources.layered import LayeredTable
from leadlake.sources.ledger import TaskLedger
from leadlake.sources.scratch import new_scratch_folder, scratch_space, stage
from tests.support import (
    Stop,
    configured,
    make_df,
    get_physical_plan,
    stop,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = make_string_struct("key", "value")


def create_key_value_df(spark, *rows):
    return make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_ROWS_PER_FILE", 2)
    values = [
        '"',
        '""',
        '\\"',
        "a\\",
        "a,b",
        " a ",
        "\t",
        "\n",
        "a\r\nb\rc",
        "#",
        "null",
        "a\0b",
    ]
    values += ["\ufeffé🙂", "long" * 300_000]
    rows = [(value, value) for value in values] + [
        ("key", "value"),
        (None, None),
        (None, None),
    ]
    tables.write_csv(
        create_key_value_df(spark, ("earlier", "run")), str(tmp_path), KEY_VALUE_SCHEMA
    )
    stored_df = tables.write_csv(
        create_key_value_df(spark, *rows, ("", "x")), str(tmp_path), KEY_VALUE_SCHEMA
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        create_key_value_df(spark, *rows, (None, "x"))
    )
    assert all(
        file.read_bytes().startswith(b'"key","value"\n')
        for file in tmp_path.glob("*.csv")
    )


def test_read_csv_parses_python_csv_writer_output(spark, tmp_path):
    row = [
        "L1",
        "",
        "",
        "",
        repr({"referer": "it's"}),
        '[{"text": "say \\"hi\\""},\n {}]',
    ]
    with open(tmp_path / "responses.csv", "w", newline="") as file:
        csv.writer(file).writerows([BRONZE_RESPONSES.names, row])
    responses_df = tables.read_csv(
        spark, str(tmp_path / "responses.csv"), BRONZE_RESPONSES
    )
    assert collect_sorted_rows(responses_df) == [tuple(value or None for value in row)]


def test_read_csv_raises_on_missing_header(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,1\nb,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        tables.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_upsert_replaces_all_rows_per_key_across_compaction(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, fold_at=2)
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for batch_id, keys in enumerate(
        [["a", "a", "b", None], ["a"], [None, "a"], ["c", "c"], ["c"]]
    ):
        rows = [(key, f"{batch_id}.{index}") for index, key in enumerate(keys)]
        table.add(create_key_value_df(spark, *rows))
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            create_key_value_df(spark, *sum(expected.values(), []))
        )


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_compaction_limits_active_layer_count(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(layered, "_COMMITS_PER_FOLDER", 4)
    table = LayeredTable(spark, str(tmp_path), keys, partition_by=["key"], fold_at=3)
    rows = [(f"k{i % 5}", f"{i:02}") for i in range(14)]
    active_layer_counts = []
    for row in rows:
        table.add(create_key_value_df(spark, row))
        active_layer_counts.append(
            len({Path(file).parents[1] for file in table.read().inputFiles()})
        )
    assert active_layer_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4]
    assert collect_sorted_rows(table.read().select("key", "value")) == sorted(
        dict(rows).items() if keys else rows
    )


def test_legacy_commit_format_is_rejected(spark, tmp_path):
    publish_text(spark, f"{tmp_path}/_commits/0.full", KEY_VALUE_SCHEMA.json())
    with pytest.raises(ValueError, match="version 0.1"):
        LayeredTable(spark, str(tmp_path)).add(create_key_value_df(spark, ("a", "new")))


def test_small_upsert_uses_broadcast_anti_join(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100_000))
    table.add(spark.range(1))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_physical_plan(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan


def test_uncommitted_layer_is_not_visible(spark, tmp_path, monkeypatch):
    table = LayeredTable(spark, str(tmp_path), ["key"])
    table.add(create_key_value_df(spark, ("a", "old")))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(layered, "publish_text", stop)
        table.add(create_key_value_df(spark, ("a", "lost"), ("b", "lost")))
    assert collect_sorted_rows(table.read()) == [("a", "old")]
    table.add(create_key_value_df(spark, ("a", "new")))
    assert collect_sorted_rows(table.read()) == [("a", "new")]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path))
    for batch_id in (0, 2, 2):
        table.add(create_key_value_df(spark, ("a", str(batch_id))), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", "0"), ("a", "2")]
    with pytest.raises(ValueError, match="checkpoint"):
        table.add(create_key_value_df(spark, ("a", "from a new stream")), 0)


def test_publish_text_does_not_overwrite_existing_commit(spark, tmp_path):
    publish_text(spark, f"{tmp_path}/commit", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, f"{tmp_path}/commit", "second")
    assert read_text(spark, f"{tmp_path}/commit") == "first"


def test_ledger_resumes_incomplete_run_and_reruns_completed_run(spark, tmp_path):
    def run_tasks(run_label, failing=None):
        outcomes = []

        def make_task(name):
            return stop if name == failing else lambda: outcomes.append(name)

        try:
            steps = [
                {name: make_task(name) for name in step} for step in ("ab", "c", "d")
            ]
            TaskLedger(spark, str(tmp_path), run_label).resume(*steps)
        except Stop:
            outcomes.append("!")
        return "".join(sorted(outcomes))

    assert run_tasks("monday", failing="b") == "!a"
    assert run_tasks("monday", failing="d") == "!bc"
    assert run_tasks("monday") == "d"
    assert run_tasks("monday", failing="d") == "!abc"
    assert run_tasks("tuesday", failing="c") == "!ab"
    assert run_tasks("monday") == "abcd"


def test_scratch_space_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    previously_staged_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(Stop), scratch_space(spark):
        stage(spark.range(2))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        stop()
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert previously_staged_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "staged"
        )


def test_landing_overwrites_only_requested_date_partition(spark, tmp_path):
    def write_api_responses(day, body):
        for endpoint in ("responses", "definitions"):
            partition_dir = (
                tmp_path
                / "replies"
                / endpoint
                / "form_id=007"
                / f"run_date=2025-03-{day}"
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            (partition_dir / "2.json").write_text(body)

    write_api_responses(22, "{\n}")
    write_api_responses(23, "old")
    land_api_responses(spark, f"{tmp_path}/replies", str(tmp_path))
    write_api_responses(22, "not landed")
    write_api_responses(23, "new")
    land_api_responses(spark, f"{tmp_path}/replies", str(tmp_path), date(2025, 3, 23))
    pages_df = tables.read_table(spark, str(tmp_path), "response_pages")
    assert collect_sorted_rows(
        pages_df.select("form_id", "run_date", "page_no", "http_status", "body")
    ) == [
        ("007", date(2025, 3, 22), 2, 200, "{\n}"),
        ("007", date(2025, 3, 23), 2, 200, "new"),
    ]
