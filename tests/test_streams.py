"""Check that streaming output is independent of arrival order, batch boundaries and crashes.

All people and networks in the test data are fictional.
"""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadlake.cli import STREAMS
from leadlake.plans.inputs import load_questions
from leadlake.schemas import TABLES
from leadlake.sources import layered
from leadlake.sources.tables import stream_table
from leadlake.statements import render_statement
from leadlake.streaming import booking_match, bursts, counts, loading
from leadlake.streaming.runner import period_partition_filter
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    JSON_COLUMNS,
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    stop,
    collect_sorted_rows,
    parse_utc,
)

NUM_BATCHES = 3


def append_source_file(data_dir: Path, table_name: str, rows) -> None:
    """Atomically add one Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / ".draft"
    pq.write_table(make_arrow_table(rows, TABLES[table_name]), temp_file)
    temp_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def start(spark, stream_name: str, base_dir: Path, every=None):
    start_stream, *table_names = STREAMS[stream_name]
    source_dfs = [
        stream_table(spark, str(base_dir), table_name) for table_name in table_names
    ]
    return start_stream(*source_dfs, f"{base_dir}/stream", every)


def read_final_table(spark, stream_name: str, output_dir: str, data_dir: str):
    match stream_name:
        case "bronze-ingest":
            return loading.bronze_table(spark, output_dir).read().drop("landed_date")
        case "silver-facts":
            return loading.summarize_facts(
                *(t.read() for t in loading.fact_tables(spark, output_dir))
            )
        case "latest-lead":
            return loading.latest_lead_table(spark, output_dir).read()
        case "answer-tally":
            tally_df = counts.tally_table(spark, output_dir).read()
            return counts.format_tally(tally_df, load_questions(spark, data_dir))
        case "source-windows":
            return counts.window_table(spark, output_dir).read()
        case "network-bursts":
            return bursts.burst_table(spark, output_dir).read()
        case "booking-match":
            return booking_match.match_table(spark, output_dir).read()


def split_into_batches(table_name: str) -> list[list]:
    """Shuffle a table's edge-case rows and split them into batches.

    Response pages are sorted in fetch order, which determines the copy kept by deduplication.
    """
    rows = generate_edge_case_tables()[table_name]
    random.Random(1).shuffle(rows)
    if table_name == "response_pages":
        rows.sort(key=lambda page: (page[4], page[0]))
    batch_size = len(rows) // NUM_BATCHES + 1
    return [
        rows[offset : offset + batch_size] for offset in range(0, len(rows), batch_size)
    ]


@pytest.fixture(scope="module")
def crashed_runs(spark, tmp_path_factory):
    """Run every stream with injected crashes, restarting it for each batch.

    In the second batch, each table's commit crashes twice: once before and once after it is
    published. Returns a future of (output directory, crash count) for each stream name.
    """
    attempts_by_path = {}

    def publish_with_crashes(
        session, path, text, original_publish=layered.publish_text
    ):
        attempts_by_path[path] = attempts_by_path.get(path, 0) + 1
        should_crash = Path(path).stem == "1"
        if not should_crash or attempts_by_path[path] > 1:
            original_publish(session, path, text)
        if should_crash:
            stop()

    def run_with_restarts(stream_name, base_dir):
        crash_count = 0
        for batch_id in range(NUM_BATCHES):
            for table_name in STREAMS[stream_name][1:]:
                append_source_file(
                    base_dir, table_name, split_into_batches(table_name)[batch_id]
                )
            while True:
                try:
                    start(spark, stream_name, base_dir).awaitTermination()
                    break
                except StreamingQueryException as exc:
                    crash_count += 1
                    assert "tests.support.Stop" in str(exc) and crash_count <= 4, exc
        return f"{base_dir}/stream", crash_count

    with (
        pytest.MonkeyPatch.context() as patch,
        ThreadPoolExecutor(len(STREAMS)) as pool,
    ):
        patch.setattr(layered, "publish_text", publish_with_crashes)
        return {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_across_restarts_and_crashes(
    spark, name, crashed_runs, odd_dir
):
    output_dir, crash_count = crashed_runs[name].result()
    assert crash_count >= 2
    expected = run_sql(render_statement(f"stream_{name.replace('-', '_')}"), odd_dir)
    assert_same_rows(
        read_final_table(spark, name, output_dir, odd_dir), expected, JSON_COLUMNS
    )


def test_bronze_ingest_quarantines_invalid_pages(spark, crashed_runs, odd_dir):
    output_dir, _ = crashed_runs["bronze-ingest"].result()
    invalid_pages_sql = f"SELECT page_id FROM (FROM response_pages EXCEPT ({render_statement('good_pages')}))"
    failed_pages_df = loading.failed_pages_table(spark, output_dir).read()
    assert_same_rows(
        failed_pages_df.select("page_id"), run_sql(invalid_pages_sql, odd_dir)
    )


def test_batch_writes_only_changed_counts(spark, tmp_path):
    original_conf = spark.conf.getAll
    for landing_id, values in (("first", "abc"), ("second", "b")):
        append_source_file(
            tmp_path,
            "form_answers",
            [(landing_id, None, "q", "choice", value) for value in values],
        )
        start(spark, "answer-tally", tmp_path).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/stream/tally/_layer=1")
    ) == [("q", "b", 2)]
    tally_df = counts.tally_table(spark, f"{tmp_path}/stream").read()
    assert collect_sorted_rows(tally_df) == [
        ("q", "a", 1),
        ("q", "b", 2),
        ("q", "c", 1),
    ]
    assert spark.conf.getAll == original_conf


def test_period_filter_prunes_partitions_outside_batch(spark, tmp_path):
    table = layered.LayeredTable(spark, str(tmp_path), partition_by=["day"])
    table.add(spark.range(9).selectExpr("id", "id AS day"))
    batch_df = spark.range(3, 10**9, 4096).union(spark.range(5, 6)).toDF("day")
    pruned_df = table.read(period_partition_filter(batch_df, F.col("day")))
    assert collect_sorted_rows(pruned_df) == [(3, 3), (5, 5)]
    assert re.search(r"PartitionFilters: .*IN \(\d,\d\)", get_physical_plan(pruned_df))


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    def append_events(*clock_times):
        timestamps = [f"2025-03-22T{clock_time}Z" for clock_time in clock_times]
        rows = [
            {"submitted_at": ts, "metadata": "{'network_id': 'n'}"} for ts in timestamps
        ]
        append_source_file(tmp_path, "bronze_responses", rows)

    def process_and_collect_bursts():
        query.processAllAvailable()
        burst_rows = collect_sorted_rows(
            bursts.burst_table(spark, f"{tmp_path}/stream").read()
        )
        return [
            (f"{start_ts:%H:%M}", f"{end_ts:%H:%M}", count)
            for _, start_ts, end_ts, count in burst_rows
        ]

    append_events("10:00:00", "10:30:00", "11:00:00", "11:30:01", "11:40:00")
    query = start(spark, "network-bursts", tmp_path, every="100 milliseconds")
    try:
        assert process_and_collect_bursts() == [("10:00", "11:00", 3)]
        append_events("11:15:00", "10:00:00")
        assert process_and_collect_bursts() == [("10:00", "11:40", 6)]
    finally:
        query.stop()


def test_multi_day_bursts_are_merged_incrementally(spark, tmp_path):
    def make_events(network_id, *minute_offsets):
        timestamps = (
            parse_utc("2025-03-22") + timedelta(minutes=offset)
            for offset in minute_offsets
        )
        metadata = repr({"network_id": network_id})
        return [
            {"submitted_at": f"{ts:%FT%TZ}", "metadata": metadata} for ts in timestamps
        ]

    # In the first batch, "bot" spans four days with one gap and "pair" ends just before midnight.
    bot_minutes = [minute for minute in range(0, 4 * 1440, 30) if minute != 3000]
    batches = [
        make_events("bot", *bot_minutes, 9000, 9001, 9002)
        + make_events("pair", 7150, 7180),
        make_events("bot", 3000) + make_events("pair", 7210),
    ]
    for rows in batches:
        append_source_file(tmp_path, "bronze_responses", rows)
        start(spark, "network-bursts", tmp_path).awaitTermination()
    bursts_df = bursts.burst_table(spark, f"{tmp_path}/stream").read()
    burst_sizes = collect_sorted_rows(bursts_df.select("network_id", "submissions"))
    assert burst_sizes == [("bot", 3), ("bot", 4 * 48), ("pair", 3)]


def test_streams_handle_extreme_timestamps(spark, tmp_path):
    timestamps = [
        "0000-01-01T00:00:00Z",
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    body = json.dumps({"items": [{"landed_at": ts} for ts in timestamps]})
    page = (1, "F", date(2025, 3, 23), 1, parse_utc("2025-03-23"), 200, body)
    for _ in range(2):
        append_source_file(tmp_path / "pages", "response_pages", [page])
        start(spark, "bronze-ingest", tmp_path / "pages").awaitTermination()
    assert loading.bronze_table(spark, f"{tmp_path}/pages/stream").read().count() == 3

    rows = [
        (key, None, ts, None, "{'network_id': 'n'}")
        for key in "abc"
        for ts in timestamps
    ]
    append_source_file(tmp_path, "bronze_responses", rows)
    start(spark, "network-bursts", tmp_path).awaitTermination()
    assert bursts.burst_table(spark, f"{tmp_path}/stream").read().count() == 3


def test_late_booking_replaces_unmatched_lead_row(spark, tmp_path):
    def process_bookings(*timestamps):
        rows = [
            (booking_id, " A@mail.example", parse_utc(ts))
            for booking_id, ts in enumerate(timestamps)
        ]
        append_source_file(tmp_path, "call_bookings", rows)
        start(spark, "booking-match", tmp_path).awaitTermination()
        matches_df = booking_match.match_table(spark, f"{tmp_path}/stream").read()
        return collect_sorted_rows(matches_df.select("booking_id"))

    answers = '[{"field": {"ref": "q02_mail"}, "email": "a@mail.example"}]'
    lead = {
        "landing_id": "L",
        "submitted_at": "2025-03-22T10:00:00Z",
        "answers": answers,
    }
    append_source_file(tmp_path, "bronze_responses", [lead])
    assert process_bookings() == [(None,)]
    boundary_times = ["22T09:59:59", "22T10:00:00", "25T10:00:00", "25T10:00:01"]
    assert process_bookings(*(f"2025-03-{time}" for time in boundary_times)) == [
        (1,),
        (2,),
    ]
