"""Test the retention purge against hand-computed audit rows. All personal data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadlake.cli import main
from leadlake.plans.etl import retention
from leadlake.plans.etl.retention import (
    RETENTION_CUTOFF,
    parse_cutoff,
    purge,
    retention_purge,
    store_tables,
)
from leadlake.sources.tables import publish_parquet
from tests.support import (
    Stop,
    get_physical_plan,
    collect_sorted_rows,
    parse_utc,
    write_tables,
)

MAY = parse_utc("2025-05-31T23:59:59")
JULY = parse_utc("2025-07-01")

# Ada is retained because of a recent booking, and the "nameless" visit because it landed exactly
# at the cutoff. Bob is purged.
EMAILS = [
    ("ada", " Ada@mail.example"),
    ("ada", " Ada@mail.example"),
    ("bob", "bob@gone.example"),
    ("blank", " "),
    ("nameless", ""),
    (None, "bob@gone.example"),
]
VISIT_TIMES = {
    "ada": MAY,
    "bob": MAY,
    "blank": MAY,
    "nameless": RETENTION_CUTOFF,
    "1": MAY,
    None: JULY,
}
EMAIL_CHANGES = [
    (1, "typo@mail.example", MAY),
    (1, "ADA@mail.example", JULY),
    (2, None, MAY),
]

EXPECTED_AUDIT_ROWS = [
    ("call_bookings", "1", JULY, 2, 2),
    ("call_bookings", "2", MAY, 1, 0),
    ("form_answers", None, None, 1, 0),
    ("form_answers", "ada", JULY, 2, 2),
    ("form_answers", "blank", MAY, 1, 0),
    ("form_answers", "bob", MAY, 1, 0),
    ("form_answers", "nameless", RETENTION_CUTOFF, 1, 1),
    ("form_submissions", None, None, 1, 0),
    ("form_submissions", "1", MAY, 1, 0),
    ("form_submissions", "ada", JULY, 1, 1),
    ("form_submissions", "blank", MAY, 1, 0),
    ("form_submissions", "bob", MAY, 1, 0),
    ("form_submissions", "nameless", RETENTION_CUTOFF, 1, 1),
    ("leads", "ada", JULY, 1, 1),
    ("leads", "blank", MAY, 1, 0),
    ("leads", "bob", MAY, 1, 0),
    ("leads", "nameless", RETENTION_CUTOFF, 1, 1),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("people"),
        form_answers=[
            (landing_id, "q", "q02_mail", "email", email)
            for landing_id, email in EMAILS
        ],
        form_submissions=[
            {"landing_id": landing_id, "landed_at_ts": VISIT_TIMES[landing_id]}
            for landing_id in VISIT_TIMES
        ],
        call_bookings=[
            {"booking_id": booking_id, "invitee_email": email, "updated_at": updated_at}
            for booking_id, email, updated_at in EMAIL_CHANGES
        ],
        bronze_questions=[("q", "Your email", "q02_mail")],
    )


@pytest.fixture(scope="module")
def stored(spark, data, tmp_path_factory) -> str:
    stored_dir = str(tmp_path_factory.mktemp("stored"))
    store_tables(spark, data, stored_dir)
    return stored_dir


def read_file_contents(directory: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_parquet_values(*directories: Path) -> set:
    files = [
        path for directory in directories for path in directory.rglob("part-*.parquet")
    ]
    return {
        value
        for path in files
        for row in collect_sorted_rows(pq.read_table(path))
        for value in row
    }


def test_purge_query_leaves_no_purged_rows_in_checkpoint_dir(spark, data):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert collect_sorted_rows(retention_purge(spark, data)) == EXPECTED_AUDIT_ROWS
    remaining_values = read_parquet_values(
        *set(checkpoint_dir.iterdir()) - paths_before
    )
    assert (
        " Ada@mail.example" in remaining_values
        and "bob@gone.example" not in remaining_values
    )


def test_interrupted_purge_resumes_without_modifying_input(
    spark, stored, tmp_path, monkeypatch
):
    def fail_on_leads_write(df, path):
        if path.endswith("leads.parquet"):
            raise Stop
        publish_parquet(df, path)

    original_input = read_file_contents(stored)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(retention, "publish_parquet", fail_on_leads_write)
        purge(spark, RETENTION_CUTOFF, stored, str(tmp_path))
    partial_output = read_file_contents(tmp_path)
    assert (
        collect_sorted_rows(purge(spark, RETENTION_CUTOFF, stored, str(tmp_path)))
        == EXPECTED_AUDIT_ROWS
    )
    assert partial_output.items() < read_file_contents(tmp_path).items()
    assert read_file_contents(stored) == original_input


def test_large_tables_produce_same_audit_rows(spark, stored, tmp_path, as_if_large):
    assert (
        collect_sorted_rows(purge(spark, RETENTION_CUTOFF, stored, str(tmp_path)))
        == EXPECTED_AUDIT_ROWS
    )


def test_each_table_is_written_from_one_scan_and_shared_filters(
    spark, stored, tmp_path, monkeypatch, as_if_large
):
    def record_scans_and_publish(df, path):
        scans_by_table[Path(path).stem] = re.findall(
            r"Location: .*/(.*)\]", get_physical_plan(df)
        )
        publish_parquet(df, path)

    scans_by_table = {}
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(retention, "publish_parquet", record_scans_and_publish)
    assert (
        collect_sorted_rows(purge(spark, RETENTION_CUTOFF, stored, str(tmp_path)))
        == EXPECTED_AUDIT_ROWS
    )
    assert [
        scans_by_table[name].count(f"{name}.parquet")
        for name in retention.RECORD_ID_COLUMNS
    ] == [1] * 4
    assert (
        scans_by_table["form_answers"][1:]
        == scans_by_table["form_submissions"][1:]
        == scans_by_table["leads"][1:]
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_purge_avoids_shuffling_most_rows(spark, tmp_path, as_if_large):
    submission_rows = [
        {"landing_id": str(n), "landed_at_ts": (JULY, MAY)[n % 2]} for n in range(2000)
    ]
    stored_dir = write_tables(tmp_path / "stored", form_submissions=submission_rows)
    submissions_df = spark.read.parquet(f"{stored_dir}/form_submissions.parquet")
    submissions_df.write.parquet(f"{stored_dir}/leads.parquet")
    spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id % 2000) AS landing_id",
        "string(spark_partition_id()) AS question_ref",
        "'yes' AS answer_value",
    ).write.parquet(f"{stored_dir}/form_answers.parquet", mode="overwrite")
    purge(spark, RETENTION_CUTOFF, stored_dir, f"{tmp_path}/purged")
    # Each input file has its own question_ref, so an output file with several holds shuffled rows.
    output_files = (tmp_path / "purged/form_answers.parquet").glob("part-*.parquet")
    ref_columns = [pq.read_table(path)["question_ref"] for path in output_files]
    assert sum(map(len, ref_columns)) == 10_000
    assert sum(len(column) for column in ref_columns if len(column.unique()) > 1) < 500


def test_purge_is_idempotent_and_requires_new_output_dir(spark, stored, tmp_path):
    first_output_dir = f"{tmp_path}/once"
    second_output_dir = f"{tmp_path}/twice"
    main(["purge", stored, first_output_dir, "--cutoff", "2025-06-01"])
    assert collect_sorted_rows(
        purge(spark, RETENTION_CUTOFF, first_output_dir, second_output_dir)
    ) == [row for row in EXPECTED_AUDIT_ROWS if row[-1]]
    for cutoff, target_dir in [
        (JULY, first_output_dir),
        (RETENTION_CUTOFF, second_output_dir),
        (RETENTION_CUTOFF, stored),
    ]:
        with pytest.raises(FileExistsError, match="new folder"):
            purge(spark, cutoff, stored, target_dir)


@pytest.mark.parametrize(
    "text", ["2025-06-01", "2025-06-01T00:00Z", "2025-06-01 02:00+02:00"]
)
def test_parse_cutoff_defaults_to_utc_and_respects_offsets(text):
    assert parse_cutoff(text) == RETENTION_CUTOFF
