"""Tests for the corpus job CLI, using synthetic documents."""

from pathlib import Path

import pytest

from leadlake.llm.cli import JOBS, main, run_job_cli
from tests.llm.support import collect_by_doc_id, prose, write_corpus
from tests.support import stop


def test_job_writes_output_and_cleans_up_scratch_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    folder = write_corpus(tmp_path, documents=[(0, prose(1)), (1, "too short")])
    main(["rules", folder, f"{tmp_path}/verdicts"])
    assert collect_by_doc_id(spark.read.parquet(f"{tmp_path}/verdicts"), "kept") == [
        True,
        False,
    ]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_rejects_existing_output_folder_before_job_starts(spark, tmp_path):
    folder = write_corpus(tmp_path)
    with pytest.raises(FileExistsError, match="new folder"):
        run_job_cli(stop, [folder, folder])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
