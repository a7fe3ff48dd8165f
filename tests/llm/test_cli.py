"""Tests that the CLI exposes every job and its options."""

from __future__ import annotations

import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import index_by_key
from tillcast.llm import cli, jobs


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_applies_options_and_saves_output(spark, tmp_path):
    documents(spark, [generate_text(1), None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    cli.main(
        [
            "document_fingerprints",
            str(tmp_path),
            "--chunk-bytes",
            "8",
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    saved_rows = index_by_key(spark.read.parquet(f"{tmp_path}/out"), "doc_id")
    assert saved_rows == index_by_key(
        jobs.document_fingerprints(spark, str(tmp_path), chunk_bytes=8), "doc_id"
    )
    assert saved_rows != index_by_key(
        jobs.document_fingerprints(spark, str(tmp_path)), "doc_id"
    )
