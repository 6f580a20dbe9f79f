"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import pytest

from docreindex import run


def test_runner_writes_the_job_result(spark, sf001, tmp_path):
    out = tmp_path / "out"
    assert run.main(["selection.filter_state", sf001, str(out)], spark=spark) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(f"{sf001}/accounts.parquet") \
        .filter("esDocument.state IN ('PUBLISHED', 'SEARCHABLE')").count()


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        run.resolve("writes.no_such_job")
    with pytest.raises(SystemExit):
        run.resolve("reindex_versioned")
