"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from payscope.__main__ import jobs, main
from tests.conftest import sf_dir


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"knn_search", "similar_transactions_prompt", "stream_upsert_index", "strip_prompt"} <= names
    assert "transactions" not in names and len(names) == len(jobs())


def test_runs_a_job_to_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    main(["category_counts", sf_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).agg({"count": "sum"}).first()[0] == 5000
