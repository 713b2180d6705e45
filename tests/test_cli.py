"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from bidscope.plans.__main__ import JOB_NAMES, main


def test_cli_writes_job_result(spark, sf0001):
    assert "funnel_by_region" in JOB_NAMES and "main" not in JOB_NAMES
    out = tempfile.mkdtemp(prefix="bidscope-cli-") + "/rates"
    main(["rate_by_carrier", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "ispname" and written.count() > 0
