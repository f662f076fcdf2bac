"""The command line lists the reports and runs one of them into a new folder."""

import os

from conftest import data_dir

from retailflow.__main__ import main, reports


def test_run_writes_parquet(spark, scratch):
    out = os.path.join(scratch, "daily")
    main(["run", "daily_revenue", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
