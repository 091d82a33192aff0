"""The command line runs a job in the current Spark session."""

from __future__ import annotations

import golden
from tallyhouse.__main__ import job_names, parse, run
from tallyhouse.sources.store import read_latest


def test_every_registered_job_is_runnable_by_name():
    names = job_names()
    assert {"report_main", "dashboard_refresh", "history_backfill", "stream_live_month_totals"} <= set(names)
    assert "run_date" not in names


def test_run_commits_the_result(spark, scratch_dir):
    folder = golden.write_parquet(spark, f"{scratch_dir}/in")
    args = parse(["report_main", "--tables", folder, "--as-of", "2024-03-15", "--out", f"{scratch_dir}/out"])
    try:
        run(spark, args)
    finally:
        spark.conf.unset("tallyhouse.as_of")
    stored = read_latest(spark, f"{scratch_dir}/out").collect()
    assert [tuple(r) for r in stored] == [golden.REPORTS["main"]]
