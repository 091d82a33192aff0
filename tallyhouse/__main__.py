"""Run one job from the command line.

    python -m tallyhouse report_main --tables /data/revenue --as-of 2025-06-15 --show 5
    python -m tallyhouse dashboard_refresh --tables /data/revenue
    spark-submit --py-files tallyhouse.zip tallyhouse/__main__.py history_backfill \
        --tables /data/revenue --out /data/out/backfill

``--as-of`` sets the session's ``tallyhouse.as_of`` for the run. ``--out``
commits the job's result as a new run under that folder (nothing there is
overwritten); ``--show`` prints the first rows. Spark settings come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyhouse import jobs


def job_names() -> list[str]:
    """Names of the runnable jobs: public functions of ``tallyhouse.jobs`` taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m tallyhouse", description="Run one revenue analytics job.")
    p.add_argument("job", choices=job_names(), metavar="job", help="job name, e.g. report_main or dashboard_refresh")
    p.add_argument("--tables", required=True, help="folder holding payments.parquet, voucher_links.parquet, ...")
    p.add_argument("--as-of", dest="as_of", help="reporting date YYYY-MM-DD (default: today, UTC)")
    p.add_argument("--out", help="folder to commit the result under as a new run")
    p.add_argument("--show", type=int, default=0, help="print this many result rows")
    return p.parse_args(argv)


def run(spark, args: argparse.Namespace):
    """Run the job described by ``args`` in ``spark`` and return its result."""
    from tallyhouse.sources.store import write_table

    if args.as_of:
        spark.conf.set(jobs.AS_OF_SETTING, args.as_of)
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        df = write_table(df, args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return df


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"tallyhouse-{args.job}").getOrCreate()
    df = run(spark, args)
    if not args.out and not args.show:
        df.write.format("noop").mode("append").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
