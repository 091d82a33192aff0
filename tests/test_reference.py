"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

Run over the sample tables at sf0.01 and over the small copy with NULLs,
repeated rows and repeated keys, for an open month inside the raw facts.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import difference, duckdb_rows, same_bag, spark_rows
from tallyhouse import jobs
from tallyhouse.functions.expressions import utc_month
from tallyhouse.reference import reference_names, reference_sql
from tallyhouse.schemas import FACT_TABLES, INPUT_TABLES

AS_OF = "2025-06-15"


def _job(name):
    return getattr(jobs, name)


@pytest.fixture(scope="session")
def partitioned_dir(spark, data_dir):
    """sf0.01 with the four fact tables stored partitioned by the UTC month of updated_at."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in INPUT_TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet")
        if t in FACT_TABLES:
            df.withColumn("updated_month", utc_month(df, "updated_at")).write.partitionBy("updated_month").parquet(
                f"{out}/{t}.parquet"
            )
        else:
            df.write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "partitioned"])
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, data_dir, partitioned_dir, folder, name):
    tables_dir = partitioned_dir if folder == "partitioned" else f"{data_dir}/{folder}"
    spark.conf.set(jobs.AS_OF_SETTING, AS_OF)
    try:
        df = _job(name)(spark, tables_dir)
        got = spark_rows(df)
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    cols, want = duckdb_rows(reference_sql(name, AS_OF), tables_dir)
    assert df.columns == cols
    assert same_bag(got, want), difference(got, want)


def test_order_by_month_is_ordered(spark, data_dir):
    rows = jobs.order_by_month(spark, f"{data_dir}/sf0.01").collect()
    months = [r.month for r in rows]
    assert months == sorted(months) and len(rows) > 0


def test_open_month_jobs_prune_month_partitions(spark, partitioned_dir):
    spark.conf.set(jobs.AS_OF_SETTING, AS_OF)
    try:
        df = jobs.live_month(spark, partitioned_dir)
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "updated_month" in line]
    assert len(scans) == 4
    assert all("PartitionFilters: [isnotnull(updated_month" in line and "2025-06-01" in line for line in scans)
    assert not any("updated_month" in c for c in df.columns)
