"""Physical plans: predicates reach the scan, no Python runs per row, no nested loops."""

from __future__ import annotations

import pytest

from tallyhouse import jobs

AS_OF = "2025-06-15"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture()
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_month_range_is_pushed_to_every_fact_scan(spark, sf):
    text = formatted(jobs.live_month(spark, sf, AS_OF))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) >= 4
    for line in pushed:
        if "updated_at" in line:
            assert "GreaterThanOrEqual(updated_at,2025-06-01" in line and "LessThan(updated_at,2025-07-01" in line


def test_status_and_accepted_are_pushed(spark, sf):
    text = formatted(jobs.live_month(spark, sf, AS_OF))
    assert "EqualTo(status,1)" in text and "EqualTo(accepted,1)" in text


@pytest.mark.parametrize("name", ["report_main", "report_idv", "live_month", "history_backfill", "duplicate_rows_audit", "kpi_cards"])
def test_no_python_udf_and_no_nested_loop_join(spark, sf, name):
    df = getattr(jobs, name)(spark, sf)
    text = plan(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_report_ndi_reads_no_fact_table(spark, sf):
    text = formatted(jobs.report_ndi(spark, sf))
    for table in ("payments", "voucher_links", "vouchers", "wallet_events"):
        assert f"{table}.parquet" not in text


def test_live_month_scans_each_fact_table_once(spark, sf):
    text = formatted(jobs.live_month(spark, sf, AS_OF))
    for table in ("payments", "voucher_links", "vouchers", "wallet_events"):
        assert text.count(f"{table}.parquet]") == 1, table


def test_scans_read_only_needed_columns(spark, sf):
    text = formatted(jobs.monthly_purchases(spark, sf, AS_OF))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any(s == "ReadSchema: struct<trx_id:bigint,amount:bigint,merchant:string,accepted:int,updated_at:timestamp>" for s in schemas)
    assert not any("item" in s for s in schemas)


@pytest.mark.parametrize("name", ["payment_voucher_chain", "join_links", "unmatched_payments"])
def test_null_payment_ids_are_spread_by_the_salt_key(spark, sf, name):
    df = getattr(jobs, name)(spark, sf, AS_OF)
    text = df._jdf.queryExecution().sparkPlan().toString()
    join_lines = [line for line in text.splitlines() if "Join" in line]
    assert join_lines and all("_salt" in line for line in join_lines[:1])
