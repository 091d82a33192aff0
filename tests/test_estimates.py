"""Approximate and forward-looking queries checked against brute-force answers."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pandas as pd
import pytest

from golden import AS_OF, frames
from tallyhouse import jobs
from tallyhouse.plans import estimates


@pytest.fixture()
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def _sql(tables_dir: str, text: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("payments", "voucher_links", "vouchers", "wallet_events", "publishers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.sql(text).fetchall()
    con.close()
    return rows


def _rank_ok(sorted_values: list, value, q: float, slack: float = 0.01) -> bool:
    """Whether ``value`` occurs at a rank within ``slack * n`` of the exact rank ceil(q * n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n


def test_distinct_payment_estimate_within_five_percent(spark, sf):
    got = {r.month: r for r in jobs.approx_distinct_payments(spark, sf).collect()}
    exact = _sql(
        sf,
        "SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE), count(trx_id), count(DISTINCT trx_id) "
        "FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%' GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, rows, ids in exact:
        assert got[month].payment_rows == rows
        assert abs(got[month].estimated_ids - ids) <= 0.05 * ids


def test_amount_quantiles_within_rank_error(spark, sf):
    got = {r.product: r for r in jobs.approx_amount_quantiles(spark, sf).collect()}
    values = _sql(sf, "SELECT product, amount FROM wallet_events WHERE accepted = 1 AND amount IS NOT NULL")
    groups: dict = {}
    for product, amount in values:
        groups.setdefault(product, []).append(amount)
    assert set(got) == set(groups)
    for product, amounts in groups.items():
        amounts.sort()
        row = got[product]
        assert row.amounts == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(amounts, v, q), (product, q, v)


def test_voucher_issue_lag_quantiles_within_rank_error(spark, sf):
    got = {r.month: r for r in jobs.voucher_issue_lag(spark, sf).collect()}
    lags = _sql(
        sf,
        """WITH l AS (SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS m, t_id, updated_at AS ts
                      FROM voucher_links WHERE status = 1),
                v AS (SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS m, trx_id, updated_at AS ts
                      FROM vouchers)
           SELECT l.m, epoch_us(v.ts) - epoch_us(l.ts) FROM l JOIN v ON l.m = v.m AND l.t_id = v.trx_id""",
    )
    groups: dict = {}
    for m, lag in lags:
        groups.setdefault(m, []).append(lag / 1e6)
    assert set(got) == set(groups)
    for m, values in groups.items():
        values.sort()
        row = got[m]
        assert row.matched_links == len(values)
        assert row.max_lag_s == pytest.approx(values[-1])
        assert row.negative_lags == sum(1 for v in values if v < 0)
        assert _rank_ok(values, row.median_lag_s, 0.5) and _rank_ok(values, row.p90_lag_s, 0.9)


def test_anomaly_scores_match_a_rolling_window(spark, sf):
    got = jobs.revenue_anomaly_days(spark, sf).toPandas()
    daily = _sql(
        sf,
        """WITH p AS (SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, 'purchase' AS metric, sum(amount) AS value
                      FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%' GROUP BY 1),
                w AS (SELECT CAST(e.updated_at AT TIME ZONE 'UTC' AS DATE) AS day, 'wallet' AS metric, coalesce(sum(e.amount), 0) AS value
                      FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id WHERE e.accepted = 1 GROUP BY 1)
           SELECT * FROM p UNION ALL SELECT * FROM w""",
    )
    want = pd.DataFrame(daily, columns=["day", "metric", "value"]).sort_values(["metric", "day"])
    want["value"] = want["value"].astype("float")
    parts = []
    for metric, g in want.groupby("metric"):
        days = pd.date_range(g["day"].min(), want["day"].max()).date  # days without revenue count as 0
        g["day"] = pd.to_datetime(g["day"]).dt.date
        g = g.set_index("day")[["value"]].reindex(days, fill_value=0.0).rename_axis("day").reset_index().assign(metric=metric)
        prev = g["value"].shift(1).rolling(28, min_periods=1)
        g = g.assign(mean=prev.mean(), std=prev.std(ddof=1), n=g["value"].shift(1).rolling(28, min_periods=0).count())
        parts.append(g)
    want = pd.concat(parts)
    merged = want.merge(got, on=["day", "metric"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    close = merged.dropna(subset=["mean"])
    assert (close["mean"] - close["baseline_mean"]).abs().max() < 1e-6 * max(1.0, close["mean"].abs().max())
    z = (merged["value"] - merged["mean"]) / merged["std"]
    changed = (merged["baseline_std"] == 0) & (merged["value"] != merged["baseline_mean"])
    flagged = (merged["n"] >= 7) & (changed | (z.abs() > 3.0))
    assert (flagged.fillna(False) == merged["is_anomaly"]).all()


def test_month_end_forecast_by_hand(spark):
    rows = {r.unit: r for r in estimates.month_end_forecast(frames(spark), AS_OF).collect()}
    # Month to date for idv: payments 1, 2 (two links), 4, 5 and the NULL id up to 2024-03-15.
    idv = rows["idv"]
    assert idv.month == date(2024, 3, 1) and idv.days_elapsed == 15 and idv.days_in_month == 31
    assert idv.mtd_purchase == 100 + 200 * 2 + 400 + 500 + 50
    assert idv.run_rate_forecast == pytest.approx(1450 * 31 / 15)
    assert idv.trailing_mean == pytest.approx((1000000000 + 500000000) / 2)
    assert idv.forecast == pytest.approx(1450 * 31 / 15 * 15 / 31 + 750000000 * 16 / 31)
    ndi = rows["ndi"]
    assert ndi.mtd_purchase == 1000000 and ndi.trailing_mean == pytest.approx(499000000)
