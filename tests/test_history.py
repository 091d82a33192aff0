"""Jobs that write stored tables: reruns and restarts leave the same tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import golden
from golden import AS_OF, LIVE_ROW, frames
from tallyhouse import jobs
from tallyhouse.plans import dashboard, history, snapshot


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_close_month_replaces_the_units_rows_and_is_idempotent(spark, scratch_dir):
    # A stored idv row for March exists; closing March replaces it with the live row.
    stale = ("idv", date(2024, 3, 1), 1, 1, 1, 1, 1, 1, 1, 1, 1)
    t = frames(spark, monthly_history=golden.HISTORY + [stale])
    store = f"{scratch_dir}/history"
    first = bag(history.close_month(spark, t, date(2024, 3, 1), store))
    second = bag(history.close_month(spark, t, date(2024, 3, 1), store))
    assert first == second
    expected = sorted([tuple(r) for r in golden.HISTORY] + [LIVE_ROW], key=repr)
    assert first == expected


def test_close_month_without_live_row_keeps_stored_rows(spark, scratch_dir):
    stale = ("idv", date(2024, 3, 1), 1, 1, 1, 1, 1, 1, 1, 1, 1)
    t = frames(spark, payments=[], monthly_history=golden.HISTORY + [stale])
    got = bag(history.close_month(spark, t, date(2024, 3, 1), f"{scratch_dir}/history"))
    assert got == sorted([tuple(r) for r in golden.HISTORY] + [stale], key=repr)


def test_backfill_rerun_does_not_duplicate_months(spark, scratch_dir):
    t = frames(spark)
    out = f"{scratch_dir}/backfill"
    first = bag(history.write_backfill(t, out))
    again = bag(history.write_backfill(t, out))
    assert first == again
    # Payments exist in March 2023, March 2024 and April 2024; each month once.
    assert [r[1] for r in again] == [date(2023, 3, 1), date(2024, 3, 1), date(2024, 4, 1)]
    assert LIVE_ROW in again


def test_snapshot_reuses_fresh_rows_and_rebuilds_stale_ones(spark, scratch_dir):
    store = f"{scratch_dir}/snap"
    t = frames(spark)
    t0 = datetime(2024, 3, 15, 12, 0, tzinfo=timezone.utc)
    snapshot.report_snapshots(spark, lambda: t, store, AS_OF, now=t0)
    # Five minutes later the stored rows are returned even though the inputs changed.
    changed = frames(spark, external_current=[])
    fresh = {r.report: r for r in snapshot.report_snapshots(spark, lambda: changed, store, AS_OF, now=t0 + timedelta(minutes=5)).collect()}
    assert fresh["main"].total_trx == 1727 and fresh["main"].computed_at.replace(tzinfo=timezone.utc) == t0
    # Eleven minutes later they are rebuilt from the changed inputs.
    later = t0 + timedelta(minutes=11)
    stale = {r.report: r for r in snapshot.report_snapshots(spark, lambda: changed, store, AS_OF, now=later).collect()}
    assert stale["main"].total_trx == 1707 and stale["main"].computed_at.replace(tzinfo=timezone.utc) == later
    assert len(stale) == 3


def test_dashboard_writes_all_tables_for_one_month(spark, scratch_dir):
    out = f"{scratch_dir}/dash"
    rows = dashboard.dashboard_refresh(spark, frames(spark), out, AS_OF).collect()
    assert {r.report for r in rows} == {"main", "idv", "ndi"}
    assert {r.month for r in rows} == {date(2024, 3, 1)}
    from tallyhouse.sources.store import read_latest

    assert read_latest(spark, f"{out}/kpi_cards").count() == 4
    assert read_latest(spark, f"{out}/revenue_share").count() == 2
    assert read_latest(spark, f"{out}/unit_summary").count() == 7


def test_dashboard_fails_before_writing_on_missing_column(spark, scratch_dir):
    folder = golden.write_parquet(spark, f"{scratch_dir}/in")
    spark.createDataFrame([(1,)], "trx_id bigint").write.mode("overwrite").parquet(f"{folder}/vouchers.parquet")
    out = f"{scratch_dir}/dash"
    try:
        jobs.dashboard_refresh(spark, folder, AS_OF, out_dir=out)
        raise AssertionError("expected a schema error")
    except ValueError as e:
        assert "vouchers" in str(e)
    import os

    assert not os.path.exists(out)


def test_named_report_rejects_unknown_names(spark, scratch_dir):
    folder = golden.write_parquet(spark, f"{scratch_dir}/in")
    try:
        jobs.named_report(spark, folder, "MAIN", AS_OF)
        raise AssertionError("expected an error")
    except ValueError as e:
        assert "unknown report" in str(e)
    row = jobs.named_report(spark, folder, "ndi", AS_OF).collect()[0]
    assert row.report == "ndi" and row.margin is None and row.total_trx == 220


def test_sql_query_matches_the_dataframe_report(spark, scratch_dir):
    folder = golden.write_parquet(spark, f"{scratch_dir}/in")
    spark.conf.set(jobs.AS_OF_SETTING, AS_OF.isoformat())
    try:
        via_sql = jobs.sql_query(spark, folder).collect()[0]
        via_df = jobs.report_main(spark, folder).collect()[0]
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    assert tuple(via_sql) == tuple(via_df) == golden.REPORTS["main"]


def test_stored_tables_are_never_overwritten(spark, scratch_dir):
    from tallyhouse.sources.store import committed_runs, read_latest, write_table

    folder = f"{scratch_dir}/table"
    write_table(spark.createDataFrame([(1,)], "x int"), folder)
    write_table(spark.createDataFrame([(2,)], "x int"), folder)
    assert len(committed_runs(spark, folder)) == 2
    assert [r.x for r in read_latest(spark, folder).collect()] == [2]


def test_uncommitted_runs_are_invisible(spark, scratch_dir):
    import os

    from tallyhouse.sources.store import read_latest, write_table

    folder = f"{scratch_dir}/table"
    write_table(spark.createDataFrame([(1,)], "x int"), folder)
    # A run folder without its _SUCCESS marker, as a write stopped half-way leaves it.
    os.makedirs(f"{folder}/run=99999999T999999999999-deadbeef")
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{folder}/run=99999999T999999999999-deadbeef/part")
    assert [r.x for r in read_latest(spark, folder).collect()] == [1]


def test_dashboard_keeps_files_already_in_out_dir(spark, scratch_dir):
    import os

    out = f"{scratch_dir}/dash"
    os.makedirs(out)
    with open(f"{out}/notes.txt", "w") as f:
        f.write("kept")
    dashboard.dashboard_refresh(spark, frames(spark), out, AS_OF)
    dashboard.dashboard_refresh(spark, frames(spark), out, AS_OF)
    assert open(f"{out}/notes.txt").read() == "kept"


def test_a_closed_month_starts_from_current_history_and_reaches_the_reports(spark, scratch_dir):
    folder, store = golden.write_parquet(spark, f"{scratch_dir}/in"), f"{scratch_dir}/closed"
    jobs.history_close_month(spark, folder, "2024-03-01", store)
    added = ("ndi", date(2024, 2, 1), 7, 7, 7, 7, 7, 7, 7, 7, 7)
    t = frames(spark, monthly_history=golden.HISTORY + [added])
    assert added in bag(history.close_month(spark, t, date(2024, 3, 1), store))
    # In April, March counts once: from the closed history, with the row added since.
    before = jobs.report_idv(spark, folder, "2024-04-15").collect()[0]
    spark.conf.set(jobs.HISTORY_SETTING, store)
    try:
        after = jobs.report_idv(spark, folder, "2024-04-15").collect()[0]
    finally:
        spark.conf.unset(jobs.HISTORY_SETTING)
    assert after.total_trx - before.total_trx == LIVE_ROW[2] and after.rev_purchase - before.rev_purchase == LIVE_ROW[3]


def test_reissues_add_what_comes_after_the_first_issue(spark):
    from golden import ts
    from tallyhouse.operators.reconcile import voucher_reissue_audit

    t = frames(
        spark,
        # Payment 1 is delivered twice and has one link; payment 2 is refused, so its link adds nothing.
        payments=[(1, 10, "a", "IDV", 1, ts("2024-03-01")), (1, 10, "a", "IDV", 1, ts("2024-03-02")), (2, 10, "a", "IDV", 0, ts("2024-03-01"))],
        voucher_links=[(1, 5, 1, 1, ts("2024-03-01")), (2, 5, 1, 1, ts("2024-03-01"))],
        vouchers=[(5, 100, "v", ts("2024-03-03")), (5, 30, "v", ts("2024-03-04")), (5, 40, "v", ts("2024-03-05")), (6, 1, "v", ts("2024-03-03"))],
    )
    rows = bag(voucher_reissue_audit(t.payments, t.voucher_links, t.vouchers))
    assert rows == [(date(2024, 3, 1), 5, 3, 3, 170, 2, 4, 140)]


def test_repeated_rows_are_counted_exactly(spark):
    from golden import ts
    from tallyhouse.plans.audits import repeated_rows

    # Texts that run together alike, a NULL beside the word, and times a microsecond apart are all different rows.
    rows = [("a", "bc"), ("ab", "c"), ("ab", "c"), (None, "c"), (None, "c"), ("null", "c")]
    got = repeated_rows(spark.createDataFrame(rows, "x string, y string"), "t").collect()
    assert [tuple(r) for r in got] == [("t", 6, 4, 2)]
    times = [(ts("2024-03-01 00:00:00.000001"),), (ts("2024-03-01 00:00:00.000002"),)]
    assert repeated_rows(spark.createDataFrame(times, "x timestamp"), "t").collect()[0].repeated_rows == 0


def test_stopped_backfill_computes_only_the_months_left(spark, scratch_dir, monkeypatch):
    t, out = frames(spark), f"{scratch_dir}/backfill"
    compute, asked = history.months_measures, []

    def counted(tables, months, unit):
        if len(asked) == 2:
            raise RuntimeError("stopped")
        asked.append(months)
        return compute(tables, months, unit)

    monkeypatch.setattr(history, "months_measures", counted)
    try:
        history.write_backfill(t, out, months_at_once=1)
        raise AssertionError("expected a stop after two months")
    except RuntimeError:
        assert asked == [[date(2024, 4, 1)], [date(2024, 3, 1)]]
    asked.clear()
    got = bag(history.write_backfill(t, out, months_at_once=1))
    assert asked == [[date(2023, 3, 1)]]
    assert got == bag(history.history_backfill(t))
    # The next run starts anew, and so does a restart over other inputs.
    monkeypatch.setattr(history, "months_measures", compute)
    assert bag(history.write_backfill(frames(spark, payments=golden.PAYMENTS[:1]), out))[0][1:4] == (date(2024, 3, 1), 1, 100)


def test_rollover_closes_each_finished_month_once(spark, scratch_dir):
    """In April, March is closed and the missing month of 2023 too; February's stored row has no payment and stays."""
    from tallyhouse.plans.reports import all_reports
    from tallyhouse.sources.store import read_latest

    stale = ("idv", date(2024, 3, 1), 1, 1, 1, 1, 1, 1, 1, 1, 1)
    t, out = frames(spark, monthly_history=golden.HISTORY + [stale, stale]), f"{scratch_dir}/rollover"
    first = bag(history.month_rollover(t, out, date(2024, 4, 10)))
    closed = bag(read_latest(spark, f"{out}/history"))
    march_2023 = ("idv", date(2023, 3, 1), 1, 900, None, None, None, 1, 0, None, None)
    assert closed == sorted([*golden.HISTORY, LIVE_ROW, march_2023], key=repr)
    assert bag(history.month_rollover(t, out, date(2024, 4, 10))) == first
    assert bag(read_latest(spark, f"{out}/history")) == closed
    # 1,500 stored, 6 in March 2024, 1 in March 2023 and 1 in the open month.
    assert {r[0]: r[2] for r in first} == {"main": 1500 + 6 + 1 + 1 + 200 + 1 + 20, "idv": 1508, "ndi": 220}
    want = all_reports(frames(spark, monthly_history=closed), date(2024, 4, 10))
    assert [(r[0], *r[2:]) for r in first] == bag(want)


def test_rollover_keeps_stored_rows_of_a_month_without_payments(spark, scratch_dir):
    from tallyhouse.sources.store import read_latest

    history.month_rollover(frames(spark, payments=[]), scratch_dir, date(2024, 3, 1))
    assert bag(read_latest(spark, f"{scratch_dir}/history")) == sorted(map(tuple, golden.HISTORY), key=repr)
