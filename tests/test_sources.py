"""Declared schemas are checked before any row is read."""

from __future__ import annotations

import pytest

from tallyhouse.sources.tables import SchemaMismatch, Tables, conform
from tallyhouse.schemas import SCHEMAS


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "trx_id bigint, amount bigint")
    with pytest.raises(SchemaMismatch, match="missing column"):
        conform(df, "payments")


def test_unreadable_type_fails(spark):
    df = spark.createDataFrame([("x", "y")], "id string, name string")
    with pytest.raises(SchemaMismatch, match="column id is string"):
        conform(df, "publishers")


def test_extra_columns_are_dropped_and_ints_widened(spark):
    df = spark.createDataFrame([(1, "a", "extra")], "id int, name string, note string")
    out = conform(df, "publishers")
    assert out.columns == ["id", "name"]
    assert out.schema["id"].dataType.simpleString() == "bigint"


def test_timestamp_ntz_is_accepted_as_utc(spark):
    from datetime import date, datetime

    from tallyhouse.functions.expressions import OpenMonth, in_month, utc_month

    df = spark.createDataFrame(
        [(1, 10, "a", "IDV", 1, datetime(2025, 6, 30, 23, 59, 59)), (2, 10, "a", "IDV", 1, datetime(2025, 7, 1))],
        "trx_id bigint, amount bigint, item string, merchant string, accepted int, updated_at timestamp_ntz",
    )
    out = conform(df, "payments")
    rows = out.where(in_month(out, "updated_at", OpenMonth.of("2025-06-15"))).select(
        utc_month(out, "updated_at").alias("m")
    ).collect()
    assert [r.m for r in rows] == [date(2025, 6, 1)]


def test_every_input_is_checked_before_use(spark):
    frames = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    frames["vouchers"] = spark.createDataFrame([], "trx_id bigint")
    with pytest.raises(SchemaMismatch, match="vouchers"):
        Tables.from_frames(**frames)


def test_read_only_named_inputs(spark, data_dir):
    t = Tables.read(spark, f"{data_dir}/sf0.001", ("payments",))
    assert t.payments is not None and t.vouchers is None


@pytest.mark.parametrize(("second", "problem"), [("id bigint", "missing column name"), ("id string, name string", "column id is string")])
def test_every_file_of_a_folder_is_checked(spark, scratch_dir, second, problem):
    folder = f"{scratch_dir}/in/publishers.parquet"
    spark.createDataFrame([(1, "a")], "id bigint, name string").coalesce(1).write.parquet(folder)
    assert Tables.read(spark, f"{scratch_dir}/in", ("publishers",)).publishers.count() == 1
    rows = [(2,)] if second == "id bigint" else [("2", "b")]
    spark.createDataFrame(rows, second).coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match=problem):
        Tables.read(spark, f"{scratch_dir}/in", ("publishers",))


def test_files_of_several_readable_types_and_partitions_pass(spark, scratch_dir):
    folder = f"{scratch_dir}/in/publishers.parquet"
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string").write.partitionBy("name").parquet(folder)
    rows = Tables.read(spark, f"{scratch_dir}/in", ("publishers",)).publishers.collect()
    assert sorted(map(tuple, rows)) == [(1, "a"), (2, "b")]


def test_reports_read_catalog_views(spark, scratch_dir):
    import golden
    from tallyhouse import jobs

    golden.frames(spark).register_views()
    assert tuple(jobs.report_main(spark, "catalog:", golden.AS_OF).collect()[0]) == golden.REPORTS["main"]
    for table in SCHEMAS:
        spark.catalog.dropTempView(table)


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from tallyhouse.sources.store import shared_root

    def session(master: str, **conf: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key.split(".")[-2], default)), sparkContext=context)

    assert shared_root(session("local[2]", warehouse="file:/tmp/w/")) == "file:/tmp/w"
    assert shared_root(session("yarn", warehouse="hdfs://a/w")) == "hdfs://a/w"
    assert shared_root(session("yarn", warehouse="file:/tmp/w", checkpoint="hdfs://a/c")) == "hdfs://a/c"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("yarn", warehouse="file:/tmp/w"))


def test_stores_that_only_spark_reads_are_checked_once(spark, scratch_dir, monkeypatch):
    """A folder of two files behind a Hadoop mount table, which no Python library can open."""
    from tallyhouse.sources import tables

    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./in", f"file:{scratch_dir}/in")
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string").repartition(2).write.parquet(f"{scratch_dir}/in/publishers.parquet")
    for _ in range(2):
        assert Tables.read(spark, "viewfs://store/in", ("publishers",)).publishers.count() == 2
        monkeypatch.setattr(tables, "_schemas_by_spark", None)  # the second query must not open the files again
    monkeypatch.undo()
    spark.createDataFrame([(3,)], "id long").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/publishers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        Tables.read(spark, "viewfs://store/in", ("publishers",))


def test_reports_over_named_tables_and_views(spark):
    import golden
    from tallyhouse import jobs

    t = golden.frames(spark)
    for name in SCHEMAS:
        getattr(t, name).createOrReplaceTempView(f"sales_{name}")
    names = {name: f"sales_{name}" for name in SCHEMAS}
    got = {r.report: tuple(r)[1:] for r in jobs.catalog_reports(spark, names, golden.AS_OF).collect()}
    assert got == golden.REPORTS | {"ndi": (*golden.REPORTS["ndi"], None)}
    with pytest.raises(SchemaMismatch, match="no such table or view: nothing"):
        jobs.catalog_reports(spark, names | {"vouchers": "nothing"})
    spark.range(1).createOrReplaceTempView("sales_vouchers")
    with pytest.raises(SchemaMismatch, match="vouchers: missing column trx_id"):
        jobs.catalog_reports(spark, names)
    for name in names.values():
        spark.catalog.dropTempView(name)
