"""Stored tables: where jobs write their results and how they write them.

Jobs write to a shared folder that every executor can reach. It is the
session's ``spark.checkpoint.dir``; when that is unset, the session's
``spark.sql.warehouse.dir``, the catalog's own location for managed tables. On a
cluster the latter must not be a folder of one machine.

Nothing is ever overwritten or deleted. Every write goes to a new
``run=<id>`` folder with Spark's ``errorifexists`` mode and counts once it is
committed (its ``_SUCCESS`` marker exists); readers take the newest committed
run. A job that stops half-way leaves an uncommitted folder that no reader
sees, and a rerun simply commits a newer run, so reruns and restarts after a
lost executor give the same visible table. Outputs of micro-batches are kept
per batch id the same way, one committed attempt per batch. Old batches can be
folded into a base, ``base=<id>``, which then stands for all batches up to that
id; readers open the newest committed base and the batches after it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, read from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{root} is on one machine; set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def inputs_key(tables_dir: str) -> str:
    """A short stable key naming one set of inputs, so different inputs never share a store."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder owned by ``job`` when it runs over the inputs in ``tables_dir``."""
    return f"{shared_root(spark)}/tallyhouse/{job}/{inputs_key(tables_dir)}"


def new_run_id() -> str:
    """A run id that sorts by creation time and never repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob ``pattern``, in one listing call."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(st.getPath()) for st in found) if found is not None else []


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def _parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def committed_runs(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the committed ``run=<id>`` folders under ``folder``, oldest first."""
    return [_parent(m) for m in _glob(spark, f"{folder.rstrip('/')}/run=*/_SUCCESS")]


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed run under ``folder``, or None."""
    runs = committed_runs(spark, folder)
    return runs[-1] if runs else None


def table_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds at least one committed run."""
    return latest_run(spark, folder) is not None


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest committed run of the table stored under ``folder``, or None."""
    path = latest_run(spark, folder)
    return spark.read.parquet(path) if path else None


def write_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run under ``folder`` and return that run read back."""
    path = f"{folder.rstrip('/')}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output as a new attempt under ``folder/batch=<id>``."""
    path = f"{folder.rstrip('/')}/batch={batch_id:012d}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _numbers(spark: SparkSession, folder: str, kind: str) -> list[int]:
    """The ids of ``folder``'s batches or bases, in order, from one listing of its names."""
    p, fs = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{kind}="))


def _committed(spark: SparkSession, folder: str, kind: str, ids: list[int]) -> dict[int, str]:
    """For each of ``ids`` with a committed attempt, the path of the newest one."""
    found: dict[int, str] = {}
    for i in range(0, len(ids), 500):
        names = ",".join(f"{n:012d}" for n in ids[i : i + 500])
        for marker in _glob(spark, f"{folder.rstrip('/')}/{kind}={{{names}}}/run=*/_SUCCESS"):
            run = _parent(marker)
            number = int(run.rsplit(f"/{kind}=", 1)[1].split("/", 1)[0])
            found[number] = max(found.get(number, run), run)
    return found


def newest_base(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The last batch that the newest committed base stands for, and its path; -1 and None without one."""
    for number in reversed(_numbers(spark, folder, "base")):
        found = _committed(spark, folder, "base", [number])
        if found:
            return number, found[number]
    return -1, None


def committed_batches(spark: SparkSession, folder: str, after: int = -1) -> dict[int, str]:
    """Per batch id above ``after``, the path of one committed attempt (the newest)."""
    return _committed(spark, folder, "batch", [n for n in _numbers(spark, folder, "batch") if n > after])


def _read_runs(spark: SparkSession, folder: str, kind: str, runs: list[str], parts: str | None) -> DataFrame | None:
    """The rows of ``runs`` with their ``batch_id``, or None; with ``parts`` only those of matching partition folders."""
    if parts is not None:
        runs = [d for run in runs for d in _glob(spark, f"{run}/{parts}")]
    if not runs:
        return None
    df = spark.read.option("basePath", folder).parquet(*runs)
    return df.withColumn("batch_id", F.col(kind).cast("long")).drop(kind, "run")


EVERY_MONTH = "month=*"


def read_batches(spark: SparkSession, folder: str, months: list | str | None = None) -> DataFrame | None:
    """All committed micro-batch outputs under ``folder`` with their ``batch_id``, or None.

    Rows come from the newest base, whose ``batch_id`` is the last one folded into it, and from
    the batches after it. One committed attempt per batch is read, so a batch replayed after a
    failure is never counted twice. With ``months``, outputs partitioned by month are read
    only in those months' folders, or in all of them with ``EVERY_MONTH``.
    """
    wanted = "{" + ",".join(f"month={m.isoformat()}" for m in months) + "}" if isinstance(months, list) else months
    number, base = newest_base(spark, folder)
    return _base_and_batches(spark, folder, base, committed_batches(spark, folder, number), wanted)


def _base_and_batches(
    spark: SparkSession, folder: str, base: str | None, batches: dict[int, str], parts: str | None
) -> DataFrame | None:
    older = _read_runs(spark, folder, "base", [base] if base else [], parts)
    newer = _read_runs(spark, folder, "batch", list(batches.values()), parts)
    return newer if older is None else older if newer is None else older.unionByName(newer)


def fold_batches(
    spark: SparkSession, folder: str, fold: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None
) -> bool:
    """Fold all committed batches of ``folder`` into a new base; False if there is nothing new.

    ``fold`` gets what :func:`read_batches` returns and must keep every later read's meaning, for
    example by adding up partial rows of a key. Nothing is removed, and a base counts once it
    is committed, so readers see the rows before or after a fold and streams may go on
    writing. A batch that is replayed later holds the same rows and stays folded.
    """
    number, base = newest_base(spark, folder)
    batches = committed_batches(spark, folder, number)
    # A batch that is still being written ends the fold: the base stands for all ids up to its own.
    ready = next((n - 1 for n in _numbers(spark, folder, "batch") if n > number and n not in batches), max(batches, default=number))
    parts = f"{partition_by[0]}=*" if partition_by else None  # a batch without rows has no such folder, and no file
    rows = _base_and_batches(spark, folder, base, {n: run for n, run in batches.items() if n <= ready}, parts)
    if ready <= number or rows is None:
        return False
    writer = fold(rows).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder.rstrip('/')}/base={ready:012d}/run={new_run_id()}")
    return True
