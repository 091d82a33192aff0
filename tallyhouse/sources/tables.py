"""Loading the seven inputs under their declared schemas.

A table is checked against its declared schema from metadata alone, before any
row is read: a missing column or a type that cannot be read as the declared one
fails at once. Extra columns are allowed and dropped, which also lets the
Parquet scan read only the declared columns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.schemas import FACT_TABLES, INPUT_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it in an unreadable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _readable(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether values of ``actual`` can be read as ``declared`` without loss."""
    if actual == declared:
        return True
    if isinstance(declared, T.LongType):
        if isinstance(actual, _INTEGRAL):
            return True
        # Whole-number decimals up to 18 digits fit a BIGINT.
        return isinstance(actual, T.DecimalType) and actual.scale == 0 and actual.precision <= 18
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.DateType):
        return isinstance(actual, T.DateType)
    if isinstance(declared, T.StringType):
        return isinstance(actual, T.StringType)
    return False


def check_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` carries every declared column of ``table``."""
    _check_fields({f.name: f.dataType for f in df.schema.fields}, table)


def _check_fields(fields: dict[str, T.DataType], table: str, where: str = "") -> None:
    declared = SCHEMAS[table]
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _readable(fields[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}{where}: " + "; ".join(problems))


def _schemas_in_tasks(spark: SparkSession, files: list[str], table: str) -> dict[str, T.StructType]:
    """A file for each distinct schema, from footers that tasks read."""
    names = SCHEMAS[table].names

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs
        import pyarrow.parquet

        for batch in batches:
            found = {}
            for path in batch.column(0).to_pylist():
                store, inner = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    schema = pyarrow.parquet.read_schema(file)
                own = [schema.field(n) for n in names if n in schema.names]
                found.setdefault((pa.schema(own).remove_metadata().serialize().to_pybytes(), _partitioned(path, names)), path)
            rows = [(schema, path) for (schema, _), path in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.string()))], ["columns", "path"]
            )

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    shapes = paths.repartition(min(len(files), 1000)).mapInArrow(footers, "columns binary, path string")
    found = {}
    for shape in shapes.groupBy("columns").agg(F.collect_set("path").alias("paths")).collect():
        fields = [T.StructField(f.name, from_arrow_type(f.type)) for f in pa.ipc.read_schema(pa.py_buffer(shape.columns))]
        found |= {path: T.StructType(fields) for path in shape.paths}
    return found


def _schemas_by_spark(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """Every file's schema from Spark's own reader, which knows stores that Python libraries can't open."""
    with ThreadPoolExecutor(32) as pool:
        return dict(zip(files, pool.map(lambda path: spark.read.parquet(path).schema, files)))


def _partitioned(path: str, names: list[str]) -> tuple[str, ...]:
    """The columns that are partition columns, and so stand in the path."""
    return tuple(n for n in names if f"/{n}=" in path)


_checked: set[str] = set()  # digests of sets of files that have passed


def check_files(df: DataFrame, table: str, period=None) -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet file of ``df`` carries ``table``'s columns.

    Spark takes a folder's schema from one file and reads what another file lacks as NULL.
    The footers of all files are therefore read once in a session. A declared column may
    also be a partition column, which stands in the path. With ``period``, files in month
    partitions outside it aren't opened.
    """
    files = everything = df.inputFiles()
    if period is not None:
        first, end = period.start.replace(day=1).isoformat(), period.end.isoformat()
        months = (re.search(rf"/{MONTH_PARTITION}=(\d{{4}}-\d\d-\d\d)/", f) for f in files)
        files = [f for f, month in zip(files, months) if not month or first <= month[1] < end]
    if len(everything) < 2 or not files:  # a single file's schema is that of df
        return
    key = hashlib.sha256("\n".join([table, *sorted(files)]).encode()).hexdigest()
    if key in _checked:
        return
    spark = df.sparkSession
    found = _schemas_in_tasks(spark, files, table) if files[0].startswith("file:") else _schemas_by_spark(spark, files)
    actual = {f.name: f.dataType for f in df.schema.fields}
    for path, schema in found.items():
        in_path = {n: actual[n] for n in _partitioned(path, SCHEMAS[table].names) if n in actual}
        _check_fields(in_path | {f.name: f.dataType for f in schema.fields}, table, f" in {path}")
    _checked.add(key)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against ``table``'s schema and return exactly its declared columns.

    Columns already of the declared type pass through untouched, so predicates on
    them still reach the scan. A ``TIMESTAMP_NTZ`` column stays as it is: the
    month helpers read it as UTC wall-clock time.
    """
    check_schema(df, table)
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in SCHEMAS[table].fields:
        src = actual[field.name]
        if src == field.dataType or isinstance(src, T.TimestampNTZType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# A fact table stored partitioned by this DATE column, holding the UTC month of
# ``updated_at``, is pruned to the open month's partitions when read for it.
MONTH_PARTITION = "updated_month"


def read_table(spark: SparkSession, path: str, table: str, period=None) -> DataFrame:
    """Read one input from Parquet at ``path`` and conform it to ``table``'s schema.

    The schema of every file comes from its footer and is checked before any row is read.
    ``period`` (an object with ``start`` and ``end`` dates) prunes a table partitioned by
    ``updated_month`` to the partitions of that period; the row-level month filter still
    applies.
    """
    df = spark.read.parquet(path)
    check_schema(df, table)
    check_files(df, table, period)
    if period is not None and MONTH_PARTITION in df.columns:
        first = period.start.replace(day=1)
        part = F.col(MONTH_PARTITION)
        df = df.where((part >= F.lit(first)) & (part < F.lit(period.end)))
    return conform(df, table)


# A tables folder that starts like this names a catalog schema instead: "catalog:revenue".
CATALOG = "catalog:"


@dataclass(frozen=True)
class Tables:
    """The seven inputs of the revenue reports, each conformed to its declared schema."""

    payments: DataFrame
    voucher_links: DataFrame
    vouchers: DataFrame
    wallet_events: DataFrame
    publishers: DataFrame
    monthly_history: DataFrame
    external_current: DataFrame

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Tables:
        """Conform caller-supplied DataFrames; all seven are checked before any is used."""
        missing = [t for t in INPUT_TABLES if t not in frames]
        if missing:
            raise SchemaMismatch("missing inputs: " + ", ".join(missing))
        return cls(**{t: conform(frames[t], t) for t in INPUT_TABLES})

    @classmethod
    def read(
        cls, spark: SparkSession, tables_dir: str, names: tuple[str, ...] = INPUT_TABLES, period=None
    ) -> Tables:
        """Read ``{tables_dir}/{name}.parquet`` for each name; unread inputs stay unset.

        Only the listed inputs are opened, so a job that needs two tables does not
        require the other five to exist. With ``period``, fact tables partitioned
        by ``updated_month`` are pruned to that period's partitions; pass it only
        when every use of the fact tables is cut to that period. ``catalog:sales`` reads
        the tables or views of schema ``sales`` and ``catalog:`` those of the current one.
        """
        frames = {t: None for t in INPUT_TABLES}
        if tables_dir.startswith(CATALOG):
            schema = tables_dir.removeprefix(CATALOG)
            return cls(**frames | {t: conform(spark.table(f"{schema}.{t}" if schema else t), t) for t in names})
        for t in names:
            frames[t] = read_table(
                spark, f"{tables_dir.rstrip('/')}/{t}.parquet", t, period if t in FACT_TABLES else None
            )
        return cls(**frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str] | None = None) -> Tables:
        """Read the inputs from catalog tables or views, by default under their own names.

        ``names`` maps an input to the catalog name that holds it. A name that doesn't exist is
        an error that says so.
        """
        names = {t: t for t in INPUT_TABLES} | (names or {})
        missing = [f"{n} (for {t})" for t, n in names.items() if not spark.catalog.tableExists(n)]
        if missing:
            raise SchemaMismatch("no such table or view: " + ", ".join(missing))
        return cls.from_frames(**{t: spark.table(names[t]) for t in INPUT_TABLES})

    def register_views(self) -> None:
        """Register every loaded input as a temporary view under its own name."""
        for t in INPUT_TABLES:
            df = getattr(self, t)
            if df is not None:
                df.createOrReplaceTempView(t)
