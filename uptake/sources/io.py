"""Readers and writers: declared-schema scans, versioned table commits, CSV export, JDBC reads.

Written tables are versioned folders ``<path>/v=<n>`` plus a commit marker ``<path>/_commit_<n>``
created only after the data write finished. Readers take the highest committed version, so a
job stopped halfway leaves the previous version readable, a rerun commits a new complete copy,
and replacing a table is atomic from a reader's point of view. Nothing is ever deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from uptake.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root`` with its declared schema (no inference pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_snapshot(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """A named set of tables from one folder."""
    return {name: read_table(spark, root, name) for name in names}


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail if ``df`` lacks a declared column of table ``name`` or has it with another type."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    timestamps = (T.TimestampType(), T.TimestampNTZType())

    def compatible(found, wanted) -> bool:
        return found == wanted or (found in timestamps and wanted in timestamps)

    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (actual[f.name].simpleString() if f.name in actual else "nothing")
        for f in declared.fields
        if f.name not in actual or not compatible(actual[f.name], f.dataType)
    ]
    if problems:
        raise ValueError(f"table {name} does not match its schema: " + "; ".join(problems))
    return df


class _Fs:
    """Thin access to the Hadoop file system behind a path (HDFS, S3A, local...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def names(self) -> list[str]:
        if not self.fs.exists(self.path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path)]

    def touch(self, name: str) -> None:
        stream = self.fs.create(self.child(name), False)
        stream.close()


_VERSION = re.compile(r"^v=(\d+)$")
_COMMIT = re.compile(r"^_commit_(\d+)$")


class VersionedTable:
    """A Parquet table whose every write is a new, atomically committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self) -> _Fs:
        return _Fs(self.spark, self.path)

    def committed(self) -> list[int]:
        names = self._fs().names()
        return sorted(int(m.group(1)) for n in names if (m := _COMMIT.match(n)))

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(version))

    def next_version(self) -> int:
        """A version number above every folder and marker present, so a folder left by an
        interrupted write is never reused or read."""
        names = self._fs().names()
        used = [int(m.group(1)) for n in names if (m := _VERSION.match(n) or _COMMIT.match(n))]
        return max(used, default=0) + 1

    def commit(self, version: int) -> None:
        """Make ``version`` visible to readers (written only after its data is complete)."""
        self._fs().touch(f"_commit_{version}")

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it; return the version number."""
        version = self.next_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self.commit(version)
        return version

    def write_set(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables as sub-folders of one version, committed together."""
        version = self.next_version()
        base = self.version_path(version)
        for part, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{base}/{part}")
        self.commit(version)
        return {part: self.spark.read.parquet(f"{base}/{part}") for part in tables}


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Commit each named table under ``path``; return the committed version per table."""
    return {name: VersionedTable(spark, f"{path}/{name}").write(df) for name, df in tables.items()}


def load_snapshot(spark: SparkSession, path: str, names) -> dict[str, DataFrame]:
    """Latest committed version of each named table under ``path``."""
    return {name: VersionedTable(spark, f"{path}/{name}").read() for name in names}


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Export ``df`` as one CSV file set with a header row, nulls as ``NA`` and quotes escaped.

    Returns the committed folder. Read it back with :func:`read_csv_export`.
    """
    table = VersionedTable(spark, path)
    version = table.next_version()
    target = table.version_path(version)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .csv(target)
    )
    table.commit(version)
    return target


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` (multi-line fields, ``NA`` as null)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("multiLine", True)
        .csv(path)
    )


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, in ``num_partitions`` parallel range reads.

    Rows are neither filtered nor deduplicated: the ranges on ``partition_column`` only split the
    scan, and the first and last range are open so rows outside the bounds (and null keys) are
    still read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
