"""Parquet tables that change by whole versions, so that a killed job never damages them.

A table's folder holds one ``version=N`` folder per change. A version counts only
once its marker file ``_version-N`` exists, and that file is created in a single
step after all data is written. Until then readers see the table as it was. A
folder of plain Parquet files is read as it is until its first change.

In a table partitioned by a column, a version holds only the partitions that it
replaces, and each partition is read from the last version that has it.

There may be one writer at a time. Folders that a change replaced stay until the
next change, for readers that still use them. Only those written by the same
process are removed then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DATA, _MARKER = "version=", "_version-"

_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def file_system(spark: SparkSession, path: str):
    """``(file system, path, JVM)`` of a path on any store that Spark can write to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path, _ = file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def _numbers(names: list[str], prefix: str) -> list[int]:
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix))


def _current(spark: SparkSession, table: str, partitioned: bool) -> list[str]:
    """The folders that make up the table now; none if it has no version yet."""
    versions = _numbers(_names(spark, table), _MARKER)
    if not partitioned:
        return [f"{table}/{_DATA}{n}" for n in versions[-1:]]
    latest = {}
    for n in versions:
        folder = f"{table}/{_DATA}{n}"
        latest |= {name: f"{folder}/{name}" for name in _names(spark, folder) if "=" in name}
    return list(latest.values())


def has_versions(spark: SparkSession, table: str) -> bool:
    """Whether the table was ever changed through ``write_version``."""
    return bool(_numbers(_names(spark, table), _MARKER))


def read_versioned(spark: SparkSession, table: str, schema: T.StructType, partitioned: bool = False) -> DataFrame | None:
    """The table as of its last complete change, or None where there is no table."""
    table = table.rstrip("/")
    folders = _current(spark, table, partitioned)
    if not folders and not has_versions(spark, table):
        names = _names(spark, table)
        plain = [n for n in names if n[0] not in "._" and not n.startswith(_DATA)]
        if not plain or "_SUCCESS" not in names:
            return None
        folders = [f"{table}/{n}" for n in plain]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if partitioned or not folders[0].startswith(f"{table}/{_DATA}"):
        reader = reader.option("basePath", table)
    return reader.parquet(*folders).select(*schema.names)


def write_version(spark: SparkSession, df: DataFrame, table: str, partition: str | None = None) -> None:
    """Replace the table, or those values of ``partition`` that ``df`` holds, in one step."""
    table = table.rstrip("/")
    before = _current(spark, table, partition is not None)
    names = _names(spark, table)
    number = max([0, *_numbers(names, _DATA), *_numbers(names, _MARKER)]) + 1
    folder = f"{table}/{_DATA}{number}"
    if partition is None:
        df.write.parquet(folder)
    else:
        df.hint("rebalance", partition).write.partitionBy(partition).parquet(folder)
    fs, marker, jvm = file_system(spark, f"{table}/{_MARKER}{number}")
    fs.create(marker, False).close()

    after = _current(spark, table, partition is not None)
    _written.update(set(after) - set(before))
    for old in _replaced.pop(table, []):
        fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
        _written.discard(old)
    _replaced[table] = [old for old in before if old not in after and old in _written]
