"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adlytics.session import run_folder

# Texts are long, so workers get them in Arrow batches of about so many bytes.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def long_rows(spark: SparkSession) -> Iterator[None]:
    """While a job over long texts is run: batches for Python workers are bounded in bytes."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    The result is computed a single time, survives the loss of executors, cuts
    the lineage and has size statistics for the joins that follow.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    with long_rows(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def file_system(path: str):
    """``(PyArrow file system, path)``, for workers that read or write files of their own format."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return FileSystem.from_uri(path)
