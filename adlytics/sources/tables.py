"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.layout import log_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bid log, with the fixed 85-column schema (no inference)."""
    return spark.read.schema(log_schema()).parquet(table_path(data_dir, "adlog"))
