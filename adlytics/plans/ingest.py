"""Raw log ingest jobs: typing, quarantine of short lines, parse audit, end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.layout import log_schema
from adlytics.plans.reports import REGION_KEYS, location_report_of
from adlytics.session import run_folder
from adlytics.sinks import write_partitioned
from adlytics.sources.log_text import parse_failures, rejected_lines, typed_log
from adlytics.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adlog_lines").select("value")


def ingest_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to the typed 85-column log (short lines dropped, bad numbers 0)."""
    return typed_log(_lines(spark, data_dir))


def write_typed_log(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Ingest ``lines`` into Parquet partitioned by province then city; read it back.

    Partition folders cannot tell '' from NULL; ingest never produces NULL, so
    the read restores ''. The explicit schema stops numeric-looking region
    names from being inferred as numbers.
    """
    write_partitioned(typed_log(lines), path, REGION_KEYS)
    stored = spark.read.schema(log_schema()).parquet(path)
    return stored.withColumns({k: F.coalesce(F.col(k), F.lit("")) for k in REGION_KEYS})


def raw_to_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines, store the typed log partitioned by region, report on it."""
    stored = write_typed_log(spark, _lines(spark, data_dir), f"{run_folder(spark, 'typed_log')}/adlog")
    return location_report_of(stored)


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ingest drops, with their field counts, written to a quarantine folder."""
    out = f"{run_folder(spark, 'log_line_rejects')}/quarantine"
    rejected_lines(_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema("value string, field_count int").parquet(out)


def ingest_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column, kept non-empty fields that fail to parse and become 0."""
    return parse_failures(_lines(spark, data_dir))


# Restated in DuckDB SQL for the tests: the lines ingest drops, with their field counts.
LOG_LINE_REJECTS_SQL = """
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM adlog_lines
WHERE len(string_split(value, ',')) < 85 OR length(value) < 85
"""
