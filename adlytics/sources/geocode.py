"""Reverse-geocoding replies stored as JSON lines, one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_geocode_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """``(reply_id, body)``: one row per line of the JSON-lines files under ``path``.

    Lines stay text; ``adlytics.functions.geocode`` parses them, so a malformed
    line is kept and set aside later instead of failing the read. ``reply_id``
    is unique and increases with the position in the input (not dense).
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("reply_id"), F.col("value").alias("body")
    )
