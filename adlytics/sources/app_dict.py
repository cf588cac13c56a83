"""The app dictionary file: tab-separated lines, field 1 the name, field 4 the id.

Two parsers exist because two loaders read the same file differently. The
strict one removes trailing empty fields and needs six fields; the lenient one
keeps every field and needs five. In both, when an id appears on several kept
lines, the line with the largest line number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.functions.text import split_all, split_keep_inner

APP_ID_FIELD = 4
APP_NAME_FIELD = 1


def parse_app_dict(lines: DataFrame, strict: bool = True) -> DataFrame:
    """``(appid, appname)``, unique on ``appid``, from ``(line_no, value)`` lines."""
    if strict:
        fields = split_keep_inner(F.col("value"), "\t")
        min_fields = 6
    else:
        fields = split_all(F.col("value"), "\t")
        min_fields = 5
    kept = (
        lines.select("line_no", fields.alias("f"))
        .where(F.coalesce(F.size("f"), F.lit(0)) >= min_fields)
        .select(
            "line_no",
            F.col("f")[APP_ID_FIELD].alias("appid"),
            F.col("f")[APP_NAME_FIELD].alias("appname"),
        )
    )
    return kept.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def read_app_dict_text(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, value)`` from dictionary text files.

    ``line_no`` increases with the position of the line in the input (file
    order, then offset within the file), which is all "the later line wins"
    needs; it is not dense.
    """
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), "value")
