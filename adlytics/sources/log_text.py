"""Ingest of the raw bid log: comma-joined text lines to the typed 85-column table.

A line is split on every comma, keeping empty fields; quotes are ordinary
characters, which is why this is a text read and not Spark's CSV reader. Lines
with fewer than 85 fields, or fewer than 85 characters, are dropped. The first
85 fields are named and typed by position; extra fields are ignored. Strings
stay untrimmed and a number that does not parse by Java's rules becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.functions.numbers import double_ok, double_or_zero, int_ok, int_or_zero
from adlytics.layout import LOG_FIELD_COUNT, LOG_FIELDS


def split_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``fields``: the line split on every comma, empty fields kept."""
    return lines.withColumn("fields", F.split(F.col(column), ",", -1))


def kept_condition(column: str = "value") -> Column:
    """Lines ingest keeps: at least 85 fields and at least 85 characters."""
    v = F.col(column)
    return (F.size(F.split(v, ",", -1)) >= F.lit(LOG_FIELD_COUNT)) & (F.length(v) >= F.lit(LOG_FIELD_COUNT))


def _typed(field: Column, type_: str) -> Column:
    if type_ == "int":
        return int_or_zero(field)
    if type_ == "double":
        return double_or_zero(field)
    return field


def typed_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """The typed log from raw lines; short lines are dropped."""
    kept = lines.where(kept_condition(column)).select(F.split(F.col(column), ",", -1).alias("fields"))
    return kept.select(
        *[_typed(F.col("fields")[i], t).alias(name) for i, (name, t) in enumerate(LOG_FIELDS)]
    )


def rejected_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(value, field_count)`` of every line ingest drops, repeats included."""
    return lines.where(~kept_condition(column)).select(
        F.col(column).alias("value"), F.size(F.split(F.col(column), ",", -1)).cast("int").alias("field_count")
    )


def parse_failures(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(column, bad_fields)``: kept non-empty numeric fields that fail to parse.

    One pass over the kept lines counts all 37 numeric columns at once; the
    result is unpivoted to one row per column, zero counts included.

    Splitting stops after as many fields as a line has characters. That shows in
    one line alone, of 85 commas: its last field is a comma.
    """
    from adlytics.layout import numeric_fields

    commas = F.col(column) == F.lit("," * LOG_FIELD_COUNT)
    kept = lines.where(kept_condition(column)).select(F.split(F.col(column), ",", -1).alias("fields"), commas.alias("commas"))
    counts = []
    for i, name, t in numeric_fields():
        f = F.col("fields")[i]
        ok = int_ok(f) if t == "int" else double_ok(f)
        bad = (f != F.lit("")) & ~ok
        if i == LOG_FIELD_COUNT - 1:
            bad = bad | F.col("commas")
        counts.append(F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias(name))
    totals = kept.agg(*counts)
    names = [name for _, name, _ in numeric_fields()]
    stack = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (column, bad_fields)")


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from text files (``value``), one event per line.

    A text read rather than Spark's CSV reader, because quotes are ordinary
    characters and field counts vary; ``typed_log`` does the splitting.
    """
    return spark.read.text(path)
