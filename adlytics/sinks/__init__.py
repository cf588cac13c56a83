"""Writers: JSON lines, partitioned Parquet, JDBC append and keyed upserts.

Upserts write each change as a new version of the table (see ``versions``), so a
job that is killed leaves the table as it was. They assume a single writer per
table; ``read_versioned`` reads what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.sinks.versions import has_versions, read_versioned, write_version


def write_json(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write JSON lines; ``single_file`` merges the (small) result into one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def write_partitioned(
    df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists"
) -> None:
    """Write Snappy Parquet partitioned by ``columns``.

    A rebalance on the partition columns lets adaptive execution split a hot
    partition value over several tasks and merge small ones, so the number of
    files stays bounded without sending a skewed value to a single writer.
    """
    (
        df.hint("rebalance", *columns)
        .write.mode(mode)
        .option("compression", "snappy")
        .partitionBy(*columns)
        .parquet(path)
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a SQL table; running it again appends the rows again."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def keyed_upsert(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    keys: list[str],
    schema: T.StructType,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``target`` on ``keys``.

    Keys present in ``updates`` take the new row; other stored rows are kept.
    When the table does not exist yet it starts from ``seed`` (or empty).
    Returns the table as stored afterwards.
    """
    columns = [f.name for f in schema.fields]
    current = read_versioned(spark, target, schema)
    if current is None:
        current = seed.select(*columns) if seed is not None else spark.createDataFrame([], schema)
    new_rows = updates.select(*columns)
    kept = _anti_join_null_safe(current, new_rows, keys)
    write_version(spark, kept.unionByName(new_rows), target)
    return read_versioned(spark, target, schema)


def _anti_join_null_safe(current: DataFrame, new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``new_rows``; a NULL key matches NULL."""
    renamed = new_rows.select(*[F.col(k).alias(f"__new_{k}") for k in keys])
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(renamed[f"__new_{k}"])
        cond = c if cond is None else (cond & c)
    return current.join(renamed, cond, "left_anti")


def upsert_days(
    spark: SparkSession,
    updates: DataFrame,
    store: str,
    days: Sequence[str],
    key: str = "user_id",
    day_column: str = "day",
    value_columns: tuple[str, ...] = ("tags",),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Upsert rows of some ``days`` into a store partitioned by ``day_column``, all in one step.

    Only the partitions of ``days`` are rewritten: their stored rows for keys not in
    ``updates`` survive, keys in ``updates`` are replaced (never added to), and
    every other day is untouched. A failed run leaves the previous store. A missing
    store is created from ``seed`` (or empty).
    """
    schema = T.StructType(
        [T.StructField(key, T.StringType())]
        + [T.StructField(c, T.StringType()) for c in value_columns]
        + [T.StructField(day_column, T.StringType())]
    )
    columns = [key, *value_columns, day_column]
    new_rows = updates.select(*columns)
    stored = read_versioned(spark, store, schema, partitioned=True)
    if stored is None:
        stored = seed.select(*columns) if seed is not None else spark.createDataFrame([], schema)
    touched = F.coalesce(F.col(day_column).isin(*days), F.lit(False))
    kept = stored.where(touched).join(new_rows.select(key, day_column), on=[key, day_column], how="left_anti")
    merged = kept.select(*columns).unionByName(new_rows)
    if not has_versions(spark, store):
        # The first version takes over the other days too.
        merged = merged.unionByName(stored.where(~touched))
    write_version(spark, merged, store, day_column)
    return read_versioned(spark, store, schema, partitioned=True).select(key, day_column, *value_columns)


def upsert_day_partition(
    spark: SparkSession,
    updates: DataFrame,
    store: str,
    day: str,
    day_column: str = "day",
    seed: DataFrame | None = None,
) -> DataFrame:
    """``upsert_days`` for rows that all belong to ``day`` and don't say so."""
    return upsert_days(spark, updates.withColumn(day_column, F.lit(day)), store, [day], day_column=day_column, seed=seed)
