"""Reach: distinct devices per app, per region, and per app over any span of days.

Reach uses theta sketches: each map task folds its rows into one sketch per
group, so the shuffle carries sketches, not device ids, and a group holding a
third of all rows costs no more than any other. A sketch counts exactly up to
``2 ** SKETCH_LG_K`` devices; beyond that its standard error is about 1.6%.

Sketches can be merged. Daily ones are stored per app, so the reach of a span of
days comes from the store alone and counts a device once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.operators.ids import with_ids
from adlytics.session import run_folder
from adlytics.sinks import read_versioned, write_version
from adlytics.sources.tables import read_log

SKETCH_LG_K = 12
SUMMARY_SCHEMA = "appid string, sketch binary, day string"


def reach_sketches(rows: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(keys..., sketch)``: a theta sketch of ``user_id`` per group."""
    return rows.groupBy(*keys).agg(F.theta_sketch_agg("user_id", lg_k).alias("sketch"))


def estimated(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch).cast("double")


def reach_of(log: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(keys..., reach)``: estimated distinct primary ids per group."""
    return reach_sketches(with_ids(log, extra=keys), keys, lg_k).select(*keys, estimated("sketch").alias("reach"))


def approx_reach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_of(read_log(spark, data_dir), ["appid"])


def approx_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_of(read_log(spark, data_dir), ["provincename", "cityname"])


def calendar_day(time: Column | str) -> Column:
    """The first ten characters of a time when they are a real date ``yyyy-MM-dd``, else NULL."""
    day = F.substring(time, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), day)


def store_daily_reach(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """Summarize ``log`` per app and day into ``store``; returns the whole store.

    Days that ``log`` holds are replaced, so it must hold all their rows; other
    days are untouched. Rows without a usable id or a real date are left out.
    """
    rows = with_ids(log, extra=["appid", "requestdate"]).withColumn("day", calendar_day("requestdate"))
    summaries = reach_sketches(rows.where("day IS NOT NULL"), ["appid", "day"])
    write_version(spark, summaries, store, "day")
    return read_daily_reach(spark, store)


def read_daily_reach(spark: SparkSession, store: str) -> DataFrame:
    """``(appid, sketch, day)`` as stored; empty where there is no store."""
    schema = spark.createDataFrame([], SUMMARY_SCHEMA).schema
    found = read_versioned(spark, store, schema, partitioned=True)
    return spark.createDataFrame([], schema) if found is None else found


def reach_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``(appid, reach)`` over the days from ``first`` to ``last``, both included."""
    merged = summaries.where(F.col("day").between(first, last)).groupBy("appid").agg(F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
    return merged.select("appid", estimated("sketch").alias("reach"))


def trailing_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``(appid, day, day_reach, week_reach)``: the day's reach, and that of the ``days`` days ending on it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    counted = summaries.select("appid", "sketch", F.to_date("day").alias("seen"), estimated("sketch").alias("own"), ahead.alias("later"))
    return (
        counted.groupBy("appid", F.expr("date_add(seen, later)").alias("date"))
        .agg(F.max(F.when(F.col("later") == 0, F.col("own"))).alias("day_reach"), F.theta_union_agg("sketch", SKETCH_LG_K).alias("sketch"))
        .where("day_reach IS NOT NULL")
        .select("appid", F.date_format("date", "yyyy-MM-dd").alias("day"), "day_reach", estimated("sketch").alias("week_reach"))
    )


def daily_app_reach(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each app's reach per day and over the week that ends on it, from the summaries in ``store``.

    Without a ``store`` the summaries go to a new folder of this run.
    """
    store = store or f"{run_folder(spark, 'daily_reach')}/app_days"
    return trailing_reach(store_daily_reach(spark, read_log(spark, data_dir), store))
