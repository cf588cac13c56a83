"""From raw log lines to the lasting profile store, in one job for any number of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.functions.times import log_day
from adlytics.operators import geo
from adlytics.operators.ids import ID_SOURCE_COLUMNS
from adlytics.plans.dictionaries import read_stop_words_text
from adlytics.plans.profiles import TAG_INPUTS, profiles_of, serialize
from adlytics.session import run_folder, workspace
from adlytics.sinks import upsert_days
from adlytics.sources.log_text import rejected_lines, typed_log
from adlytics.sources.tables import read_table

_INPUTS = [*dict.fromkeys([*ID_SOURCE_COLUMNS, *TAG_INPUTS, "long", "lat"])]


def daily_profiles(log: DataFrame, app_names: DataFrame, stop_words: DataFrame, cell_areas: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """``(day, user_id, tags)``: each day's serialized profiles, from the rows of that day.

    A row's day is that of its request time. Rows without a real date belong to
    no day. ``days`` (``yyyyMMdd``) chooses some of them.
    """
    dated = log.withColumn("day", log_day(F.col("requestdate"))).where(F.col("day").isNotNull())
    if days is not None:
        dated = dated.where(F.col("day").isin(*days))
    return serialize(profiles_of(dated, app_names, stop_words, cell_areas, by=["day"]), "day", "user_id")


def raw_to_profile_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    quarantine: str | None = None,
    days: Sequence[str] | None = None,
    stop_words: str | None = None,
) -> DataFrame:
    """Ingest raw lines, build the profiles of every day in them and upsert them under their days.

    ``store`` and ``quarantine`` are folders: the lasting store, which a first run
    starts from the stored profile table, and a new one for lines that ingest
    rejects. By default both are new folders of this run. ``stop_words`` may name
    text files with a word per line. All days change in one step, so a run that
    fails leaves the store as it was, and a second run changes nothing.
    """
    workspace(spark)
    lines = read_table(spark, data_dir, "adlog_lines").select("value")
    rejected_lines(lines).write.parquet(quarantine or f"{run_folder(spark, 'rejected_lines')}/adlog_lines")
    log = typed_log(lines).select("requestdate", *_INPUTS).checkpoint(eager=True)

    cache = read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")
    replies = read_table(spark, data_dir, "geocode_replies")
    _, areas = geo.fill_cache(spark, log, cache, replies, f"{run_folder(spark, 'geo_cache')}/geohash_areas")
    words = read_stop_words_text(spark, stop_words) if stop_words else read_table(spark, data_dir, "stopwords").select("word")
    names = read_table(spark, data_dir, "app_names").select("appid", "appname")
    profiles = daily_profiles(log, names, words, areas.select("geohash", "areas"), days).checkpoint(eager=True)

    found = [r.day for r in profiles.select("day").distinct().collect()]
    seed = read_table(spark, data_dir, "tag_store").select("user_id", "tags", "day")
    return upsert_days(spark, profiles, store or f"{run_folder(spark, 'profile_store')}/tag_store", found, seed=seed)
