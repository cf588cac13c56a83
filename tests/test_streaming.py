"""Streaming jobs: the final state equals the batch job, across a restart."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators.metrics import metrics_report
from adlytics.plans import reports
from adlytics.sinks import read_versioned
from adlytics.sources.tables import read_log
from adlytics.streaming import log_stream
from adlytics.streaming import reports as sreports
from tablerows import assert_same_rows, data_dir


def _land(spark, df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_restart_neither_loses_nor_double_counts(spark, data_root, tmp_path):
    log = read_log(spark, data_dir(data_root, "odd")).withColumn("__i", F.monotonically_increasing_id())
    first, second = log.where(F.col("__i") % 2 == 0).drop("__i"), log.where(F.col("__i") % 2 == 1).drop("__i")
    landing = str(tmp_path / "landing")
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    _land(spark, first, landing)
    sreports.location_report_stream(spark, log_stream(spark, landing), result, ckpt)
    _land(spark, second, landing)
    sreports.location_report_stream(spark, log_stream(spark, landing), result, ckpt)
    final = sreports.location_report_stream(spark, log_stream(spark, landing), result, ckpt)
    full = read_log(spark, data_dir(data_root, "odd"))
    assert_same_rows(final.collect(), reports.location_report_of(full).collect())


def test_hourly_funnel_counts_late_rows(spark, data_root):
    d = data_dir(data_root, "odd")
    got = sreports.stream_hourly_funnel(spark, d)
    full = read_log(spark, d).withColumn("hour", sreports.request_hour())
    want = metrics_report(full, ["hour"])
    assert_same_rows(got.collect(), want.collect())


def test_profile_stream_restart_keeps_store_cumulative(spark, data_root, tmp_path):
    from adlytics.operators import geo
    from adlytics.plans import profiles
    from adlytics.sources.tables import read_table
    from adlytics.streaming import profiles as sprofiles

    d = data_dir(data_root, "sf0.001")
    log = read_log(spark, d)
    cache = read_table(spark, d, "geohash_areas").select("geohash", "areas")
    _, areas = geo.fill_cache(spark, log, cache, read_table(spark, d, "geocode_replies"))
    lookup = sprofiles.tag_lookup(
        read_table(spark, d, "app_names").select("appid", "appname"),
        read_table(spark, d, "stopwords").select("word"),
        areas.select("geohash", "areas"),
    ).checkpoint(eager=True)
    indexed = log.withColumn("__i", F.monotonically_increasing_id())
    landing = str(tmp_path / "landing")
    paths = [str(tmp_path / p) for p in ("profiles", "store", "ckpt")]
    _land(spark, indexed.where(F.col("__i") % 3 == 0).drop("__i"), landing)
    sprofiles.run_profile_stream(spark, log_stream(spark, landing), lookup, *paths)
    _land(spark, indexed.where(F.col("__i") % 3 != 0).drop("__i"), landing)
    final = sprofiles.run_profile_stream(spark, log_stream(spark, landing), lookup, *paths)
    batch = profiles.profiles_of(
        log,
        read_table(spark, d, "app_names"),
        read_table(spark, d, "stopwords"),
        areas.select("geohash", "areas"),
    )
    assert set(map(tuple, final.collect())) == set(map(tuple, batch.collect()))
    stored = read_versioned(spark, paths[1], T.StructType.fromDDL("user_id string, tags string, day string"), partitioned=True)
    store = {r.user_id: r.tags for r in stored.where(F.col("day") == profiles.PROFILE_DAY).collect()}
    assert store == {r.user_id: r.tags for r in profiles.serialize(batch).collect()}
