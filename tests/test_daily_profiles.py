"""The raw-to-store job against single days' profiles, and the streamed area fill against the batch job."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlytics.operators import geo
from adlytics.plans import daily_profiles, profiles
from adlytics.sinks import read_versioned
from adlytics.sources.log_text import rejected_lines, typed_log
from adlytics.sources.tables import read_log, read_table
from adlytics.streaming import areas, log_stream
from logrows import make_log
from tablerows import data_dir


def _day(text):
    try:
        return datetime.datetime.strptime(text[:10], "%Y-%m-%d").strftime("%Y%m%d") if len(text) >= 10 else None
    except ValueError:
        return None


def test_many_days_reach_the_store_in_one_run(spark, data_root, tmp_path, monkeypatch):
    d, store = data_dir(data_root, "odd"), str(tmp_path / "store")
    lines = read_table(spark, d, "adlog_lines")
    words = tmp_path / "words.txt"
    words.write_text("\n".join(r.word for r in read_table(spark, d, "stopwords").collect() if r.word is not None))

    # A run that is stopped before it ends leaves no store at all, or the old one.
    from adlytics.sinks import versions

    write = versions.file_system

    def stop(*args):
        raise KeyboardInterrupt

    first_days = ["20261101", "20261102"]
    part = daily_profiles.raw_to_profile_store(spark, d, store, days=first_days, stop_words=str(words)).collect()
    monkeypatch.setattr(versions, "file_system", lambda s, path: stop() if "_version-" in path else write(s, path))
    with pytest.raises(KeyboardInterrupt):
        daily_profiles.raw_to_profile_store(spark, d, store)
    monkeypatch.undo()
    schema = read_table(spark, d, "tag_store").select("user_id", "day", "tags").schema
    assert set(read_versioned(spark, store, schema, partitioned=True).collect()) == set(part)

    quarantine = str(tmp_path / "rejected")
    found = {(r.user_id, r.day): r.tags for r in daily_profiles.raw_to_profile_store(spark, d, store, quarantine).collect()}
    assert spark.read.parquet(quarantine).count() == rejected_lines(lines).count() > 0

    log = typed_log(lines).checkpoint(eager=True)
    cache = read_table(spark, d, "geohash_areas").select("geohash", "areas")
    _, cells = geo.fill_cache(spark, log, cache, read_table(spark, d, "geocode_replies"))
    days = {t: _day(t) for t in log.select("requestdate").distinct().toPandas()["requestdate"]}
    before = pd.read_parquet(f"{d}/tag_store.parquet")
    want = dict(zip(zip(before["user_id"], before["day"]), before["tags"]))
    for day in sorted(set(days.values()) - {None}):
        rows = log.where(F.col("requestdate").isin([t for t, own in days.items() if own == day]))
        one = profiles.profiles_of(rows, read_table(spark, d, "app_names"), read_table(spark, d, "stopwords"), cells)
        want |= {(r.user_id, day): r.tags for r in profiles.serialize(one).collect()}
    assert len(set(days.values())) > 3 and found == want


def _fill(spark, landing, tmp_path, seed, replies):
    paths = str(tmp_path / "cache"), str(tmp_path / "checkpoint")
    filled = areas.fill_cache_stream(spark, log_stream(spark, landing, 1), seed, replies, *paths)
    cache = read_versioned(spark, paths[0], geo.CACHE_SCHEMA)
    return {tuple(r) for r in filled.collect()}, {tuple(r) for r in cache.collect()}


def test_streamed_fill_equals_the_batch_job(spark, data_root, tmp_path):
    d, landing = data_dir(data_root, "odd"), str(tmp_path / "log")
    log, replies = read_log(spark, d), areas.all_replies(spark, d)
    seed = read_table(spark, d, "geohash_areas").select("geohash", "areas")
    want = {tuple(r) for r in geo.fill_cache(spark, log, seed, replies)[0].collect()}
    log.repartition(3).write.parquet(landing)
    assert _fill(spark, landing, tmp_path, seed, replies)[0] == want
    # Repeated rows and another run change nothing.
    log.coalesce(1).write.mode("append").parquet(landing)
    assert _fill(spark, landing, tmp_path, seed, replies)[0] == want


def test_a_later_row_can_withdraw_an_answer(spark, tmp_path):
    landing = str(tmp_path / "log")
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"%s"}]}}}'
    replies = [(1, "120.00001", "30.00001", "North"), (2, "121.00001", "31.00001", "East"), (3, "121.00001", "31.00001", "West")]
    replies = spark.createDataFrame(
        [(n, x, y, datetime.datetime(2026, 11, 1), body % name) for n, x, y, name in replies],
        "reply_id long, req_long string, req_lat string, fetched_at timestamp, body string",
    )
    seed = spark.createDataFrame([("elsewher", "Kept"), ("nothing1", None)], "geohash string, areas string")
    land = lambda *places: make_log(spark, [{"long": x, "lat": y} for x, y in places]).coalesce(1).write.mode("append").parquet(landing)
    land(("120.00001", "30.00001"), ("121.00001", "31.00001"))
    filled, cache = _fill(spark, landing, tmp_path, seed, replies)
    assert {a for _, a in filled} == {"North", "West"}
    assert {("elsewher", "Kept"), ("nothing1", None)} < cache and len(cache) == 4
    # This row lies in the first cell, has a smaller longitude and no reply.
    land(("120.00000", "30.00001"))
    filled, cache = _fill(spark, landing, tmp_path, seed, replies)
    assert {a for _, a in filled} == {"West"} and len(cache) == 4
