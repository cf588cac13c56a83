"""Keyed upserts, the day-partitioned profile store and partitioned writes."""

import pytest
from pyspark.sql import types as T

from adlytics.plans import dictionaries
from adlytics.plans.ingest import write_typed_log
from adlytics.plans.reports import location_report_of
from adlytics.sinks import keyed_upsert, read_versioned, upsert_day_partition, versions
from adlytics.sources.log_text import typed_log

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])


def test_keyed_upsert_keeps_other_keys_and_null_key(spark, tmp_path):
    path = str(tmp_path / "t")
    seed = spark.createDataFrame([("a", "1"), ("b", "2"), (None, "n")], SCHEMA)
    keyed_upsert(spark, spark.createDataFrame([("b", ""), ("c", "3"), (None, "m")], SCHEMA), path, ["k"], SCHEMA, seed)
    got = sorted(map(tuple, read_versioned(spark, path, SCHEMA).collect()), key=repr)
    assert got == sorted([("a", "1"), ("b", ""), ("c", "3"), (None, "m")], key=repr)
    again = keyed_upsert(spark, spark.createDataFrame([], SCHEMA), path, ["k"], SCHEMA)
    assert sorted(map(tuple, again.collect()), key=repr) == got


def test_day_upsert_replaces_only_that_day(spark, tmp_path):
    store = str(tmp_path / "store")
    seed = spark.createDataFrame(
        [("a", "x,1", "20261103"), ("b", "y,1", "20261103"), ("b", "old,1", "20261102"), ("c", None, "20261103")],
        "user_id string, tags string, day string",
    )
    first = spark.createDataFrame([("a", "A,1"), ("b", "B,1")], "user_id string, tags string")
    upsert_day_partition(spark, first, store, "20261103", seed=seed)
    second = spark.createDataFrame([("b", "B,2")], "user_id string, tags string")
    once = set(map(tuple, upsert_day_partition(spark, second, store, "20261103").collect()))
    twice = set(map(tuple, upsert_day_partition(spark, second, store, "20261103").collect()))
    want = {("a", "20261103", "A,1"), ("b", "20261103", "B,2"), ("b", "20261102", "old,1"), ("c", "20261103", None)}
    assert once == want
    assert twice == want


class Killed(Exception):
    """Stands for the end of the process."""


@pytest.mark.parametrize("at", ["during the write", "before the marker"])
@pytest.mark.parametrize("changes", [0, 1, 2])
def test_killed_upserts_leave_the_table_as_it_was(spark, tmp_path, monkeypatch, at, changes):
    path, store = str(tmp_path / "t"), str(tmp_path / "store")
    seed = spark.createDataFrame([("a", "1"), ("b", "2")], SCHEMA)
    days = spark.createDataFrame([("a", "x", "1"), ("a", "y", "2")], "user_id string, tags string, day string")

    def change(value):
        keyed_upsert(spark, spark.createDataFrame([("b", value)], SCHEMA), path, ["k"], SCHEMA, seed)
        return read_versioned(spark, path, SCHEMA)

    def change_day(value):
        rows = spark.createDataFrame([("a", value)], "user_id string, tags string")
        return upsert_day_partition(spark, rows, store, "2", seed=days)

    for n in range(changes):
        change(f"v{n}")
        change_day(f"v{n}")

    def kill(*args):
        raise Killed

    with monkeypatch.context() as patch:
        if at == "before the marker":
            real = versions.file_system
            patch.setattr(versions, "file_system", lambda s, p: kill() if "/_version-" in p else real(s, p))
        else:
            for folder in ("t", "store"):
                # What a task leaves behind when its job is killed.
                (tmp_path / folder / f"version={changes + 1}" / "_temporary").mkdir(parents=True)
            patch.setattr("adlytics.sinks.write_version", kill)
        for action in (change, change_day):
            with pytest.raises(Killed):
                action("lost")

    last = f"v{changes - 1}"
    if changes:
        assert set(map(tuple, read_versioned(spark, path, SCHEMA).collect())) == {("a", "1"), ("b", last)}
    else:
        assert read_versioned(spark, path, SCHEMA) is None
    assert set(map(tuple, change("new").collect())) == {("a", "1"), ("b", "new")}
    assert set(map(tuple, change_day("new").collect())) == {("a", "1", "x"), ("a", "2", "new")}


def test_plain_parquet_tables_are_taken_over(spark, tmp_path):
    path, store = str(tmp_path / "t"), str(tmp_path / "store")
    spark.createDataFrame([("a", "1"), ("b", "2")], SCHEMA).write.parquet(path)
    days = spark.createDataFrame([("a", "x", "1"), ("a", "y", "2")], "user_id string, tags string, day string")
    days.write.partitionBy("day").parquet(store)
    got = keyed_upsert(spark, spark.createDataFrame([("b", "3")], SCHEMA), path, ["k"], SCHEMA)
    assert set(map(tuple, got.collect())) == {("a", "1"), ("b", "3")}
    rows = spark.createDataFrame([("b", "z")], "user_id string, tags string")
    got = upsert_day_partition(spark, rows, store, "2")
    assert set(map(tuple, got.collect())) == {("a", "1", "x"), ("a", "2", "y"), ("b", "2", "z")}


def test_publish_dictionary(spark, tmp_path):
    path = str(tmp_path / "apps")
    published = spark.createDataFrame([("a", "old"), ("b", None)], "appid string, appname string")
    new = spark.createDataFrame([("a", ""), ("c", "C")], "appid string, appname string")
    out = dictionaries.publish_app_dict(spark, new, path, seed=published)
    assert set(map(tuple, out.collect())) == {("a", ""), ("b", None), ("c", "C")}
    empty = dictionaries.publish_app_dict(spark, spark.createDataFrame([], "appid string, appname string"), path)
    assert set(map(tuple, empty.collect())) == {("a", ""), ("b", None), ("c", "C")}


def test_partitioned_round_trip_keeps_empty_and_numeric_names(spark, tmp_path):
    # Invented raw lines: two in one city, one with an empty province, one numeric-looking city.
    def line(prov, city, mode="1"):
        f = [""] * 85
        f[8], f[35], f[24], f[25] = mode, "2", prov, city
        return ",".join(f)

    lines = spark.createDataFrame(
        [(line("P", "C"),), (line("P", "C"),), (line("", "01"),), (",".join([""] * 84),)], "value string"
    )
    stored = write_typed_log(spark, lines, str(tmp_path / "log"))
    direct = location_report_of(typed_log(lines))
    via_files = location_report_of(stored)
    assert set(map(tuple, via_files.collect())) == set(map(tuple, direct.collect()))
    assert {(r.provincename, r.cityname) for r in via_files.collect()} == {("P", "C"), ("", "01")}
