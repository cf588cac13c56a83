"""Geocoding replies: validation, areas, POI counts, and the cache fill."""

from pyspark.sql import functions as F

from adlytics.functions import geocode as G
from adlytics.operators import geo
from adlytics.sinks import read_versioned
from logrows import make_log

DOCS = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},[],{"name":"Dock"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":"Dock","type":"food"}]}}',
    '{"status":"0"}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[[],{"businessarea":"North"}]}}',
    '{"status":"1","regeocode":{}}',
    '{"status":"1","regeocode":{"pois":[{"type":"a"}',
]


def _replies(spark):
    return spark.createDataFrame(list(enumerate(DOCS)), "reply_id long, body string").select(
        "reply_id", G.parse_body(F.col("body")).alias("v")
    )


def test_areas_and_validity(spark):
    rows = _replies(spark).select(
        F.col("v").isNull().alias("bad"), G.business_areas(F.col("v")), G.reply_ok(F.col("v"))
    ).collect()
    assert [r[0] for r in rows] == [False, False, False, False, True]
    assert [r[1] for r in rows[:4]] == ["North,Dock", "", "", ""]
    assert [r[2] for r in rows] == [True, False, True, False, False]


def test_bodies_that_are_not_one_value(spark):
    good = ['{"a":1}', ' {"a":[1,2]} ', "[]", "1"]
    bad = ['{"a":1}] x', '{"a":1}} x', '{"a":1},', '{"a":1} {"b":2}', '{"a":1}]', '1,"b":2', "", "x", None]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = [r[0] for r in df.coalesce(1).select(G.parse_body(F.col("body")).isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_poi_counts(spark):
    ok = _replies(spark).where(G.reply_ok(F.col("v")))
    areas = ok.select(G.first_poi_area(F.col("v")), F.size(G.poi_objects(F.col("v")))).collect()
    assert [tuple(r) for r in areas] == [("North", 2), ("North", 1)]
    pieces = ok.select(F.explode(G.poi_type_pieces(F.col("v"))).alias("p")).groupBy("p").count()
    assert {r.p: r["count"] for r in pieces.collect()} == {"food": 2, "cafe": 1, "null": 1}


def test_cache_fill_resolves_each_cell_once(spark, tmp_path):
    # Two rows in one uncached cell; the cell's request row is the smaller coordinate.
    log = make_log(spark, [{"long": "116.3100031", "lat": "39.991957"}, {"long": "116.310003", "lat": "39.991957"},
                           {"long": "N/A", "lat": "30"}])
    cache = spark.createDataFrame([("other", "X")], "geohash string, areas string")
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"}]}}}'
    old = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Old"}]}}}'
    replies = spark.createDataFrame(
        [(1, "116.310003", "39.991957", "2026-11-02 00:00:00", body),
         (2, "116.310003", "39.991957", "2026-11-01 00:00:00", old)],
        "reply_id long, req_long string, req_lat string, fetched_at string, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    path = str(tmp_path / "cache")
    filled, areas = geo.fill_cache(spark, log, cache, replies, path)
    assert [tuple(r) for r in filled.collect()] == [("wx4ew8q6", "North")]
    assert {tuple(r) for r in areas.collect()} == {("wx4ew8q6", 2, "North")}
    warm = read_versioned(spark, path, cache.schema)
    stored = {r.geohash: r.areas for r in warm.collect()}
    assert stored == {"other": "X", "wx4ew8q6": "North"}
    # A warm cache resolves nothing new and gives the same areas.
    filled2, areas2 = geo.fill_cache(spark, log, warm, replies, None)
    assert filled2.count() == 0
    assert {tuple(r) for r in areas2.collect()} == {("wx4ew8q6", 2, "North")}


def test_cache_fill_with_a_resolver(spark, tmp_path):
    log = make_log(spark, [{"long": "116.310003", "lat": "39.991957"}, {"long": "116.310003", "lat": "39.991957"},
                           {"long": "121.4", "lat": "31.2"}])
    cache = spark.createDataFrame([], "geohash string, areas string")
    seen = []

    def resolver(pdf):
        seen.append(len(pdf))
        pdf = pdf.copy()
        pdf["areas"] = ["North" if lo.startswith("116") else "" for lo in pdf["req_long"]]
        return pdf

    filled, areas = geo.fill_cache(spark, log, cache, None, str(tmp_path / "cache"), resolver=resolver)
    assert [tuple(r) for r in filled.collect()] == [("wx4ew8q6", "North")]
    assert {r.geohash: r.rows for r in areas.collect()} == {"wx4ew8q6": 2}


def test_jsonl_reader_keeps_bad_lines(spark, tmp_path):
    from adlytics.sources.geocode import read_geocode_jsonl

    path = tmp_path / "replies.jsonl"
    path.write_text("\n".join(DOCS) + "\n", encoding="utf-8")
    df = read_geocode_jsonl(spark, str(path))
    rows = df.select("reply_id", G.parse_body(F.col("body")).isNull().alias("bad")).collect()
    assert len(rows) == len(DOCS) and len({r.reply_id for r in rows}) == len(DOCS)
    assert sum(r.bad for r in rows) == 1
