"""Column expressions: Java number grammar, blanks, splitting, UTF-16 length, geohash."""

import random

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adlytics.functions import double_ok, double_or_zero, int_ok, int_or_zero, not_blank, split_keep_inner, utf16_length
from adlytics.functions.geohash import GEOHASH_ALPHABET, in_box, with_geohash


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {type_}")


def test_int_parse_follows_java(spark):
    values = ["12", "+5", " 12", "1.5", "", "2147483648", "-2147483648", "１２", "x", "0x1F", None, "007"]
    rows = _one_column(spark, values).select(int_or_zero(F.col("s")), int_ok(F.col("s"))).collect()
    assert [r[0] for r in rows] == [12, 5, 0, 0, 0, 0, -2147483648, 12, 0, 0, 0, 7]
    assert [r[1] for r in rows] == [True, True, False, False, False, False, True, True, False, False, False, True]


def test_double_parse_follows_java(spark):
    values = [" 12", "1e3", "1.5d", "NaN", "nan", "inf", "", "Infinity", "-Infinity", "-", "1.", ".5", "+NaN", "1.5f "]
    rows = _one_column(spark, values).select(double_or_zero(F.col("s")).alias("d"), double_ok(F.col("s"))).collect()
    got = [r[0] for r in rows]
    assert got[0] == 12.0 and got[1] == 1000.0 and got[2] == 1.5
    assert got[3] != got[3]
    assert got[4:7] == [0.0, 0.0, 0.0]
    assert got[7] == float("inf") and got[8] == float("-inf")
    assert got[9] == 0.0 and got[10] == 1.0 and got[11] == 0.5
    assert got[12] != got[12]
    assert got[13] == 1.5
    assert [r[1] for r in rows] == [True, True, True, True, False, False, False, True, True, False, True, True, True, True]


def test_blank_uses_java_whitespace(spark):
    values = [" ", "　", " ", None, "a", "\t", "", " x ", " "]
    rows = _one_column(spark, values).select(not_blank(F.col("s"))).collect()
    assert [r[0] for r in rows] == [False, False, True, False, True, False, False, True, True]


def test_split_drops_only_trailing_empties(spark):
    values = ["a,,b,,", "", ",,", "a", None, ",a"]
    rows = _one_column(spark, values).select(split_keep_inner(F.col("s"), ",")).collect()
    assert [r[0] for r in rows] == [["a", "", "b"], [""], [], ["a"], None, ["", "a"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    rows = _one_column(spark, ["ab", "abc", "😀😀", "中文字"]).select(utf16_length(F.col("s"))).collect()
    assert [r[0] for r in rows] == [2, 3, 4, 3]


def _bisect_geohash(lat, lon, precision=8):
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even, out = 0, True, []
    value = 0
    for _ in range(precision * 5):
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = 1 if lon >= mid else 0
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = 1 if lat >= mid else 0
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        even = not even
        value = value * 2 + bit
        bits += 1
        if bits == 5:
            out.append(GEOHASH_ALPHABET[value])
            bits, value = 0, 0
    return "".join(out)


def test_hexadecimal_doubles(spark):
    rng = random.Random(3)
    good = ["0x1p3", " -0X1.8P1 ", "+0x.8p0", "0xAp-2d", "0x0p99999", "0x1.fffffffffffff8p0", "0x1.00000000000008000000001p0", "0x1p-1074", "0x1p1023", "0x1.p1"]
    good += [f"0x{rng.getrandbits(rng.randrange(1, 90)):x}.{rng.getrandbits(40):x}p{rng.randrange(-900, 900)}" for _ in range(300)]
    bad = ["0x1F", "0x1.8", "0xp1", "0x.p1", "0x1p", "0xGp1", "0x1p1.5", "x1p1", "- 0x1p1"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").coalesce(1).select("v", double_ok(F.col("v")), double_or_zero(F.col("v"))).collect()
    for text, ok, value in rows:
        assert (ok, value) == ((True, float.fromhex(text.strip(" dfDF") if text != "0xAp-2d" else "0xAp-2")) if text in good else (False, 0.0)), text
    huge = spark.createDataFrame([("-0x1p5000",)], "v string").select(double_or_zero(F.col("v"))).first()[0]
    assert huge == float("-inf")


def test_geohash_known_cells(spark):
    points = [(57.64911, 10.40744, "u4pruydq"), (3.0, 73.0, "t8ecj4hu"), (54.0, 135.0, "z1850n2h"),
              (39.991957, 116.310003, "wx4ew8q6")]
    df = spark.createDataFrame([(a, b) for a, b, _ in points], "lat double, lon double")
    got = [r[0] for r in with_geohash(df, "lat", "lon").select("geohash").collect()]
    assert got == [p[2] for p in points]


def test_geohash_matches_bisection_on_random_and_boundary_points(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    step_lon, step_lat = 360 / 2**20, 180 / 2**20
    for _ in range(500):
        i, j = rng.randrange(2**20), rng.randrange(2**20)
        lon, lat = -180 + i * step_lon, -90 + j * step_lat
        pts += [(lat, lon), (lat - 1e-12, lon - 1e-12), (lat, float.__sub__(lon, 0) - 5e-14)]
    pts += [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    rows = with_geohash(df, "lat", "lon", precision=8).collect()
    for r in rows:
        assert r["geohash"] == _bisect_geohash(r["lat"], r["lon"]), (r["lat"], r["lon"])


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=1, max_value=12))
def test_geohash_precision(spark, precision):
    df = spark.createDataFrame([(31.2, 121.4)], "lat double, lon double")
    got = with_geohash(df, "lat", "lon", precision=precision).first()["geohash"]
    assert got == _bisect_geohash(31.2, 121.4, precision)


def test_bounding_box(spark):
    df = spark.createDataFrame([(73.0, 3.0), (135.0, 54.0), (72.99, 30.0), (0.0, 30.0), (float("nan"), 10.0)],
                               "lon double, lat double")
    assert [r[0] for r in df.select(in_box(F.col("lon"), F.col("lat"))).collect()] == [True, True, False, False, False]


def test_geohash_precision_range_checked(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    with pytest.raises(ValueError):
        with_geohash(df, "lat", "lon", precision=13)
