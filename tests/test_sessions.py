"""Sessions, frequencies, price levels and audiences against restatements and brute force."""

import math
from collections import Counter, defaultdict

import pytest

from adlytics.plans import audiences, prices, sessions
from adlytics.plans.profiles import build_profiles
from adlytics.sources.tables import read_log
from logrows import make_log
from tablerows import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_restated_in_sql(spark, data_root, folder):
    d = data_dir(data_root, folder)
    con = duck(d)
    for job, sql in [(sessions.session_outcomes, sessions.SESSION_OUTCOMES_SQL), (prices.clearing_price_levels, prices.CLEARING_PRICE_LEVELS_SQL)]:
        assert_same_rows(job(spark, d).collect(), con.execute(sql).fetchall())


def test_sessions_by_hand(spark):
    click = {"sessionid": "a", "requestmode": 3, "iseffective": 1}
    view = {"sessionid": "a", "requestmode": 2, "iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 2.5}
    log = make_log(spark, [
        {**view, "requestdate": "2026-11-01 23:59:50"}, {**view, "requestdate": "2026-11-01 23:59:50"},
        {**view, "requestdate": "2026-11-02T00:00:10"}, {**click, "requestdate": "2026-11-02 00:00:05"},
        # A NULL in another column is another row.
        {**click, "requestdate": "2026-11-02 25:00:00", "imei": None, "mac": "x"}, {**click, "requestdate": "2026-11-02 25:00:00", "imei": "x", "mac": None},
        {"sessionid": "A", "requestmode": 1, "winprice": float("nan")}, {"sessionid": "A", "requestmode": 1, "winprice": float("nan")},
        {**view, "sessionid": "b", "requestdate": "2026-02-30 00:00:00"}, {**click, "sessionid": "b", "requestdate": "2026-02-28 00:00:00"},
    ])
    rows = {r.sessionid: tuple(r)[1:] for r in sessions.session_outcomes_of(log).collect()}
    assert rows == {"a": (0, 2, 3, 5.0, 15), "A": (1, 0, 0, 0.0, None), "b": (0, 1, 1, 2.5, None)}


def test_frequencies(spark, data_root):
    log = read_log(spark, data_dir(data_root, "odd"))
    devices = defaultdict(lambda: [0, 0, 0.0])
    from adlytics.operators.ids import primary_id

    for r in log.distinct().withColumn("device", primary_id()).where("device IS NOT NULL").collect():
        held = devices[r.advertisersid, r.device]
        if r.iseffective == 1:
            held[0] += r.requestmode == 2
            held[1] += r.requestmode == 3
            held[2] += r.winprice if r.isbilling == 1 and r.iswin == 1 else 0
    want = defaultdict(lambda: [0, 0, 0.0])
    for (advertiser, _), (views, clicks, spend) in devices.items():
        if views:
            held = want[advertiser, views]
            held[0] += 1
            held[1] += clicks
            held[2] += spend
    assert_same_rows(sessions.advertiser_frequency_of(log).collect(), [(*k, *v) for k, v in want.items()])


def test_price_levels_with_ties_and_nan(spark):
    values = {"a": [1.0] * 9 + [2.0], "b": [float("nan"), -1.0, 5.0, 5.0], "c": [7.0], "d": [float(i % 97) for i in range(1000)]}
    rows = spark.createDataFrame([(k, v) for k, held in values.items() for v in held] + [("a", None)], "k string, v double")
    found = {r.k: tuple(r)[1:] for r in prices.exact_percentiles(rows.repartition(5), ["k"], "v", (10, 50, 90)).collect()}
    for k, held in values.items():
        held = sorted(held, key=lambda v: (math.isnan(v), v))
        for got, p in zip(found[k], (10, 50, 90)):
            want = held[-(-len(held) * p // 100) - 1]
            assert got == want or math.isnan(got) and math.isnan(want)


def test_stored_profiles(spark):
    rows = [
        ("u", "1", "a,2,,3,a,5"), ("v", "1", "a,1"), ("w", "1", "a"), ("x", "1", "a,-1"), ("y", "1", "a,1234567890123456789"), ("z", "1", "b,1,c,"),
        ("u", "2", "odd,1,"), ("u", "3", None), ("v", "3", ""), ("w", "3", "a,007"), ("u", "4", "a,1,b,1"), ("v", "4", "a,٣"),
    ]
    store = spark.createDataFrame(rows, "user_id string, day string, tags string")
    found = {tuple(r) for r in audiences.tag_audience_history_of(store).collect()}
    assert found == {("1", "a", 2, 8, None), ("1", "", 1, 3, None), ("3", "a", 1, 7, 0), ("4", "a", 1, 1, 1), ("4", "b", 1, 1, 0)}
    aside = {(r.user_id, r.day) for r in audiences.read_profiles(store)[1].collect()}
    assert aside == {("w", "1"), ("x", "1"), ("y", "1"), ("z", "1"), ("u", "2"), ("v", "4")}


def test_lookalikes(spark, data_root):
    d = data_dir(data_root, "odd")
    found = {r.user_id: r.score for r in audiences.lookalike_devices(spark, d).collect()}
    profile = defaultdict(dict)
    for r in build_profiles(spark, d).collect():
        profile[r.user_id][r.tag] = r.weight
    seeds = {r.user_id for r in audiences.clickers(read_log(spark, d)).collect()}
    carried = Counter(t for tags in profile.values() for t in tags)
    value = {u: {t: w * math.log(len(profile) / carried[t]) for t, w in tags.items()} for u, tags in profile.items()}
    wanted = Counter()
    for u in seeds & set(value):
        wanted.update(value[u])
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    assert set(found) == set(profile) - seeds and seeds
    for u, score in found.items():
        lengths = length(value[u]) * length(wanted)
        want = sum(x * wanted[t] for t, x in value[u].items()) / lengths if lengths else 0.0
        assert abs(score - want) < 1e-9 and 0 <= score <= 1
    nobody = audiences.lookalikes(build_profiles(spark, d), spark.createDataFrame([], "user_id string"))
    assert nobody.where("score != 0").count() == 0
