"""Approximate reach within its error bound; the click model beats chance on held-out rows."""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adlytics.operators.ids import with_ids
from adlytics.plans import model, reach
from adlytics.sources.tables import read_log
from tablerows import data_dir
from logrows import make_log


def test_reach_error_bound(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        log = read_log(spark, data_dir(data_root, folder))
        for keys in (["appid"], ["provincename", "cityname"]):
            est = reach.reach_of(log, keys)
            exact = with_ids(log, extra=keys).groupBy(*keys).agg(F.countDistinct("user_id").alias("exact"))
            cond = [est[k].eqNullSafe(exact[k]) for k in keys]
            joined = est.join(exact, cond[0] if len(cond) == 1 else cond[0] & cond[1]).collect()
            assert len(joined) == exact.count() == est.count()
            for r in joined:
                if r.exact < 50:
                    assert r.reach == r.exact
                else:
                    assert abs(r.reach - r.exact) <= 0.1 * r.exact


def test_reach_of_many_small_groups_is_exact(spark):
    rows = spark.range(49 * 20_000).select((F.col("id") % 20_000).alias("app"), F.col("id").cast("string").alias("user_id"))
    counted = reach.reach_sketches(rows, ["app"]).select(reach.estimated("sketch").alias("reach"))
    assert [tuple(r) for r in counted.groupBy("reach").count().collect()] == [(49.0, 20_000)]


def test_daily_reach_matches_exact_counts(spark, data_root):
    folder = data_dir(data_root, "odd")
    got = {(r.appid, r.day): (r.day_reach, r.week_reach) for r in reach.daily_app_reach(spark, folder).collect()}
    seen = {}
    for r in with_ids(read_log(spark, folder), extra=["appid", "requestdate"]).select("appid", "requestdate", "user_id").collect():
        try:
            day = date.fromisoformat((r.requestdate or "")[:10])
        except ValueError:
            continue
        seen.setdefault((r.appid, day), set()).add(r.user_id)
    assert got.keys() == {(app, day.isoformat()) for app, day in seen}
    for (app, day), users in seen.items():
        week = set().union(*(seen.get((app, day - timedelta(n)), ()) for n in range(7)))
        for estimate, exact in zip(got[app, day.isoformat()], (len(users), len(week))):
            assert estimate == exact if exact < 50 else abs(estimate - exact) <= 0.1 * exact


def test_daily_reach_store_takes_new_days_and_answers_spans(spark, tmp_path):
    def log(*rows):
        return make_log(spark, [{"appid": a, "requestdate": f"{d} 10:00:00", "imei": i} for a, d, i in rows])

    store = str(tmp_path / "days")
    assert reach.read_daily_reach(spark, store).count() == 0
    reach.store_daily_reach(spark, log(("x", "2026-11-01", "1"), ("x", "2026-11-01", "2"), ("x", "2026-02-30", "3")), store)
    stored = reach.store_daily_reach(spark, log(("x", "2026-11-02", "2"), ("x", "2026-11-02", "4"), ("y", "2026-11-02", "1")), store)
    spans = {span: {r.appid: r.reach for r in reach.reach_between(stored, *span).collect()} for span in (("2026-11-01", "2026-11-01"), ("2026-11-01", "2026-11-02"))}
    assert spans == {("2026-11-01", "2026-11-01"): {"x": 2}, ("2026-11-01", "2026-11-02"): {"x": 3, "y": 1}}
    # A day that is summarized again is replaced.
    again = reach.store_daily_reach(spark, log(("x", "2026-11-02", "9")), store)
    assert {r.appid: r.reach for r in reach.reach_between(again, "2026-11-01", "2026-11-02").collect()} == {"x": 3}


def test_click_model_held_out(spark, data_root):
    impressions = model.labelled_impressions(read_log(spark, data_dir(data_root, "sf0.1")))
    train, test = impressions.randomSplit([0.8, 0.2], seed=11)
    fitted = model.fit_click_model(train)
    scored = model.score(fitted, test)
    assert scored.count() == test.count()
    probs = scored.select("click_probability").collect()
    assert all(0.0 <= r[0] <= 1.0 for r in probs)
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="label").evaluate(scored)
    assert auc > 0.5
