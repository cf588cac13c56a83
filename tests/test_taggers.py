"""Tag rules and profiles on hand-made rows."""

from pyspark.sql import functions as F

from adlytics.operators import taggers as tg
from adlytics.operators.ids import has_any_id, with_ids
from adlytics.plans import profiles, reports, tags
from logrows import make_log


def _tags(df, expr):
    return [r[0] for r in df.select(expr.alias("t")).collect()]


def test_adspace_type_padding(spark):
    log = make_log(spark, [{"adspacetype": v} for v in (0, 9, 10, 123, -4)])
    assert _tags(log, tg.adspace_type_tag()) == [None, "LC09", "LC10", "LC123", None]


def test_device_codes(spark):
    log = make_log(spark, [{"client": 3}, {"client": 7}, {"networkmannername": None, "ispname": None},
                           {"networkmannername": "wifi", "ispname": "联通"}])
    assert _tags(log, tg.device_os_tag()) == ["3WinPhone D00010001", "D00010001", "D00010001", "D00010001"]
    assert _tags(log, tg.network_tag())[2:] == ["D00020005", "D00020005"]
    assert _tags(log, tg.carrier_tag())[2:] == ["D00030004", "联通D00030002"]


def test_channel_and_name(spark):
    log = make_log(spark, [{"adplatformproviderid": 7, "adspacetypename": "　"},
                           {"adplatformproviderid": -3, "adspacetypename": " banner"}])
    assert _tags(log, tg.channel_tag()) == ["CN7", "CN-3"]
    assert _tags(log, tg.adspace_name_tag()) == [None, "LN banner"]


def test_app_tag_rules(spark):
    log = make_log(spark, [
        {"appname": "其他", "appid": "a1"},
        {"appname": "", "appid": "zz"},
        {"appname": "", "appid": ""},
        {"appname": " ", "appid": "a2"},
    ])
    names = spark.createDataFrame([("a1", "Known"), ("a2", "  ")], "appid string, appname string")
    got = {r.tag: r.weight for r in tags.app_tags_of(log, names).collect()}
    assert got == {"APP其他": 3}


def test_keyword_rules(spark):
    log = make_log(spark, [{"keywords": "ab|abc|abcdefgh|abcdefghi|😀😀|TV版|abc|"}, {"keywords": None}])
    stop = spark.createDataFrame([("TV版",), ("TV版 ",)], "word string")
    got = {r.tag: r.weight for r in tags.keyword_tags_of(log, stop).collect()}
    assert got == {"Kabc": 2, "Kabcdefgh": 1, "K😀😀": 1}


def test_report_name_repair(spark):
    log = make_log(spark, [
        {"appname": "其他", "appid": "a1", "requestmode": 1, "processnode": 1},
        {"appname": "其他", "appid": "zz", "requestmode": 1, "processnode": 1},
        {"appname": "", "appid": "a1", "requestmode": 1, "processnode": 1},
        {"appname": None, "appid": "a1", "requestmode": 1, "processnode": 1},
    ])
    dictionary = spark.createDataFrame([("a1", "Known")], "appid string, appname string")
    got = {r.appname: r.raw_requests for r in reports.app_report_of(log, dictionary).collect()}
    assert got == {"Known": 1, "其它": 1, "": 2}


def test_metric_edge_cases(spark):
    log = make_log(spark, [
        {"requestmode": 1, "processnode": 4},
        {"iseffective": 1, "isbilling": 1, "iswin": 1, "adorderid": 0, "winprice": 2500.0, "ispname": "x"},
    ])
    loc = reports.location_report_of(log).first()
    assert (loc.raw_requests, loc.valid_requests, loc.ad_requests, loc.wins, loc.ad_spend) == (1, 1, 0, 0, 2500.0)
    assert {r.ispname: r.ad_spend for r in reports.carrier_report_of(log).collect()}["x"] == 2.5


def test_id_priority_and_blank_only_rows(spark):
    log = make_log(spark, [{"idfa": "f", "openudid": "o"}, {"imei": " "}])
    assert log.where(has_any_id()).count() == 2
    rows = with_ids(log).collect()
    assert len(rows) == 1 and rows[0].user_id == "OD: o" and rows[0].ids == ["OD: o", "ID: f"]


def test_profile_sums_repeats_and_serializes(spark):
    log = make_log(spark, [{"imei": "u", "keywords": "news|news", "adspacetype": 1, "adplatformproviderid": 7},
                           {"imei": "u", "adspacetype": 1}])
    names = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    prof = profiles.profiles_of(log, names, stop, None)
    got = {r.tag: r.weight for r in prof.collect()}
    assert got["Knews"] == 2 and got["LC01"] == 2 and got["CN7"] == 1
    only = prof.where(F.col("tag").isin("LC01", "CN7"))
    assert profiles.serialize(only).first().tags == "CN7,1,LC01,2"


def test_custom_tagger_joins_profile(spark):
    log = make_log(spark, [{"imei": "u", "requestdate": "2026-11-01 07:10:00"}])
    names = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    prof = profiles.profiles_of(log, names, stop, None, custom=[profiles.request_hour_tagger()],
                                custom_inputs=["requestdate"])
    assert {r.tag for r in prof.collect()} >= {"H07", "D00010001"}


def test_row_metric_flags(spark):
    from adlytics.operators.metrics import row_metrics

    log = make_log(spark, [{"requestmode": 1, "processnode": 3, "iseffective": 1, "isbilling": 1, "iswin": 1,
                            "adorderid": 5, "winprice": 2.0, "adpayment": 3.0, "isbid": 2}])
    r = log.select(*row_metrics()).first()
    assert tuple(r) == (1, 1, 1, 0, 0, 0, 1, 2.0, 3.0)


def test_pandas_udf_tagger(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<string>")
    def screen_tag(pw: pd.Series, ph: pd.Series) -> pd.Series:
        return pd.Series([[f"SZ{w}x{h}"] if w and h else [] for w, h in zip(pw, ph)])

    log = make_log(spark, [{"imei": "u", "pw": 720, "ph": 1280}, {"imei": "u", "pw": 0, "ph": 0}])
    names = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    prof = profiles.profiles_of(log, names, stop, None, custom=[screen_tag("pw", "ph")], custom_inputs=["pw", "ph"])
    got = {r.tag: r.weight for r in prof.collect()}
    assert got["SZ720x1280"] == 1 and got["D00010001"] == 2
