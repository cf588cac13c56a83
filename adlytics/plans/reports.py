"""Funnel and spend reports over the typed bid log.

Each report is one pruned scan and one two-phase hash aggregate. The app
report repairs 'other' app names from the dictionary; it aggregates by
(app id, logged name) first and joins the dictionary to those groups only, so
the log itself is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.operators.metrics import METRIC_COLUMNS, METRIC_INPUTS, metrics_report
from adlytics.plans import duckdb_parts
from adlytics.session import run_folder
from adlytics.sinks import append_jdbc, write_json
from adlytics.sources.app_dict import parse_app_dict
from adlytics.sources.tables import read_log, read_table

REGION_KEYS = ["provincename", "cityname"]

# The logged app name that the report repairs from the dictionary, and the
# name it falls back to when the dictionary does not know the id.
OTHER_APP_NAME = "其他"
UNKNOWN_APP_NAME = "其它"

PREVIEW_ROWS = 20


def location_report_of(log: DataFrame) -> DataFrame:
    """Nine metrics per (province, city), money unscaled."""
    return metrics_report(log.select(*REGION_KEYS, *METRIC_INPUTS), REGION_KEYS)


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_report_of(read_log(spark, data_dir))


# Spark SQL form of the alternative location report: ad requests need
# processnode >= 3 and money is divided by 1000.
ALT_LOCATION_REPORT_SPARK_SQL = """
SELECT provincename, cityname,
       CAST(sum(IF(requestmode = 1 AND processnode >= 1, 1, 0)) AS BIGINT) AS raw_requests,
       CAST(sum(IF(requestmode = 1 AND processnode >= 2, 1, 0)) AS BIGINT) AS valid_requests,
       CAST(sum(IF(requestmode = 1 AND processnode >= 3, 1, 0)) AS BIGINT) AS ad_requests,
       CAST(sum(IF(requestmode = 2 AND iseffective = 1, 1, 0)) AS BIGINT) AS impressions,
       CAST(sum(IF(requestmode = 3 AND iseffective = 1, 1, 0)) AS BIGINT) AS clicks,
       CAST(sum(IF(iseffective = 1 AND isbilling = 1 AND isbid = 1, 1, 0)) AS BIGINT) AS bids,
       CAST(sum(IF(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, 1, 0)) AS BIGINT) AS wins,
       coalesce(sum(IF(iseffective = 1 AND isbilling = 1 AND iswin = 1, coalesce(winprice, 0D), 0D)), 0D) / 1000 AS ad_spend,
       coalesce(sum(IF(iseffective = 1 AND isbilling = 1 AND iswin = 1, coalesce(adpayment, 0D), 0D)), 0D) / 1000 AS ad_cost
FROM {view}
GROUP BY provincename, cityname
"""


def location_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative location report, written in Spark SQL over a temporary view."""
    view = "adlog_for_location_report_sql"
    read_log(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(ALT_LOCATION_REPORT_SPARK_SQL.format(view=view))


def carrier_report_of(log: DataFrame) -> DataFrame:
    return metrics_report(log.select("ispname", *METRIC_INPUTS), ["ispname"], money_divisor=1000.0)


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine metrics per carrier name, money divided by 1000."""
    return carrier_report_of(read_log(spark, data_dir))


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine metrics over the whole log, as one row."""
    return metrics_report(read_log(spark, data_dir).select(*METRIC_INPUTS), [])


REQUEST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def request_hour() -> Column:
    """``yyyy-MM-dd HH`` of a well-formed request time (``yyyy-MM-dd HH:mm:ss``), else NULL."""
    d = F.col("requestdate")
    return F.when(F.coalesce(d.rlike(REQUEST_TIME_PATTERN), F.lit(False)), F.substring(d, 1, 13))


def hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine metrics per request hour; malformed times form one NULL hour. Late rows count in their hour."""
    log = read_log(spark, data_dir).select(request_hour().alias("hour"), *METRIC_INPUTS)
    return metrics_report(log, ["hour"])


def preview(df: DataFrame, keys: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in ascending key order (code points, NULL first)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def location_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(location_report(spark, data_dir), REGION_KEYS)


def carrier_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(carrier_report(spark, data_dir), ["ispname"])


def region_counts_of(log: DataFrame) -> DataFrame:
    """``(ct, provincename, cityname)``: rows per region pair."""
    return log.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("ct")).select("ct", *REGION_KEYS)


def publish_region_counts(
    spark: SparkSession,
    counts: DataFrame,
    json_path: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "region_counts",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write the counts as JSON lines and, given a JDBC url, append them to a SQL table.

    The counts are computed once: the JSON copy is read back and that copy is
    appended, so a rerun appends the same rows again. Returns the JSON copy.
    """
    write_json(counts, json_path)
    published = spark.read.schema("ct bigint, provincename string, cityname string").json(json_path)
    if jdbc_url:
        append_jdbc(published, jdbc_url, jdbc_table, jdbc_properties)
    return published


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (province, city), published as JSON lines (and to SQL if configured).

    The JDBC target comes from the session settings ``adlytics.jdbc.url`` and
    ``adlytics.jdbc.table``; without them only the JSON copy is written.
    """
    return publish_region_counts(
        spark,
        region_counts_of(read_log(spark, data_dir)),
        f"{run_folder(spark, 'region_counts')}/json",
        spark.conf.get("adlytics.jdbc.url", None),
        spark.conf.get("adlytics.jdbc.table", "region_counts"),
    )


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary file parsed strictly."""
    return parse_app_dict(read_table(spark, data_dir, "appdict_lines"), strict=True)


def repaired_app_name(appname, dict_name):
    """The report's name rule: '其他' takes the dictionary name (or '其它'); NULL reads ''."""
    return (
        F.when(appname == F.lit(OTHER_APP_NAME), F.coalesce(dict_name, F.lit(UNKNOWN_APP_NAME)))
        .otherwise(F.coalesce(appname, F.lit("")))
    )


def _with_dictionary(groups: DataFrame, dictionary: DataFrame) -> DataFrame:
    d = dictionary.select("appid", F.col("appname").alias("dict_name"))
    return groups.join(d, "appid", "left")


def app_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each logged (app id, app name) pair is renamed, with its row count."""
    pairs = read_log(spark, data_dir).groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("rows"))
    named = _with_dictionary(pairs, app_dictionary(spark, data_dir))
    return named.select(
        "appid",
        "appname",
        repaired_app_name(F.col("appname"), F.col("dict_name")).alias("repaired_name"),
        "rows",
    )


def app_report_of(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Nine metrics per repaired app name, money divided by 1000."""
    first = metrics_report(log.select("appid", "appname", *METRIC_INPUTS), ["appid", "appname"])
    named = _with_dictionary(first, dictionary).withColumn(
        "appname", repaired_app_name(F.col("appname"), F.col("dict_name"))
    )
    sums = [F.sum(c).cast("long").alias(c) for c in METRIC_COLUMNS[:7]]
    money = [(F.sum(c) / F.lit(1000.0)).alias(c) for c in METRIC_COLUMNS[7:]]
    return named.groupBy("appname").agg(*sums, *money)


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app report, also written as JSON lines to a run folder."""
    report = app_report_of(read_log(spark, data_dir), app_dictionary(spark, data_dir))
    out = f"{run_folder(spark, 'app_report')}/json"
    write_json(report, out)
    schema = "appname string, " + ", ".join(
        f"{c} {'double' if c in ('ad_spend', 'ad_cost') else 'bigint'}" for c in METRIC_COLUMNS
    )
    return spark.read.schema(schema).json(out)


# Default question for sql_over_log: the region counts.
REGION_COUNTS_SQL_TEXT = "SELECT count(*) AS ct, provincename, cityname FROM log GROUP BY provincename, cityname"


def sql_over_log_of(spark: SparkSession, log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Register the typed log as a temporary view and run caller-supplied SQL."""
    log.createOrReplaceTempView(view)
    return spark.sql(sql)


def sql_over_log(spark: SparkSession, data_dir: str, sql: str = REGION_COUNTS_SQL_TEXT) -> DataFrame:
    return sql_over_log_of(spark, read_log(spark, data_dir), sql)


# --- The same results restated in DuckDB SQL, over views named like the tables;
# the test suite compares each job with its statement.

_METRICS = duckdb_parts.metrics_sql()

LOCATION_REPORT_SQL = f"SELECT provincename, cityname, {_METRICS} FROM adlog GROUP BY provincename, cityname"

ALT_LOCATION_REPORT_SQL = (
    f"SELECT provincename, cityname, {duckdb_parts.metrics_sql('processnode >= 3', '1000')} "
    "FROM adlog GROUP BY provincename, cityname"
)

CARRIER_REPORT_SQL = f"SELECT ispname, {duckdb_parts.metrics_sql(money_divisor='1000')} FROM adlog GROUP BY ispname"

FUNNEL_TOTALS_SQL = f"SELECT {_METRICS} FROM adlog"

LOCATION_REPORT_PREVIEW_SQL = (
    f"{LOCATION_REPORT_SQL} ORDER BY provincename NULLS FIRST, cityname NULLS FIRST LIMIT 20"
)

HOURLY_FUNNEL_SQL = f"""
SELECT hour, {_METRICS}
FROM (
    SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN substr(requestdate, 1, 13) END AS hour, *
    FROM adlog
)
GROUP BY hour
"""

CARRIER_REPORT_PREVIEW_SQL = f"{CARRIER_REPORT_SQL} ORDER BY ispname NULLS FIRST LIMIT 20"

REGION_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname FROM adlog GROUP BY provincename, cityname"
)

_REPAIRED = """CASE WHEN p.appname = '其他' THEN coalesce(d.appname, '其它')
                    ELSE coalesce(p.appname, '') END"""

APP_NAME_REPAIR_SQL = f"""
SELECT p.appid, p.appname, {_REPAIRED} AS repaired_name, p.rows
FROM (SELECT appid, appname, CAST(count(*) AS BIGINT) AS rows FROM adlog GROUP BY appid, appname) p
LEFT JOIN {duckdb_parts.strict_dictionary_sql()} d ON p.appid = d.appid
"""

APP_REPORT_SQL = f"""
SELECT repaired AS appname, {duckdb_parts.metrics_sql(money_divisor='1000')}
FROM (
    SELECT p.*, {_REPAIRED} AS repaired
    FROM adlog p LEFT JOIN {duckdb_parts.strict_dictionary_sql()} d ON p.appid = d.appid
)
GROUP BY repaired
"""
