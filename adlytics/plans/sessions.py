"""Jobs over events that belong together: ad sessions, and devices' views of an advertiser.

The log repeats some rows, as events are delivered again after failures. Rows
equal in all columns count once here. They are told apart by two hashes, so a
row moves as a few numbers and not as 85 columns, and a session or device with
very many rows is thinned out by many tasks before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.functions.rows import row_identity
from adlytics.functions.times import log_seconds
from adlytics.layout import LOG_FIELDS
from adlytics.operators.ids import has_any_id, primary_id
from adlytics.sources.tables import read_log

_COLUMNS = [name for name, _ in LOG_FIELDS]


def _effective(mode: int) -> Column:
    return (F.col("iseffective") == 1) & (F.col("requestmode") == mode)


def _spend() -> Column:
    """What a won and billed event cost; NULL for others."""
    return F.when((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1), F.col("winprice"))


def _count(flag: str) -> Column:
    return F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("long")


def delivered_once(log: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` of the log's rows, those of repeated rows once."""
    named = [c.alias(name) for name, c in columns.items()]
    return log.select(*row_identity(_COLUMNS), *named).distinct().select(*columns)


def session_outcomes_of(log: DataFrame) -> DataFrame:
    """One row per session: its requests, impressions, clicks, spend and the seconds from first impression to first click.

    ``seconds_to_click`` is negative where the click has the earlier time, and
    NULL where either has none.
    """
    seconds = log_seconds(F.col("requestdate"))
    events = delivered_once(
        log,
        sessionid=F.col("sessionid"),
        request=F.col("requestmode") == 1,
        impression=_effective(2),
        click=_effective(3),
        spend=_spend(),
        seconds=F.when(_effective(2) | _effective(3), seconds),
    )
    first = lambda flag: F.min(F.when(F.col(flag), F.col("seconds")))
    return events.groupBy("sessionid").agg(
        _count("request").alias("requests"),
        _count("impression").alias("impressions"),
        _count("click").alias("clicks"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("ad_spend"),
        (first("click") - first("impression")).alias("seconds_to_click"),
    )


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each ad session."""
    return session_outcomes_of(read_log(spark, data_dir))


def advertiser_frequency_of(log: DataFrame) -> DataFrame:
    """Per advertiser and number of views: the devices with so many, their clicks and what they cost."""
    events = delivered_once(
        log.where(has_any_id()),
        advertisersid=F.col("advertisersid"),
        device=primary_id(),
        view=_effective(2),
        click=_effective(3),
        spend=_spend(),
    )
    devices = events.where(F.col("device").isNotNull()).groupBy("advertisersid", "device").agg(
        _count("view").alias("views"), _count("click").alias("clicks"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")
    )
    return devices.where(F.col("views") > 0).groupBy("advertisersid", "views").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("clicks").cast("long").alias("clicks"), F.sum("spend").alias("ad_spend")
    )


def advertiser_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often devices saw each advertiser's ads, for setting frequency caps."""
    return advertiser_frequency_of(read_log(spark, data_dir))


# --- The same results restated in DuckDB SQL (compared with the jobs by the tests)

_ONCE = "(SELECT DISTINCT * FROM adlog)"
_SPEND = "coalesce(sum(winprice) FILTER (iseffective = 1 AND isbilling = 1 AND iswin = 1), 0.0)"
_SECONDS = r"""CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN CAST(epoch(try_cast(replace(requestdate, 'T', ' ') AS TIMESTAMP)) AS BIGINT) END"""

SESSION_OUTCOMES_SQL = f"""
SELECT sessionid,
    count(*) FILTER (requestmode = 1) AS requests,
    count(*) FILTER (iseffective = 1 AND requestmode = 2) AS impressions,
    count(*) FILTER (iseffective = 1 AND requestmode = 3) AS clicks,
    {_SPEND} AS ad_spend,
    min({_SECONDS}) FILTER (iseffective = 1 AND requestmode = 3)
        - min({_SECONDS}) FILTER (iseffective = 1 AND requestmode = 2) AS seconds_to_click
FROM {_ONCE} GROUP BY sessionid
"""
