"""Per-tagger tag counts over the whole log.

Each job counts how often a tagger emits each tag over every log row. Lookup
taggers count their lookup keys first (app ids, keyword pieces, geohash cells)
and join only those counts to the lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.operators import geo, taggers as tg
from adlytics.plans import duckdb_parts
from adlytics.session import run_folder
from adlytics.sources.tables import read_log, read_table


def _count_single(log: DataFrame, tag: Column) -> DataFrame:
    return (
        log.select(tag.alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def adspace_type_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.adspace_type_tag())


def adspace_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.adspace_name_tag())


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.channel_tag())


def device_os_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.device_os_tag())


def network_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.network_tag())


def carrier_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_single(read_log(spark, data_dir), tg.carrier_tag())


def app_tags_of(log: DataFrame, app_names: DataFrame) -> DataFrame:
    """App tags: the logged name, else the published name of the id, else ``APP其他``.

    One pass: rows are counted per (direct tag, lookup id), only the counted
    lookup ids meet the dictionary, and a final aggregate sums per tag.
    """
    counted = (
        log.select(tg.app_name_tag().alias("direct"), tg.app_lookup_key().alias("appid"))
        .where(F.col("direct").isNotNull() | F.col("appid").isNotNull())
        .groupBy("direct", "appid")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    names = app_names.select("appid", F.col("appname").alias("dict_name"))
    tagged = counted.join(names, "appid", "left").select(
        F.coalesce(F.col("direct"), tg.app_tag_from_dictionary(F.col("dict_name"))).alias("tag"), "weight"
    )
    return tagged.groupBy("tag").agg(F.sum("weight").cast("long").alias("weight"))


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_tags_of(read_log(spark, data_dir), read_table(spark, data_dir, "app_names"))


def keyword_tags_of(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``K`` + each keyword piece of length 3 to 8 that is not a stop word."""
    pieces = log.select(F.explode(tg.keyword_pieces()).alias("word")).where(tg.keyword_length_ok(F.col("word")))
    counted = pieces.groupBy("word").agg(F.count(F.lit(1)).alias("weight"))
    stop = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
    return counted.join(stop, "word", "left_anti").select(tg.keyword_tag(F.col("word")).alias("tag"), "weight")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_tags_of(read_log(spark, data_dir), read_table(spark, data_dir, "stopwords"))


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area tags of located rows: cell row counts times the cell's area names.

    Missed cells are resolved from the geocoding replies (and upserted into a
    cache copy) before tagging.
    """
    log = read_log(spark, data_dir)
    cache = read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")
    replies = read_table(spark, data_dir, "geocode_replies")
    _, areas = geo.fill_cache(spark, log, cache, replies, f"{run_folder(spark, 'geo_cache')}/geohash_areas")
    return (
        areas.select(F.explode(tg.area_tags(F.col("areas"))).alias("tag"), "rows")
        .groupBy("tag")
        .agg(F.sum("rows").cast("long").alias("weight"))
    )


# --- The same results restated in DuckDB SQL (compared with the jobs by the tests)
# Each expression gives a row's single tag (NULL for none); the queries count them.

_NB = duckdb_parts.not_blank_sql

ADSPACE_TYPE_TAG_SQL = (
    "CASE WHEN adspacetype > 0 THEN 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END "
    "|| CAST(adspacetype AS VARCHAR) END"
)
ADSPACE_NAME_TAG_SQL = f"CASE WHEN {_NB('adspacetypename')} THEN 'LN' || adspacetypename END"
CHANNEL_TAG_SQL = "CASE WHEN adplatformproviderid <> 0 THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END"
DEVICE_OS_TAG_SQL = (
    "CASE client WHEN 1 THEN '1Android D00010001' WHEN 2 THEN '2IOS D00010002' "
    "WHEN 3 THEN '3WinPhone D00010001' ELSE 'D00010001' END"
)
NETWORK_TAG_SQL = (
    "CASE WHEN networkmannername = 'WIFI' THEN 'WIFID00020001' WHEN networkmannername = '4G' THEN '4GD00020002' "
    "WHEN networkmannername = '3G' THEN '3GD00020003' WHEN networkmannername = '2G' THEN '2GD00020004' "
    "ELSE 'D00020005' END"
)
CARRIER_TAG_SQL = (
    "CASE WHEN ispname = '移动' THEN '移动D00030001' WHEN ispname = '联通' THEN '联通D00030002' "
    "WHEN ispname = '电信' THEN '电信D00030003' ELSE 'D00030004' END"
)
APP_TAG_SQL = (
    f"CASE WHEN {_NB('a.appname')} THEN 'APP' || a.appname "
    f"WHEN {_NB('a.appid')} THEN 'APP' || CASE WHEN {_NB('n.appname')} THEN n.appname ELSE '其他' END END"
)


def _count_tag_sql(expr: str, source: str = "adlog") -> str:
    return (
        f"SELECT tag, CAST(count(*) AS BIGINT) AS weight FROM (SELECT {expr} AS tag FROM {source}) "
        "WHERE tag IS NOT NULL GROUP BY tag"
    )


ADSPACE_TYPE_TAGS_SQL = _count_tag_sql(ADSPACE_TYPE_TAG_SQL)
ADSPACE_NAME_TAGS_SQL = _count_tag_sql(ADSPACE_NAME_TAG_SQL)
CHANNEL_TAGS_SQL = _count_tag_sql(CHANNEL_TAG_SQL)
DEVICE_OS_TAGS_SQL = _count_tag_sql(DEVICE_OS_TAG_SQL)
NETWORK_TAGS_SQL = _count_tag_sql(NETWORK_TAG_SQL)
CARRIER_TAGS_SQL = _count_tag_sql(CARRIER_TAG_SQL)
APP_TAGS_SQL = _count_tag_sql(APP_TAG_SQL, "adlog a LEFT JOIN app_names n ON a.appid = n.appid")

# Keyword pieces with their UTF-16 length: characters above U+FFFF count twice.
KEYWORD_PIECES_SQL = """
SELECT word FROM (
    SELECT unnest(string_split(keywords, '|')) AS word FROM adlog WHERE keywords IS NOT NULL
)
WHERE length(regexp_replace(word, '[\\x{10000}-\\x{10FFFF}]', '..', 'g')) BETWEEN 3 AND 8
  AND word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
"""

KEYWORD_TAGS_SQL = (
    f"SELECT 'K' || word AS tag, CAST(count(*) AS BIGINT) AS weight FROM ({KEYWORD_PIECES_SQL}) GROUP BY word"
)
