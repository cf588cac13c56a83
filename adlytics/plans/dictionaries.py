"""Lookup tables: the app dictionary file, the published app names, the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.plans import duckdb_parts
from adlytics.session import run_folder
from adlytics.sinks import keyed_upsert
from adlytics.sources.app_dict import parse_app_dict
from adlytics.sources.tables import read_table

APP_NAMES_SCHEMA = T.StructType(
    [T.StructField("appid", T.StringType()), T.StructField("appname", T.StringType())]
)


def app_dict_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id; trailing empty fields removed, six fields needed."""
    return parse_app_dict(read_table(spark, data_dir, "appdict_lines"), strict=True)


def app_dict_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id; all fields kept, five needed."""
    return parse_app_dict(read_table(spark, data_dir, "appdict_lines"), strict=False)


def publish_app_dict(spark: SparkSession, parsed: DataFrame, table_path: str, seed: DataFrame | None = None) -> DataFrame:
    """Upsert parsed (appid, appname) rows into the published table at ``table_path``.

    New ids are added, known ids take the new name (even a blank one) and all
    other ids keep their row. An empty input leaves the table as it was.
    """
    return keyed_upsert(spark, parsed, table_path, ["appid"], APP_NAMES_SCHEMA, seed=seed)


def app_dict_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the strictly parsed dictionary over a copy of the app-name table."""
    published = read_table(spark, data_dir, "app_names").select("appid", "appname")
    target = f"{run_folder(spark, 'app_names')}/app_names"
    return publish_app_dict(spark, app_dict_strict(spark, data_dir), target, seed=published)


def stop_words_of(words: DataFrame) -> DataFrame:
    """Distinct stop words, untrimmed and case-sensitive; NULL rows left out."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """``word``, one per line of the text files at ``path``, untrimmed."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_words_of(read_table(spark, data_dir, "stopwords"))


# --- The same results restated in DuckDB SQL (compared with the jobs by the tests)

APP_DICT_STRICT_SQL = f"SELECT appid, appname FROM {duckdb_parts.strict_dictionary_sql()}"

APP_DICT_LENIENT_SQL = """
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM appdict_lines)
WHERE len(f) >= 5
GROUP BY f[5]
"""

APP_DICT_PUBLISH_SQL = f"""
SELECT appid, appname FROM {duckdb_parts.strict_dictionary_sql()}
UNION ALL
SELECT appid, appname FROM app_names
WHERE appid NOT IN (SELECT appid FROM {duckdb_parts.strict_dictionary_sql()} WHERE appid IS NOT NULL)
"""

STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL"
