"""Jobs over reverse-geocoding replies: validation, business areas, POI counts.

Replies are parsed once per row into a Variant; all counts are per reply
projections except the type count, which is one exploded aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.functions import geocode as G
from adlytics.session import run_folder
from adlytics.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = read_table(spark, data_dir, "geocode_replies")
    return replies.select("reply_id", "req_long", "req_lat", "body", G.parse_body(F.col("body")).alias("v"))


def _ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where(G.reply_ok(F.col("v")))


def geocode_ok_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies with a success status and POI data; malformed bodies are set aside."""
    parsed = _parsed(spark, data_dir)
    quarantine = f"{run_folder(spark, 'geocode_invalid')}/replies"
    parsed.where(F.col("v").isNull()).select("reply_id", "req_long", "req_lat", "body").write.mode(
        "errorifexists"
    ).parquet(quarantine)
    return parsed.where(G.reply_ok(F.col("v"))).select(
        "reply_id",
        "req_long",
        "req_lat",
        F.size(G.poi_objects(F.col("v"))).cast("int").alias("poi_objects"),
    )


def geocode_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined business-area names of every reply with valid JSON."""
    return (
        _parsed(spark, data_dir)
        .where(F.col("v").isNotNull())
        .select("reply_id", G.business_areas(F.col("v")).alias("areas"))
    )


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ok reply with POI objects: the first POI's area and the number of POIs."""
    return (
        _ok(spark, data_dir)
        .select("reply_id", G.first_poi_area(F.col("v")).alias("businessarea"),
                F.size(G.poi_objects(F.col("v"))).cast("int").alias("poi_count"))
        .where(F.col("poi_count") > 0)
    )


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each POI type token over all ok replies."""
    pieces = _ok(spark, data_dir).select(F.explode(G.poi_type_pieces(F.col("v"))).alias("piece"))
    return pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("ct")).select(
        F.concat(F.lit("Type->"), F.col("piece")).alias("type_tag"), "ct"
    )
