"""Geo jobs: located rows, geohash cells, business-area cache lookup and fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.operators import geo
from adlytics.session import run_folder
from adlytics.sources.tables import read_log, read_table


def geo_box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows inside the service box, with their parsed coordinates."""
    located = geo.located_rows(read_log(spark, data_dir), keep=["sessionid"])
    return located.select("sessionid", "lon", F.col("lat_deg").alias("lat"))


def geohash_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box rows per 8-character geohash cell."""
    return geo.cell_counts(read_log(spark, data_dir)).select("geohash", "rows")


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")


def cell_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every touched cell with its cached areas; NULL marks a miss."""
    cells = geo.cell_counts(read_log(spark, data_dir))
    return geo.cell_lookup(cells, _cache(spark, data_dir)).select("geohash", "rows", "cached_areas")


def geo_cache_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve missed cells from the geocoding replies; upsert them into a cache copy."""
    cache_path = f"{run_folder(spark, 'geo_cache')}/geohash_areas"
    filled, _ = geo.fill_cache(
        spark,
        read_log(spark, data_dir),
        _cache(spark, data_dir),
        read_table(spark, data_dir, "geocode_replies"),
        cache_path,
    )
    return filled.select("geohash", "areas")


def cell_tag_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touched cell: its in-box rows and the areas it tags with.

    The areas are the cached value when it is not blank, else the value
    resolved from the geocoding replies (which is upserted into a cache copy);
    cells with neither are left out. This is what business-area tagging uses,
    one row per cell instead of one per tag.
    """
    _, areas = geo.fill_cache(
        spark,
        read_log(spark, data_dir),
        _cache(spark, data_dir),
        read_table(spark, data_dir, "geocode_replies"),
        f"{run_folder(spark, 'geo_cache')}/geohash_areas",
    )
    return areas.select("geohash", "rows", "areas")
