"""Business areas for geohash cells that the cache misses, filled in while the log streams in.

The state keeps each cell's request row, the one with the smallest coordinates
so far. A batch returns the cells whose request row it changed. They are looked
up in the replies at once and upserted into the cache. If the new request row
has no areas, the cell's earlier answer is withdrawn: it becomes ``''``, a miss.
So the cache depends on the rows that came, not on how they fell into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.operators import geo
from adlytics.session import run_folder, workspace
from adlytics.sinks import keyed_upsert, read_versioned
from adlytics.sources.tables import read_table, table_path
from adlytics.streaming import log_stream


def _known(cache: DataFrame) -> DataFrame:
    return cache.where(F.col("areas").isNotNull() & (F.col("areas") != F.lit("")))


def fill_cache_stream(
    spark: SparkSession, stream: DataFrame, seed: DataFrame, replies: DataFrame, cache_path: str, checkpoint: str
) -> DataFrame:
    """Run until the available input is consumed; returns the cells filled, ``(geohash, areas)``.

    ``seed`` is the cache as it stood before the first run; cells known there are
    never asked for. The cache at ``cache_path`` is current after every batch, and
    calling this again with the same folders goes on where the last run stopped.
    """
    request = F.min(F.struct("lon", "lat_deg", "long", "lat")).alias("request")
    cells = geo.located_rows(stream).groupBy("geohash").agg(request)

    def fill(batch: DataFrame, batch_id: int) -> None:
        changed = batch.join(_known(seed).select("geohash"), "geohash", "left_anti").persist()
        try:
            asked = changed.withColumn("cached_areas", F.lit(None).cast("string"))
            found = changed.select("geohash").join(geo.resolve_missed(asked, replies), "geohash", "left")
            updates = found.select("geohash", F.coalesce("areas", F.lit("")).alias("areas"))
            keyed_upsert(spark, updates, cache_path, ["geohash"], geo.CACHE_SCHEMA, seed=seed)
        finally:
            changed.unpersist()

    (
        cells.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fill)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    cache = read_versioned(spark, cache_path, geo.CACHE_SCHEMA)
    return _known(cache if cache is not None else seed).join(_known(seed).select("geohash"), "geohash", "left_anti")


def all_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replies of both exports; of equal ones those of the later export win."""
    columns = ["reply_id", "req_long", "req_lat", "fetched_at", "body"]
    first = read_table(spark, data_dir, "geocode_replies").select(*columns, F.lit(0).alias("source"))
    return first.unionByName(read_table(spark, data_dir, "geocode_backfill").select(*columns, F.lit(1).alias("source")))


def stream_business_area_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and keep a copy of the business-area cache filled."""
    workspace(spark)
    base = run_folder(spark, "stream_business_area_fill")
    seed = read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")
    stream = log_stream(spark, table_path(data_dir, "adlog"))
    return fill_cache_stream(spark, stream, seed, all_replies(spark, data_dir), f"{base}/geohash_areas", f"{base}/checkpoint")
