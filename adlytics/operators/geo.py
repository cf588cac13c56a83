"""Geo enrichment: log rows to geohash cells, cached business areas and cache fill.

The cache maps an 8-character geohash cell to comma-joined business-area
names. A cell missing from it (NULL or '') is resolved once per run, from the
reply to the cell's request coordinates, and the names are written back. Work
is done per cell, never per row: rows are counted per cell first, so a venue
shared by millions of events is one record in every join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.functions import geocode as G
from adlytics.functions.geohash import in_box
from adlytics.functions.text import not_blank
from adlytics.operators.taggers import coordinates, with_located_cell
from adlytics.session import workspace
from adlytics.sinks import keyed_upsert

CACHE_SCHEMA = T.StructType([T.StructField("geohash", T.StringType()), T.StructField("areas", T.StringType())])


def located_rows(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows inside the service box with parsed ``lon``/``lat`` and their ``geohash``."""
    keep = list(keep or [])
    located = coordinates(log.select(*keep, "long", "lat")).where(
        in_box(F.col("lon"), F.col("lat_deg"))
    )
    return with_located_cell(located)


def cell_counts(log: DataFrame) -> DataFrame:
    """``(geohash, rows, request)``: in-box rows per cell and the cell's request row.

    The request row is the one with the smallest parsed long, then lat, then
    long text, then lat text. Rows are first counted per coordinates, by hash,
    so that only distinct coordinates are sorted.
    """
    places = located_rows(log).groupBy("geohash", "lon", "lat_deg", "long", "lat").agg(F.count(F.lit(1)).alias("n"))
    return places.groupBy("geohash").agg(
        F.sum("n").alias("rows"),
        F.min(F.struct(F.col("lon"), F.col("lat_deg"), F.col("long"), F.col("lat"))).alias("request"),
    )


def cell_lookup(cells: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach ``cached_areas``: the cache value when it is neither NULL nor '', else NULL."""
    cached = cache.select("geohash", F.col("areas").alias("cached"))
    return cells.join(cached, "geohash", "left").withColumn(
        "cached_areas",
        F.when(F.col("cached").isNotNull() & (F.col("cached") != F.lit("")), F.col("cached")),
    ).drop("cached")


def resolve_missed(lookup: DataFrame, replies: DataFrame) -> DataFrame:
    """``(geohash, areas)`` for missed cells whose latest reply names some area.

    Replies are matched on the exact request texts. Among several fetches of
    the same coordinates the latest ``fetched_at`` wins, then the largest
    ``reply_id``, then the largest ``source`` where replies of several exports
    have that column. Only the chosen reply's body is parsed.
    """
    missed = missed_requests(lookup)
    order = [c for c in ("fetched_at", "reply_id", "source") if c in replies.columns]
    matched = replies.select(*order, "req_long", "req_lat", "body").join(missed, ["req_long", "req_lat"], "inner")
    chosen = matched.groupBy("geohash").agg(F.max_by(F.col("body"), F.struct(*order)).alias("body"))
    v = G.parse_body(F.col("body"))
    return (
        chosen.select("geohash", v.alias("v"))
        .where(F.col("v").isNotNull())
        .select("geohash", G.business_areas(F.col("v")).alias("areas"))
        .where(F.col("areas") != F.lit(""))
    )


def missed_requests(lookup: DataFrame) -> DataFrame:
    """``(geohash, req_long, req_lat)``: one request per missed cell."""
    return lookup.where(F.col("cached_areas").isNull()).select(
        "geohash",
        F.col("request.long").alias("req_long"),
        F.col("request.lat").alias("req_lat"),
    )


def resolve_missed_with(lookup: DataFrame, resolver: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``(geohash, areas)`` for missed cells, from a caller-supplied resolver.

    ``resolver`` receives pandas batches of ``(geohash, req_long, req_lat)``
    (one row per missed cell, never per log row) and returns ``(geohash,
    areas)``; it may call an external service, reusing one connection per
    batch. Empty results are dropped, so those cells are retried next run.
    """

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = resolver(pdf[["geohash", "req_long", "req_lat"]])
            yield out[["geohash", "areas"]]

    resolved = missed_requests(lookup).mapInPandas(batches, "geohash string, areas string")
    return resolved.where(F.col("areas").isNotNull() & (F.col("areas") != F.lit("")))


def cell_areas(lookup: DataFrame, filled: DataFrame) -> DataFrame:
    """``(geohash, rows, areas)``: the cached value when not blank, else the filled one."""
    return (
        lookup.select("geohash", "rows", "cached_areas")
        .join(filled.select("geohash", F.col("areas").alias("filled")), "geohash", "left")
        .select(
            "geohash",
            "rows",
            F.when(not_blank(F.col("cached_areas")), F.col("cached_areas"))
            .otherwise(F.col("filled"))
            .alias("areas"),
        )
        .where(F.col("areas").isNotNull())
    )


def fill_cache(
    spark: SparkSession,
    log: DataFrame,
    cache: DataFrame,
    replies: DataFrame | None,
    cache_path: str | None = None,
    resolver: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Resolve the cells the cache misses and upsert them into ``cache_path``.

    Misses are resolved from the ``replies`` table, or by ``resolver`` when
    one is given (see ``resolve_missed_with``).

    Returns ``(filled, areas)``: the newly resolved cells, and the areas of
    every touched cell for tagging. ``filled`` is materialized (written to the
    cache, or checkpointed) before anything tags with it, so a retried task
    can never see a different resolution.
    """
    workspace(spark)
    lookup = cell_lookup(cell_counts(log), cache).checkpoint(eager=True)
    if resolver is not None:
        filled = resolve_missed_with(lookup, resolver).checkpoint(eager=True)
    else:
        filled = resolve_missed(lookup, replies).checkpoint(eager=True)
    if cache_path is not None:
        keyed_upsert(spark, filled, cache_path, ["geohash"], CACHE_SCHEMA, seed=cache)
    return filled, cell_areas(lookup, filled)
