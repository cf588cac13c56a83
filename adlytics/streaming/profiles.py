"""Streaming device profiles that keep the day's profile store current.

Rows stream in; each emits tag records as in the batch profile job. The three
lookups (app dictionary, stop list, cell areas) are folded into one static
table keyed by (kind, key) and joined stream-static, so every record turns
into finished tags before the stateful count per (user, tag). In each
micro-batch the updated counts (cumulative, from the state store) are upserted
into the long profile table, and the touched users' full profiles are
re-serialized into the store for the day.

Business-area cells are resolved against the cache before the stream starts,
from a snapshot of the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.operators import geo, taggers as tg
from adlytics.operators.ids import with_ids
from adlytics.plans.profiles import PROFILE_DAY, TAG_INPUTS, serialize
from adlytics.session import run_folder, workspace
from adlytics.sinks import keyed_upsert, read_versioned, upsert_day_partition
from adlytics.sources.tables import read_log, read_table, table_path
from adlytics.streaming import log_stream

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("weight", T.LongType()),
    ]
)


def tag_lookup(app_names: DataFrame, stop_words: DataFrame, cell_areas: DataFrame) -> DataFrame:
    """``(kind, key, hit, tags)``: what each looked-up record turns into."""
    apps = app_names.select(
        F.lit(tg.KIND_APP).alias("kind"),
        F.col("appid").alias("key"),
        F.lit(True).alias("hit"),
        F.array(tg.app_tag_from_dictionary(F.col("appname"))).alias("tags"),
    )
    stops = (
        stop_words.select("word")
        .where(F.col("word").isNotNull())
        .distinct()
        .select(
            F.lit(tg.KIND_WORD).alias("kind"),
            F.col("word").alias("key"),
            F.lit(True).alias("hit"),
            tg.empty_tags().alias("tags"),
        )
    )
    cells = cell_areas.select(
        F.lit(tg.KIND_CELL).alias("kind"),
        F.col("geohash").alias("key"),
        F.lit(True).alias("hit"),
        tg.area_tags(F.col("areas")).alias("tags"),
    )
    return apps.unionByName(stops).unionByName(cells)


def _finished_tags() -> F.Column:
    kind, key, hit, tags = F.col("kind"), F.col("key"), F.coalesce(F.col("hit"), F.lit(False)), F.col("tags")
    return (
        F.when(kind == tg.KIND_TAG, F.array(key))
        .when(kind == tg.KIND_APP, F.when(hit, tags).otherwise(F.array(tg.app_tag_from_dictionary(F.lit(None)))))
        .when(kind == tg.KIND_WORD, F.when(hit, tg.empty_tags()).otherwise(F.array(tg.keyword_tag(key))))
        .when(kind == tg.KIND_CELL, F.coalesce(tags, tg.empty_tags()))
        .otherwise(tg.empty_tags())
    )


def profile_tag_stream(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(user_id, tag)`` for every tag emitted by the streamed rows."""
    rows = with_ids(stream, extra=TAG_INPUTS + ["long", "lat"])
    rows = tg.with_located_cell(tg.coordinates(rows))
    records = rows.select("user_id", F.inline(tg.tag_records(with_geo=True))).where(
        tg.keep_record(F.col("kind"), F.col("key"))
    )
    joined = records.join(lookup, ["kind", "key"], "left")
    return joined.select("user_id", F.explode(_finished_tags()).alias("tag"))


def run_profile_stream(
    spark: SparkSession,
    stream: DataFrame,
    lookup: DataFrame,
    profile_path: str,
    store_path: str,
    checkpoint: str,
    day: str = PROFILE_DAY,
    store_seed: DataFrame | None = None,
) -> DataFrame:
    """Run the profile stream until the available input is consumed; return the profiles."""
    counts = profile_tag_stream(stream, lookup).groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("weight"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; persisting it keeps the stateful plan
        # from running twice in one micro-batch.
        changed = batch.select("user_id", "tag", F.col("weight").cast("long").alias("weight")).persist()
        try:
            profiles = keyed_upsert(spark, changed, profile_path, ["user_id", "tag"], PROFILE_SCHEMA)
            touched = changed.select("user_id").distinct()
            current = profiles.join(touched, "user_id", "left_semi")
            upsert_day_partition(spark, serialize(current), store_path, day, seed=store_seed)
        finally:
            changed.unpersist()

    (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    stored = read_versioned(spark, profile_path, PROFILE_SCHEMA)
    return stored if stored is not None else spark.createDataFrame([], PROFILE_SCHEMA)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into device profiles, keeping a copy of the profile store current."""
    workspace(spark)
    base = run_folder(spark, "stream_user_profiles")
    cache = read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")
    replies = read_table(spark, data_dir, "geocode_replies")
    _, areas = geo.fill_cache(spark, read_log(spark, data_dir), cache, replies, f"{base}/geohash_areas")
    lookup = tag_lookup(
        read_table(spark, data_dir, "app_names").select("appid", "appname"),
        read_table(spark, data_dir, "stopwords").select("word"),
        areas.select("geohash", "areas"),
    ).checkpoint(eager=True)
    seed = read_table(spark, data_dir, "tag_store").select("user_id", "tags", "day")
    return run_profile_stream(
        spark,
        log_stream(spark, table_path(data_dir, "adlog")),
        lookup,
        f"{base}/profiles",
        f"{base}/tag_store",
        f"{base}/checkpoint",
        store_seed=seed,
    )
