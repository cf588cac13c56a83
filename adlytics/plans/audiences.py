"""Audiences from tag profiles: stored ones read back day by day, and devices that resemble those that clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlytics.functions.text import split_all
from adlytics.operators.ids import has_any_id, primary_id
from adlytics.plans.profiles import build_profiles
from adlytics.session import run_folder, workspace
from adlytics.sources.tables import read_log, read_table


def read_profiles(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sound, malformed)`` stored profiles.

    ``sound`` has one row per tag and weight that a profile lists: ``(user_id,
    day, tag, weight)``. A profile is malformed when its pieces don't pair up or
    a weight isn't a whole number of up to 18 digits; its row is returned as it
    is. NULL and ``''`` are sound and list nothing.
    """
    pieces = F.when(F.col("tags") != "", split_all(F.col("tags"), ",")).otherwise(F.array().cast("array<string>"))
    parsed = store.withColumn("pieces", pieces)
    at = lambda index: F.element_at("pieces", index.cast("int"))
    numbers = F.sequence(F.lit(1), F.expr("size(pieces) div 2").cast("int"))
    pairs = F.when(F.size("pieces") > 1, F.transform(numbers, lambda k: F.struct(at(k * 2 - 1).alias("tag"), at(k * 2).alias("weight"))))
    parsed = parsed.withColumn("pairs", F.coalesce(pairs, F.array().cast("array<struct<tag:string,weight:string>>")))
    sound = (F.size("pieces") % 2 == 0) & F.forall("pairs", lambda p: p["weight"].rlike(r"^[0-9]{1,18}\z"))
    listed = parsed.where(sound).select("user_id", "day", F.inline("pairs"))
    return listed.withColumn("weight", F.col("weight").cast("long")), parsed.where(~sound).select(*store.columns)


def tag_audience_history_of(store: DataFrame) -> DataFrame:
    """Per stored day and tag: its users, its total weight, and its users on the stored day before."""
    listed, _ = read_profiles(store)
    # A tag repeated in a profile is one user with all its weights.
    users = listed.groupBy("day", "tag", "user_id").agg(F.sum("weight").alias("weight"))
    audiences = users.groupBy("day", "tag").agg(F.count("user_id").alias("users"), F.sum("weight").alias("total_weight"))
    workspace(store.sparkSession)
    audiences = audiences.checkpoint(eager=True)
    # There is one row per day here.
    days = store.select("day").distinct().withColumn("previous_day", F.lag("day").over(Window.orderBy("day")))
    before = audiences.select(F.col("day").alias("previous_day"), "tag", F.col("users").alias("earlier"))
    return (
        audiences.join(days, "day")
        .join(before, ["previous_day", "tag"], "left")
        .select(
            "day", "tag", "users", "total_weight",
            F.when(F.col("previous_day").isNotNull(), F.coalesce("earlier", F.lit(0).cast("long"))).alias("previous_users"),
        )
    )


def tag_audience_history(spark: SparkSession, data_dir: str, malformed: str | None = None) -> DataFrame:
    """Follow each tag's audience through the stored days; malformed profiles are written to the folder ``malformed``."""
    store = read_table(spark, data_dir, "tag_store").select("user_id", "day", "tags")
    _, aside = read_profiles(store)
    aside.write.parquet(malformed or f"{run_folder(spark, 'malformed_profiles')}/tag_store")
    return tag_audience_history_of(store)


def clickers(log: DataFrame) -> DataFrame:
    """``user_id`` of every device with an effective click."""
    clicks = log.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1)).where(has_any_id())
    return clicks.select(primary_id().alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def lookalikes(profile: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_id, score)``: how closely each profile outside ``seeds`` resembles those of ``seeds`` taken together.

    ``profile`` is ``(user_id, tag, weight)``. Weights are multiplied by
    ``ln(users / users with the tag)``, so rare tags count most. The score is the
    cosine with the sum of the seeds' profiles, and 0 where either is empty.
    Users are compared with that sum alone, never with each other.
    """
    workspace(profile.sparkSession)
    profile = profile.checkpoint(eager=True)
    users = profile.select("user_id").distinct().count()
    rarity = F.log(F.lit(float(max(users, 1))) / F.count("user_id"))
    known = seeds.select("user_id", F.lit(True).alias("seed"))
    marked = profile.join(known, "user_id", "left").withColumn("seed", F.col("seed").isNotNull())
    tags = marked.groupBy("tag").agg(
        rarity.alias("rarity"), F.sum(F.when(F.col("seed"), F.col("weight")).otherwise(0)).alias("seed_weight")
    )
    tags = tags.withColumn("wanted", F.col("seed_weight") * F.col("rarity")).checkpoint(eager=True)
    length = tags.agg(F.sqrt(F.sum(F.col("wanted") * F.col("wanted")))).first()[0] or 0.0
    value = F.col("weight") * F.col("rarity")
    scored = marked.where(~F.col("seed")).join(tags, "tag").groupBy("user_id").agg(
        F.sum(value * F.col("wanted")).alias("shared"), (F.sqrt(F.sum(value * value)) * F.lit(length)).alias("lengths")
    )
    score = F.when(F.col("lengths") > 0, F.least(F.col("shared") / F.col("lengths"), F.lit(1.0))).otherwise(0.0)
    return scored.select("user_id", score.alias("score"))


def lookalike_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that haven't clicked, scored by their resemblance to those that have."""
    return lookalikes(build_profiles(spark, data_dir), clickers(read_log(spark, data_dir)))
