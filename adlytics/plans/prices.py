"""Price levels at which bids cleared, as exact percentiles of the prices paid.

Prices are counted first, and the distinct ones are sorted across tasks. A
group's price levels then follow from running sums within each part of the
sorted table and the sums of the parts before it. So no task holds all prices
of a group, however many bids it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlytics.session import workspace
from adlytics.sources.tables import read_log

KEYS = ["adplatformproviderid", "adspacetype"]
LEVELS = (10, 50, 90)


def exact_percentiles(values: DataFrame, keys: list[str], value: str, percents: tuple[int, ...]) -> DataFrame:
    """``keys`` and ``p<percent>``: the smallest value that at least so many percent of the group's values don't exceed.

    Each level is a value that occurs. NaN counts as larger than any number;
    NULLs are left out. ``keys`` must not be NULL.
    """
    workspace(values.sparkSession)
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that the parts stay as they are.
    parted = counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    sums = parted.groupBy(*keys, "part").agg(F.sum("n").alias("held"))
    whole = Window.partitionBy(*keys)
    sums = sums.select(
        *keys, "part", F.sum("held").over(whole).alias("total"), (F.sum("held").over(whole.orderBy("part")) - F.col("held")).alias("before")
    )
    running = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    placed = parted.withColumn("upto", running).join(sums, [*keys, "part"]).withColumn("upto", F.col("upto") + F.col("before"))
    levels = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("value"))).alias(f"p{p}") for p in percents]
    return placed.groupBy(*keys).agg(*levels)


def clearing_price_levels_of(log: DataFrame) -> DataFrame:
    bids = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1))
    won = F.col("iswin") == 1
    totals = bids.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("bids"), F.sum(F.when(won, 1).otherwise(0)).cast("long").alias("won_bids"))
    levels = exact_percentiles(bids.where(won).select(*KEYS, "winprice"), KEYS, "winprice", LEVELS)
    return totals.join(levels, KEYS, "left").select(
        *KEYS, "bids", "won_bids", (F.col("won_bids") / F.col("bids")).alias("win_rate"), *[F.col(f"p{p}").alias(f"price_p{p}") for p in LEVELS]
    )


def clearing_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and ad-space type: bids, the share won, and the prices that 10, 50 and 90 % of the won ones didn't exceed."""
    return clearing_price_levels_of(read_log(spark, data_dir))


# Restated in DuckDB SQL for the tests.
CLEARING_PRICE_LEVELS_SQL = """
SELECT adplatformproviderid, adspacetype, count(*) AS bids, count(*) FILTER (iswin = 1) AS won_bids,
    count(*) FILTER (iswin = 1) / count(*) AS win_rate,
    quantile_disc(winprice, 0.1) FILTER (iswin = 1) AS price_p10,
    quantile_disc(winprice, 0.5) FILTER (iswin = 1) AS price_p50,
    quantile_disc(winprice, 0.9) FILTER (iswin = 1) AS price_p90
FROM adlog WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1
GROUP BY adplatformproviderid, adspacetype
"""
