"""Devices behind the ids of the log, without the ids that strangers share.

A placeholder such as an all-zero id stands on the rows of many devices and
would join them all into one component. Such an id gives itself away by the
number of different ids of one kind that it appears with: a device has one or
few of each kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.operators.graph import connected_components
from adlytics.operators.ids import with_ids
from adlytics.session import workspace
from adlytics.sources.tables import read_log

MOST_PARTNERS = 10


def _kind(id: str) -> F.Column:
    return F.substring_index(F.col(id), ":", 1)


def id_partners(id_rows: DataFrame) -> DataFrame:
    """``(id, partners)``: the most different ids of one other kind that rows of ``ids`` show with each id.

    A pair of ids counts once, however many rows have it, so the rows of a
    placeholder are thinned out by every task before they meet.
    """
    each = id_rows.select("ids", F.explode("ids").alias("id"))
    pairs = each.select("id", F.explode("ids").alias("other")).where((F.col("id") == F.col("other")) | (_kind("id") != _kind("other")))
    # The pair of an id with itself keeps ids that always stand alone.
    other = F.when(F.col("id") != F.col("other"), F.lit(1)).otherwise(0)
    by_kind = pairs.distinct().groupBy("id", _kind("other").alias("kind")).agg(F.sum(other).alias("n"))
    return by_kind.groupBy("id").agg(F.max("n").cast("long").alias("partners"))


def device_groups_of(spark: SparkSession, log: DataFrame, most_partners: int = MOST_PARTNERS, max_rounds: int = 100) -> DataFrame:
    """``(id, partners, device)`` of every id in the log.

    Ids with more than ``most_partners`` partners are shared and have no device.
    The others are labelled with the smallest id that links lead to, as if shared
    ids were blank on every row. Raises if the labels don't settle within
    ``max_rounds``.
    """
    workspace(spark)
    id_rows = with_ids(log).select("ids").distinct().withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    partners = id_partners(id_rows).checkpoint(eager=True)
    own = partners.where(F.col("partners") <= most_partners).select("id")

    # A row has at most one id of each kind, so its ids fit one array.
    left = id_rows.select("row", F.posexplode("ids").alias("pos", "id")).join(own, "id")
    left = left.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("left"))
    links = left.select(F.col("left")[0]["id"].alias("src"), F.explode("left.id").alias("dst"))
    devices = connected_components(spark, links, max_rounds=max_rounds).withColumnRenamed("component", "device")
    return partners.join(devices, "id", "left").select("id", "partners", "device")


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the log's ids by device, and find the ids that many devices share."""
    return device_groups_of(spark, read_log(spark, data_dir))
