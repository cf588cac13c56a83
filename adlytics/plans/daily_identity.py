"""Device identities kept current day after day, with the changes that each day made.

The lasting store is a table of changes, partitioned by day: an id appears in the
day that first saw it and in every later day that moved it to another component.
Its label as of a day is that of its last change until then. So one table holds
the current labels, those of any earlier day, and what a stored profile has to
follow.

A new day is worked in from its own rows and the stored labels. The ends of its
links are replaced by their current labels, which leaves a small graph: links
within a known component fall away, however many rows give them. Only the
components that this graph joins are then relabelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.functions.times import log_day
from adlytics.operators.graph import connected_components
from adlytics.plans.identity import id_links
from adlytics.session import materialized, run_folder, workspace
from adlytics.sinks.versions import read_versioned, write_version
from adlytics.sources.tables import read_log

LABEL_CHANGES = T.StructType([T.StructField(c, T.StringType()) for c in ("day", "id", "component", "previous")])


def current_labels(changes: DataFrame) -> DataFrame:
    """``(id, component)`` after all of ``changes``."""
    return changes.where("id IS NOT NULL").groupBy("id").agg(F.max_by("component", "day").alias("component"))


def day_changes(spark: SparkSession, links: DataFrame, labels: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component, previous)``: ids that ``links`` add to ``labels`` or move to another component.

    ``links`` has the columns ``src`` and ``dst``. A component's label is its
    smallest id. Raises if the labels don't settle within ``max_rounds``.
    """
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    ends = materialized(ends.join(labels, "id", "left").select("id", "component"), "identities")
    root = F.coalesce("component", "id")
    between = (
        links.join(ends.select(F.col("id").alias("src"), root.alias("a")), "src")
        .join(ends.select(F.col("id").alias("dst"), root.alias("b")), "dst")
        .where("a != b")
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    joined = connected_components(spark, between, max_rounds=max_rounds)
    joined = joined.select(F.col("id").alias("root"), F.col("component").alias("joined"))

    new = ends.where("component IS NULL").join(joined, F.col("id") == F.col("root"), "left")
    new = new.select("id", F.coalesce("joined", "id").alias("component"), F.lit(None).cast("string").alias("previous"))
    moved = labels.join(joined.where("root != joined"), F.col("component") == F.col("root"))
    return new.union(moved.select("id", F.col("joined").alias("component"), F.col("component").alias("previous")))


def update_identities(spark: SparkSession, log: DataFrame, store: str, max_rounds: int = 100) -> DataFrame:
    """Work the days of ``log`` into the label changes at ``store``; return all changes stored.

    A row's day is that of its request time; rows without a real date are left
    out. Days that are already stored are worked in anew, so a second run changes
    nothing and a late row can be added with its whole day. As later days build
    on earlier ones, ``log`` must then hold every stored day after its first, or
    a ValueError is raised. All days are stored in one step: a run that fails
    leaves the store as it was.
    """
    workspace(spark)
    day = F.when(log_day(F.col("requestdate")).isNotNull(), F.substring("requestdate", 1, 10))
    # One row per link and day is all that the log is needed for.
    dated = log.withColumn("day", day).where("day IS NOT NULL")
    links = id_links(dated, keep=["day"]).distinct().checkpoint(eager=True)
    days = sorted(r.day for r in links.select("day").distinct().collect())
    stored = read_versioned(spark, store, LABEL_CHANGES, partitioned=True)
    if stored is None:
        stored = spark.createDataFrame([], LABEL_CHANGES)
    if not days:
        return stored.where("id IS NOT NULL")
    missing = [r.day for r in stored.where(F.col("day") > days[0]).select("day").distinct().collect() if r.day not in days]
    if missing:
        raise ValueError(f"labels of {', '.join(sorted(missing))} build on {days[0]}; work these days in again too")

    before = stored.where(F.col("day") < days[0])
    # A row without an id marks a day as worked in, also where it changed nothing.
    found = spark.createDataFrame([(d, None, None, None) for d in days], LABEL_CHANGES)
    for d in days:
        changed = day_changes(spark, links.where(F.col("day") == d), current_labels(before.union(found)), max_rounds)
        changed = changed.select(F.lit(d).alias("day"), "id", "component", "previous")
        found = found.union(materialized(changed, "identities"))
    write_version(spark, found, store, "day")
    return read_versioned(spark, store, LABEL_CHANGES, partitioned=True).where("id IS NOT NULL")


def identity_label_changes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The ids that each day of the log added or moved to another component.

    ``store`` is the folder of the lasting labels, by default a new one of this run.
    """
    return update_identities(spark, read_log(spark, data_dir), store or f"{run_folder(spark, 'identities')}/labels")
