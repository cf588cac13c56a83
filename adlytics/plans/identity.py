"""Device identity jobs: id presence, primary ids, the id graph and its components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.operators.graph import connected_components
from adlytics.operators.ids import has_any_id, has_usable_id, with_ids
from adlytics.layout import DEVICE_ID_COLUMNS
from adlytics.plans import duckdb_parts
from adlytics.sources.tables import read_log

LARGEST_COMPONENTS = 20


def rows_with_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any id (not NULL, not '') and rows with a usable (non-blank) id."""
    log = read_log(spark, data_dir)
    return log.agg(
        F.sum(F.when(has_any_id(), 1).otherwise(0)).cast("long").alias("rows_with_id"),
        F.sum(F.when(has_usable_id(), 1).otherwise(0)).cast("long").alias("rows_with_primary"),
    )


def primary_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per primary id; rows without a usable id are left out."""
    rows = with_ids(read_log(spark, data_dir))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))


def device_id_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefixed id of each row with ids, in priority order."""
    return with_ids(read_log(spark, data_dir), extra=["sessionid"]).select("sessionid", "ids")


def id_links(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One link per row and id: from the row's primary id to each of its ids, with the columns ``keep``."""
    return with_ids(log, extra=list(keep)).select(*keep, F.col("user_id").alias("src"), F.explode("ids").alias("dst"))


def identity_edges_of(log: DataFrame) -> DataFrame:
    return id_links(log).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edge_count"))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (primary id, id) links with the number of rows giving each."""
    return identity_edges_of(read_log(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id with the number of rows listing it and the number it heads."""
    rows = with_ids(read_log(spark, data_dir)).select(F.posexplode("ids").alias("pos", "id"))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("pos") == 0, 1).otherwise(0)).cast("long").alias("head_rows"),
    )


def identity_components_of(spark: SparkSession, log: DataFrame) -> DataFrame:
    """``(id, component)``: every id labelled with the smallest id of its connected set."""
    return connected_components(spark, id_links(log), src="src", dst="dst")


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_components_of(spark, read_log(spark, data_dir))


def members_of(components: DataFrame) -> DataFrame:
    """One row per component: its size and its ids in ascending code-point order."""
    return components.groupBy("component").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list("id")).alias("members"),
    )


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_of(identity_components(spark, data_dir))


def largest_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest components: placeholder ids that merge devices stand out."""
    sizes = identity_components(spark, data_dir).groupBy("component").agg(F.count(F.lit(1)).alias("member_count"))
    return sizes.orderBy(F.col("member_count").desc(), F.col("component").asc()).limit(LARGEST_COMPONENTS)


# --- The same results restated in DuckDB SQL (compared with the jobs by the tests)

_ROW_IDS = f"(SELECT sessionid, {duckdb_parts.IDS_LIST_SQL} AS ids FROM adlog)"

ROWS_WITH_DEVICE_ID_SQL = (
    "SELECT CAST(sum(CASE WHEN "
    + " OR ".join(f"coalesce({c}, '') <> ''" for c, _ in DEVICE_ID_COLUMNS)
    + " THEN 1 ELSE 0 END) AS BIGINT) AS rows_with_id, CAST(sum(CASE WHEN "
    + " OR ".join(duckdb_parts.not_blank_sql(c) for c, _ in DEVICE_ID_COLUMNS)
    + " THEN 1 ELSE 0 END) AS BIGINT) AS rows_with_primary FROM adlog"
)

PRIMARY_ID_COUNTS_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {duckdb_parts.PRIMARY_ID_SQL} AS user_id FROM adlog)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

DEVICE_ID_ARRAYS_SQL = f"SELECT sessionid, ids FROM {_ROW_IDS} WHERE len(ids) > 0"

IDENTITY_EDGES_SQL = f"""
SELECT src, dst, CAST(count(*) AS BIGINT) AS edge_count
FROM (SELECT ids[1] AS src, unnest(ids) AS dst FROM {_ROW_IDS} WHERE len(ids) > 0)
GROUP BY src, dst
"""

IDENTITY_VERTICES_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS records, CAST(sum(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS BIGINT) AS head_rows
FROM (SELECT unnest(ids) AS id, unnest(range(1, len(ids) + 1)) AS pos FROM {_ROW_IDS} WHERE len(ids) > 0)
GROUP BY id
"""

IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT ids[1] AS a, unnest(ids) AS b FROM {_ROW_IDS} WHERE len(ids) > 0
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), walk(id, reached) AS (
    SELECT a, a FROM edges
    UNION
    SELECT w.id, e.b FROM walk w JOIN edges e ON w.reached = e.a
)
SELECT id, min(reached) AS component FROM walk GROUP BY id
"""

COMPONENT_MEMBERS_SQL = f"""
SELECT component, CAST(count(*) AS BIGINT) AS member_count, list_sort(list(id)) AS members
FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY component
"""

LARGEST_IDENTITY_COMPONENTS_SQL = f"""
SELECT component, CAST(count(*) AS BIGINT) AS member_count
FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY component
ORDER BY member_count DESC, component ASC LIMIT 20
"""
