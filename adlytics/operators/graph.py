"""Connected components of an undirected graph as an iterated DataFrame job.

The algorithm alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
``groupBy(min)`` and one join, so a round costs a few shuffles of the edge
list, and the number of rounds grows with the logarithm of the graph size, not
its diameter (a 1,000-vertex chain converges in a handful of rounds). No
neighbour list is ever collected, so a hub vertex shared by millions of rows
(a placeholder device id) stays a stream of edges; adaptive execution splits
its skewed join partitions.

String ids are first mapped to dense longs that preserve code-point order
(a global sort followed by ``monotonically_increasing_id``), so each round
shuffles 16-byte edges and the smallest long of a component is also its
smallest string. Every round is written to the shared checkpoint folder, which
cuts the lineage and lets a lost executor be recovered from the last round. The
loop stops only when the edges form a star forest, the fixed point at which no
further round can change a label, and raises instead of returning partial labels
when it reaches ``max_rounds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.session import materialized, workspace


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the round limit is reached before the labels stop changing."""


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest vertex around u."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    # Read back from its files, this side no longer is an aggregate on the
    # join key, so adaptive execution can split the partition of a hub.
    low = materialized(low.select("u", F.least(F.col("u"), F.col("m")).alias("m")), "components")
    # Duplicates are left for small-star: its min folds them map-side and its
    # final distinct removes them, so no extra shuffle is spent here.
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every neighbour smaller than u to the smallest of them.

    Edges arrive oriented ``a > b``, so the smaller neighbours of ``a`` are
    exactly the ``b`` of its edges.
    """
    low = materialized(edges.groupBy("a").agg(F.min("b").alias("m")), "components")
    joined = edges.join(low, "a")
    to_min = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    self_to_min = low.select("a", F.col("m").alias("b"))
    return to_min.unionByName(self_to_min).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every vertex with an edge points, once, at a vertex that points nowhere.

    Edges are oriented ``a > b``. A star forest is exactly the fixed point of
    large-star followed by small-star, and its centres are the smallest
    vertices of their components; so once it holds, the labels can no longer
    change. Checked in one job, with no comparison to the previous round.
    """
    degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("out_edges"))
    centres = edges.select(F.col("b").alias("a")).distinct().withColumn("is_centre", F.lit(True))
    bad = degree.join(centres, "a", "full").where(
        (F.col("out_edges") > 1) | (F.col("out_edges").isNotNull() & F.col("is_centre").isNotNull())
    )
    return bad.limit(1).count() == 0


def dense_ids(spark: SparkSession, ids: DataFrame, column: str = "id") -> DataFrame:
    """``(id, vid)``: distinct ids numbered in ascending code-point order.

    The numbering is materialized so later reads never renumber.
    """
    workspace(spark)
    ordered = ids.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct().orderBy("id")
    return ordered.withColumn("vid", F.monotonically_increasing_id()).checkpoint(eager=True)


def connected_components_long(
    spark: SparkSession,
    edges: DataFrame,
    max_rounds: int = 100,
) -> DataFrame:
    """``(vid, root)`` for every vertex that has an edge to another vertex.

    ``edges`` has long columns ``a`` and ``b``; direction and duplicates do not
    matter and self-loops are ignored. ``root`` is the smallest vertex of the
    component. Vertices without edges do not appear.
    """
    workspace(spark)
    oriented = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = materialized(oriented.distinct(), "components")
    for _ in range(max_rounds):
        if _is_star_forest(current):
            return current.select(F.col("a").alias("vid"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("vid"), F.col("b").alias("root"))
            ).distinct()
        current = materialized(_small_star(_large_star(current)), "components")
    raise ComponentsDidNotConverge(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 100,
) -> DataFrame:
    """``(id, component)`` for every vertex; the label is the component's smallest id.

    ``edges`` holds string ids in ``src`` and ``dst``; ``vertices`` (column
    ``id``) may add isolated vertices, which label themselves.
    """
    workspace(spark)
    pairs = edges.select(src, dst).distinct().checkpoint(eager=True)
    ends = pairs.select(F.col(src).alias("id")).unionByName(pairs.select(F.col(dst).alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select("id"))
    numbering = dense_ids(spark, ends)
    to_vid_a = numbering.select(F.col("id").alias(src), F.col("vid").alias("a"))
    to_vid_b = numbering.select(F.col("id").alias(dst), F.col("vid").alias("b"))
    long_edges = (
        pairs.where(F.col(src) != F.col(dst))
        .join(to_vid_a, src)
        .join(to_vid_b, dst)
        .select("a", "b")
    )
    roots = connected_components_long(spark, long_edges, max_rounds)
    labelled = numbering.join(roots, "vid", "left").select(
        "id", "vid", F.coalesce(F.col("root"), F.col("vid")).alias("root")
    )
    names = numbering.select(F.col("vid").alias("root"), F.col("id").alias("component"))
    return labelled.join(names, "root").select("id", "component")


def component_attributes(components: DataFrame, vertices: DataFrame, id_column: str = "id") -> DataFrame:
    """Attach each vertex record's component label; every record is kept, duplicates included.

    Vertices without a record (edge endpoints only) drop out.
    """
    return components.withColumnRenamed("id", id_column).join(vertices, id_column, "inner")


def component_members_with(attributed: DataFrame, attributes: list[str]) -> DataFrame:
    """One row per component with its members' ``attributes`` as sorted structs."""
    return attributed.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct(*attributes))).alias("members")
    )
