"""Merkle manifests: one digest for a dataset, and for each row a witness that it belongs to it.

Rows are leaves in the order of a key, within groups. Neighbouring nodes are
hashed in pairs, level by level, until a group has one node; the groups' nodes
are joined to the root in the same way. A node without a neighbour is hashed
alone.

Rows are appended to open subtrees in aligned blocks, one task each. When two
subtrees of equal height meet, each becomes a step in the witnesses of the
other's leaves. Roots of blocks are then appended as the leaves of the next
level, and what they gain extends the witnesses of all rows below them. No task
holds more than a block, however large a group is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from adlytics.llm.tables import stored
from adlytics.sources.tables import read_table

# Leaves of one block, as a power of two.
BLOCK_LEVELS = 11
_STEPS = "array<struct<left:string,right:string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the value's byte count, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: str | Column, witness: str | Column) -> Column:
    """The root that follows from a leaf and its witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def append_leaves(leaves: list[bytes], levels: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(left, right)``: what stands beside the path from each leaf up, one row per level.

    The tree is as high as it must be, or has ``levels`` levels.
    """
    depth = (len(leaves) - 1).bit_length() if levels is None else levels
    left, right = np.zeros((depth, len(leaves)), "S64"), np.zeros((depth, len(leaves)), "S64")
    # Subtrees that still lack a neighbour: level, first leaf and digest.
    waiting: list[tuple[int, int, bytes]] = []

    def joined(level: int, first: int, node: bytes, end: int) -> tuple[int, int, bytes]:
        while waiting and waiting[-1][0] == level:
            _, begin, sibling = waiting.pop()
            right[level, begin:first] = node
            left[level, first:end] = sibling
            level, first, node = level + 1, begin, _digest(sibling + node)
        return level, first, node

    for at, leaf in enumerate(leaves):
        waiting.append(joined(0, at, leaf, at + 1))
    level, first, node = waiting.pop()
    while level < depth:
        level, first, node = joined(level + 1, first, _digest(node), len(leaves))
    return left, right


def _placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, their place in their tree from 0, and ``size``, the tree's leaves."""
    # Numbers rise along the sorted table, so a tree's rows within a partition are consecutive.
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("number", 33).alias("part")
    runs = numbered.groupBy(tree, part).agg(F.min("number").alias("first"), F.count("number").alias("n"))
    whole = Window.partitionBy(tree)
    runs = runs.select(
        F.col(tree).alias("run_tree"), "part", F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
    )
    match = (F.col(tree) == F.col("run_tree")) & (F.shiftright("number", 33) == F.col("part"))
    return numbered.join(runs, match).withColumn("position", F.col("number") + F.col("shift")).drop("number", "part", "shift", "run_tree")


def _with_witnesses(nodes: DataFrame, tree: str) -> DataFrame:
    """``nodes`` with their tree's ``root`` and the ``witness`` that leads there.

    ``nodes`` has ``digest``, ``position`` and ``size`` beside ``tree`` and any other columns.
    """
    block = 1 << BLOCK_LEVELS
    names = nodes.columns

    def append(group: pa.Table) -> pa.Table:
        group = group.sort_by("position").combine_chunks()
        levels = BLOCK_LEVELS if group["size"][0].as_py() > block else None
        left, right = append_leaves([d.encode() for d in group["digest"].to_pylist()], levels)
        sides = [pa.array(side.T.ravel(), pa.binary()).cast(pa.string()) for side in (left, right)]
        offsets = np.arange(len(group) + 1, dtype=np.int32) * len(left)
        steps = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["left", "right"]))
        return group.select(names).append_column("witness", steps)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    blocks = nodes.groupBy(tree, F.expr(f"position div {block}")).applyInArrow(append, f"{kinds}, witness {_STEPS}")
    done = stored(blocks, "manifest-witnesses")
    heads = done.where(F.col("position") % block == 0).select(
        tree, folded("digest", "witness").alias("digest"), F.expr(f"position div {block}").alias("position"),
        F.expr(f"(size + {block - 1}) div {block}").alias("size"),
    )
    if not heads.where("size > 1").limit(1).count():
        roots = heads.select(F.col(tree).alias("head_tree"), F.col("digest").alias("root"))
        return done.join(roots, F.col(tree) == F.col("head_tree")).drop("head_tree")
    above = _with_witnesses(heads, tree).select(
        F.col(tree).alias("head_tree"), F.col("position").alias("head"), F.col("witness").alias("above"), "root"
    )
    match = (F.col(tree) == F.col("head_tree")) & (F.expr(f"position div {block}") == F.col("head"))
    return done.join(above, match).withColumn("witness", F.concat("witness", "above")).drop("head_tree", "head", "above")


def manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, the ``root`` of all, and the ``witness`` from each leaf to it.

    ``leaves`` has a column ``leaf``, a digest; in each value of ``group`` they
    ascend by ``order`` and then by digest. Groups ascend too. Nulls come first,
    as a value like any other; repeated rows are leaves of their own. Other columns stay,
    whatever their names. An empty table gives an empty result.
    """
    names = leaves.columns
    # A mark before each group's name makes null a value that sorts first.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = stored(
        leaves.select(tree, F.col(order).alias("key"), F.col("leaf").alias("digest"), F.struct(*names).alias("row"))
        .withColumn("tie", F.monotonically_increasing_id()),
        "manifest-leaves",
    )
    lower = _with_witnesses(_placed(rows, "tree", ["key", "digest", "tie"]).select("tree", "digest", "row", "position", "size"), "tree")
    subroots = lower.where("position = 0").select(F.lit("").alias("all"), F.col("root").alias("digest"), "tree")
    upper = _with_witnesses(_placed(subroots, "all", ["tree"]), "all").select(
        "tree", F.col("digest").alias("subroot"), F.col("root").alias("whole"), F.col("witness").alias("above")
    )
    return lower.join(upper, "tree").select(
        *[F.col("row")[n].alias(n) for n in names], "subroot", F.col("whole").alias("root"), F.concat("witness", "above").alias("witness")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents by language, and whether each row, some of them altered, still verifies.

    Where 7 divides the CRC-32 of ``doc_id``, the check is given a row whose ``n_chars`` is one too high.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    changed = record_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaves = docs.select(
        "doc_id", "lang", record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), F.when(altered, changed).alias("changed")
    )
    rows = manifest(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["left"], step["right"])), "")
    checked = rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), "witness").alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
