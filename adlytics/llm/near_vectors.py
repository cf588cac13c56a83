"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the unit vectors again and again near the median of a random
projection. Vectors close to a split go to both sides, so that neighbours are
seldom parted, and what one tree parts another keeps together. Vectors are
compared exactly, in double precision, with those in their leaves. Equal vectors
are folded first and count as one.

Splits avoid dense groups, and a node that is one is not split, as most of it
would go both ways. Large leaves are dealt in parts, and each two parts are
compared on their own. A pair counts only in the first leaf that holds both, so
counts and a spanning forest of the links leave a comparison, never all pairs;
what shares a large leaf of the first tree is not dealt to be compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.tables import stored
from adlytics.operators.graph import connected_components_long
from adlytics.sources.tables import read_table

SIMILARITY = 0.95
TREES = 10
LEAF = 256
# Vectors whose projection is this near to a split, relative to 1 / sqrt(dimensions), go both ways.
SPILL = 0.12
# The splits' medians are estimated on so many vectors at most.
SAMPLE = 8192
BLOCK = 1024
# A node is not split if a larger share of it would go both ways: that saves next to no comparisons.
MOST_BOTH_WAYS = 0.3
# Leaves of more vectors are dealt in parts of about so many.
PART = 4096


class Forest:
    """Random splits per tree and node, with thresholds from a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, rows: int, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> None:
        self.depth = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf))))
        self.dimensions = sample.shape[1] if sample.size else 0
        draw = np.random.default_rng(seed)
        self.directions = draw.standard_normal((trees, self.depth, self.dimensions)).astype(np.float64)
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True) + 1e-30
        self.margin = SPILL / np.sqrt(max(self.dimensions, 1))
        self.thresholds: list[dict[int, float]] = []
        for tree in range(trees):
            limits: dict[int, float] = {}
            node = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                at = sample @ self.directions[tree, level]
                order = np.argsort(node, kind="stable")
                names, starts = np.unique(node[order], return_index=True)
                for name, members in zip(names.tolist(), np.split(at[order], starts[1:])):
                    if name:
                        limits[name] = self._split(members)
                limit = np.array([limits.get(n, np.nan) for n in node.tolist()])
                # Node 0 takes what is not split any more.
                node = np.where(np.isnan(limit), 0, node * 2 + (at > limit))
            self.thresholds.append(limits)

    def _split(self, at: np.ndarray) -> float:
        """Where to split a node with these projections; not a number where it should stay whole."""
        if len(at) < 4:
            return float(np.median(at))
        shares = np.linspace(0.1, 0.9, 17)
        places = np.quantile(at, shares)
        both = (np.abs(at[:, None] - places) <= self.margin).sum(axis=0)
        best = int(np.argmin(both / len(at) + 0.2 * np.abs(shares - 0.5)))
        return float(places[best]) if both[best] <= max(2, MOST_BOTH_WAYS * len(at)) else np.nan

    def leaves(self, vectors: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)``: every leaf of a tree that each vector falls into."""
        row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        whole = []
        for level in range(self.depth):
            names, where = np.unique(node, return_inverse=True)
            limit = np.array([self.thresholds[tree].get(n, 0.0) for n in names.tolist()], np.float64)[where]
            stays = np.isnan(limit)
            whole.append((row[stays], node[stays]))
            row, node, limit = row[~stays], node[~stays], limit[~stays]
            at = (vectors @ self.directions[tree, level])[row] - limit
            left, right = at <= self.margin, at > -self.margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([node[left] * 2, node[right] * 2 + 1])
        whole.append((row, node))
        return np.concatenate([r for r, _ in whole]), np.concatenate([n for _, n in whole])


def _spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` vectors the first one that ``links`` between ``left`` and ``right`` connect it with."""
    root = np.arange(count)
    while True:
        apart = links & (root[left][:, None] != root[right])
        i = np.flatnonzero(apart.any(axis=1))
        if not len(i):
            return root
        ends = root[left[i]], root[right[apart[i].argmax(axis=1)]]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]


def _unit(data: pa.Array) -> np.ndarray:
    """Stored little-endian doubles as rows of unit length."""
    rows = np.frombuffer(b"".join(data.to_pylist()), np.float64).reshape(len(data), -1) if len(data) else np.empty((0, 0))
    with np.errstate(over="ignore"):
        rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every vector.

    ``n_links`` counts the other vectors found with at least this cosine,
    ``component_id`` is the smallest id reachable by links and ``kept`` marks it.
    Vectors that are null, empty, all zero, or hold a null or a number that is not
    finite, link with nothing, nor do vectors of different lengths. Ids must be
    whole numbers; repeated rows link with each other and give repeated results.
    """
    spark = vectors.sparkSession

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column("vector").to_pylist():
                row = np.array([np.nan if x is None else x for x in v or []], np.float64)
                # Adding zero turns -0.0 into 0.0, which compares equal to it.
                found.append((row + 0.0).tobytes() if len(row) and np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], names=["id", "data"])

    source = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = stored(source.mapInArrow(clean, "id long, data binary"), "vectors")
    usable = rows.where("data IS NOT NULL AND id IS NOT NULL")
    distinct = stored(usable.groupBy("data").agg(F.min("id").alias("first"), F.count("id").alias("copies")), "distinct-vectors")

    forests = {}
    for size, count in distinct.groupBy(F.octet_length("data")).count().collect():
        some = distinct.where(F.octet_length("data") == size).orderBy(F.xxhash64("data")).limit(SAMPLE).select("data").toArrow()
        forests[size] = Forest(_unit(some.column("data").combine_chunks()), count)

    def points_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            sizes = np.array([len(d) for d in batch.column("data").to_pylist()])
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                yield size, part, _unit(part.column("data"))

    # By tree and leaf, for the leaves dealt in parts: the crowd of each part.
    large: dict[tuple[int, int], np.ndarray] = {}

    def crowds(size: int, points: np.ndarray) -> np.ndarray:
        """For each vector a large leaf of the first tree that holds it, or 0."""
        found = np.zeros(len(points), np.int64)
        row, leaf = forests[size].leaves(points, 0)
        for name in np.unique(leaf).tolist():
            if (size * TREES, name) in large:
                found[row[leaf == name]] = name
        return found

    def find_large(trees: range) -> None:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for size, _, points in points_of(batches):
                crowd = crowds(size, points) if trees[0] else np.zeros(len(points), np.int64)
                for tree in trees:
                    row, leaf = forests[size].leaves(points, tree)
                    keys, n = np.unique(np.column_stack([leaf, crowd[row]]), axis=0, return_counts=True)
                    columns = [np.full(len(n), size * TREES + tree), keys[:, 0], keys[:, 1], n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["tree", "leaf", "crowd", "n"])

        counts = distinct.select("data").mapInArrow(count, "tree long, leaf long, crowd long, n long")
        by_leaf = counts.groupBy("tree", "leaf", "crowd").agg(F.sum("n").alias("n")).groupBy("tree", "leaf")
        found = by_leaf.agg(F.sum("n").alias("n"), F.collect_list(F.struct("crowd", "n")).alias("crowds")).where(F.col("n") > PART)
        for leaf in found.collect():
            own = {c.crowd: c.n for c in leaf.crowds if c.crowd and c.n >= PART // 4}
            own[0] = leaf.n - sum(own.values())
            large[leaf.tree, leaf.leaf] = np.repeat(list(own), [-(-n // PART) for n in own.values()])

    find_large(range(1))
    find_large(range(1, TREES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, points in points_of(batches):
            crowd = crowds(size, points)
            salt = (part.column("first").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)

            def rows_for(tree: int, row: np.ndarray, leaf: np.ndarray, own: np.ndarray, other: int) -> pa.RecordBatch:
                numbers = [np.full(len(row), size * TREES + tree), leaf, np.minimum(own, other), np.maximum(own, other), own]
                columns = [*map(pa.array, numbers), *part.take(pa.array(row)).columns]
                return pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "a", "b", "part", "first", "copies", "data"])

            for tree in range(TREES):
                row, leaf = forests[size].leaves(points, tree)
                small = np.ones(len(row), bool)
                for name in np.unique(leaf).tolist():
                    kinds = large.get((size * TREES + tree, name))
                    if kinds is None:
                        continue
                    here = leaf == name
                    small &= ~here
                    members = row[here]
                    kind = np.where(np.isin(crowd[members], kinds), crowd[members], 0) if tree else np.zeros(len(members), np.int64)
                    own = np.zeros(len(members), np.int64)
                    for k in np.unique(kind).tolist():
                        places = np.flatnonzero(kinds == k)
                        own[kind == k] = places[(salt[members[kind == k]] % np.uint64(len(places))).astype(np.int64)]
                    for other, k in enumerate(kinds.tolist()):
                        # Two vectors of one crowd meet in the first tree.
                        meets = (kind != k) | (kind == 0)
                        if meets.any():
                            yield rows_for(tree, members[meets], np.full(int(meets.sum()), name), own[meets], other)
                yield rows_for(tree, row[small], leaf[small], np.zeros(int(small.sum()), np.int64), 0)

    def compare(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("first")
        ids, copies, part = (leaf.column(c).to_numpy() for c in ("first", "copies", "part"))
        key, name, a, b = (leaf.column(c)[0].as_py() for c in ("tree", "leaf", "a", "b"))
        points = _unit(leaf.column("data").combine_chunks())
        left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
        near = np.zeros((len(left), len(right)), bool)
        for at in range(0, len(left), BLOCK):
            near[at : at + BLOCK] = points[left[at : at + BLOCK]] @ points[right].T >= similarity
        if a == b:
            near = np.triu(near, 1)
        i, j = near.any(axis=1), near.any(axis=0)
        near, left, right = near[i][:, j], left[i], right[j]
        # Pairs that an earlier leaf holds too count there.
        size, tree = divmod(key, TREES)
        for earlier in range(tree + 1) if near.size else ():
            held = []
            sides = [forests[size].leaves(points[side], earlier) for side in (left, right)]
            shared = np.intersect1d(sides[0][1], sides[1][1])
            if earlier == tree:
                shared = shared[shared < name]
            for (row, at), side in zip(sides, (left, right)):
                inside = np.isin(at, shared)
                table = np.zeros((len(side), len(shared)), np.float32)
                table[row[inside], np.searchsorted(shared, at[inside])] = 1
                held.append(table)
            for at in range(0, len(left), BLOCK):
                near[at : at + BLOCK] &= held[0][at : at + BLOCK] @ held[1].T == 0
            if not near.any():
                break
        n = np.zeros(len(ids), np.int64)
        n[left] += near @ copies[right]
        n[right] += copies[left] @ near
        root = _spanning(near, left, right, len(ids))
        linked = n > 0
        return pa.table([ids[linked], n[linked], ids[root[linked]]], names=["first", "n", "root"])

    dealt = distinct.select("first", "copies", "data").mapInArrow(
        deal, "tree long, leaf long, a long, b long, part long, first long, copies long, data binary"
    )
    links = stored(dealt.groupBy("tree", "leaf", "a", "b").applyInArrow(compare, "first long, n long, root long"), "near-vectors")
    near = links.groupBy("first").agg(F.sum("n").alias("near"))
    groups = connected_components_long(spark, links.select(F.col("first").alias("a"), F.col("root").alias("b"))).toDF("first", "component")
    described = distinct.join(near, "first", "left").join(groups, "first", "left")
    described = described.select("data", "first", "copies", F.coalesce("near", F.lit(0)).alias("near"), F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(described, "data", "left").select(
        F.col("id").alias(id),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce(F.col("near") + F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
