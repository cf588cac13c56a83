"""Moving a sharded dataset to new shard capacities with the fewest bytes moved.

Documents with equal texts form a group that never spans shards. Groups are
gathered by hash into blocks, and only block sizes reach the driver. A minimum
cost flow from the old shard sizes to the new capacities says how many bytes go
from which shard to which, blocks are chosen to carry them, and only files of
shards that give or take anything are written anew. Blocks too heavy for such
transfers get their shards first.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from adlytics.llm.tables import stored
from adlytics.session import run_folder
from adlytics.sources.tables import read_table

SHARDS = 8
# More blocks make sizes more equal; the driver holds one row for each.
BLOCKS = 4096
SLOT_PARTS = 64
# Blocks of more than this share of a fair shard are placed one by one, before the others.
HEAVY = 1 / 16


def cheapest_transfers(sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray | None = None) -> np.ndarray:
    """``moved[i, j]``: bytes from old shard ``i`` to new shard ``j``, at the least total cost.

    A byte that stays costs nothing and one that moves costs 1, unless ``costs``
    says otherwise. Successive shortest paths, each found over all shards.
    """
    old, new = len(sizes), len(capacities)
    if costs is None:
        costs = 1 - np.eye(old, new)
    left, room = sizes.astype(np.int64).copy(), capacities.astype(np.int64).copy()
    moved = np.zeros((old, new), np.int64)
    while left.any() and room.any():
        reach = np.where(left > 0, 0.0, np.inf)
        to = np.full(new, np.inf)
        via, back = np.full(new, -1), np.full(old, -1)
        queue = deque(np.flatnonzero(left > 0).tolist())
        while queue:
            i = queue.popleft()
            for j in np.flatnonzero(reach[i] + costs[i] < to - 1e-9).tolist():
                to[j], via[j] = reach[i] + costs[i, j], i
                for k in np.flatnonzero((moved[:, j] > 0) & (to[j] - costs[:, j] < reach - 1e-9)).tolist():
                    reach[k], back[k] = to[j] - costs[k, j], j
                    queue.append(k)
        j = int(np.argmin(np.where(room > 0, to, np.inf)))
        path, at = [], j
        while True:
            i = int(via[at])
            path.append((i, at, 1))
            if back[i] < 0:
                break
            at = int(back[i])
            path.append((i, at, -1))
        amount = min([int(left[i]), int(room[j]), *(int(moved[a, b]) for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            moved[a, b] += sign * amount
        left[i] -= amount
        room[j] -= amount
    return moved


@dataclass(frozen=True)
class Transfer:
    block: int
    source: int
    target: int


def _level(filled: np.ndarray, rest: int) -> int:
    """How full shards get when ``rest`` bytes even out those that hold ``filled`` already."""
    lowest = np.sort(filled)
    for count in range(len(lowest), 0, -1):
        level = -(-(rest + int(lowest[:count].sum())) // count)
        if level >= lowest[count - 1]:
            break
    return level


def plan_transfers(blocks: list[tuple[int, int, int]], shards: int) -> list[Transfer]:
    """Which blocks ``(block, shard, bytes)`` move so that ``shards`` shards get nearly equal sizes.

    A block larger than a fair share keeps a shard for itself, and the others
    share the rest. Nothing stays in shards from number ``shards`` on.
    """
    old = max([shards, *(s + 1 for _, s, _ in blocks)])
    order = sorted(range(len(blocks)), key=lambda n: (-blocks[n][2], blocks[n][0]))
    place = [shard for _, shard, _ in blocks]
    sizes = np.zeros(old, np.int64)
    for _, shard, size in blocks:
        sizes[shard] += size
    fair, left = int(sizes.sum()), shards
    for n in order[: shards - 1]:
        if blocks[n][2] * left <= fair:
            break
        fair, left = fair - blocks[n][2], left - 1
    fair = -(-fair // left)

    heavy = np.zeros(shards, np.int64)
    light = []
    for n in order:
        _, shard, size = blocks[n]
        if size <= HEAVY * fair:
            light.append(n)
            continue
        sizes[shard] -= size
        if shard >= shards or (heavy[shard] and heavy[shard] + size > fair):
            # Of the shards with the most room, the one that has the least to give away for it.
            place[n] = int(np.lexsort((sizes[:shards], heavy))[0])
        heavy[place[n]] += size

    capacities = np.maximum(0, _level(heavy, int(sizes.sum())) - heavy)
    moved = cheapest_transfers(sizes, capacities)
    np.fill_diagonal(moved, 0)
    room = np.concatenate([capacities, np.zeros(old - shards, np.int64)]) - sizes

    def move(n: int, target: int) -> None:
        room[place[n]] += blocks[n][2]
        room[target] -= blocks[n][2]
        place[n] = target

    for n in light:
        _, source, size = blocks[n]
        target = int(np.argmax(moved[source]))
        # A block goes if that brings the transfer nearer to its size.
        if moved[source, target] > 0 and size <= 2 * moved[source, target]:
            moved[source, target] -= size
            move(n, target)
    for n in light:
        size, target = blocks[n][2], int(np.argmax(room[:shards]))
        if place[n] >= shards or size <= 2 * min(-room[place[n]], room[target]):
            move(n, target)
    return [Transfer(block, shard, target) for (block, shard, _), target in zip(blocks, place) if target != shard]


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as one subfolder per value of ``shard``."""
    rows.write.partitionBy("shard").parquet(folder)


def reshard(
    spark: SparkSession, folder: str, schema: StructType, shards: int, size: str = "size", block: str = "block"
) -> tuple[DataFrame, list[Transfer]]:
    """Even out the shards in ``folder``; returns the new table and the blocks that moved.

    Shards that neither give nor take a block keep their files; the others are
    written to a new folder. Columns other than ``size``, ``block`` and ``shard``
    may hold nulls and repeated values. A folder without rows gives no rows.
    """
    rows = spark.read.schema(schema).parquet(folder)
    sums = rows.groupBy(block, "shard").agg(F.sum(size).alias("bytes")).collect()
    plan = plan_transfers([(r[0], r[1], r[2]) for r in sums], shards)
    if not plan:
        return rows, plan
    affected = sorted({t.source for t in plan} | {t.target for t in plan})
    moves = F.broadcast(spark.createDataFrame([(t.block, t.source, t.target) for t in plan], f"{block} int, shard int, target int"))
    changed = rows.where(F.col("shard").isin(affected)).join(moves, [block, "shard"], "left")
    target = run_folder(spark, "resharded")
    write_shards(changed.withColumn("shard", F.coalesce("target", "shard")).select(*rows.columns), target)
    kept = rows.where(~F.col("shard").isin(affected))
    return kept.unionByName(spark.read.schema(rows.schema).parquet(target)), plan


def evenly_sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, starting from shards by text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    content = F.coalesce("text", F.lit(""))
    group = F.xxhash64(content)
    rows = docs.select(
        "doc_id",
        "text",
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.pmod(group, F.lit(BLOCKS)).cast("int").alias("block"),
        F.pmod(F.shiftright(group, 32), F.lit(SHARDS)).cast("int").alias("shard"),
    )
    # Blocks are numbered across shards, so a group has one block.
    folder = run_folder(spark, "shards")
    rows = rows.withColumn("block", F.col("block") * SHARDS + F.col("shard"))
    write_shards(rows, folder)
    found, _ = reshard(spark, folder, rows.schema, SHARDS)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int")
    digests = stored(found.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", part.alias("part")), "sharded")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = digests.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (
        digests.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )
