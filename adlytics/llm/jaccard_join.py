"""Exact Jaccard self-join of documents on their word shingles.

Candidates come from the pigeonhole principle on a partitioned universe (Deng,
Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins", 2015). Two sets of sizes a and b with a Jaccard similarity of at least t
differ in at most (1 - t) / (1 + t) * (a + b) shingles. The shingle universe is
cut by hash into segments, their number depending on the size band, such that
two similar sets must agree in a segment: fully where sets are large, or up to
one shingle (two for the smallest) where they are small and whole segments
would often be empty. Each set is indexed by the hashes of its segments' subsets
and, for small sets, of those less one shingle. Which form a band uses, and how
many segments, is fixed by the sizes of its sets.

Segments without content say nothing, so a set leaves them out as long as more
segments remain than similar sets can differ in; only sets with too few
segments index the empty ones as well.

Similar sets share not one but at least a known number of keys. So a set can
leave out that many less one of its keys, and it leaves out those that most sets
have: the segments filled by a passage that is on many pages.

Candidates are verified on whole shingle sets. Copies of one set are folded
before the join, and groups of near copies are linked through one member at a
time, so no group is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from adlytics.llm.tables import stored
from adlytics.llm.texts import mix, row_slices, shingle_sets, text_bytes
from adlytics.operators.graph import connected_components_long
from adlytics.sources.tables import read_table

WORDS = 5
# The similarity threshold as a fraction, so that comparisons stay in integers.
SIMILAR, OF = 4, 5


def _most_differences(a: int, b: int) -> int:
    return (OF - SIMILAR) * (a + b) // (OF + SIMILAR)


@dataclass(frozen=True)
class _Band:
    """How sets are cut whose smaller partner's size lies from ``low`` to ``high``."""

    low: int
    high: int
    largest: int  # of a partner
    segments: int
    deletions: int
    salts: np.ndarray


@cache
def _bands() -> list[_Band]:
    """Size bands in which a similar set lies in the same band or the next."""
    bands, low = [], OF - 1
    while low < 1 << 40:
        # The largest partner of a set of size n has n * OF / SIMILAR shingles.
        high = max(low, (low * OF) // SIMILAR - 1)
        largest = high * OF // SIMILAR
        differ = _most_differences(high, largest)
        if high <= 13:
            segments, deletions = 1, differ
        elif high <= 100:
            segments, deletions = differ // 2 + 1 + differ // 12, 1
        else:
            segments, deletions = differ + 2 + differ // 6, 0
        number = len(bands)
        bands.append(_Band(low, high, largest, segments, deletions, np.uint64(number << 44)))
        low = high + 1
    return bands


_LOWS = np.array([b.low for b in _bands()])


def _keys(shingles: np.ndarray, values: np.ndarray, band: _Band) -> tuple[np.ndarray, int]:
    """Index keys of one sorted set, and how many of them a similar set has at least.

    ``values`` are the shingles, mixed.
    """
    n = len(shingles)
    segment = ((shingles >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    sums, names = np.add.reduceat(values, starts), segment[starts]
    differ = _most_differences(n, min(n * OF // SIMILAR, band.largest))
    if not band.deletions:
        keys, of, usable = sums, names, len(starts)
        spare = usable - differ
    else:
        sizes = np.diff(np.append(starts, n))
        usable = int((sizes > 1).sum())
        spare = usable - differ // (band.deletions + 1)
        each = np.repeat(np.arange(len(starts)), sizes)
        each = each[sizes[each] > 1]
        less = sums[np.repeat(np.arange(len(starts)), sizes)] - values
        less = less[np.repeat(sizes > 1, sizes)]
        keys, of = np.concatenate([sums, less]), np.concatenate([names, names[each]])
        if band.deletions > 1:
            for k in range(2, band.deletions + 1):
                dropped = values[np.array(list(combinations(range(n), k)))].sum(axis=1, dtype=np.uint64)
                keys = np.concatenate([keys, sums[0] - dropped])
            of = np.zeros(len(keys), np.uint64)
    if spare < 1:
        few = np.setdiff1d(np.arange(band.segments, dtype=np.uint64), names if not band.deletions else names[sizes > 1])
        keys, of = np.concatenate([keys, np.zeros(len(few), np.uint64)]), np.concatenate([of, few])
    return mix(keys ^ mix(of + band.salts + np.uint64(1))), max(spare, 1)


def index_keys(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """All index keys of a set: as the smaller partner, and as the larger one of the band below.

    The number says how many keys any similar set shares at least.
    """
    if len(shingles) < OF - 1:
        return np.empty(0, np.uint64), 1  # only equal sets are similar
    values = mix(shingles)
    at = int(np.searchsorted(_LOWS, len(shingles), side="right")) - 1
    bands = [_bands()[i] for i in (at, at - 1) if i >= 0 and len(shingles) <= _bands()[i].largest]
    keys, shared = zip(*(_keys(shingles, values, band) for band in bands))
    return np.unique(np.concatenate(keys)), min(shared)


def _set_slices(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, shingle sets)`` of consecutive rows of (id, content)."""
    data, offsets = text_bytes(batch.column("content"))
    for first, last in row_slices(offsets):
        part = data[offsets[first] : offsets[last]]
        yield first, shingle_sets(part, offsets[first : last + 1] - offsets[first], words)


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


# Whether an even or odd number of a set's shingles fall on each bit of so many 64-bit words.
PARITY = [f"parity{i}" for i in range(8)]


def _parity(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((mix(shingles) % np.uint64(64 * len(PARITY))).astype(np.int64), minlength=64 * len(PARITY)) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _may_be_similar(a: str, b: str) -> Column:
    """False only for sets that differ too much: each bit of unequal parity takes a shingle of its own."""
    differ = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY), F.lit(0))
    return differ * (OF + SIMILAR) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (OF - SIMILAR)


def _document_sets(rows: DataFrame, words: int) -> DataFrame:
    """``(id, n_shingles, set, parity...)``; ``set`` is equal for equal sets and 0 for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, parities = [], [], [np.empty((0, len(PARITY)), np.int64)]
            for _, sets in _set_slices(batch, words):
                sizes += map(len, sets)
                hashes += map(_set_hash, sets)
                parities += [_parity(s)[None] for s in sets]
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64())]
            columns += [pa.array(np.ascontiguousarray(c)) for c in np.concatenate(parities).T]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set", *PARITY])

    return rows.mapInArrow(run, "id long, n_shingles long, set long" + "".join(f", {p} long" for p in PARITY))


def _index(rows: DataFrame, words: int) -> DataFrame:
    """``(key, id, shared)`` of the first document of each set that a task meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, sets in _set_slices(batch, words):
                keys, owners, least = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
                for at, shingles in enumerate(sets, first):
                    if (name := _set_hash(shingles)) not in met:
                        met.add(name)
                        found, shared = index_keys(shingles)
                        keys.append(found)
                        owners.append(np.full(len(found), ids[at]))
                        least.append(np.full(len(found), shared, np.int32))
                columns = [np.concatenate(keys).view(np.int64), np.concatenate(owners), np.concatenate(least)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "id", "shared"])

    return rows.mapInArrow(run, "key long, id long, shared int")


def _verified(pairs: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _set_slices(batch, words):
                ids = batch.column("id").slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum()) if len(y) else 0
                keep.append(both * OF >= SIMILAR * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "similar-pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(rows.join(wanted, "id").mapInArrow(grams, "id long, grams binary"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return stored(both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "similar-links")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """``(id, n_shingles, component_id)``: groups of documents linked by similar shingle sets.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least 0.8. ``component_id`` is the smallest id that
    links lead to, the document's own where it has none. Texts without words,
    null ones included, are linked with nothing. Ids are whole numbers; repeated
    rows give repeated results, and rows without an id belong to no component.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("content"))
    rows = source.where("id IS NOT NULL")
    sets = stored(_document_sets(source, words), "document-sets")
    # Documents with equal sets are one from here on, under their smallest id.
    first = sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    copies = stored(first.where("n > 1").select("set", "first"), "equal-sets")
    same = stored(
        sets.where("n_shingles > 0").join(copies, "set").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")),
        "equal-documents",
    )

    by_key = Window.partitionBy("key")
    index = _index(rows, words).select(
        "key", "id", "shared", F.min("id").over(by_key).alias("low"), F.max("id").over(by_key).alias("high"), F.count("id").over(by_key).alias("sets")
    )
    most_common = Window.partitionBy("id").orderBy(F.desc("sets"), "key")
    rarer = index.where("low < high").withColumn("place", F.row_number().over(most_common)).where("place >= shared")
    renamed = same.select(F.col("a").alias("id"), F.col("b").alias("first"))
    members = rarer.join(renamed, "id", "left").select("key", F.coalesce("first", "id").alias("id"), "shared")
    members = stored(members.withColumn("low", F.min("id").over(by_key)).withColumn("high", F.max("id").over(by_key)).where("low < high"), "shared-keys")

    # First each document meets the one it shares most keys with among the smallest of each key.
    best = (
        members.where("id != low")
        .groupBy("low", "id")
        .agg(F.count("key").alias("n"), F.first("shared").alias("shared"))
        .where("n >= shared")
        .groupBy("id")
        .agg(F.max_by("low", F.struct("n", -F.col("low"))).alias("low"))
    )
    links = _verified(best.select(F.col("low").alias("a"), F.col("id").alias("b")), rows, words)
    groups = connected_components_long(spark, links).toDF("id", "group")

    # Then only documents of different groups that share a key remain to be compared.
    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group"))
    open_ = grouped.withColumn("low", F.min("group").over(by_key)).withColumn("high", F.max("group").over(by_key))
    rest = open_.where("low < high").select("key", "id", "group").distinct()
    rest = stored(rest.join(sets.dropDuplicates(["id"]).select("id", "n_shingles", *PARITY), "id"), "open-keys")
    different = (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group")) & _may_be_similar("x", "y")
    across = rest.alias("x").join(rest.alias("y"), different).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    links = links.union(_verified(across, rows, words)).union(same)

    found = connected_components_long(spark, links).toDF("id", "component")
    return sets.join(found, "id", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """``docs``, all columns, with the smallest id of each group of similar documents.

    Rows that share an id stay or go together; rows without an id stay.
    """
    others = similar_documents(docs, id, text, words).where(F.col("component_id") != F.col(id)).select(id).distinct()
    return docs.join(others, id, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole document table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
