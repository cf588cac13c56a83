"""Removal of long passages that occur more than once in a corpus.

A byte goes if it is covered by a string of ``length`` bytes that starts at
another place as well. Every such string holds an anchor, the 32-byte gram with
the lowest hash in it, so equal strings have equal anchors and only strings that
share an anchor have to be compared:

1. Texts are cut into runs of neighbouring strings with the same anchor. Runs
   whose anchor occurs once are done.
2. Runs of equal bytes repeat as a whole and need no further look. Of all other
   runs one copy each is dealt into shards by anchor.
3. Each shard's suffix array is refined as by Larsson and Sadakane, and Kasai's
   algorithm gives the common prefixes of neighbouring suffixes. Where the runs
   of one anchor fill several shards, the strings of one are looked up in the
   suffix arrays of the others by binary search.
4. Anchors with very many different runs, such as the edge of a passage that is
   on a large share of all pages, would fill one task. Their strings are
   compared by hash instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.tables import stored
from adlytics.llm.texts import SpanHashes, row_slices, text_bytes
from adlytics.sources.tables import read_table

LENGTH = 200
GRAM = 32
SHARD_BYTES = 1 << 20
# Different runs of one anchor that suffix arrays compare; beyond it, hashes do.
MOST_RUNS = 1_000


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, strings, anchor, content)`` of the runs in some texts.

    A run's strings start at ``start`` and the ``strings - 1`` bytes after it.
    """
    none = tuple(np.empty(0, np.int64) for _ in range(5))
    n = len(data) - length + 1
    if n <= 0:
        return none
    hashes = SpanHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The low bits hold the place, so that a minimum tells where it stands, the first of equals.
    bits = np.uint64(len(data).bit_length())
    placed = (grams >> bits << bits) | at.astype(np.uint64)
    width = length - GRAM + 1
    padded = np.full(-(-len(placed) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(placed)] = placed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))

    row = np.searchsorted(offsets, np.arange(n), side="right") - 1
    whole = offsets[row + 1] >= np.arange(n) + length
    change = np.ones(n + 1, bool)
    change[1:-1] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1][whole[edges[:-1]]], edges[1:][whole[edges[:-1]]]
    return (
        row[starts],
        starts - offsets[row[starts]],
        ends - starts,
        grams[lowest[starts].astype(np.int64)].view(np.int64),
        hashes.of(starts, ends + length - 1).view(np.int64),
    )


def _runs(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            data, offsets = text_bytes(batch.column("content"))
            for first, last in row_slices(offsets):
                part = data[offsets[first] : offsets[last]]
                row, start, strings, anchor, content = _anchored_runs(part, offsets[first : last + 1] - offsets[first], length)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + first)), *map(pa.array, (start, strings, anchor, content))],
                    names=["id", "start", "strings", "anchor", "content_hash"],
                )

    return rows.mapInArrow(run, "id long, start long, strings long, anchor long, content_hash long")


# The least numbers of one byte, two bytes and so on.
_BYTE_STARTS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def _cut(numbers: np.ndarray, left: np.ndarray, most: int, width: int) -> None:
    """Clear what lies beyond a string's end in numbers of ``most`` signs, ``width`` bits each."""
    short = np.flatnonzero(left < most)
    bits = (width * (most - left[short])).astype(np.uint64)
    numbers[short] = numbers[short] >> bits << bits


def _sorted_places(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``n`` keys that leave room for a place, and which differ from the one before; the end does."""
    bits = np.uint64(n.bit_length())
    packed = keys << bits | np.arange(n, dtype=np.uint64)
    packed.sort()
    differs = np.ones(n + 1, bool)
    differs[1:-1] = np.diff(packed >> bits) != 0
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), differs


@dataclass
class Shard:
    """Byte strings laid end to end, and the order of all their suffixes.

    A string's end sorts as a sign of its own, so no two suffixes are equal.
    """

    text: np.ndarray
    offsets: np.ndarray
    order: np.ndarray
    rank: np.ndarray
    words: np.ndarray  # the eight bytes from each place on, as a number

    @classmethod
    def build(cls, pieces: list[bytes]) -> Shard:
        text = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = np.cumsum([0, *map(len, pieces)])
        n = len(text)
        words = np.ndarray(n, ">u8", b"".join([*pieces, bytes(8)]), strides=(1,)).astype(np.uint64)
        owner = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        left = offsets[owner + 1] - np.arange(n)
        _cut(words, left, 8, 8)

        # Sorting plain numbers is many times as fast as finding the order of some. So what is sorted
        # is packed into one number with its place: here the first bytes, 0 standing for a string's end.
        codes = np.cumsum(np.bincount(text, minlength=256) > 0).astype(np.uint64)
        width, index = int(codes[-1]).bit_length(), n.bit_length()
        known = (64 - index) // width
        coded = np.concatenate([codes[text], np.zeros(known, np.uint64)])
        first = np.zeros(n, np.uint64)
        for k in range(known):
            first = first << np.uint64(width) | coded[k : k + n]
        _cut(first, left, known, width)
        order, new = _sorted_places(first, n)
        rank = np.empty(n, np.int64)
        places = np.arange(n)
        rank[order] = np.maximum.accumulate(np.where(new[:-1], places, 0))
        # Only groups of more than one suffix are sorted further, by what follows the part known.
        while len(places := places[~(new[places] & new[places + 1])]):
            members = order[places]
            following = np.where(left[members] > known, rank[np.minimum(members + known, n - 1)] + len(pieces), owner[members])
            group = np.cumsum(new[places])
            bits = (n + len(pieces)).bit_length()
            if int(group[-1]).bit_length() + bits + len(places).bit_length() <= 64:
                by, differs = _sorted_places((group << bits | following).astype(np.uint64), len(places))
            else:
                by = np.lexsort((following, group))
                differs = np.ones(len(places) + 1, bool)
                differs[1:-1] = (np.diff(following[by]) != 0) | (np.diff(group) != 0)
            members = members[by]
            order[places] = members
            new[places] = differs[:-1]
            rank[members] = np.maximum.accumulate(np.where(differs[:-1], places, 0))
            known *= 2
        return cls(text, offsets, order, rank, words)

    def common_prefixes(self, most: int) -> np.ndarray:
        """For each place that has ``most`` bytes ahead, those it shares with the suffix sorted before it.

        Kasai's algorithm on all strings side by side: a step to the next byte
        loses at most one byte of the prefix.
        """
        shared = np.zeros(len(self.text), np.int64)
        begins, ends = self.offsets[:-1], self.offsets[1:]
        end_of = np.repeat(ends, ends - begins)
        active = np.flatnonzero(ends - begins >= most)
        held = np.zeros(len(active), np.int64)
        step = 0
        while len(active):
            at = begins[active] + step
            place = self.rank[at]
            before = self.order[np.maximum(place - 1, 0)]
            room = np.where(place > 0, np.minimum(end_of[at] - at, end_of[before] - before), 0)
            held = np.minimum(held, room)
            growing = np.flatnonzero(held < room)
            while len(growing):
                unlike = self.words[at[growing] + held[growing]] ^ self.words[before[growing] + held[growing]]
                held[growing] += 8 - np.searchsorted(_BYTE_STARTS, unlike, side="right")
                growing = growing[(unlike == 0) & (held[growing] < room[growing])]
            held = np.minimum(held, room)
            shared[at] = held
            step += 1
            more = ends[active] - begins[active] - step >= most
            active, held = active[more], np.maximum(held[more] - 1, 0)
        return shared

    def repeated(self, length: int) -> np.ndarray:
        """Which places start a string of ``length`` bytes that also starts elsewhere in the shard."""
        again = self.common_prefixes(length) >= length
        out = again.copy()
        out[self.order[self.rank[np.flatnonzero(again)] - 1]] = True
        return out

    def find(self, other: Shard, places: np.ndarray, length: int) -> np.ndarray:
        """Where in this shard's order each string of ``other`` stands, or -1: a binary search."""
        low, high = np.zeros(len(places), np.int64), np.full(len(places), len(self.order))
        end_of = np.repeat(self.offsets[1:], np.diff(self.offsets))

        def compare(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
            sign = np.zeros(len(mine), np.int8)
            open_ = np.arange(len(mine))
            for k in [*range(0, length - 8, 8), length - 8]:
                ahead = end_of[mine[open_]] - mine[open_] - k
                fits = ahead >= 8
                a = np.where(ahead > 0, self.words[np.minimum(mine[open_] + k, len(self.words) - 1)], np.uint64(0))
                b = other.words[theirs[open_] + k]
                # A suffix that ends early sorts before what goes on; its last word is cut at its end.
                sign[open_] = np.where(a < b, -1, np.where(a > b, 1, np.where(fits, 0, -1)))
                open_ = open_[(a == b) & fits]
            return sign

        while (going := np.flatnonzero(low < high)).size:
            middle = (low[going] + high[going]) // 2
            less = compare(self.order[middle], places[going]) < 0
            low[going[less]] = middle[less] + 1
            high[going[~less]] = middle[~less]
        hit = np.minimum(low, len(self.order) - 1)
        return np.where((low < len(self.order)) & (compare(self.order[hit], places) == 0), hit, -1)


def _ranges(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


_RANGES = "array<struct<first: int, last: int>>"
_RANGES_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def repeated_by_suffix_arrays(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """``(anchor, content_hash, repeated)`` of runs ``(anchor, content_hash, bytes)`` that arrive by anchor."""
    open_: list[tuple[Shard, np.ndarray, list[tuple[int, int]]]] = []  # earlier shards with the current anchor
    rows: list[tuple[int, int, bytes]] = []
    size = 0

    def finish(shards: list[tuple[Shard, np.ndarray, list[tuple[int, int]]]]) -> Iterator[pa.RecordBatch]:
        for shard, flags, names in shards:
            bounds = zip(shard.offsets[:-1].tolist(), shard.offsets[1:].tolist())
            found = [_ranges(flags[a : b - length + 1]) for a, b in bounds]
            anchors, hashes = zip(*names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(hashes, pa.int64()), pa.array(found, _RANGES_TYPE)],
                names=["anchor", "content_hash", "repeated"],
            )

    def close() -> Iterator[pa.RecordBatch]:
        nonlocal size
        shard = Shard.build([r[2] for r in rows])
        flags, names = shard.repeated(length), [(r[0], r[1]) for r in rows]
        if open_ and open_[-1][2][-1][0] != names[0][0]:
            yield from finish(open_)
            open_.clear()
        shared = [i for i, name in enumerate(names) if open_ and name[0] == open_[-1][2][-1][0]]
        if shared:
            spans = [np.arange(shard.offsets[i], shard.offsets[i + 1] - length + 1) for i in shared]
            places = np.concatenate(spans)
            for earlier, marked, _ in open_:
                hits = earlier.find(shard, places, length)
                flags[places[hits >= 0]] = True
                marked[earlier.order[hits[hits >= 0]]] = True
        if open_ and names[-1][0] != open_[-1][2][-1][0]:
            yield from finish(open_)
            open_.clear()
        open_.append((shard, flags, names))
        rows.clear()
        size = 0

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content_hash", "bytes"))):
            rows.append(row)
            size += len(row[2])
            if size >= shard_bytes:
                yield from close()
    if rows:
        yield from close()
    yield from finish(open_)


def repeated_spans(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, most_runs: int | None = None
) -> DataFrame:
    """``(id, runs)`` of the documents in which anything repeats.

    ``runs`` lists ``(start, repeated)``: strings of ``length`` bytes that also
    start elsewhere are at ``start`` plus each number in the ranges. Null and
    short texts repeat nothing. Ids must be whole numbers, and of repeated rows
    each counts as a text; rows without an id are left out. Anchors of over
    ``most_runs`` different runs (``MOST_RUNS`` if not given) are compared by
    hashes, the others by suffix arrays; the result is the same.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("content")).where("id IS NOT NULL")
    runs = _runs(rows, length)
    anchors = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    members = stored(runs.join(anchors, "anchor"), "anchored-runs")

    # One row per different run; a second copy anywhere makes all of it repeated.
    by_content = members.groupBy("anchor", "content_hash").agg(
        F.count("id").alias("copies"), F.min(F.struct("id", "start", "strings")).alias("one")
    )
    by_content = stored(by_content, "different-runs")
    whole = by_content.where("copies > 1").select(
        "anchor", "content_hash", F.array(F.struct(F.lit(0).alias("first"), (F.col("one.strings") - 1).cast("int").alias("last"))).alias("repeated")
    )
    rivals = by_content.groupBy("anchor").agg(F.count("copies").alias("runs"), F.min("copies").alias("fewest"))
    rivals = stored(rivals.where("runs > 1 AND fewest = 1").select("anchor", (F.col("runs") > (most_runs or MOST_RUNS)).alias("many")), "contested-anchors")
    wanted = by_content.join(rivals, "anchor").select("anchor", "content_hash", "copies", "many", "one.*")
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "content_hash", "start", "strings", "many")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, cuts in zip(batch.column("content"), batch.column("cuts")):
                whole_text = (content.as_py() or "").encode()
                found = [(c["anchor"], c["content_hash"], c["many"], whole_text[c["start"] : c["start"] + c["strings"] + length - 1]) for c in cuts.as_py()]
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["anchor", "content_hash", "many", "bytes"]
                )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, data in zip(batch.column("anchor"), batch.column("content_hash"), batch.column("bytes")):
                part = np.frombuffer(data.as_buffer(), np.uint8)
                at = np.arange(len(part) - length + 1)
                found = SpanHashes(part).of(at, at + length).view(np.int64)
                columns = [np.full(len(at), anchor.as_py()), np.full(len(at), content.as_py()), at.astype(np.int32), found]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "content_hash", "at", "string"])

    pieces = stored(
        rows.join(per_text, "id").select("content", "cuts").mapInArrow(cut, "anchor long, content_hash long, many boolean, bytes binary"),
        "contested-runs",
    )
    few = pieces.where("NOT many").select("anchor", "content_hash", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(
        lambda batches: repeated_by_suffix_arrays(batches, length), f"anchor long, content_hash long, repeated {_RANGES}"
    )
    hashed = pieces.where("many").mapInArrow(strings, "anchor long, content_hash long, at int, string long")
    often = hashed.groupBy("anchor", "string").count().where("count > 1")
    spread = (
        hashed.join(often, ["anchor", "string"])
        .groupBy("anchor", "content_hash")
        .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("repeated"))
    )
    single = by_content.where("copies = 1").select("anchor", "content_hash")
    partly = compared.union(spread).where(F.size("repeated") > 0).join(single, ["anchor", "content_hash"])
    results = stored(whole.union(partly), "repeated-strings")
    return (
        members.join(results, ["anchor", "content_hash"])
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "repeated")).alias("runs"))
        .withColumnRenamed("id", id)
    )


def covered(runs: list[dict] | None, length: int = LENGTH) -> list[tuple[int, int]]:
    """Merged ``(start, end)`` byte spans that the strings in ``runs`` cover."""
    spans = sorted((r["start"] + s["first"], r["start"] + s["last"] + length) for r in runs or [] for s in r["repeated"])
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def without_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, most_runs: int | None = None
) -> DataFrame:
    """``docs``, all columns, their texts without repeated passages.

    A character goes only if all its bytes do. Documents of which nothing but
    white space remains go; those that were so from the start stay.
    """
    found = repeated_spans(docs, id, text, length, most_runs).toDF("id", "runs")
    at, names = docs.columns.index(text), docs.columns
    # Numbered names can't clash with those of the found spans.
    numbered = docs.toDF(*(f"column{n}" for n in range(len(names))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(at).to_pylist(), []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                if runs:
                    data, parts, last = (texts[i] or "").encode(), [], 0
                    for start, end in covered(runs, length):
                        while start < end and data[start] & 0xC0 == 0x80:
                            start += 1
                        while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                            end -= 1
                        parts.append(data[last:start])
                        last = end
                    texts[i] = b"".join([*parts, data[last:]]).decode()
                keep.append(not runs or bool(texts[i].strip()))
            columns = [batch.column(c) for c in range(len(names))]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep, pa.bool_()))

    joined = numbered.join(found, numbered[f"column{names.index(id)}"].cast("long") == found["id"], "left").drop("id")
    return joined.mapInArrow(run, docs.schema)


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes and spans repeated passages take, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_spans(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, digest, last = (text.as_py() or "").encode(), hashlib.sha256(), 0
                spans = covered(runs.as_py())
                for start, end in spans:
                    digest.update(data[last:start])
                    last = end
                digest.update(data[last:])
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), digest.hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=fields)

    fields = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return docs.join(found, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
