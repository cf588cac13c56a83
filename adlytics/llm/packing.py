"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized where they lie, and only one row per piece moves on.
How pieces combine depends on their lengths alone, so the plan is made on the
histogram of lengths, which has at most ``capacity`` entries however many
documents there are:

1. Exact complements: lengths, and sums of two and three of them, that fill a
   sequence to the last token are looked up and used as often as the counts allow.
2. The rest goes, longest first, into the fullest sequence that has room.

Every piece then finds its place by its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlytics.llm.tables import stored
from adlytics.llm.texts import row_slices, text_bytes
from adlytics.llm.word_tokenizer import release_tokenizers, word_tokenizer
from adlytics.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Ranks within a length are counted in parts of about so many pieces, so no length is one task's work.
RANKED_TOGETHER = 100_000


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32[, ids])``, one row per piece.

    Each text's ids end with ``END_ID``; a null or empty text has that id alone.
    Only texts of more than ``capacity`` ids are cut. ``tokenizer`` is the path
    of a tokenizer file with ids below 65,536 that every worker can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            names = batch.column(0)
            data, offsets = text_bytes(batch.column("content"))
            for first, last in row_slices(offsets, 1 << 20):
                found, bounds = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                rows: list[tuple[int, int, int, int, int]] = []
                kept = []
                for at, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                    ids = np.append(found[begin:end].astype("<u4"), np.uint32(END_ID))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((at, piece, start, len(part), zlib.crc32(part)))
                        if keep_ids:
                            kept.append(part)
                at, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
                columns = [names.take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), np.concatenate(kept).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=fields)

    fields = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    chosen = docs.select(F.col(id).alias("id"), F.col(text).alias("content"))
    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id)


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which lengths share a sequence, and how many such sequences.

    ``counts[n]`` pieces have length ``n``, for ``n`` from 0 to ``capacity``.
    """
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(*lengths: int) -> bool:
        """Fill as many sequences with these lengths as there are pieces for."""
        times = min(left[n] // k for n, k in Counter(lengths).items())
        if times:
            for n in lengths:
                left[n] -= times
            plan.append((tuple(sorted(lengths, reverse=True)), int(times)))
        return bool(times)

    transform = 1 << (2 * capacity).bit_length()
    use(capacity)
    for largest in range(capacity - 1, 0, -1):
        gap = capacity - largest
        if left[largest]:
            use(largest, gap)
        # Two lengths that add up to the gap, then three.
        while left[largest] and gap > 1:
            low = np.arange(1, gap // 2 + 1)
            pairs = low[(left[low] > 0) & (left[gap - low] > 0)][::-1]
            if not any([use(largest, int(n), gap - int(n)) for n in pairs if left[largest]]):
                break
        if left[largest] and gap > 2:
            # Sums that two available lengths can make, all at once by convolution.
            spectrum = np.fft.rfft(left[:gap] > 0, transform)
            pair_sums = np.fft.irfft(spectrum * spectrum, transform)[:gap] > 0.5
            third = np.arange(1, gap)
            thirds = third[(left[third] > 0) & pair_sums[gap - third]]
            for third in thirds[::-1].tolist():
                rest = gap - third
                low = np.arange(1, rest // 2 + 1)
                pairs = low[(left[low] > 0) & (left[rest - low] > 0)]
                if len(pairs):
                    use(largest, third, int(pairs[-1]), rest - int(pairs[-1]))
                if not left[largest]:
                    break
    # Best fit for what has no exact complement; open[gap] holds partly filled sequences.
    open_: dict[int, Counter[tuple[int, ...]]] = {}
    room = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        while left[length]:
            fits = np.flatnonzero(room[length:])
            if len(fits):
                gap = length + int(fits[0])
                held, times = open_[gap].popitem()
                if times > left[length]:
                    open_[gap][held] = times - int(left[length])
                    times = int(left[length])
                room[gap] = bool(open_[gap])
            else:
                each = capacity // length
                gap, held = capacity, ()
                times = -(-int(left[length]) // each)
                if times > 1:
                    times = int(left[length]) // each
                    held = (length,) * (each - 1)
                    gap -= length * (each - 1)
                    left[length] -= times * (each - 1)
                else:
                    times = 1
            left[length] -= times
            open_.setdefault(gap - length, Counter())[(*held, length)] += times
            room[gap - length] = True
    plan += [(held, times) for group in open_.values() for held, times in group.items() if times]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[int, np.ndarray]:
    """For each length, runs of ranks with the first sequence and the offset that they go to."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            runs.setdefault(n, []).append((int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return {n: np.array(r, np.int64).T for n, r in runs.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as can be.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns, repeated
    rows and nulls in them are kept as they are. It is stored once with a number
    per row, and only those numbers and the lengths are ranked. An empty table
    gives an empty result.
    """
    row = "row"
    while row in pieces.columns:
        row += "_"
    numbered = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "packing")
    parts = 1 + numbered.count() // RANKED_TOGETHER
    lengths = numbered.select(F.col(row).alias("row"), "length", F.pmod(F.xxhash64(row), F.lit(parts)).alias("part"))
    counted = stored(lengths.groupBy("length", "part").agg(F.count("row").alias("n")), "packing-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            number, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            by_length = np.argsort(length, kind="stable")
            groups, firsts = np.unique(length[by_length], return_index=True)
            for n, rows in zip(groups.tolist(), np.split(by_length, firsts[1:])):
                begin, first, where = places[n]
                hit = np.searchsorted(begin, rank[rows], side="right") - 1
                number[rows] = first[hit] + rank[rows] - begin[hit]
                offset[rows] = where[hit]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(number), pa.array(offset)], names=[row, "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = lengths.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")))
    ranked = ranked.join(counted.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.select("row", "length", (F.col("rank") - 1 + F.col("before")).alias("rank"))
    placed = ranked.mapInArrow(place, f"{row} long, sequence_id long, offset long")
    return numbered.join(placed, row).drop(row)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4,096 tokens.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(tokenized_pieces(read_table(spark, data_dir, "documents"), path))
