"""Collocations: phrases whose words occur together far more often than their parts suggest.

Every part of a frequent phrase is frequent itself. So phrases grow word by
word: only where two frequent phrases overlap can a longer one be frequent.
What is frequent is passed on as a bit map of fixed size, which may let a rare
phrase through but never stops a frequent one. The candidates that remain go
into double-array tries of bounded size. Each is sent to all tasks, which move
all positions of their texts through it at once, a word at a time, and count
where phrases end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlytics.llm.hash_index import HashIndex
from adlytics.llm.tables import stored
from adlytics.llm.texts import LOWER_CASE, SpanHashes, mix, row_slices, text_bytes
from adlytics.sources.tables import read_table

LEAST_COUNT = 10
MOST_WORDS = 3
# A phrase goes if a longer one around it makes up at least this share of it, in percent.
COVERED_PERCENT = 50
PER_LANGUAGE = 2000
# 16 MB, and about 100 MB for a trie.
FILTER_BITS, TRIE_PHRASES = 27, 1_000_000
# Counts travel in arrays of so many phrases, and arrays of so many tasks are added up at a time.
COUNT_BLOCK, ADDED_TOGETHER = 1 << 14, 128
SLICE_BYTES = 1 << 21
# Longer words get a hash that is safe for any pattern in them.
_LONG_WORD = 256

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[9, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some texts in order; ``follows`` tells whether a word continues the piece of the one before.

    A hash is never 0, which marks the end of shorter phrases.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray
    follows: np.ndarray

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(positions, hashes)`` of all runs of ``n`` words within pieces."""
        at = np.arange(len(self.hashes) - n + 1) if len(self.hashes) >= n else np.empty(0, np.int64)
        for k in range(1, n):
            at = at[self.follows[at + k]]
        return at, phrase_hashes([self.hashes[at + k] for k in range(n)])


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    found = words[0]
    for word in words[1:]:
        found = mix(found * _STEP + word)
    return found


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The words of each slice of rows ``(lang, salt, content)``; equal words of two languages differ in their hashes."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("content"))
        salts = batch.column("salt").to_numpy().view(np.uint64)
        for first, last in row_slices(offsets, SLICE_BYTES):
            part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            if not len(part):
                continue
            edge = np.zeros(len(part) + 1, bool)
            edge[bounds] = True
            inside = ~_ENDS_WORD[part]
            begins, stops = inside.copy(), inside.copy()
            begins[1:] &= ~inside[:-1] | edge[1:-1]
            stops[:-1] &= ~inside[1:] | edge[1:-1]
            starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            texts = np.searchsorted(bounds, starts, side="right") - 1 + first
            hashes = SpanHashes(part, LOWER_CASE).of(starts, ends)
            for at in np.flatnonzero(ends - starts > _LONG_WORD).tolist():
                word = LOWER_CASE[part[starts[at] : ends[at]]].tobytes()
                hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            pieces = np.cumsum(_ENDS_PIECE[part] | edge[:-1])[starts]
            follows = np.append(False, pieces[1:] == pieces[:-1])[: len(starts)]
            yield batch, Words(part, starts, ends, texts, np.maximum(mix(hashes + salts[texts]), np.uint64(1)), follows)


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    """The words at these places as strings, A-Z in lower case."""
    starts, lengths = words.starts[at], words.ends[at] - words.starts[at]
    ends = np.cumsum(lengths)
    letters = words.data[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(LOWER_CASE[letters]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words in _words(batches):
        hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        columns = [batch.column("lang").take(pa.array(words.texts[first])), _spelled(words, first), pa.array(hashes.view(np.int64)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "hash", "n"])


def _bit_map(spark: SparkSession, phrases: DataFrame) -> Broadcast:
    """A bit for the hash of each phrase in ``phrases``, columns of word hashes."""
    block = 1 << 16

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = phrase_hashes([c.to_numpy().view(np.uint64) for c in batch.columns]) >> np.uint64(64 - FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(bits).astype(np.int64))], names=["bit"])

    def join(group: pa.Table) -> pa.Table:
        bits = np.zeros(block, bool)
        bits[group["bit"].to_numpy() % block] = True
        return pa.table({"block": [group["bit"][0].as_py() // block], "bits": [np.packbits(bits).tobytes()]})

    bits = phrases.mapInArrow(fill, "bit long").distinct()
    whole = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for number, part in bits.groupBy(F.expr(f"bit div {block}")).applyInArrow(join, "block long, bits binary").collect():
        whole[number * (block // 8) : (number + 1) * (block // 8)] = np.frombuffer(part, np.uint8)
    return spark.sparkContext.broadcast(whole)


def _has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _longer(n: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of ``n`` words whose first and last ``n - 1`` words are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            at, hashes = words.phrases(n - 1)
            known = np.zeros(len(words.hashes) + 1, bool)
            known[at[_has_bit(frequent.value, hashes)]] = True
            at, hashes = words.phrases(n)
            both = known[at] & known[at + 1]
            _, first, counts = np.unique(hashes[both], return_index=True, return_counts=True)
            at = at[both][first]
            columns = [pa.array(words.hashes[at + k].view(np.int64)) for k in range(n)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*_keys(n), "n"])

    return run


def _keys(n: int) -> list[str]:
    return [f"word{k}" for k in range(n)]


class PhraseTrie:
    """A double-array trie of phrases, given as rows of word hashes padded with 0.

    A word's code is split into two digits, so that a word with very many
    successors has no more children than one digit has values. From state ``s``
    digit ``d`` leads to ``base[s] + d`` if ``check`` there is ``s``.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        self.codes = HashIndex(len(phrases) // 2 + 1)
        self.codes.add(np.unique(phrases[phrases != 0]))
        self.shift = (max(self.codes.size - 1, 1).bit_length() + 1) // 2
        span = 1 << self.shift
        self.random = np.random.default_rng(0)
        # A phrase's first word is its first state. Nothing else lies there, nor where childless states point.
        self.reserved = max(self.codes.size, span)
        self.base = np.zeros(self.reserved + span, np.int32)
        self.check = np.full(self.reserved + span, -1, np.int32)
        self.check[: self.reserved] = -2
        words = [self.codes.find(column) for column in phrases.T]
        length = (phrases != 0).sum(axis=1)
        states = words[0].astype(np.int64)
        for k, code in enumerate(words[1:], 1):
            rows = np.flatnonzero(length > k)
            for digit in self._digits(code[rows]):
                states[rows] = self._grow(states[rows], digit)
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[states] = np.arange(len(phrases))

    def _digits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return codes >> self.shift, codes & ((1 << self.shift) - 1)

    def _grow(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Add a child per distinct parent and digit; returns the child of each."""
        edges, back = np.unique(parents << self.shift | digits, return_inverse=True)
        owner, digit = edges >> self.shift, edges & ((1 << self.shift) - 1)
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, np.int64)
        sizes = np.diff(np.append(heads, len(owner)))
        self._extend(3 * len(owner))
        # Large families come first, while there is much room.
        for least, most in ((64, 1 << self.shift), (16, 63), (4, 15), (2, 3), (1, 1)):
            family = np.flatnonzero((sizes >= least) & (sizes <= most))
            self._settle(owner, digit, heads[family], sizes[family], alone=least == 64)
        return (self.base[owner] + digit)[back]

    def _extend(self, slots: int) -> None:
        self.base = np.append(self.base, np.zeros(slots, np.int32))
        self.check = np.append(self.check, np.full(slots, -1, np.int32))

    def _settle(self, owner: np.ndarray, digit: np.ndarray, heads: np.ndarray, sizes: np.ndarray, alone: bool) -> None:
        """Find a base for each family of children such that no two want one slot."""
        span, tries = 1 << self.shift, 0
        if alone:
            # Too large to fit between others.
            first = len(self.base)
            self._extend(span * len(heads))
            bases = first + span * np.arange(len(heads))
        while len(heads):
            if not alone:
                bases = self.random.integers(self.reserved, len(self.base) - span + 1, len(heads))
            ends = np.cumsum(sizes)
            child = np.repeat(heads - (ends - sizes), sizes) + np.arange(ends[-1])
            slots, parent = np.repeat(bases, sizes) + digit[child], owner[child]
            free = np.logical_and.reduceat(self.check[slots] == -1, ends - sizes)
            trying = np.repeat(free, sizes)
            self.check[slots[trying]] = parent[trying]
            held = self.check[slots] == parent
            won = free & np.logical_and.reduceat(held, ends - sizes)
            back = trying & held & ~np.repeat(won, sizes)
            self.check[slots[back]] = -1
            self.base[owner[heads[won]]] = bases[won]
            heads, sizes, tries = heads[~won], sizes[~won], tries + 1
            alone = False
            if tries % 20 == 0:
                self._extend(len(self.base) // 4)

    def count(self, words: Words, most_words: int, counts: np.ndarray) -> None:
        """Add the occurrences of each phrase in ``words`` to ``counts``."""
        codes = self.codes.find(words.hashes)
        at = np.flatnonzero(codes >= 0)
        states = codes[at]
        for k in range(1, most_words):
            inside = at + k < len(codes)
            at, states = at[inside], states[inside]
            goes_on = words.follows[at + k] & (codes[at + k] >= 0)
            at, states = at[goes_on], states[goes_on]
            for digit in range(2):
                following = self.base[states] + self._digits(codes[at + k])[digit]
                reached = self.check[following] == states
                at, states = at[reached], following[reached]
            found = self.phrase[states]
            counts += np.bincount(found[found >= 0], minlength=len(counts))


_COUNTS = ["block", "part", "counts"]


def _added(group: pa.Table) -> pa.Table:
    """The sum of some tasks' counts of one block of phrases."""
    total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in group["counts"])
    return pa.table([[group["block"][0].as_py()], [group["part"][0].as_py() // ADDED_TOGETHER], [total.tobytes()]], names=_COUNTS)


def _count_phrases(rows: DataFrame, candidates: DataFrame, most_words: int) -> DataFrame:
    """``(number, n)``: occurrences of the numbered ``candidates``, by one trie per ``TRIE_PHRASES`` of them."""
    spark, keys = rows.sparkSession, _keys(most_words)
    tries = 1 + candidates.count() // TRIE_PHRASES
    found = []
    for trie in range(tries):
        part = candidates.where(F.pmod(F.xxhash64("number"), F.lit(tries)) == trie).select("number", *keys).toArrow()
        phrases = np.stack([part[k].to_numpy().view(np.uint64) for k in keys], axis=1)
        sent = spark.sparkContext.broadcast((PhraseTrie(phrases), part["number"].to_numpy()))

        def run(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            trie, numbers = sent.value
            counts = np.zeros(len(numbers), np.int64)
            for _, words in _words(batches):
                trie.count(words, most_words, counts)
            blocks = [counts[at : at + COUNT_BLOCK].tobytes() for at in range(0, len(counts), COUNT_BLOCK)]
            part = np.full(len(blocks), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array(part), pa.array(blocks, pa.binary())], names=_COUNTS)

        def unpack(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                    n = np.frombuffer(counts, np.int64)
                    numbers = sent.value[1][block * COUNT_BLOCK :][: len(n)]
                    yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(n)], names=["number", "n"])

        counted = rows.mapInArrow(run, "block long, part long, counts binary")
        # Three rounds are enough for two million tasks.
        for _ in range(3):
            counted = counted.groupBy("block", F.expr(f"part div {ADDED_TOGETHER}")).applyInArrow(_added, "block long, part long, counts binary")
        found.append(stored(counted.mapInArrow(unpack, "number long, n long"), "phrase-counts"))
        sent.destroy()
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole


def scored(cuts: DataFrame) -> DataFrame:
    """``cuts`` with ``score``, ``floor(1,000,000 a² / (l r))``, exact for counts below 10^15."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    return cuts.withColumns({"top": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "bottom": l * r}).withColumn("score", F.expr("top div bottom")).drop("top", "bottom")


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT, most_words: int = MOST_WORDS, top: int = PER_LANGUAGE
) -> DataFrame:
    """Each language's ``top`` phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words are runs without white space in pieces that punctuation and line ends
    divide; A-Z count as a-z. A phrase of 2 to ``most_words`` words with ``a``
    occurrences, at least ``least``, is cut where that explains it best: ``l`` and
    ``r`` count the parts, ``n`` all words of the language. A phrase inside a longer
    one goes if that makes up half of its occurrences. Ties are ordered by count,
    then by the phrase's bytes. Null languages count as ``und``, null texts are
    empty, repeated rows count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.col(lang), F.lit("und"))
    rows = docs.select(name.alias("lang"), F.xxhash64(name).alias("salt"), F.col(text).alias("content"))
    counted = rows.mapInArrow(_count_words, "lang string, word string, hash long, n long")
    vocabulary = stored(counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "phrase-words")
    frequent = vocabulary.where(F.col("n") >= least)

    longer, shorter = [], frequent.select(F.col("hash").alias("word0"))
    for n in range(2, most_words + 1):
        known = _bit_map(spark, shorter)
        seen = rows.mapInArrow(_longer(n, known), ", ".join(f"{k} long" for k in [*_keys(n), "n"]))
        found = stored(seen.groupBy(*_keys(n)).agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n"), "phrase-candidates")
        known.destroy()
        longer.append(found.select(*_keys(n), *[F.lit(0).cast("long").alias(k) for k in _keys(most_words)[n:]]))
        shorter = found
    candidates = longer[0]
    for part in longer[1:]:
        candidates = candidates.unionByName(part)
    candidates = stored(candidates.withColumn("number", F.monotonically_increasing_id()), "phrase-candidates")

    words = F.filter(F.array(*_keys(most_words)), lambda w: w != 0)
    counts = _count_phrases(rows, candidates, most_words).join(candidates, "number").select(words.alias("words"), "n")
    phrases = stored(counts.where(F.col("n") >= least), "phrases")
    parts = phrases.unionByName(frequent.select(F.array("hash").alias("words"), "n"))

    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.slice("words", 1, F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select(F.col("words").alias(side), F.col("n").alias(count)), side)
    best = scored(cuts).groupBy("words").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("words", "best.*")

    if most_words > 2:
        spans = [(first, n) for n in range(2, most_words) for first in range(1, most_words - n + 2)]
        inner = [F.when((F.size("words") > n) & (F.size("words") >= first + n - 1), F.slice("words", first, n)) for first, n in spans]
        around = phrases.select("n", F.explode(F.array(*inner)).alias("words")).where(F.col("words").isNotNull())
        around = around.groupBy("words").agg(F.max("n").alias("around"))
        best = best.join(around, "words", "left").where(F.expr(f"around IS NULL OR 100 * around < {COVERED_PERCENT} * a"))

    order = [F.col("score").desc(), F.col("a").desc()]
    spelled = best
    for k in range(most_words):
        key = F.get("words", F.lit(k))
        columns = [F.col("hash").alias("key"), F.col("word").alias(f"spelled{k}"), *([F.col("lang")] if k == 0 else [])]
        spelled = spelled.withColumn("wanted", key).join(frequent.select(*columns), F.col("wanted") == F.col("key"), "left").drop("key", "wanted")
        if k == 0:
            # Ties stay until the phrases are spelled.
            spelled = spelled.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = spelled.withColumn("phrase", F.concat_ws(" ", *[f"spelled{k}" for k in range(most_words)]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = spelled.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in the documents of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
