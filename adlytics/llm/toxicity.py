"""Toxicity scores learned by weak supervision.

Many weak voters, words and word beginnings that are typical of toxic texts,
each flag a text or abstain. A generative label model estimates how often each
voter fires on toxic and on clean texts, and how far voters merely repeat one
another, from the pattern of their votes. Its posterior labels train a linear
classifier, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.tables import stored
from adlytics.llm.texts import SpanHashes, row_slices, text_bytes
from adlytics.sources.tables import read_table

# The label model and classifier are fitted on so many labelled texts at most.
SAMPLE = 20_000
VOTERS = 400
LEAST_TEXTS = 3
LEAST_PRECISION = 0.8
LEAST_LIFT = 100.0
# Word beginnings of these lengths in bytes also vote, to catch inflected forms.
BEGINNINGS = (4, 5, 7)
TOXIC_FROM = 0.7

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _patterns(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, row, pattern)`` by slices of rows: hashes of words and their beginnings."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = _LETTER[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[bounds] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        row = np.searchsorted(bounds, begin, side="right") - 1
        hashes = SpanHashes(part, _LOWER)
        rows, found = [row], [hashes.of(begin, end)]
        for size in BEGINNINGS:
            longer = end - begin > size
            rows.append(row[longer])
            found.append(hashes.of(begin[longer], begin[longer] + size))
        yield first, last, np.concatenate(rows), np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """Voting patterns in ascending order, their weights, and the bias."""

    patterns: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, row: np.ndarray, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, voter)`` of each voter that fires, once per row."""
        if not len(self.patterns):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        possible = np.zeros(1 << 16, bool)
        possible[self.patterns & np.uint64(0xFFFF)] = True
        some = np.flatnonzero(possible[pattern & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.patterns, pattern[some]), len(self.patterns) - 1)
        hit = self.patterns[at] == pattern[some]
        fired = np.unique(row[some[hit]] * len(self.patterns) + at[hit])
        return fired // len(self.patterns), fired % len(self.patterns)


def posterior_labels(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each row of 0/1 ``votes`` is toxic, by expectation maximization.

    A voter that doesn't fire abstains. Every voter is taken to fire at least
    ``LEAST_LIFT`` times as often on toxic texts, which keeps the two classes
    from swapping or settling on one topic. Voters that fire together more than
    their accuracies explain share one vote.
    """
    toxic = np.where(votes.any(axis=1), 0.9, 0.01)
    for _ in range(rounds):
        total = toxic.sum()
        on_toxic = (toxic @ votes + 0.5) / (total + 1)
        on_clean = ((1 - toxic) @ votes + 0.05) / (len(votes) - total + 1)
        apart = votes - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)
        spread = np.sqrt((apart**2).sum(axis=0)) + 1e-9
        alike = apart.T @ apart / np.outer(spread, spread)
        shares = 1 / np.maximum(1, np.where(alike > 0.5, alike, 0).sum(axis=0))
        prior = np.clip(total / len(votes), 1e-4, 0.5)
        evidence = votes @ (shares * np.log(np.maximum(on_toxic / on_clean, LEAST_LIFT)))
        silent = ~votes.any(axis=1)
        new = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence, -30, 30)))
        new[silent] = 0.01
        if np.abs(new - toxic).max() < 1e-4:
            return new
        toxic = new
    return toxic


def _fit_linear(votes: np.ndarray, toxic: np.ndarray, decay: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights, ridge = np.zeros(x.shape[1]), np.append(np.full(votes.shape[1], decay), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit voters, label model and classifier on at most ``SAMPLE`` labelled texts.

    Labels choose the voters; rows without a label are left out. Without a
    toxic text there are no voters, and every score is 0.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("content"))
    sample = stored(texts.join(F.broadcast(known), "id").select("content", "label"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy() == 1
            for first, _, row, pattern in _patterns(batch.column("content")):
                order = np.lexsort((row, pattern))
                row, pattern = row[order], pattern[order]
                once = np.ones(len(row), bool)
                once[1:] = (row[1:] != row[:-1]) | (pattern[1:] != pattern[:-1])
                names, where = np.unique(pattern[once], return_inverse=True)
                bad = np.bincount(where, weights=toxic[first + row[once]], minlength=len(names)).astype(np.int64)
                both = np.bincount(where, minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(both)], names=["pattern", "toxic", "texts"])

    typical = (
        sample.mapInArrow(count, "pattern long, toxic long, texts long")
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_PRECISION * F.col("texts")))
        .orderBy(F.desc("toxic"), "pattern")
        .limit(VOTERS)
    )
    patterns = np.sort(np.array([r.pattern for r in typical.select("pattern").collect()], np.int64).view(np.uint64))
    draft = ToxicityModel(patterns, np.zeros(len(patterns)), -30.0)
    if not len(patterns):
        return draft

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, pattern in _patterns(batch.column("content")):
                votes = np.zeros((last - first, len(patterns)), np.uint8)
                votes[draft.votes(row, pattern)] = 1
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in np.packbits(votes, axis=1)], pa.binary())], names=["votes"])

    packed = sample.mapInArrow(vote, "votes binary").collect()
    bits = np.frombuffer(b"".join(bytes(r.votes) for r in packed), np.uint8).reshape(len(packed), -1)
    votes = np.unpackbits(bits, axis=1)[:, : len(patterns)].astype(np.float64)
    weights, bias = _fit_linear(votes, posterior_labels(votes))
    return ToxicityModel(patterns, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score)`` for every row, from 0 to 1; null and empty texts get the score of no vote."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.full(batch.num_rows, model.bias)
            for first, _, row, pattern in _patterns(batch.column("content")):
                fired, voter = model.votes(row, pattern)
                np.add.at(sums, first + fired, model.weights[voter])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], names=["id", "score"])

    chosen = docs.select(F.col(id).alias("id"), F.col(text).alias("content"))
    return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
