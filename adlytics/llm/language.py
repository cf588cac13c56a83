"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams by rank. A text
gets the language whose profile its own most frequent n-grams are least out of
place in (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlytics.llm.texts import mix, row_slices, text_bytes
from adlytics.sources.tables import read_table

UNDETERMINED = "und"
PROFILE_SIZE = 400
LONGEST_GRAM = 3
_GRAM_BITS = np.uint64(40)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per language, its n-grams in ascending order and their ranks."""

    languages: list[str]
    grams: list[np.ndarray]
    ranks: list[np.ndarray]
    size: int


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def _gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, gram, count)`` of the n-grams within words, a space at either end."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths + 1)
    letters = _letters()[codes]
    # One space between words is enough; runs of other characters fold into it.
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    letters, row = letters[keep].astype(np.uint64), row[keep]
    keys = []
    gram = np.zeros(len(letters), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        size = len(letters) - n + 1
        if size <= 0:
            break
        gram = gram[:size] * np.uint64(0x100000001B3) + letters[n - 1 :] + np.uint64(n)
        # No n-gram spans two words, and a lone space says nothing.
        within = row[:size] == row[n - 1 :]
        for k in range(1, n - 1):
            within &= letters[k : k + size] > 0
        within &= (letters[:size] > 0) | ((letters[n - 1 :] > 0) if n > 1 else False)
        keys.append((row[:size][within] << _GRAM_BITS) | (mix(gram[within]) >> np.uint64(24)))
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    ordered = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(ordered)))
    ordered = ordered[first]
    return (ordered >> _GRAM_BITS).astype(np.int64), ordered & np.uint64((1 << 40) - 1), counts


def _text_slices(column: pa.Array) -> Iterator[list[str]]:
    _, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        yield pc.fill_null(column.slice(first, last - first), "").to_pylist()


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("language").to_pylist()
        at = 0
        for texts in _text_slices(batch.column("content")):
            here = names[at : at + len(texts)]
            at += len(texts)
            row, gram, count = _gram_counts(texts)
            known = {name: i for i, name in enumerate(dict.fromkeys(here))}
            language = np.array([known[n] for n in here], np.uint64)[row]
            keys, where = np.unique((language << _GRAM_BITS) | gram, return_inverse=True)
            totals = np.bincount(where, weights=count, minlength=len(keys)).astype(np.int64)
            labels = list(known)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([labels[i] for i in (keys >> _GRAM_BITS).tolist()], pa.string()),
                    pa.array((keys & np.uint64((1 << 40) - 1)).astype(np.int64)),
                    pa.array(totals),
                ],
                names=["language", "gram", "n"],
            )


def fit_profiles(
    labelled: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Learn one profile per language from all labelled texts.

    Rows without a language are left out; an empty table gives no languages.
    Only ``size`` n-grams per language reach the driver.
    """
    rows = labelled.select(F.col(text).alias("content"), F.col(language).alias("language")).where("language IS NOT NULL")
    counts = (
        rows.mapInArrow(_count_by_language, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    found: dict[str, list[tuple[int, int]]] = {}
    for r in top.select("language", "gram", "place").collect():
        found.setdefault(r[0], []).append((r[1], r[2] - 1))
    languages = sorted(found)
    pairs = [np.array(sorted(found[name]), np.int64) for name in languages]
    return LanguageProfiles(languages, [p[:, 0].astype(np.uint64) for p in pairs], [p[:, 1] for p in pairs], size)


def identify_texts(texts: list[str], profiles: LanguageProfiles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(language, score, distance)`` of each text.

    ``language`` indexes ``profiles.languages``, -1 where the text has no letter
    or no language is known. ``distance`` is the mean out-of-place distance to
    the best profile, from 0 to 1. ``score`` is how much nearer the best profile
    is than the next, from 0 to 1.
    """
    rows = len(texts)
    row, gram, count = _gram_counts(texts)
    if not len(row) or not profiles.languages:
        return np.full(rows, -1), np.zeros(rows), np.ones(rows)
    order = np.lexsort((gram, -count, row))
    row, gram = row[order], gram[order]
    begins = np.searchsorted(row, np.arange(rows))
    place = np.arange(len(row)) - begins[row]
    top = place < profiles.size
    row, gram, place = row[top], gram[top], place[top]
    held = np.bincount(row, minlength=rows)
    away = np.empty((len(profiles.languages), rows))
    for i, (known, ranks) in enumerate(zip(profiles.grams, profiles.ranks)):
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        off = np.where(known[at] == gram, np.abs(ranks[at] - place), profiles.size)
        away[i] = np.bincount(row, weights=off, minlength=rows) / np.maximum(held, 1) / profiles.size
    best = np.argmin(away, axis=0)
    nearest = away[best, np.arange(rows)]
    others = np.sort(away, axis=0)[1] if len(away) > 1 else np.ones(rows)
    score = np.clip(1 - nearest / np.maximum(others, 1e-9), 0, 1)
    return np.where(held > 0, best, -1), np.where(held > 0, score, 0.0), np.where(held > 0, nearest, 1.0)


def identify(docs: DataFrame, profiles: LanguageProfiles, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row; ``und`` where a text has no letter.

    Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for texts in _text_slices(batch.column("content")):
                language, score, _ = identify_texts(texts, profiles)
                names += [profiles.languages[i] if i >= 0 else UNDETERMINED for i in language.tolist()]
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)]))],
                names=["id", "lang_pred", "score"],
            )

    chosen = docs.select(F.col(id).alias("id"), F.col(text).alias("content"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)


def keep_identified(
    docs: DataFrame, profiles: LanguageProfiles, text: str = "text", max_distance: float = 0.97
) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a known language.

    Texts without a letter go, and so do texts whose n-grams are all but absent
    from every profile (mean out-of-place distance above ``max_distance``).
    """
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [np.empty(0, bool)]
            for texts in _text_slices(batch.column(at)):
                language, _, distance = identify_texts(texts, profiles)
                keep.append((language >= 0) & (distance <= max_distance))
            yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = fit_profiles(docs.where(~held_out))
    return identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
