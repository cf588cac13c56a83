"""Collocations against brute force, on texts made up by the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adlytics.llm import phrases
from adlytics.llm.texts import mix


def expected(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [n for other, n in f.items() if n >= least and len(other) > len(phrase) and phrase in (other[:2], other[1:])]
            if any(100 * n >= 50 * a for n in around):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.mark.parametrize("tries, top", [(1, 25), (40, 2000)])
def test_collocations(spark, monkeypatch, tries, top):
    rng = random.Random(tries)
    if tries > 1:
        monkeypatch.setattr(phrases, "TRIE_PHRASES", 60)
    vocabulary = [f"w{n}" for n in range(60)] + ["é", "É", "中文", "a" * 400, "Ab", "ab"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    rows = [("en", None), ("de", ""), (None, " . ,"), ("fr", "one two")]
    for lang in ("en", "de", None, "und"):
        for _ in range(120):
            words = rng.choices(vocabulary, weights, k=rng.randrange(60))
            for _ in range(3):
                words[rng.randrange(len(words) + 1) : 0] = rng.choice(["New York City", "ha ha ha ha", "x y", "no one else"]).split()
            rows.append((lang, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\x0b", " \x00 "]) for w in words)))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string").repartition(3)
    found = {tuple(r) for r in phrases.collocations(docs, least=5, top=top).collect()}
    assert found == expected(rows, 5, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_for_large_counts(spark):
    cases = [(10**12 + 7, 10**12 + 9, 10**13 + 1), (3, 3, 3), (999_999_999_999_999, 999_999_999_999_999, 999_999_999_999_999), (10, 3_333, 3)]
    rows = phrases.scored(spark.createDataFrame(cases, "a long, l long, r long")).collect()
    assert [r.score for r in rows] == [1_000_000 * a * a // (l * r) for a, l, r in cases]


def test_trie_of_words_with_many_successors():
    rng = np.random.default_rng(3)
    words = mix(np.arange(1, 3001, dtype=np.uint64))
    text = words[np.minimum(rng.zipf(1.3, 60_000), 3000) - 1]
    follows = rng.random(len(text)) < 0.9
    every = Counter()
    for n in (2, 3):
        for i in range(len(text) - n + 1):
            if follows[i + 1 : i + n].all():
                every[(*text[i : i + n].tolist(), *[0] * (3 - n))] += 1
    chosen = [p for i, p in enumerate(sorted(every)) if i % 3]
    trie = phrases.PhraseTrie(np.array(chosen, np.uint64))
    empty = np.empty(0, np.int64)
    counts = np.zeros(len(chosen), np.int64)
    trie.count(phrases.Words(empty, empty, empty, empty, text, follows), 3, counts)
    assert counts.tolist() == [every[p] for p in chosen]
