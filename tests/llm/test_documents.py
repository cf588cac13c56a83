"""The document operators against brute force, on small texts made up by the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlytics.llm import decontaminate, jaccard_join, language, packing, repeats, toxicity, word_tokenizer
from adlytics.llm.hash_index import HashIndex
from adlytics.llm.texts import text_bytes


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def edited(rng, text, share):
    return " ".join(f"new{rng.randrange(9999)}" if rng.random() < share else w for w in text.split(" "))


ODD = [None, "", "   \n", "one", "one two three", "ONE two three", "é" * 500, "ab" * 700]


def similar_groups(texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_similar_documents(documents):
    rng = random.Random(1)
    texts = list(ODD)
    for size in (4, 6, 9, 12, 15, 20, 40, 90, 150, 600):
        base = prose(rng, size)
        texts += [base, base, base + " end", *(edited(rng, base, s) for s in (0.005, 0.01, 0.02, 0.03, 0.05))]
    found = jaccard_join.similar_documents(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_groups(texts)
    kept = {r.doc_id for r in jaccard_join.one_per_group(documents(texts)).collect()}
    assert kept == {i for i, (_, c) in similar_groups(texts).items() if i == c}


def expected_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - length + 1):
            if counts[d[at : at + length]] > 1:
                gone.update(range(at, at + length))
        spans = sum(k - 1 not in gone for k in gone)
        out[i] = (len(gone), spans, bytes(b for k, b in enumerate(d) if k not in gone))
    return out


@pytest.mark.parametrize("most_runs", [1, 1000])
def test_repeated_passages(documents, monkeypatch, most_runs):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    rng = random.Random(2)
    passage = prose(rng, 80)
    texts = [*ODD, *(prose(rng, n) + " " + passage + " " + prose(rng, n) for n in (0, 5, 40)), edited(rng, passage, 0.03)]
    texts += ["é" + prose(rng, 60)] * 2 + [prose(rng, 90)]
    docs = documents(texts)
    found = {r.doc_id: repeats.covered(r.asDict(recursive=True)["runs"]) for r in repeats.repeated_spans(docs).collect()}
    for i, (removed, spans, _) in expected_removal(texts, 200).items():
        got = found.get(i, [])
        assert (sum(b - a for a, b in got), len(got)) == (removed, spans), i
    clashing = docs.withColumns({"id": F.lit(1), "runs": F.lit("r"), "_id": F.lit(2)})
    rows = repeats.without_repeats(clashing).collect()
    assert {(r.id, r.runs, r._id) for r in rows} == {(1, "r", 2)}
    kept = {r.doc_id: r.text for r in rows}
    assert kept[len(texts) - 1] == texts[-1] and 0 in kept and len(texts) - 2 not in kept


def test_strings_are_found_across_shards():
    import pyarrow as pa

    rng = random.Random(3)
    shared = prose(rng, 60).encode()
    pieces = [prose(rng, 3).encode() + shared[: 150 + 20 * i] + prose(rng, 9).encode() for i in range(9)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7] * 9), pa.array(range(9)), pa.array(pieces, pa.binary())], names=["anchor", "content_hash", "bytes"]
    )
    results = []
    for shard_bytes in (1, 700, 1 << 20):
        rows = [r for b in repeats.repeated_by_suffix_arrays(iter([batch]), 100, shard_bytes) for r in b.to_pylist()]
        results.append({r["content_hash"]: r["repeated"] for r in rows})
    assert results[0] == results[1] == results[2]
    expected = expected_removal([p.decode() for p in pieces], 100)
    for i, ranges in results[0].items():
        covered = {k for r in ranges for k in range(r["first"], r["last"] + 100)}
        assert len(covered) == expected[i][0]


@pytest.mark.parametrize("letters", [b"ab", b"\0a", bytes(range(256))])
def test_suffix_arrays_of_strings_that_end_within_others(letters):
    rng = random.Random(5)
    for _ in range(40):
        base = bytes(rng.choices(letters, k=60))
        cuts = [(rng.randrange(30), rng.randrange(16, 31)) for _ in range(8)]
        pieces = [base[at : at + size] + bytes(rng.choices(letters, k=rng.randrange(9))) for at, size in cuts]
        suffixes = [(piece[k:], i) for i, piece in enumerate(pieces) for k in range(len(piece))]
        order = repeats.Shard.build(pieces).order.tolist()
        assert order == sorted(range(len(suffixes)), key=suffixes.__getitem__)

        counts = Counter(p[k : k + 16] for p in pieces for k in range(len(p) - 15))
        expected = {i: [k for k in range(len(p) - 15) if counts[p[k : k + 16]] > 1] for i, p in enumerate(pieces)}
        columns = [pa.array([7] * 8), pa.array(range(8)), pa.array(pieces, pa.binary())]
        batch = pa.RecordBatch.from_arrays(columns, names=["anchor", "content_hash", "bytes"])
        for shard_bytes in (1, 100, 1 << 20):
            rows = [r for b in repeats.repeated_by_suffix_arrays(iter([batch]), 16, shard_bytes) for r in b.to_pylist()]
            found = {r["content_hash"]: [k for s in r["repeated"] for k in range(s["first"], s["last"] + 1)] for r in rows}
            assert found == expected


def test_suffix_array_of_more_places_than_packed_numbers_hold():
    data = np.random.default_rng(6).integers(0, 256, (75_000, 20), np.uint8)
    pieces = [row.tobytes() for row in data]
    first, second = repeats.Shard.build([*pieces, *pieces]).rank.reshape(2, *data.shape)
    # Suffixes of nine bytes and more occur in a string and its copy alone, so they are neighbours.
    assert (second[:, :12] == first[:, :12] + 1).all()


def test_packing_is_tight_and_gapless():
    rng = np.random.default_rng(4)
    for lengths in ([], [5], [64] * 3, rng.integers(1, 65, 500), rng.integers(30, 40, 77)):
        counts = np.bincount(np.array(lengths, int), minlength=65)
        plan = packing.plan_sequences(counts, 64)
        used = Counter(n for held, times in plan for n in held for _ in range(times))
        assert used == Counter(np.array(lengths, int).tolist())
        assert all(sum(held) <= 64 for held, _ in plan)
    counts = np.bincount(rng.integers(1, 40, 2000), minlength=65)
    least = -(-int(counts @ np.arange(65)) // 64)
    assert sum(times for _, times in packing.plan_sequences(counts, 64)) <= least + 1


def test_tokens_and_places(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [*ODD, "It's 12,5 € – don't!\x1cnext\xa0word", "Größe. ÉTÉ, naïve... <|endoftext|> x", prose(random.Random(5), 3000)]
    pieces = packing.tokenized_pieces(documents(texts), path, capacity=256)
    # The added columns have names that packing uses itself.
    rows = packing.pack(pieces.withColumns({"row": F.lit(7), "part": F.lit("x")}), 256).collect()
    assert {(r.row, r.part) for r in rows} == {(7, "x")}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length]) for r in own]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_tokens_of_odd_characters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    letters = "aBcé ÀßÿµªºŉİıΩσςά'’\"“.,<|>!-12½²ⅷ中かが가\u0338\u0301\u00ad\u200b\xa0\u3000 \x1c\x85\x0b\n\t  strevmld÷×ﬁ😀\x00"
    rng = random.Random(11)
    texts = ["".join(rng.choices(letters, k=rng.randrange(25))) for _ in range(20_000)]
    texts += ["a<|endoftext|>b", "<|STARTOFTEXT|>", "x" * 300 + " y", "don't 'street"]
    encoder = word_tokenizer.WordTokenizer(path)
    data, offsets = text_bytes(pa.array(texts))
    ids, bounds = encoder.encode(data, offsets)
    wanted = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, first, last, whole in zip(texts, bounds[:-1], bounds[1:], wanted):
        assert ids[first:last].tolist() == whole.ids, text


def test_hash_index_grows():
    rng = np.random.default_rng(12)
    hashes = np.unique(rng.integers(0, 2**63, 50_000).astype(np.uint64))
    rng.shuffle(hashes)
    index = HashIndex(10)
    for part in np.array_split(hashes, 7):
        assert (index.find(part) == -1).all()
        index.add(part)
    assert index.find(hashes).tolist() == list(range(len(hashes)))


def test_language(spark, documents):
    samples = {
        "en": "the cat and the dog were in the house with all of their friends that morning",
        "de": "der hund und die katze waren mit allen ihren freunden an dem morgen in dem haus",
    }
    rows = [(t + f" {i}", name) for name, t in samples.items() for i in range(5)]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "text string, lang string"))
    docs = documents(["the friends of the cat", "die freunde der katze", None, "123 ...", ""])
    found = language.identify(docs, profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.keep_identified(docs, profiles).count() == 2
    nothing = language.fit_profiles(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_benchmark_passages(spark, documents):
    rng = random.Random(6)
    item = [f"q{i}z" for i in range(30)]
    changed = [*item[:9], "other", *item[10:19], "words", *item[20:]]
    around = lambda words: " ".join([prose(rng, 20), *words, prose(rng, 20)])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, "x")], "item_id long, text string")
    docs = documents([around(item), around(changed), around(item[:10]), prose(rng, 50), None, "", around(item[5:25]).upper()])
    found = {r.doc_id: r for r in decontaminate.contaminated_passages(docs, benchmark).collect()}
    assert set(found) == {0, 1, 6}
    assert (found[0].first_word, found[0].end_word, found[0].matched) == (20, 50, 30)
    assert (found[1].first_word, found[1].end_word, found[1].matched) == (20, 50, 28)
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_every_benchmark_passage_is_found(spark, documents):
    item = [f"q{i}" for i in range(60)]
    other = [f"n{i}" for i in range(60)]
    texts = [
        item[:20] + other[20:40] + item[40:],
        # Too few differences to use up the longer passage's matches.
        item[:30] + other[30:36] + item[36:],
        # One passage with some words replaced.
        item[:25] + other[25:27] + item[27:],
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated_passages(documents([" ".join(t) for t in texts]), benchmark).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word, r.matched) for r in found) == [
        (0, 0, 20, 20), (0, 40, 60, 20), (1, 0, 30, 30), (1, 36, 60, 24), (2, 0, 60, 58),
    ]


def test_toxicity(spark, documents):
    rng = random.Random(7)
    # Made-up rude words stand for real ones.
    rude = [f"grub{c}ling" for c in "abcdef"]
    toxic = [i % 4 == 0 for i in range(240)]
    texts = [prose(rng, 30) + (" " + " ".join(rng.sample(rude, 3)) if bad else "") for bad in toxic]
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(toxic) if i < 160], "doc_id long, toxic int")
    docs = documents([*texts, None, ""])
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bad for i, bad in enumerate(toxic) if i >= 160)
    assert scores[240] == scores[241] < 0.5
    empty = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert max(r.score for r in toxicity.score_toxicity(docs, empty).collect()) < 0.5


def test_empty_tables(spark, documents):
    none = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.similar_documents(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert decontaminate.contaminated_passages(none, benchmark).count() == 0
