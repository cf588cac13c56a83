"""Finding benchmark passages in training documents, substitutions included.

Every stretch of ``SPAN`` words is hashed several times, each time through a
mask that skips other positions (spaced seeds). A passage with some words
replaced still agrees with the original under one of the masks. Documents and
benchmark items meet on these hashes, the hits of one document and item are
grouped by how far the texts are shifted against each other, and around them
the words are compared one by one.

Only DataFrame functions are used, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.llm.tables import stored
from adlytics.sources.tables import read_table

# 1: the word counts, 0: it may differ.
MASKS = ("11011011", "11100111", "10111101")
SPAN = 8
# A passage counts if at least so many words match, or four fifths of a shorter item ...
LEAST_WORDS = 13
# ... and, of the words it spans, at most one for so many matching ones differs.
MATCHES_PER_DIFFERENCE = 4
# Seeds of a benchmark are sent to all executors up to this many rows of 32 bytes, and joined by shuffle beyond it.
MOST_BROADCAST_SEEDS = 2_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words, which are runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """``(key, at, seed)`` for every place and mask of ``texts`` with a column ``hashes``."""
    last = F.size("hashes") - SPAN
    places = texts.where(last >= 0).select(key, "hashes", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    seeds = [
        F.xxhash64(F.lit(number), *(F.col("hashes")[F.col("at") + i] for i, counts in enumerate(mask) if counts == "1"))
        for number, mask in enumerate(MASKS)
    ]
    return places.select(key, "at", F.explode(F.array(*seeds)).alias("seed"))


def _best_stretch(equal: Column) -> Column:
    """The stretch of ``equal`` with the most matches after a penalty for each difference."""
    start = F.struct(*(F.lit(0).alias(n) for n in ("at", "score", "since", "hits", "best", "first", "end", "matched")))

    def step(s: Column, same: Column) -> Column:
        fresh = s["score"] <= 0
        score = F.when(fresh, 0).otherwise(s["score"]) + F.when(same, 1).otherwise(-MATCHES_PER_DIFFERENCE)
        since = F.when(fresh, s["at"]).otherwise(s["since"])
        hits = F.when(fresh, 0).otherwise(s["hits"]) + same.cast("int")
        better = score > s["best"]
        return F.struct(
            (s["at"] + 1).alias("at"),
            score.alias("score"),
            since.alias("since"),
            hits.alias("hits"),
            F.when(better, score).otherwise(s["best"]).alias("best"),
            F.when(better, since).otherwise(s["first"]).alias("first"),
            F.when(better, s["at"] + 1).otherwise(s["end"]).alias("end"),
            F.when(better, hits).otherwise(s["matched"]).alias("matched"),
        )

    return F.aggregate(equal, start, step)


def _stretches(equal: Column, least: Column) -> Column:
    """All stretches of ``equal`` with at least ``least`` matches.

    A stretch ends where its differences outweigh its matches, or where no
    shorter stretch than ``least`` could make up for those since its best end.
    """
    kind = "array<struct<first:int,end:int,matched:int>>"
    start = F.struct(*(F.lit(0).alias(n) for n in ("at", "score", "since", "hits", "best", "end", "matched")), F.array().cast(kind).alias("found"))

    def found(s: Column) -> Column:
        last = F.array(F.struct(s["since"].alias("first"), s["end"].alias("end"), s["matched"].alias("matched")))
        return F.when(s["matched"] >= least, F.concat(s["found"], last)).otherwise(s["found"])

    def step(s: Column, same: Column) -> Column:
        fresh = (s["score"] <= 0) | (s["best"] - s["score"] >= least)
        score = F.when(fresh, 0).otherwise(s["score"]) + F.when(same, 1).otherwise(-MATCHES_PER_DIFFERENCE)
        hits = F.when(fresh, 0).otherwise(s["hits"]) + same.cast("int")
        best = F.when(fresh, 0).otherwise(s["best"])
        better = score > best
        return F.struct(
            (s["at"] + 1).alias("at"),
            score.alias("score"),
            F.when(fresh, s["at"]).otherwise(s["since"]).alias("since"),
            hits.alias("hits"),
            F.when(better, score).otherwise(best).alias("best"),
            F.when(better, s["at"] + 1).otherwise(s["end"]).alias("end"),
            F.when(better, hits).when(fresh, 0).otherwise(s["matched"]).alias("matched"),
            F.when(fresh, found(s)).otherwise(s["found"]).alias("found"),
        )

    return F.aggregate(equal, start, step, found)


def contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``(id, item, first_word, end_word, matched)``: where documents hold passages of benchmark items.

    Words of the document count from 0 and ``end_word`` is the one after the
    passage; ``matched`` says how many words in between are equal. Null texts
    and those of fewer than ``SPAN`` words match nothing, rows without an id are
    left out, and repeated rows count once.
    """
    items = benchmark.select(F.col(item).alias("item"), _word_hashes(F.col(item_text)).alias("hashes")).where("item IS NOT NULL")
    items = stored(items.dropDuplicates(["item", "hashes"]), "benchmark-items")
    seeds = stored(_seeds(items, "item").withColumnRenamed("at", "item_at"), "benchmark-seeds")
    if seeds.count() <= MOST_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("content")).where("id IS NOT NULL")
    texts = rows.select("id", _word_hashes(F.col("content")).alias("hashes"))
    hits = _seeds(texts, "id").join(seeds, "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = stored(hits.distinct(), "benchmark-hits")

    # Only documents with a hit are read again, to compare the words around it.
    matched = hits.join(rows, "id").select("id", "item", "shift", _word_hashes(F.col("content")).alias("found"))
    matched = matched.join(items, "item")
    begin = F.greatest(F.lit(0), F.col("shift"))
    overlap = F.least(F.size("found"), F.size("hashes") + F.col("shift")) - begin
    equal = F.zip_with(
        F.slice("found", begin + 1, overlap), F.slice("hashes", begin - F.col("shift") + 1, overlap), lambda a, b: a == b
    )
    least = F.least(F.lit(LEAST_WORDS), F.ceil(F.size("hashes") * 0.8))
    compared = matched.select("id", "item", begin.alias("begin"), least.alias("least"), equal.alias("equal"))
    compared = compared.select("id", "item", "begin", "least", _best_stretch(F.col("equal")).alias("best"), _stretches(F.col("equal"), F.col("least")).alias("all"))
    # The best stretch may span several others; those are parts of it, all else lies outside.
    best = F.struct(F.col("best.first").alias("first"), F.col("best.end").alias("end"), F.col("best.matched").alias("matched"))
    whole = F.col("best.matched") >= F.col("least")
    others = F.filter("all", lambda s: ~whole | (s["end"] <= F.col("best.first")) | (s["first"] >= F.col("best.end")))
    passages = F.when(whole, F.concat(F.array(best), others)).otherwise(others)
    return (
        compared.select("id", "item", "begin", F.explode(passages).alias("passage"))
        .select(
            F.col("id").alias(id),
            F.col("item").alias(item),
            (F.col("begin") + F.col("passage.first")).alias("first_word"),
            (F.col("begin") + F.col("passage.end")).alias("end_word"),
            F.col("passage.matched").alias("matched"),
        )
        .distinct()
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all columns, less the documents that hold a passage of the benchmark."""
    found = contaminated_passages(docs, benchmark, id, text).select(id).distinct()
    return docs.join(found, id, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the benchmark in the document table."""
    return contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
