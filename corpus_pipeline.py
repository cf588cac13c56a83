"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept. All but the last return the
columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.llm.decontaminate import without_benchmark
from adlytics.llm.jaccard_join import one_per_group
from adlytics.llm.language import fit_profiles, keep_identified
from adlytics.llm.packing import TOKENIZER_FILE, pack, tokenized_pieces
from adlytics.llm.repeats import without_repeats
from adlytics.llm.tables import stored
from adlytics.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return keep_identified(docs, fit_profiles(docs))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts.

    Near copies are gone by now, so suffix arrays can take larger groups than usual.
    """
    return without_repeats(docs, most_runs=20_000).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, token ids included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(tokenized_pieces(docs, path, keep_ids=True))


STAGES = [
    ("languages", known_languages),
    ("similar documents", one_of_similar),
    ("repeated passages", no_repeated_passages),
    ("benchmark passages", no_benchmark_passages),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
