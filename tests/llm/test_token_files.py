"""Files of packed token ids against the tokenizer itself, on texts made up by the tests."""

import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.llm import token_files
from adlytics.llm.packing import TOKENIZER_FILE
from adlytics.session import run_folder


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packed_bits(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == 16 * 8 * bits
    assert token_files.unpack_bits(packed, bits)[:1000].tolist() == ids.tolist()
    assert token_files.pack_bits(ids[:0], bits) == b""


def test_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = {9: "Nine lives.", 3: None, 5: "", 4: "It's four o'clock, Élodie! " * 9000, -7: "<|endoftext|> minus", 2**40: "large id"}
    rows = [*texts.items(), (None, "no id"), (None, "no id"), (9, "Nine lives.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, tie string").repartition(4)
    folder = run_folder(spark, "test-token-files")
    token_files.write_token_files(docs, folder, path)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert [r.id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    for r in found:
        text = "no id" if r.id is None else texts[r.id] or ""
        assert r.ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens

    some = token_files.read_token_files(spark, folder, binary=True).where(F.col("id").isin(4, 5, 77)).orderBy("id").collect()
    assert [r.id for r in some] == [4, 5]
    assert np.frombuffer(some[0].ids, "<u4").tolist() == next(r.ids for r in found if r.id == 4)


def test_any_range_reads_its_blocks_alone(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.createDataFrame([(i, "a b c " * 1000 * i) for i in range(30)], "doc_id long, text string").coalesce(1)
    folder = run_folder(spark, "test-token-files")
    token_files.write_token_files(docs, folder, path)
    system, root = token_files.file_system(folder)
    for name, _ in token_files.TokenFileReader(folder, False).partitions()[0].files:
        with system.open_input_file(f"{root}/{name}") as source:
            data = source.read()
        file = token_files.TokenFile(io.BytesIO(data))
        whole = file.ids(0, file.total)
        assert len(whole) == file.bounds[-1]
        rng = np.random.default_rng(1)
        for first, last in np.sort(rng.integers(0, file.total + 1, (50, 2))).tolist():
            assert (file.ids(first, last) == whole[first:last]).all()


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = run_folder(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0
