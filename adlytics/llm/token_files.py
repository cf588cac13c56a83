"""Token ids of a corpus in binary files that are read as NumPy arrays, as a whole or document by document.

Every id takes as many bits as the vocabulary needs. A file holds blocks of
``BLOCK`` ids, then an index with the offset of each block and the id and end
of each document, so that any document is read from the blocks that cover it
alone. ``files.json`` names the files in order. It is written when all of them
are complete, and files of failed tasks are never named in it.

``spark.read.format("token_files")`` reads such a folder. Filters on ``id`` are
pushed down: only the documents asked for are unpacked.
"""

from __future__ import annotations

import io
import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from adlytics.llm.packing import TOKENIZER_FILE
from adlytics.llm.tables import file_system, long_rows
from adlytics.llm.texts import row_slices, text_bytes
from adlytics.llm.word_tokenizer import WordTokenizer, word_tokenizer
from adlytics.session import run_folder
from adlytics.sources.tables import read_table

END_ID = 2
# Ids of a block: a multiple of 64, as 64 ids fill whole 64-bit words at any width.
BLOCK = 1 << 16
# Ids unpacked at a time, and files of one reading task, by their ids.
BATCH_IDS, TASK_IDS = 1 << 20, 1 << 24
_LIST = "files.json"
# Bits, blocks, documents, ids, offset of the index, and a mark that ends the file.
_TAIL = struct.Struct("<5q8s")
_MARK = b"TOKENS.1"
# Stands for a null document id, which sorts first.
_NO_ID = np.iinfo(np.int64).min


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, in little-endian 64-bit words; padded to a multiple of 64 ids."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    words = np.zeros((len(lanes), bits), "<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """What ``pack_bits`` packed, its padding included."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint32)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        found = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            found |= words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = found & np.uint64((1 << bits) - 1)
    return lanes.ravel()


class TokenFile:
    """One file of packed ids; ``ids`` reads any range of them."""

    def __init__(self, source: io.IOBase | pa.NativeFile) -> None:
        self.source = source
        source.seek(-_TAIL.size, 2)
        self.bits, blocks, documents, self.total, index, mark = _TAIL.unpack(source.read(_TAIL.size))
        if mark != _MARK:
            raise ValueError("not a file of packed token ids")
        source.seek(index)
        self.blocks = np.frombuffer(source.read(8 * (blocks + 1)), "<i8")
        self.names = np.frombuffer(source.read(8 * documents), "<i8")
        self.bounds = np.append(0, np.frombuffer(source.read(8 * documents), "<i8"))

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (excluded) of the file, from the blocks that hold them."""
        if first >= last:
            return np.empty(0, np.uint32)
        low, high = first // BLOCK, -(-last // BLOCK)
        self.source.seek(int(self.blocks[low]))
        packed = self.source.read(int(self.blocks[high] - self.blocks[low]))
        return unpack_bits(packed, self.bits)[first - low * BLOCK : last - low * BLOCK]


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    name: str | None = None
    documents: int = 0
    ids: int = 0


class TokenFileWriter(DataSourceArrowWriter):
    """Writes one file per partition of ``(id, text)`` rows, in their order."""

    def __init__(self, path: str, tokenizer: str, end_id: int) -> None:
        self.path, self.tokenizer, self.end_id = path, tokenizer, end_id

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return _Written(partition)
        encoder = word_tokenizer(self.tokenizer)
        bits = int(encoder.tokenizer.get_vocab_size() - 1).bit_length()
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        name = f"part-{partition:05}-{uuid.uuid4().hex}.tokens"
        names, lengths, blocks, waiting, held = [], [], [0], [], 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for found, own, sizes in (part for batch in chain([head], batches) for part in self._slices(encoder, batch)):
                names.append(own)
                lengths.append(sizes)
                waiting.append(found)
                held += len(found)
                if held >= BLOCK:
                    ready = np.concatenate(waiting)
                    whole = held - held % BLOCK
                    for first in range(0, whole, BLOCK):
                        out.write(pack_bits(ready[first : first + BLOCK], bits))
                        blocks.append(out.tell())
                    waiting, held = [ready[whole:]], held - whole
            if held:
                out.write(pack_bits(np.concatenate(waiting), bits))
                blocks.append(out.tell())
            ends = np.cumsum(np.concatenate(lengths))
            for part in (blocks, np.concatenate(names), ends):
                out.write(np.asarray(part, "<i8").tobytes())
            out.write(_TAIL.pack(bits, len(blocks) - 1, len(ends), int(ends[-1]), blocks[-1], _MARK))
        return _Written(partition, name, len(ends), int(ends[-1]))

    def _slices(self, encoder: WordTokenizer, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some documents at a time: their ids with end ids, their names and their lengths."""
        names = batch.column("id").fill_null(_NO_ID).to_numpy()
        data, offsets = text_bytes(batch.column("text"))
        for first, last in row_slices(offsets, 1 << 20):
            found, bounds = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            yield np.insert(found, bounds[1:], self.end_id), names[first:last], np.diff(bounds) + 1

    def commit(self, messages: list[_Written | None]) -> None:
        written = sorted((m for m in messages if m and m.name), key=lambda m: m.partition)
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{_LIST}") as out:
            out.write(json.dumps([{"name": m.name, "documents": m.documents, "ids": m.ids} for m in written]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Nothing names the files of a failed job, so they do no harm."""


@dataclass
class _Part(InputPartition):
    # Names of files, each with the number of ids in all files before it.
    files: list[tuple[str, int]]


class TokenFileReader(DataSourceReader):
    def __init__(self, path: str, binary: bool) -> None:
        self.path, self.binary = path, binary
        self.wanted: set[int] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and f.attribute == ("id",):
                self.wanted = values if self.wanted is None else self.wanted & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, root = file_system(self.path)
        with system.open_input_stream(f"{root}/{_LIST}") as source:
            files = json.loads(source.read())
        parts, start, room = [], 0, 0
        for f in files:
            if f["ids"] > room:
                parts.append(_Part([]))
                room = TASK_IDS
            parts[-1].files.append((f["name"], start))
            start += f["ids"]
            room -= f["ids"]
        return parts or [_Part([])]

    def read(self, partition: _Part) -> Iterator[pa.RecordBatch]:
        system, root = file_system(self.path)
        for name, before in partition.files:
            with system.open_input_file(f"{root}/{name}") as source:
                file = TokenFile(source)
                chosen = np.ones(len(file.names), bool)
                if self.wanted is not None:
                    chosen = np.isin(file.names, np.array([v for v in self.wanted if v is not None], np.int64))
                # Runs of neighbouring documents are read together.
                edges = np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]]).astype(np.int8)))
                for begin, end in edges.reshape(-1, 2).tolist():
                    while begin < end:
                        upto = int(np.searchsorted(file.bounds, file.bounds[begin] + BATCH_IDS, side="right")) - 1
                        upto = min(max(upto, begin + 1), end)
                        yield self._batch(file, begin, upto, before)
                        begin = upto

    def _batch(self, file: TokenFile, begin: int, end: int, before: int) -> pa.RecordBatch:
        bounds, names = file.bounds[begin : end + 1], file.names[begin:end]
        ids, offsets = file.ids(int(bounds[0]), int(bounds[-1])), (bounds - bounds[0]).astype(np.int32)
        if self.binary:
            column = pa.BinaryArray.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(offsets * np.int32(4)), pa.py_buffer(ids.astype("<u4"))])
        else:
            column = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        columns = [pa.array(names, mask=names == _NO_ID), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)), column]
        return pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids"])


class TokenFiles(DataSource):
    """``ids`` is an array of ints, or with option ``binary=true`` little-endian unsigned 32-bit ids."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def _binary(self) -> bool:
        return self.options.get("binary", "false").lower() == "true"

    def schema(self) -> str:
        return f"id long, start long, n_tokens long, ids {'binary' if self._binary() else 'array<int>'}"

    def reader(self, schema: StructType) -> TokenFileReader:
        return TokenFileReader(self.options["path"], self._binary())

    def writer(self, schema: StructType, overwrite: bool) -> TokenFileWriter:
        return TokenFileWriter(self.options["path"], self.options["tokenizer"], int(self.options["end_id"]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write their ids to the new ``folder`` in ascending order of ``id``.

    Each text ends with ``end_id``; null and empty texts have that id alone. Null
    ids come first. Rows of equal ids all stay, in the order in which they are
    read. An empty table gives a folder without documents. ``tokenizer`` is a
    tokenizer file, with ids below 65,536, that every worker can read.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenFiles)
    # The last key splits a group of rows without an id, or with the same one, over several files.
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    with long_rows(spark):
        rows.write.format("token_files").option("tokenizer", tokenizer).option("end_id", end_id).mode("append").save(folder)


def read_token_files(spark: SparkSession, folder: str, binary: bool = False) -> DataFrame:
    """``(id, start, n_tokens, ids)`` per document; ``start`` counts the ids of all documents before it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").option("binary", str(binary).lower()).load(folder)


def tokenized_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back and describe what they hold.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to ``TOKENIZER_DIR``.
    """
    folder = run_folder(spark, "token-files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, data_dir, "documents"), folder, path)
    found = read_token_files(spark, folder, binary=True)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
