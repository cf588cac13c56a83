"""Web archives in WARC format: writing pages, and a Spark data source to read them.

Pages with equal payloads are stored once; the others become revisit records
that refer to it. Archives are written by Spark's own text writer, so they go to
any store that Spark reaches and a lost task leaves nothing behind. The data
source plans its tasks by files, reads each record's headers first, and passes
over the content of records that the filters or the options rule out.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from adlytics.llm.tables import file_system, stored
from adlytics.session import run_folder
from adlytics.sources.tables import read_table

# Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
TASK_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
_END = "\r\n"

# The columns of an archive and the record headers that hold them.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", page: str = "html") -> None:
    """Write one record per page; null pages are empty.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with
    the largest id is the response and the others revisit it. A page without an
    id is always a response.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(page, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    shared = rows.where((F.col("bytes") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull()).groupBy("digest")
    shared = stored(shared.agg(F.max("id").alias("latest"), F.count("id").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").withColumn("refers", F.expr("CASE WHEN latest != id THEN latest END"))
    revisit = F.col("refers").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes"), F.lit(_END * 2)
    )
    content = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("id")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A header is one line, so control characters and blanks are escaped.
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Refers-To", F.when(revisit, name("refers"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(content).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in headers]
    record = F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), content)
    rows.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


class _Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool) -> None:
        self.path, self.with_payload = path, with_payload
        self.allowed: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests on headers; the rest stays with Spark."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                column = f.attribute[0]
                self.allowed[column] = self.allowed.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector

        system, root = file_system(self.path)
        found = system.get_file_info(FileSelector(root, recursive=True))
        files = sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: (-f.size, f.path))
        tasks: list[list[str]] = []
        size = TASK_BYTES
        for f in files:
            if size + f.size > TASK_BYTES:
                tasks.append([])
                size = 0
            tasks[-1].append(f.path)
            size += f.size
        return [_Files(paths) for paths in tasks] or [_Files([])]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_stream(path, compression="gzip" if path.endswith(".gz") else None) as stream:
                for row in self._records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=[*HEADERS, "payload_bytes", "payload"])

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers, _ = _headers(stream)
            length = int(headers.get("content-length", 0))
            found = {column: headers.get(header) for column, header in HEADERS.items()}
            if any(found[column] not in values for column, values in self.allowed.items()):
                _skip(stream, length)
                continue
            payload, held = None, length
            if headers.get("content-type", "").startswith("application/http"):
                length -= len(stream.readline())
                inner, size = _headers(stream)
                length -= size
                held = int(inner.get("content-length", length))
            if self.with_payload and found["record_type"] != "revisit":
                payload = stream.read(length)
            else:
                _skip(stream, length)
            yield (*found.values(), held, payload)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, keys in lower case, and the bytes they take."""
    headers, size = {}, 0
    while True:
        line = stream.readline()
        size += len(line)
        if not line.strip():
            return headers, size
        key, _, value = line.decode("utf-8", "replace").partition(":")
        headers[key.strip().lower()] = value.strip()


def _skip(stream: io.BufferedReader, length: int) -> None:
    while length > 0 and (part := stream.read(min(length, 1 << 20))):
        length -= len(part)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` reads headers alone."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; filters on record headers are pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and describe what they hold."""
    folder = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(F.col(column), "<urn:page:(.*)>", 1).try_cast("long")
    read = read_archives(spark, folder)
    return read.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
