"""WARC archives as a Spark data source, and page archives without repeated payloads.

``spark.read.format("warc").load(path)`` plans partitions from the archive's list of files.  A
task parses each record's headers first, tests the pushed-down filters on them, and only then reads
the payload; the payload of an unwanted record is skipped by a seek and never
decoded.  Payloads are compressed inside their HTTP block, so record headers stay
readable without decompression.  A schema without ``payload`` reads headers only.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition,
                                    IsNotNull, LessThan, LessThanOrEqual, WriterCommitMessage)
from pyspark.sql.types import StructType

from reelrank.llm.common import stored
from reelrank.session import scratch_path
from reelrank.sources.tables import table_path

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type",
           "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 128 << 20  # a task starts a new file beyond this
PARTITION_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
LISTS = "_files-"
MIN_REVISIT_BYTES = 100  # shorter payloads are stored again


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, local or of any kind that Arrow knows."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _line(text: str) -> str:
    """A header value: line breaks are percent-encoded."""
    return text.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _unline(text: str) -> str:
    return text.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def format_record(row: dict) -> bytes:
    """One record: WARC headers, then an HTTP block with the compressed payload, if any."""
    head = [f"{HEADERS[c]}: {_line(str(row[c]))}" for c in HEADERS if row[c] is not None]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = b""
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {PROFILE}")
    else:
        packer = zlib.compressobj(1, wbits=31)
        body = packer.compress(row["payload"] or b"") + packer.flush()
        http += f"Content-Encoding: gzip\r\nContent-Length: {len(body)}\r\n"
    block = http.encode() + b"\r\n" + body
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(stream: io.BufferedReader) -> dict[str, str] | None:
    """Headers up to the blank line, names in lower case; None at the end of the file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def decode_payload(block: bytes) -> bytes:
    """The payload of an HTTP block, decompressed if its headers say so."""
    stream = io.BufferedReader(io.BytesIO(block))
    headers = read_headers(stream) or {}
    body = stream.read()
    return zlib.decompress(body, wbits=47) if headers.get("content-encoding") == "gzip" else body


TESTS = {EqualTo: lambda a, b: a == b, In: lambda a, b: a in b, GreaterThan: lambda a, b: a > b,
         GreaterThanOrEqual: lambda a, b: a >= b, LessThan: lambda a, b: a < b,
         LessThanOrEqual: lambda a, b: a <= b, IsNotNull: lambda a, b: True}


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.tests: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters on header fields; Spark applies the others."""
        for f in filters:
            name = getattr(f, "attribute", ("",))[0]
            if type(f) in TESTS and name in HEADERS:
                self.tests.append((name, type(f), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Group the files of committed writes, or all archives of a folder without lists."""
        system, folder = open_folder(self.path)
        there = [i for i in system.get_file_info(fs.FileSelector(folder)) if i.is_file]
        files = []
        for info in there:
            if info.base_name.startswith(LISTS):
                with system.open_input_stream(info.path) as stream:
                    files += json.loads(stream.read())
        if not files:
            files = [(i.base_name, i.size) for i in there if i.base_name.endswith(".warc")]
        groups, room = [Files([])], PARTITION_BYTES
        for name, size in sorted(files):
            if groups[-1].paths and size > room:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(f"{folder}/{name}")
            room -= size
        return groups

    def _record(self, stream: io.BufferedReader, headers: dict[str, str]) -> list | None:
        row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
        row = {c: v if v is None else _unline(v) for c, v in row.items()}
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        size = int(headers.get("content-length", 0))
        if not all(row[c] is not None and TESTS[kind](row[c], v) for c, kind, v in self.tests):
            stream.seek(size, io.SEEK_CUR)
            return None
        if "payload" in self.columns and row["record_type"] != "revisit":
            row["payload"] = decode_payload(stream.read(size))
        else:
            stream.seek(size, io.SEEK_CUR)
            row["payload"] = None
        return [row[c] for c in self.columns]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(self.path)
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])

        def batch(rows: list[list]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                   schema=schema)

        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 18) as stream:
                while (headers := read_headers(stream)) is not None:
                    if (row := self._record(stream, headers)) is not None:
                        rows.append(row)
                        held += 500 + sum(len(v) for v in row if isinstance(v, bytes))
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)


class WarcWriter(DataSourceArrowWriter):
    """Tasks write files under new names; a commit lists those that count.

    Files of failed or repeated tasks are never listed, so they are never read.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        files, stream, size = [], None, 0
        for batch in iterator:
            for at in range(0, batch.num_rows, 100):
                for row in batch.slice(at, 100).to_pylist():
                    if stream is None:
                        name, size = f"pages-{uuid.uuid4().hex}.warc", 0
                        stream = system.open_output_stream(f"{folder}/{name}")
                    record = format_record(row)
                    stream.write(record)
                    size += len(record)
                    if size > FILE_BYTES:
                        stream.close()
                        files.append((name, size))
                        stream = None
        if stream is not None:
            stream.close()
            files.append((name, size))
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{LISTS}{uuid.uuid4().hex}") as stream:
            stream.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages (record_key, page_id, url, html)`` as WARC records to a folder.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest page id, then
    record key, is stored; the others become revisits of it.  ``record_key`` must be unique.
    A null page counts as empty.  Pages are joined with the repeated digests only, so they are not
    shuffled while those are few.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                    F.col("record_key").cast("string")).alias("record_id"),
                        "page_id", "record_key", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"),
                       F.octet_length("payload").cast("long").alias("payload_bytes"))
    firsts = stored(rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                    .agg(F.min(F.struct("page_id", "record_key", "record_id")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", F.col("first.record_id").alias("stored_id")),
                    "repeated-payloads")
    again = F.col("stored_id").isNotNull() & (F.col("stored_id") != F.col("record_id"))
    (rows.join(firsts, "digest", "left")
     .select("record_id", F.when(again, "revisit").otherwise("response").alias("record_type"),
             "target_uri", F.when(again, F.col("stored_id")).alias("refers_to"),
             F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
             F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe the archive's records as read back.

    Digest and length of stored payloads are computed from what was read, those of
    revisits come from their headers.
    """
    pages = (spark.read.parquet(table_path(data_dir, "pages"))
             .select("page_id", "url", "html",
                     F.hex(F.xxhash64("_metadata.file_path", "_metadata.row_index")).alias("record_key")))
    path = scratch_path(spark, "warc")
    archive_pages(pages, path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d*):", 1).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
