"""WARC web archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading packs files into partitions of similar size. The headers of each record are parsed first;
filters on record type, address or record id that Spark pushes down are decided on them. The
payload of a record is decoded only if the record passes and the schema asks for ``payload``.
Compressed records carry their length in the gzip header, so others are jumped over.

Options: ``path``; ``partition_bytes``, how much of the files one task reads; ``push_filters``,
"true" if the session has spark.sql.python.filterPushdown.enabled set.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessella.llm.files import file_system
from tessella.llm.text import lookup_join
from tessella.session import new_work_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
FILE_BYTES = 256 << 20  # a task starts another file beyond this size
BATCH_BYTES = 16 << 20
_CHUNK = 64 << 10
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def gzip_record(record: bytes) -> bytes:
    """One gzip member whose header tells its compressed and plain length (extra field ``sl``)."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) % 2**32)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def warc_record(row: dict, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` is set."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + (row["payload"] or b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(row['payload_sha1']).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + row["target_uri"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + _END + block + _END


class _Record:
    """Bytes of the record at an offset of a file, decompressed as far as they are asked for."""

    def __init__(self, file: pa.NativeFile, size: int, at: int):
        self._file, self._size, self._next = file, size, at
        self.data, self.jump = bytearray(), None
        first = file.read_at(min(24, size - at), at)
        self._inflate = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        if self._inflate and first[3:4] == b"\x04" and first[12:16] == b"sl\x08\x00":
            self.jump = at + struct.unpack("<I", first[16:20])[0]

    def more(self) -> bool:
        """Decode another piece; false at the end of the record's gzip member or of the file."""
        if self._next >= self._size or (self._inflate and self._inflate.eof):
            return False
        piece = self._file.read_at(min(_CHUNK, self._size - self._next), self._next)
        self._next += len(piece)
        if self._inflate:
            self.data += self._inflate.decompress(piece)
            self._next -= len(self._inflate.unused_data)
        else:
            self.data += piece
        return True

    def find_end(self, start: int) -> int:
        """Where the header lines that begin at ``start`` end."""
        while (end := self.data.find(_END, start)) < 0:
            if not self.more():
                raise ValueError("a record ends within its headers")
        return end

    def after(self, block_end: int) -> int:
        """Offset of the next record."""
        if self.jump is not None:
            return self.jump
        if not self._inflate:
            return self._next - len(self.data) + block_end + len(_END)
        while self.more():
            self.data.clear()
        return self._next


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file: pa.NativeFile, size: int, passes: Callable[[dict], bool], payload: bool) -> Iterator[dict]:
    """Records of a plain or gzip WARC file that pass by their headers, as dicts of SCHEMA's columns."""
    at = 0
    while at < size:
        record = _Record(file, size, at)
        end = record.find_end(0)
        fields = _fields(bytes(record.data[:end]))
        start, length = end + len(_END), int(fields["content-length"])
        row = {column: fields.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if passes(row):
            body, row["payload_bytes"] = start, length
            if fields.get("content-type", "").startswith("application/http"):
                http_end = record.find_end(start)
                body = http_end + len(_END)
                told = _fields(bytes(record.data[start:http_end])).get("content-length")
                row["payload_bytes"] = int(told) if row["record_type"] == "revisit" and told else start + length - body
            row["payload"] = None
            if payload and row["record_type"] != "revisit":
                while len(record.data) < start + length:
                    if not record.more():
                        raise ValueError(f"record {row['record_id']} is cut off")
                row["payload"] = bytes(record.data[body : start + length])
            yield row
        at = record.after(start + length)


@dataclass
class WarcFiles(InputPartition):
    """Files that one task reads: (path, size)."""

    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.options, self.filters = schema, options, []

    def partitions(self) -> list[WarcFiles]:
        where, path = file_system(self.options["path"])
        found = where.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.options["path"])
        files = [found] if found.is_file else where.get_file_info(fs.FileSelector(path, recursive=True))
        hidden = lambda f: any(part[:1] in "._" for part in f.path[len(path) :].split("/") if part)
        limit, parts, held = int(self.options.get("partition_bytes", 128 << 20)), [WarcFiles([])], 0
        for f in sorted((f for f in files if f.is_file and f.size and not hidden(f)), key=lambda f: f.path):
            if parts[-1].files and held + f.size > limit:
                parts.append(WarcFiles([]))
                held = 0
            parts[-1].files.append((f.path, f.size))
            held += f.size
        return parts

    def passes(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if not (value == f.value if isinstance(f, EqualTo) else value in f.value if isinstance(f, In) else value.startswith(f.value)):
                return False
        return True

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        schema, where = to_arrow_schema(self.schema), file_system(self.options["path"])[0]
        rows, held, payload = [], 0, "payload" in self.schema.names
        for path, size in partition.files:
            with where.open_input_file(path) as file:
                for row in read_records(file, size, self.passes, payload):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters):
        """Take the filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows record_id, target_uri, refers_to, payload_sha1, payload_bytes, payload.

    Tasks write into a folder of this run; once all are done, the files of those that counted
    move to the target. An attempt that is repeated or lost leaves nothing there.
    """

    def __init__(self, path: str):
        self.path, self.run = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        where, path = file_system(self.path)
        where.create_dir(f"{path}/{self.run}", recursive=True)
        names, out, date = [], None, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = where.open_output_stream(f"{path}/{self.run}/{names[-1]}", compression=None)
                out.write(gzip_record(warc_record(row, date)))
        if out is not None:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages) -> None:
        where, path = file_system(self.path)
        for message in messages:
            for name in message.names if message else []:
                where.move(f"{path}/{self.run}/{name}", f"{path}/{name}")
        self.abort(messages)

    def abort(self, messages) -> None:
        where, path = file_system(self.path)
        if where.get_file_info(f"{path}/{self.run}").type == fs.FileType.Directory:
            where.delete_dir(f"{path}/{self.run}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("push_filters") == "true" else WarcReader
        return kind(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives below ``path``; without ``payload`` among ``columns`` none is decoded."""
    spark.dataSource.register(WarcDataSource)
    push = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    every = StructType.fromDDL(SCHEMA)
    schema = StructType([every[c] for c in columns or every.names])
    return spark.read.format("warc").schema(schema).option("push_filters", push).load(path)


def archive_pages(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0
) -> None:
    """Write a record for every row of ``pages`` to WARC files in ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with the largest id
    is stored as a response and the others revisit it; smaller payloads are all stored. The
    payload is the html in UTF-8; null is like an empty one. A page without an id is stored
    under an empty one and may revisit, but is never revisited. An empty table writes no file.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_sha1": F.unhex(F.sha1("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    # A fixed-length digest counts copies; payloads themselves are never grouped.
    last = rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_sha1").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    known = lookup_join(rows, last.where("n > 1 and last is not null").select("payload_sha1", "last"), ["payload_sha1"])
    revisit = F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    pages.sparkSession.dataSource.register(WarcDataSource)
    known.select(
        name("id").alias("record_id"), "target_uri", F.when(revisit, name("last")).alias("refers_to"), "payload_sha1", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list them, with the payloads stored, from the archives."""
    path = new_work_dir(spark, "warc")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, "^urn:page:(.+)$", 1).try_cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "payload"
    )
