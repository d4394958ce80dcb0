"""Ten-class binary image files: a splittable scan and a writer, ``format("cifar")``.

A file is a sequence of fixed-size records with no header: label bytes, then
each colour plane row-major. The scan plans partitions as record-aligned byte
ranges of every file (listing and sizes only, on the driver); each task opens
its own range, so a file of any size is read in parallel, and rows come out
as Arrow batches with the image already interleaved to (y, x, c) order.

Options: ``path`` (file, folder or glob), ``height``, ``width``, ``channels``
(32, 32, 3), ``records_per_partition`` (65536) and ``allow_partial``
(false: a file whose size is not a whole number of records is an error;
true: its trailing partial record is skipped).

``write_cifar`` writes record payloads to such files. Tasks write under hidden names; the files of
those attempts that counted get their own names once all tasks are done. An attempt that fails, is
repeated or runs twice at a time leaves no file that the scan would read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

SCHEMA = (
    "id bigint, file_name string, record_no bigint, label int, "
    "image struct<height:int, width:int, channels:int, data:array<double>>"
)


@dataclass
class RecordRange(InputPartition):
    path: str
    file_name: str
    first_record: int
    records: int
    first_id: int


def file_system(path: str):
    """The pyarrow file system of a path or URI (``file:``, ``hdfs:``, ``s3a:``, ...) and the path in it."""
    import pyarrow.fs as pafs

    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _list_files(path: str) -> list[tuple[str, int]]:
    """(path, size) of every regular file under ``path``, sorted by path."""
    import pyarrow.fs as pafs

    fs, root = file_system(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [(root, info.size)]
    sel = pafs.FileSelector(root, recursive=True)
    found = [(f.path, f.size) for f in fs.get_file_info(sel) if f.type == pafs.FileType.File]
    return sorted(p for p in found if not p[0].rsplit("/", 1)[-1].startswith((".", "_")))


class CifarDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cifar"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return CifarReader(dict(self.options))

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("image files are only added; write to a new folder instead")
        return CifarWriter(self.options["path"])


class CifarReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.height = int(options.get("height", 32))
        self.width = int(options.get("width", 32))
        self.channels = int(options.get("channels", 3))
        self.per_partition = int(options.get("records_per_partition", 65536))
        self.allow_partial = str(options.get("allow_partial", "false")).lower() == "true"
        self.record_bytes = 1 + self.height * self.width * self.channels

    def partitions(self):
        parts = []
        next_id = 0
        fs, root = file_system(self.path)
        prefix = root.rstrip("/") + "/"
        for path, size in _list_files(self.path):
            whole, rest = divmod(size, self.record_bytes)
            if rest and not self.allow_partial:
                raise ValueError(f"{path}: {size} bytes is not a whole number of {self.record_bytes}-byte records")
            name = path[len(prefix):] if path.startswith(prefix) else path.rsplit("/", 1)[-1]
            for start in range(0, whole, self.per_partition):
                n = min(self.per_partition, whole - start)
                parts.append(RecordRange(path, name, start, n, next_id + start))
            next_id += whole
        return parts

    def read(self, partition: RecordRange):
        fs, _ = file_system(self.path)
        rb = self.record_bytes
        with fs.open_input_file(partition.path) as f:
            f.seek(partition.first_record * rb)
            chunk = 4096
            for s in range(0, partition.records, chunk):
                n = min(chunk, partition.records - s)
                raw = np.frombuffer(f.read(n * rb), dtype=np.uint8).reshape(n, rb)
                yield self._batch(raw, partition, s)

    def _batch(self, raw: np.ndarray, part: RecordRange, offset: int) -> pa.RecordBatch:
        n = raw.shape[0]
        h, w, c = self.height, self.width, self.channels
        img = raw[:, 1:].reshape(n, c, h * w).transpose(0, 2, 1).reshape(n, -1).astype(np.float64)
        size = h * w * c
        data = pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * size, size, dtype=np.int32)), pa.array(img.reshape(-1)))
        image = pa.StructArray.from_arrays(
            [pa.array(np.full(n, h, np.int32)), pa.array(np.full(n, w, np.int32)),
             pa.array(np.full(n, c, np.int32)), data],
            names=["height", "width", "channels", "data"],
        )
        rec = np.arange(part.first_record + offset, part.first_record + offset + n, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(rec - part.first_record + part.first_id), pa.array([part.file_name] * n), pa.array(rec),
             pa.array(raw[:, 0].astype(np.int32)), image],
            names=["id", "file_name", "record_no", "label", "image"],
        )


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: dict[str, str]  # hidden name -> name below the target


class CifarWriter(DataSourceArrowWriter):
    """Writes rows (file_name, payload), sorted by file_name within each task."""

    def __init__(self, path: str):
        self.path, self.run = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, root = file_system(self.path)
        fs.create_dir(f"{root}/{self.run}", recursive=True)
        names, current, out = {}, None, None
        for batch in iterator:
            for name, payload in zip(batch.column("file_name").to_pylist(), batch.column("payload")):
                if name != current:
                    if out is not None:
                        out.close()
                    hidden = f"_{uuid.uuid4().hex}"
                    current, names[hidden] = name, name
                    out = fs.open_output_stream(f"{root}/{self.run}/{hidden}", compression=None)
                out.write(payload.as_buffer())
        if out is not None:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = file_system(self.path)
        found = [pair for message in messages if message for pair in message.names.items()]
        if len({name for _, name in found}) < len(found):
            self.abort(messages)
            raise ValueError("rows of one file_name were written by several tasks")
        for folder in {f"{root}/{name}".rpartition("/")[0] for _, name in found}:
            fs.create_dir(folder, recursive=True)
        for hidden, name in found:
            fs.move(f"{root}/{self.run}/{hidden}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Remove the folder of this run's hidden files."""
        fs, root = file_system(self.path)
        if fs.get_file_info(f"{root}/{self.run}").type.name == "Directory":
            fs.delete_dir(f"{root}/{self.run}")


def write_cifar(records: DataFrame, path: str, add: bool = False) -> None:
    """Write the payloads of (file_name, payload) end to end to the files they name below ``path``.

    All rows of a file belong to one partition, in the order wanted. A ``path`` that exists is left
    unchanged and raises an error, unless ``add`` is true.
    """
    spark = records.sparkSession
    fs, root = file_system(path)
    if not add and fs.get_file_info(root).type.name != "NotFound":
        raise FileExistsError(f"{path} exists")
    register(spark)
    records.select("file_name", "payload").write.format("cifar").mode("append").save(path)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("cifar")`` available in this session."""
    spark.dataSource.register(CifarDataSource)


def read_cifar(spark: SparkSession, path: str, **options) -> DataFrame:
    register(spark)
    reader = spark.read.format("cifar")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load(path)
