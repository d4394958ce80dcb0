"""Jobs on raw binary image files: export, scan, training, and files that arrive one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.pixels import decoded_image
from tessella.operators.running import running_sums
from tessella.plans.common import valid
from tessella.plans.pixels import errors_from_image_files
from tessella.session import new_work_dir
from tessella.sources.cifar import file_system, read_cifar, write_cifar
from tessella.sources.records import RECORD_BYTES, label_byte
from tessella.sources.tables import stored
from tessella.streaming.runner import files_per_batch, read_batches, run_to_completion, write_batch

SHUFFLE_KEY = 42
FILE_RECORDS = 1000
ARRIVING_RECORDS = 4096  # in one of the files that arrive, about
ARRIVALS = 3  # batches in which files reach the watched folder
SPLITS = ("train", "test")
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def by_file(rows: DataFrame, name: Column, *order: str) -> DataFrame:
    """(file_name, payload) with each file's rows in one partition, sorted by ``order``."""
    named = rows.withColumn("file_name", name)
    return named.repartition("file_name").sortWithinPartitions("file_name", *order).select("file_name", "payload")


def numbered_file(folder: Column | str, number: Column) -> Column:
    return F.format_string("%s/%08d.bin", folder, number.cast("bigint"))


def shuffled_image_files(spark: SparkSession, folder: str, per_file: int = FILE_RECORDS) -> DataFrame:
    """Write valid records in shuffled order to files of ``per_file`` records, and describe the files.

    The order within a split follows from a hash of record_id, so it doesn't depend on how rows
    arrive. The description is taken from the files as written.
    """
    path = new_work_dir(spark, "shuffled-images")
    write_shuffled(valid(spark, folder, None, ["record_id", "split", "payload"]), path, per_file)
    return described_files(spark, path)


def write_shuffled(records: DataFrame, path: str, per_file: int = FILE_RECORDS) -> None:
    """Write (record_id, split, payload), one row per record_id, as files ``split/number.bin``; ``path`` must be new."""
    shuffled = F.md5(F.concat(F.lit(f"{SHUFFLE_KEY}:"), F.col("record_id").cast("string")).cast("binary"))
    narrow = records.select("record_id", F.xxhash64("split").alias("group"), shuffled.alias("shuffled"))
    places = running_sums(narrow, "group", ["shuffled"]).select("record_id", (F.col("position") - 1).alias("place"))
    placed = records.join(places, "record_id")
    write_cifar(by_file(placed, numbered_file("split", F.floor(F.col("place") / per_file)), "place"), path)


def described_files(spark: SparkSession, path: str) -> DataFrame:
    """(split, file_no, records, bytes, md5) of the files that ``write_shuffled`` left in ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.bin").load(path)
    parts = F.split("path", "/")
    return files.select(
        F.element_at(parts, -2).alias("split"), F.regexp_extract("path", r"(\d+)\.bin$", 1).cast("int").alias("file_no"),
        F.floor(F.col("length") / RECORD_BYTES).cast("bigint").alias("records"), F.col("length").cast("bigint").alias("bytes"), F.md5("content").alias("md5"),
    )


def cifar_scan(spark: SparkSession, folder: str, per_file: int = 65_536) -> DataFrame:
    """Export the valid records of each source file to binary files, and scan these as images.

    A source file becomes a folder of files with ``per_file`` record numbers each, so the size of
    the source doesn't matter. ``record_no`` counts the records of the source file from 0.
    """
    path = new_work_dir(spark, "image-files")
    rows = valid(spark, folder, None, ["record_id", "file_name", "record_no", "payload"])
    part = numbered_file("file_name", F.floor(F.col("record_no") / per_file))
    counts = rows.groupBy(F.xxhash64("file_name").alias("source"), F.col("file_name").alias("source_name"), part.alias("file_name")).agg(F.count("*").alias("n"))
    firsts = running_sums(counts, "source", ["file_name"], ("n",)).select("file_name", "source_name", (F.col("n_sum") - F.col("n")).alias("first"))
    write_cifar(by_file(rows, part, "record_no", "record_id"), path)
    scanned = read_cifar(spark, path).join(firsts, "file_name")
    return scanned.select("id", F.col("source_name").alias("file_name"), (F.col("record_no") + F.col("first")).alias("record_no"), "label", "image")


def train_from_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export valid records as binary files, then train the gray-pixel classifier from the files alone."""
    path = new_work_dir(spark, "image-files")
    write_shuffled(valid(spark, folder, None, ["record_id", "split", "payload"]), path, 65_536)
    files, root = file_system(path)
    for split in SPLITS:  # one without valid records has no files
        files.create_dir(f"{root}/{split}", recursive=True)
    return errors_from_image_files(spark, path)


def stream_image_files(spark: SparkSession, folder: str, arrivals: int = ARRIVALS) -> DataFrame:
    """Binary image files reach a folder in batches; a stream takes each in once, between stops.

    Records are exported in order of arrival, to more files if there are more records. After every
    batch of files the stream is started from its checkpoint, reads what is new, and stops.
    """
    work = new_work_dir(spark, "arriving-images")
    rows = valid(spark, folder, None, ["record_id", "split", "loaded_at", "payload"]).withColumn("at", F.unix_micros("loaded_at"))
    rows = stored(rows, "arriving-records")
    shares = 4 + rows.count() // (arrivals * ARRIVING_RECORDS)
    cuts = rows.approxQuantile("at", [i / arrivals for i in range(arrivals)], 0.01)[1:]
    batch = sum((F.col("at") > F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
    rows = rows.withColumn("batch", batch)
    for i in range(arrivals):
        share = F.pmod(F.xxhash64("record_id"), F.lit(shares))
        arrived = rows.where(F.col("batch") == i)
        write_cifar(by_file(arrived, numbered_file(F.col("split"), F.lit(shares * i) + share), "record_id"), f"{work}/files", add=True)
        take_in_images(spark, f"{work}/files", f"{work}/images", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/images")


def take_in_images(spark: SparkSession, files: str, table: str, checkpoint: str) -> None:
    """Add the images of all files in ``files``/split that are new since ``checkpoint`` to ``table``.

    A micro-batch that is repeated after a stop replaces its own rows.
    """
    stream = (
        spark.readStream.format("binaryFile").schema(BINARY_FILES).option("maxFilesPerTrigger", files_per_batch(spark))
        .option("pathGlobFilter", "*.bin").load(f"{files}/*")
    )
    starts = F.sequence(F.lit(0), F.floor(F.col("length") / RECORD_BYTES).cast("int") - 1)
    payloads = F.transform(starts, lambda i: F.substring(F.col("content"), i * RECORD_BYTES + 1, F.lit(RECORD_BYTES)))
    records = stream.where(F.col("length") >= RECORD_BYTES).select(F.element_at(F.split("path", "/"), -2).alias("split"), F.explode(payloads).alias("payload"))
    images = records.select("split", label_byte().cast("int").alias("label"), decoded_image().alias("image"))
    run_to_completion(images, lambda rows, batch_id: write_batch(rows, table, batch_id), checkpoint)
