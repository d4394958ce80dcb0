"""Stream plumbing: the record stream, keyed sinks and running to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.sources.records import RECORD_SCHEMA


FILES_PER_BATCH_CONF = "spark.tessella.filesPerBatch"


def files_per_batch(spark: SparkSession) -> int:
    """Files in a micro-batch: the setting ``spark.tessella.filesPerBatch``, 100 if unset."""
    return int(spark.conf.get(FILES_PER_BATCH_CONF, "100"))


def record_stream(spark: SparkSession, folder: str, table: str = "image_records") -> DataFrame:
    """The record table as a stream, oldest file first, with the fixed schema.

    The table is one file or a folder of part files.
    """
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch(spark))
        .option("latestFirst", "false")
        .parquet(f"{folder}/{table}.[p]arquet")  # as a pattern, the path may also be a single file
    )


def run_to_completion(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing only that partition.

    A micro-batch replayed after a failure rewrites the same partition, so the
    table holds each batch once without reading what is already there.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_batch`, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
