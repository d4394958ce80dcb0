"""Table locations and the shared first steps of the record jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tessella.sources.records import read_records, valid_records


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "image_records"))


def valid(spark: SparkSession, folder: str, split: str | None = None, columns: list[str] | None = None, **derived: Column) -> DataFrame:
    """Decodable records once per record_id, optionally of one split.

    The split filter is applied before de-duplication, so it reaches the scan, and so are the
    ``derived`` columns, so the payload they need stays where it is read.
    """
    recs = records(spark, folder)
    if split is not None:
        recs = recs.where(recs.split == split)
    return valid_records(recs, columns, **derived)


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "label_names")).select("label", "name")
