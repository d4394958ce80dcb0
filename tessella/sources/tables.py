"""Small fixed tables and keyed, idempotent appends to stored tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessella.session import new_work_dir


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def merge_new_keys(spark: SparkSession, target: str, batch: DataFrame, key: str) -> None:
    """Insert the rows of ``batch`` whose ``key`` the target lacks; keep the rest.

    The batch is de-duplicated on the key, anti-joined with the target's key
    column only, and appended in one job. Merging the same batch again
    inserts nothing.
    """
    fresh = batch.dropDuplicates([key])
    existing = read_if_exists(spark, target, batch.schema)
    if existing is not None:
        fresh = fresh.join(existing.select(key), key, "left_anti")
    fresh.write.mode("append").parquet(target)


MAX_FILTERS = 4096  # largest filter bank brought to the driver and broadcast


def filter_bank(spark: SparkSession, path: str, bank_id: int, count: int | None = None):
    """Filters of one stored bank as an array (filters, p, p, channels), by filter_id.

    ``count`` keeps filter_ids 0..count-1. The bank is model-sized; its row
    count is checked before it is collected.
    """
    rows = spark.read.parquet(path).where(F.col("bank_id") == bank_id)
    if count is not None:
        rows = rows.where(F.col("filter_id") < count)
    rows = rows.dropDuplicates(["bank_id", "filter_id"])
    n = rows.count()
    if n > MAX_FILTERS:
        raise ValueError(f"bank {bank_id} holds {n} filters, above the broadcast limit {MAX_FILTERS}")
    got = rows.orderBy("filter_id").select("filter_id", "patch_size", "channels", "weights").collect()
    if not got:
        raise ValueError(f"no filters in bank {bank_id}")
    p, c = got[0]["patch_size"], got[0]["channels"]
    return np.array([np.asarray(r["weights"], dtype=np.float64).reshape(p, p, c) for r in got])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the shared work folder and read back.

    Cuts the lineage: executors lost later cost no recomputation of ``df``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
