"""Binary image records: fixed-schema reader, validity rules and de-duplication.

A record is one delivered row of ``image_records``. Its ``payload`` is one
record of the ten-class colour layout: byte 0 is the label, then 1,024 red,
1,024 green and 1,024 blue bytes, each plane row-major 32x32, unsigned.
The same record may be delivered more than once (identical rows that share a
``record_id``); every job counts a record once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.session import new_work_dir

RECORD_BYTES = 3073
IMAGE_SIDE = 32
IMAGE_CHANNELS = 3
PIXEL_BYTES = IMAGE_SIDE * IMAGE_SIDE * IMAGE_CHANNELS
NUM_CLASSES = 10

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Quarantine reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
PARTIAL_RECORD = "partial_record"
BAD_LABEL = "bad_label"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an image-record table with the fixed record schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def payload_length(payload: str = "payload") -> Column:
    """Payload length in bytes, null for a null payload."""
    return F.octet_length(F.col(payload))


def label_byte(payload: str = "payload") -> Column:
    """The first payload byte as an unsigned int 0-255; null when null or empty."""
    first = F.substring(F.col(payload), 1, 1)
    return F.when(payload_length(payload) >= 1, F.conv(F.hex(first), 16, 10).cast("int"))


def reject_reason(payload: str = "payload") -> Column:
    """Why a record cannot be decoded, or null when it decodes.

    The first rule that applies wins: a null payload, a length other than
    3,073 bytes, then a label byte above 9.
    """
    n = payload_length(payload)
    return (
        F.when(F.col(payload).isNull(), F.lit(NULL_PAYLOAD))
        .when(n != RECORD_BYTES, F.lit(PARTIAL_RECORD))
        .when(label_byte(payload) > NUM_CLASSES - 1, F.lit(BAD_LABEL))
    )


def is_valid(payload: str = "payload") -> Column:
    """True when the payload is a whole record with a label byte 0-9."""
    return (payload_length(payload) == RECORD_BYTES) & (label_byte(payload) <= NUM_CLASSES - 1)


def pixel_bytes(payload: str = "payload") -> Column:
    """The 3,072 pixel bytes (label byte dropped) as binary."""
    return F.substring(F.col(payload), 2, PIXEL_BYTES)


def content_digest(payload: str = "payload") -> Column:
    """SHA-256 of the pixel bytes: the key for grouping pixel-identical records."""
    return F.sha2(pixel_bytes(payload), 256)


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy stages: the configured shuffle width, at least two per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per ``record_id``.

    Copies of a record are identical, so any copy will do. The aggregate
    de-duplicates map-side before the shuffle, so a record re-delivered many
    times costs at most one row per map task, never one per copy: a record
    holding a third of all rows does not overload its reducer.
    """
    return df.dropDuplicates(["record_id"])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over ``compute_partitions`` tasks ahead of a CPU-heavy kernel.

    Used only where per-row work dwarfs moving the row (convolution features:
    about 16 million multiply-adds per 3 KB record), so small or coalesced
    inputs still keep every core busy; round-robin placement cannot skew.
    """
    return df.repartition(compute_partitions(df.sparkSession))


def valid_records(records: DataFrame, columns: list[str] | None = None, **derived: Column) -> DataFrame:
    """Decodable records, once per ``record_id``, with an int ``label`` column.

    ``columns`` narrows the rows before the de-duplicating shuffle; the
    payload is kept by default because every featurizer starts from it.
    The label and the ``derived`` columns are computed where a row is read, so
    the payload is shuffled only if a later step still asks for it.
    """
    keep = columns or ["record_id", "file_name", "split", "record_no", "payload"]
    if "payload" not in keep:
        keep = [*keep, "payload"]
    facts = {"label": label_byte().cast("int"), **derived}
    return once_per_record(records.where(is_valid()).select(*keep, *[c.alias(name) for name, c in facts.items()]))


def record_status(records: DataFrame) -> DataFrame:
    """Records with ``reason`` (null when valid), ``payload_bytes`` and ``label_byte``."""
    return records.select(
        "*",
        reject_reason().alias("reason"),
        payload_length().cast("int").alias("payload_bytes"),
        label_byte().alias("label_byte"),
    )


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def on_utc_day(ts: str, day: datetime.date) -> Column:
    """``ts`` falls on UTC ``day``, as a range on the raw column so the scan can prune row groups."""
    start = datetime.datetime.combine(day, datetime.time(0), tzinfo=datetime.timezone.utc)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(start + datetime.timedelta(days=1)))


COPY_WEIGHT = "copy_weight"


def copy_weighted(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid records with a ``copy_weight`` column that makes sums count each record_id once.

    Every valid row is kept where it is read, with weight 1, so unrepeated
    records are never shuffled. One copy of each repeated record_id is added
    with weight 1 - copies. Copies are identical, so for any per-row value f,
    the sum of weight * f equals the sum of f over records taken once per
    record_id (counts, Gram sums, error counts).

    Only record ids are shuffled to find the repeated ones. Of the payloads, only those of repeated
    records move, and of a few others: ``may_hold`` drops the rest where they are read.
    """
    spark = records.sparkSession
    keep = columns or ["record_id", "file_name", "split", "record_no", "payload"]
    if "payload" not in keep:
        keep = [*keep, "payload"]
    rows = records.where(is_valid()).select(*keep)
    weighted = rows.withColumn(COPY_WEIGHT, F.lit(1))
    copies = rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    path = new_work_dir(spark, "repeated-records")
    copies.write.parquet(path)
    repeated = spark.read.schema(copies.schema).parquet(path)
    extra = once_per_record(may_hold(rows, repeated, "record_id").join(repeated, "record_id").select(*keep, "_copies"))
    weighted = weighted.unionByName(extra.select(*keep, (F.lit(1) - F.col("_copies")).cast("int").alias(COPY_WEIGHT)))
    return weighted.withColumn("label", label_byte().cast("int"))


FILTER_BITS = 1 << 26


def may_hold(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; no row that is in it is lost.

    A bit stands for each hash of a wanted key. The bits are sent to all executors as at most
    FILTER_BITS / 64 rows of 64 bits, however long ``wanted`` is. Up to four million keys, one row in
    seventeen or fewer passes without need; with many more keys, more rows pass.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("int")

    bits = wanted.select(place(key).alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, _bit & 63))").alias("_bits"))
    placed = rows.withColumn("_bit", place(key)).withColumn("_word", F.shiftright("_bit", 6))
    return placed.join(F.broadcast(bits), "_word").where(F.expr("(shiftright(_bits, _bit & 63) & 1L) = 1")).select(*rows.columns)
