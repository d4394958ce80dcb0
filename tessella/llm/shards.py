"""Records dealt to shards of nearly equal size through a fixed number of virtual slots.

A record's key always hashes to the same one of SLOTS virtual slots. A small table maps slots to
shards; it is filled by the bytes that each slot holds. Balancing again, or adding a shard, edits
a few of its entries and stores the map as a new version. Records in other slots stay where they
are, and readers of an older version still find theirs.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.text import stored
from tessella.operators.running import running_sums
from tessella.session import new_work_dir

SLOTS = 16_384
SHARDS = 16


def virtual_slots(records: DataFrame, key: str) -> DataFrame:
    """``records`` with ``virtual_slot``, 0 to SLOTS - 1, which depends on the key alone."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"))


def slot_bytes(slotted: DataFrame, size: str) -> list[int]:
    """The bytes in each virtual slot."""
    held = [0] * SLOTS
    for row in slotted.groupBy("virtual_slot").agg(F.sum(size).alias("bytes")).collect():
        held[row["virtual_slot"]] = row["bytes"]
    return held


def balanced_map(held: list[int], shards: int = SHARDS) -> list[int]:
    """The shard of each virtual slot: the largest slot left goes to the shard that holds least."""
    loads = [(0, 0, shard) for shard in range(shards)]  # bytes, slots, shard
    out = [0] * len(held)
    for slot in sorted(range(len(held)), key=lambda s: (-held[s], s)):
        load, count, shard = heapq.heappop(loads)
        out[slot] = shard
        heapq.heappush(loads, (load + held[slot], count + 1, shard))
    return out


def rebalanced_map(slot_map: list[int], held: list[int], shards: int) -> list[int]:
    """``slot_map`` edited for new sizes or for more shards, with few slots moved.

    Shards above their fair share give slots, the largest that fit first, to those that lack most.
    With sizes as they were, a new shard thus takes slots and no others change places.
    """
    out, loads = list(slot_map), [0] * shards
    members: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(slot_map):
        loads[shard] += held[slot]
        members[shard].append(slot)
    fair = sum(held) / shards
    needy = [(load, shard) for shard, load in enumerate(loads) if load < fair]
    heapq.heapify(needy)
    for shard in sorted(range(shards), key=lambda s: -loads[s]):
        for slot in sorted(members[shard], key=lambda s: (-held[s], s)):
            if not needy or loads[shard] <= fair:
                break
            load, taker = needy[0]
            if held[slot] and held[slot] <= min(loads[shard] - fair, fair - load):
                out[slot] = taker
                loads[shard] -= held[slot]
                heapq.heapreplace(needy, (load + held[slot], taker))
    return out


def store_map(spark: SparkSession, folder: str, version: int, slot_map: list[int]) -> None:
    """Write ``slot_map`` below ``folder`` as a version of its own; a version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(slot_map)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """(virtual_slot, shard) of a stored version."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def shard_places(records: DataFrame, slot_map: DataFrame, key: str = "doc_id") -> DataFrame:
    """``records`` (with virtual_slot) with ``shard`` and ``slot``, the place in the shard from 0 in order of the key."""
    placed = records.join(F.broadcast(slot_map), "virtual_slot")
    return running_sums(placed, "shard", [key]).withColumn("slot", F.col("position") - 1).drop("position", "last")


def sharded_documents(documents: DataFrame, map_folder: str, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot) of every document.

    The shards' sizes are nearly equal: law ``bytes``. A document's size is its text in UTF-8 and
    one byte more; a null text counts as empty. A document larger than a fair share has its shard
    almost to itself. Rows repeated under one doc_id, and those without one, go to one shard
    together and have a place each. The map is stored below ``map_folder`` as version 1.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(virtual_slots(rows, "doc_id"), "slotted")
    spark = documents.sparkSession
    store_map(spark, map_folder, 1, balanced_map(slot_bytes(rows, "size"), shards))
    placed = shard_places(rows, load_map(spark, map_folder, 1).withColumn("shard", F.col("shard").cast("long")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every row of the table ``documents`` in ``folder``."""
    return sharded_documents(spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "slot-map"))
