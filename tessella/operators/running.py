"""Running counts and sums along ordered groups of any size.

A window function gathers a whole group in one task. Here the rows are sorted into ranges, so that
a large group lies on many partitions. Each task sums its own range, and what a group holds in
earlier ranges is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tessella.sources.tables import stored

SUM_RANGE = 1 << 62  # sums are taken modulo this number


def running_sums(rows: DataFrame, key: str, order: list[str], values: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``position``, ``last`` and a ``<value>_sum`` for each of ``values``.

    Rows of one ``key`` are put in ascending order, nulls first. ``position`` counts them from 1,
    ``last`` marks the final one, and a sum runs up to and with its row, modulo SUM_RANGE. The key
    and the values are non-null integers, the values not negative. Rows that are equal in ``order``
    come in any order.
    """
    sums = [f"{v}_sum" for v in values]
    columns = rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, before = TaskContext.get().partitionId(), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            fresh = np.r_[True, keys[1:] != keys[:-1]]
            goes_on = before is not None and before[0] == keys[0]
            group = np.cumsum(fresh) - 1
            starts = np.flatnonzero(fresh)
            totals = []
            for i, v in enumerate([None, *values]):
                steps = np.ones(len(keys), np.uint64) if v is None else batch.column(v).to_numpy().astype(np.uint64)
                run = np.cumsum(steps)
                base = run[starts] - steps[starts]
                if goes_on:
                    base[:1] -= before[1][i]
                totals.append((run - base[group]) & np.uint64(SUM_RANGE - 1))
            if held is not None:
                yield finish(held, part, not goes_on)
            held = (batch, fresh, totals)
            before = (keys[-1], [t[-1] for t in totals])
        if held is not None:
            yield finish(held, part, True)

    def finish(held, part: int, ends: bool) -> pa.RecordBatch:
        batch, fresh, totals = held
        found = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(np.r_[fresh[1:], ends])]
        found += [pa.array(t.astype(np.int64)) for t in totals]
        return pa.RecordBatch.from_arrays([*batch.columns, *found], [*columns, "part", "last", "position", *sums])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "part int, last boolean, position bigint", *(f"`{s}` bigint" for s in sums)])
    ranges = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    local = stored(ranges.mapInArrow(scan, schema), "running-sums")
    carried = _carried(local, key, ["position", *sums])
    if not carried:
        return local.drop("part")
    names = ["position", *sums]
    table = rows.sparkSession.createDataFrame(carried, f"part int, `{key}` bigint, goes_on boolean, " + ", ".join(f"`before_{n}` bigint" for n in names))
    joined = local.join(F.broadcast(table), ["part", key], "left")
    return joined.select(
        *columns,
        (F.col("last") & ~F.coalesce("goes_on", F.lit(False))).alias("last"),
        *[((F.col(n) + F.coalesce(f"before_{n}", F.lit(0))) % SUM_RANGE).alias(n) for n in names],
    )


def _carried(local: DataFrame, key: str, totals: list[str]) -> list[tuple]:
    """What groups that cross partitions bring with them; at most two rows for each partition."""
    final = F.max(F.struct(F.col(key).alias("key"), *totals)).alias("final")
    parts = local.groupBy("part").agg(F.min(key).alias("first"), final).orderBy("part").collect()
    carried, before = [], None
    for i, row in enumerate(parts):
        mine = list(row["final"])[1:]
        bring = before[1] if before and before[0] == row["first"] else [0] * len(totals)
        goes_on = i + 1 < len(parts) and parts[i + 1]["first"] == row["final"]["key"]
        one_group = row["first"] == row["final"]["key"]
        if any(bring) or (one_group and goes_on):
            carried.append((row["part"], row["first"], one_group and goes_on, *bring))
        if goes_on and not one_group:
            carried.append((row["part"], row["final"]["key"], True, *[0] * len(totals)))
        if one_group:
            mine = [(a + b) % SUM_RANGE for a, b in zip(mine, bring)]
        before = (row["final"]["key"], mine)
    return carried
