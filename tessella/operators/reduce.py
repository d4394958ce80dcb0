"""Exact element-wise sums of array columns by key (a DataFrame reduceByKey).

Partial results (one row per key per task) are hash-partitioned on the key
and each reducer adds its keys' arrays with NumPy. A key receives at most one
partial per upstream task, so no group grows with the data, and counts stay
exact (no mean-times-count reconstruction).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pyspark.sql.pandas.types import to_arrow_type

from tessella.functions.arrow import matrix_to_list


def sum_arrays_by_key(partials: DataFrame, keys: list[str], value: str = "v", partitions: int | None = None) -> DataFrame:
    """Rows (keys..., value) with ``value`` the element-wise sum over rows sharing the keys."""
    schema = partials.select(*keys, value).schema
    spark = partials.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    key_names = list(keys)

    def reduce(batches):
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            cols = [b.column(k).to_pylist() for k in key_names]
            tags = list(zip(*cols))
            vals = b.column(value)
            for i, t in enumerate(tags):
                v = vals[i].values.to_numpy(zero_copy_only=False).astype(np.float64)
                cur = acc.get(t)
                if cur is None:
                    acc[t] = v.copy()
                else:
                    cur += v
        if not acc:
            return
        tags = list(acc)
        widths = {len(v) for v in acc.values()}
        data = {k: [t[j] for t in tags] for j, k in enumerate(key_names)}
        if len(widths) == 1:
            data[value] = matrix_to_list(np.vstack([acc[t] for t in tags]))
        else:
            data[value] = pa.array([acc[t].tolist() for t in tags], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    )
    return partials.select(*keys, value).repartition(n, *keys).mapInArrow(reduce, schema)


def _arrow_type(dt):
    return to_arrow_type(dt)
