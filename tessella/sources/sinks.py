"""Writers: JSON lines that refuse to overwrite, read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines to a new folder and return the rows read back.

    The write fails if ``path`` exists, leaving it unchanged. Arrays are
    written as plain JSON arrays; the read uses the written schema, so types
    survive the round trip.
    """
    df.write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
