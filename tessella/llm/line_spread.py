"""Remove boilerplate: lines that stand on many sites, in the minority of a text.

The number of sites of each line is first estimated by HyperLogLog sketches, which merge in
partial aggregates, so a line found everywhere costs one small sketch per task. Only lines whose
estimate is near the threshold are counted exactly. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.text import lookup_join

MIN_SITES = 10
MAX_SHARE = 0.5  # of a text's characters; texts with more such lines are copies, not boilerplate
SKETCH_BITS = 10
MARGIN = 0.15  # about 4.5 standard errors of such a sketch


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(documents: DataFrame, text: str, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines (outer blanks aside) that stand on at least ``min_sites`` distinct sites."""
    lines = documents.where(F.col(site).isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(_lines(F.col(text)))).alias("line")
    )
    lines = lines.where(F.trim("line") != "").select(_key(F.col("line")).alias("key"), "site")
    spread = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - MARGIN)).persist()
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("key")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("key")
    counted = lookup_join(lines, near, ["key"], "left_semi").distinct().groupBy("key").count()
    return sure.union(counted.where(F.col("count") >= min_sites).select("key"))


def remove_boilerplate_lines(
    documents: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """``documents`` with widespread lines taken out of ``text`` and counted in ``removed_lines``.

    A text in which such lines hold more than MAX_SHARE of the characters is left as it is: it is
    a copy of a page rather than a page with boilerplate. Null and empty texts stay as they are;
    repeated rows are treated alike; rows without a site don't count for the spread, yet are
    cleaned. A column named ``removed_lines`` is replaced.
    """
    found = widespread_lines(documents, text, site, min_sites)
    # Only documents with a widespread line need their line numbers; rows are told apart by content.
    row = F.xxhash64(F.col(text), F.length(text))
    filled = documents.select(row.alias("_row"), F.posexplode(_lines(F.col(text))).alias("at", "line"))
    filled = filled.where(F.trim("line") != "").select("_row", "at", _key(F.col("line")).alias("key"))
    hits = lookup_join(filled, found, ["key"], "left_semi").groupBy("_row").agg(F.array_sort(F.collect_set("at")).alias("_at"))
    joined = lookup_join(documents.withColumn("_row", row), hits, ["_row"])
    kept = F.array_join(F.filter(_lines(F.col(text)), lambda line, i: ~F.array_contains(F.col("_at"), i)), "\n")
    few = F.col("_at").isNotNull() & (F.length(text) - F.length(kept) <= F.length(text) * MAX_SHARE)
    cleaned = joined.withColumn("_few", few)
    return cleaned.withColumns({
        "removed_lines": F.when(F.col("_few"), F.size("_at")).otherwise(0),
        text: F.when(F.col("_few"), kept).otherwise(F.col(text)),
    }).drop("_row", "_at", "_few")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without cross-site boilerplate lines."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return remove_boilerplate_lines(documents).select("doc_id", "removed_lines", "text")
