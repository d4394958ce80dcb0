"""Rule-based quality filter whose failures are also weighed per host.

Each text is measured and judged by fixed rules. The share of failed documents of each host is
shrunk towards the share usual among hosts (a beta prior fitted to all hosts), and hosts whose
shrunk share is still high lose all their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessella.llm.text import SPACES, lookup_join, stored, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30  # of words that stand in repeated windows
WINDOW = 8
MAX_PRIOR = 1e6  # documents that the prior counts as at most
MAX_HOST_FAILURES = 0.5  # shrunk share of failed documents from which a host is rejected
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a code point

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_text(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five MEASURES of one UTF-8 text; all 0 for a null or empty one.

    Words, code points within words, symbol characters, lines equal to an earlier line (lines
    without a word aside), and words covered by 8-word windows that occur at least twice.
    """
    text = text or b""
    words = text.split()
    # Windows are only compared within the text, so the process's own hash will do.
    windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = 0
    if len(twice):
        starts = np.flatnonzero(np.isin(windows, twice))
        covered = np.zeros(len(words), bool)
        for i in range(WINDOW):
            covered[starts + i] = True
        repeated = int(np.count_nonzero(covered))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text.translate(None, SPACES + _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(MEASURES))


def host_verdicts(judged: DataFrame, host: str) -> DataFrame:
    """Hosts to reject: (host, failure_rate), the rate after shrinking.

    ``judged`` has the host and ``base_failed``. The beta prior has the mean and variance that
    hosts' failure rates show (method of moments, hosts weighing alike), less the variance that
    chance gives the rates of hosts with few documents. If nothing else sets hosts apart, all get
    the mean rate. With fewer than two hosts the prior counts as one document. Rows without a host
    are never rejected.
    """
    hosts = (
        judged.where(F.col(host).isNotNull()).groupBy(host)
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
        .withColumn("rate", F.col("failed") / F.col("n"))
    )
    hosts = hosts.persist()  # one row per host
    m, v, chance = hosts.agg(F.avg("rate"), F.var_samp("rate"), F.avg(1 / F.col("n"))).first()
    m = min(max(m if m is not None else 0.5, 1e-3), 1 - 1e-3)
    weight = 1.0
    if v:  # the share of the variance m (1 - m) that hosts, not chance, account for
        share = (v / (m * (1 - m)) - chance) / (1 - chance) if chance < 1 else 0.0
        weight = min(max(1 / max(share, 1e-9) - 1, 1.0), MAX_PRIOR)
    shrunk = (F.col("failed") + F.lit(m * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select(host, shrunk.alias("failure_rate")).where(F.col("failure_rate") > MAX_HOST_FAILURES)


def _measured(documents: DataFrame, text: str) -> DataFrame:
    m = F.col("_measures")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    return documents.withColumn("_measures", _measures(F.col(text).cast("binary"))).withColumn("_failed", failed)


def _judged(measured: DataFrame, host: str) -> DataFrame:
    m = F.col("_measures")
    rejected = host_verdicts(measured.select(F.col(host).alias("_host"), F.col("_failed").alias("base_failed")), "_host")
    joined = lookup_join(measured.withColumn("_host", F.col(host)), rejected.select("_host", F.lit(True).alias("_out")), ["_host"])
    rules = F.struct(
        *[m[name].alias(name) for name in MEASURES],
        F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & F.col("_out").isNull()).alias("kept"),
    )
    return joined.withColumn("quality_rules", rules).drop("_measures", "_failed", "_host", "_out")


def judge_quality(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``documents`` with a struct column ``quality_rules``: MEASURES, ``base_failed``, ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT percent of them
    in repeated windows. ``kept``: neither failed nor from a rejected host. Null and empty texts
    fail; equal rows are judged alike; an empty table stays empty. Other columns keep their
    values; only an input column of the name ``quality_rules`` is replaced.

    Texts are measured twice, for the hosts and for the result, so that they are never shuffled.
    """
    return _judged(_measured(documents, text), host)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: which to keep for training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    measures = stored(_measured(documents, "text").select("doc_id", "source", "_measures", "_failed"), "text-measures")
    return _judged(measures, "source").select("doc_id", "quality_rules.*")
