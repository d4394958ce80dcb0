"""From raw documents to token ids: filter, clean, de-duplicate, decontaminate, encode.

Each stage takes all documents that the one before kept. Its result is written to the shared work
folder and read again, so a lost executor costs at most the work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.decontaminate import contaminated
from tessella.llm.line_spread import remove_boilerplate_lines
from tessella.llm.near_dedup import near_duplicates
from tessella.llm.piece_lattice import encoded_and_decoded
from tessella.llm.quality_rules import judge_quality
from tessella.llm.text import lookup, lookup_join, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a rejected host."""
    return _unpacked(judge_quality(_packed(docs)).where("quality_rules.kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines that stand on many sites out of the texts."""
    cleaned = _unpacked(remove_boilerplate_lines(_packed(docs)), docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document delivered again."""
    return _once(_without(docs, near_duplicates(docs).where("not kept")))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encoded_and_decoded(docs)


NAMED = ("doc_id", "text", "source")  # columns that stages ask for


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all other columns in one, so that none has the name of a column that a stage adds."""
    others = F.struct(F.lit(0).alias("0"), *[F.col(f"`{c}`") for c in docs.columns if c not in NAMED])
    return docs.select(*NAMED, others.alias("other columns"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c) if c in NAMED else F.col("other columns")[c].alias(c) for c in docs.columns])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return _same_columns(lookup_join(docs, dropped.select("doc_id").distinct(), ["doc_id"], "left_anti"), docs)


def _same_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` without rows that repeat the id and text of another; only such rows are shuffled whole."""
    content = [F.col("doc_id"), F.xxhash64("text", F.length("text")).alias("content")]
    again = docs.where("doc_id is not null").select(*content).groupBy("doc_id", "content").count().where("count > 1")
    again = lookup(stored(again.select("doc_id").distinct(), "delivered-again"))
    repeated = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _same_columns(docs.join(again, "doc_id", "left_anti"), docs).union(_same_columns(repeated, docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
