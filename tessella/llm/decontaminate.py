"""Find benchmark questions in documents, re-parameterised ones included.

Questions and texts are reduced to templates: numbers, names and units become typed slots. Runs
of template words are matched by hash. A document counts as contaminated if it holds most runs
of a question and fills its slots consistently: one value of the question always became one and
the same value in the text. Each occurrence of a question is judged by itself, as a text may ask
it several times with different values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessella.llm.text import stored, window_hashes

WINDOW = 8  # template words of a run
MIN_WORDS = 5  # shorter questions are too common to tell a leak
MIN_SHARE = 0.6  # of a question's runs that a document must hold
BLOCK = 4_000_000  # distinct runs of questions that one pass over the documents looks for
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres mile miles foot feet inch inches "
    "kilogram kilograms gram grams pound pounds liter liters litre litres gallon gallons "
    "dollar dollars euro euros cent cents percent".split()
)
NUMBERS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen".split()
)
PLAIN_WORDS = 50_000  # most frequent lower-case words of questions, which are no names where they begin a sentence
_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[%$€£]")


def plain_words(questions: DataFrame) -> frozenset[str]:
    """The PLAIN_WORDS most frequent words that questions (column ``text``) write in lower case."""
    words = questions.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).where("word != '' and word = lower(word)")
    counts = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(PLAIN_WORDS)
    return frozenset(row["word"] for row in counts.collect())


def template(text: str | None, plain: frozenset[str]) -> tuple[list[str], list[str]]:
    """Template words of a text, and beside each the value if it is a slot, else ''.

    Numbers become ``<number>``, units after a number ``<unit>``, and capitalised words ``<name>``,
    but for ``plain`` words that begin a sentence. Other words are lower-cased; punctuation is dropped.
    """
    words, values, text = [], [], text or ""
    end = 0
    for found in _TOKEN.finditer(text):
        word, gap, end = found[0], text[end : found.start()], found.end()
        kind, lower = "", word.lower()
        if word[0].isdigit() or lower in NUMBERS:
            kind = "<number>"
        elif words and words[-1] == "<number>" and (lower in UNITS or not word[0].isalpha()):
            kind = "<unit>"
        elif lower != word and word[0].isupper() and word[1:].islower():
            begins = not words or re.search(r"[.!?:\n]", gap)
            kind = "" if begins and lower in plain else "<name>"
        words.append(kind or lower)
        values.append(lower if kind else "")
    return words, values


_RUNS = "id bigint, at int, size int, run bigint, slots array<string>"


def _runs(texts: DataFrame, plain: frozenset[str], sizes: list[int], wanted=None) -> DataFrame:
    """Rows _RUNS of a table (id, text); only the runs among ``wanted``, a broadcast sorted array, if given."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ats, lengths, runs, slots = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, values = template(text, plain)
                hashes = np.fromiter((xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
                for size in sizes if wanted is not None else [min(WINDOW, len(words))]:
                    found = window_hashes(hashes, max(size, MIN_WORDS)).view(np.int64)
                    at = np.arange(len(found))
                    if wanted is not None and len(found):
                        near = np.minimum(np.searchsorted(wanted.value, found), len(wanted.value) - 1)
                        at = np.flatnonzero(wanted.value[near] == found)
                    ids += [doc] * len(at)
                    ats += at.tolist()
                    lengths += [size] * len(at)
                    runs += found[at].tolist()
                    slots += [values[i : i + size] for i in at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(ats, pa.int32()), pa.array(lengths, pa.int32()), pa.array(runs, pa.int64()), pa.array(slots, pa.list_(pa.string()))],
                ["id", "at", "size", "run", "slots"],
            )

    return texts.mapInArrow(cut, _RUNS)


def contaminated(
    documents: DataFrame, questions: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", question: str = "text", min_share: float = MIN_SHARE,
) -> DataFrame:
    """Pairs of a document and a question that it holds: doc_id, item_id, share, changed_slots.

    ``share``: of the question's distinct runs, those in its best occurrence in the document.
    ``changed_slots``: slot values of the question that differ there; 0 for a literal copy. Runs are
    one occurrence if they lie as in the question, or are shifted by less than half its length by
    words put in or left out; runs spread wider count if the whole text is consistent. A question of
    MIN_WORDS to WINDOW words is one run. Shorter or null questions and texts match nothing, as do
    rows without an id. Rows repeated under one id count once. Documents are read
    once for every BLOCK distinct runs, so any number of questions is searched whole.
    """
    spark = documents.sparkSession
    asked = questions.select(F.col(item_id).cast("long").alias("id"), F.col(question).cast("string").alias("text"))
    asked = asked.where("id is not null").distinct()
    plain = plain_words(asked)
    items = stored(_runs(asked, plain, []), "question-runs")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]  # at most WINDOW of them
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    blocks = max(1, -(-items.select("run").distinct().count() // BLOCK))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block).select("run").distinct()
        wanted = np.sort(part.toPandas()["run"].to_numpy(np.int64))
        if len(wanted):
            found.append(_runs(texts, plain, sizes, spark.sparkContext.broadcast(wanted)))
    if not found:
        found = [items.limit(0)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)

    pairs = hits.withColumnRenamed("id", "doc_id").withColumnRenamed("slots", "filled").join(
        items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "run", "size", "slots"), ["run", "size"]
    )
    slots = F.filter(F.arrays_zip("slots", "filled"), lambda s: s["slots"] != "")
    distinct_slots = F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    aligned = pairs.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"), "run", slots.alias("slots"))
    aligned = aligned.groupBy("doc_id", "item_id", "start").agg(F.collect_set("run").alias("runs"), distinct_slots)
    totals = items.groupBy(F.col("id").alias("item_id")).agg(
        F.countDistinct("run").alias("total"), F.max(F.col("at") + F.col("size")).alias("length")
    )
    in_text = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(in_text)) * 2 >= F.col("length"), F.lit(False))
    shifted = aligned.join(totals, "item_id").withColumn("apart", apart.cast("int")).withColumn("near", F.sum("apart").over(in_text))
    # Every run is judged with those of its own alignment, of near ones, and of the whole text.
    reach = [("aligned", F.col("start")), ("near", F.col("near")), ("text", F.lit(0))]
    reach = F.explode(F.array(*(F.struct(F.lit(name).alias("reach"), at.cast("long").alias("at")) for name, at in reach)))
    matched = shifted.withColumn("occurrence", reach).groupBy("doc_id", "item_id", "total", "occurrence").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("n"), distinct_slots
    )
    same = F.size(F.array_distinct(F.transform("slots", lambda s: s["slots"]))) == F.size("slots")
    changed = F.size(F.filter("slots", lambda s: s["slots"] != s["filled"]))
    literal = F.size(F.array_distinct(F.filter(F.transform("slots", lambda s: F.when(s["slots"] == s["filled"], s["slots"])), F.isnotnull)))
    every = F.size(F.array_distinct(F.transform("slots", lambda s: s["slots"])))
    share, changed = F.col("n") / F.col("total"), F.when(literal == every, 0).otherwise(changed)
    return (
        matched.where((F.col("n") >= F.col("total") * min_share) & (same | (literal == every)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(share.alias("share"), (-changed).alias("unchanged"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.unchanged")).alias("changed_slots"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
