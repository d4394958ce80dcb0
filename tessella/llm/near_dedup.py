"""Near-duplicate documents: MinHash bands, odd sketches and an exact check of shared shingles.

1. Each text becomes its set of five-word shingles. Texts of equal sets form a class, so any
   number of copies costs one representative.
2. MinHash samples of the set are cut into bands; representatives that agree on a band are
   candidates. The samples are also folded into an odd sketch, a bitmap of parities: the bits in
   which two sketches differ estimate a high similarity closely, and weed out weak candidates.
3. Remaining candidates are compared on their full sets. In each bucket all members first meet
   a centre. Once the links found are contracted, only members of different groups are left, and
   texts with too many shingles that no other group has are proved unlinked. The rest meet another
   centre, and then those texts of other groups that differ from a centre in the same rare way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tessella.llm.connected import connected_components
from tessella.llm.text import lookup, lookup_join, stored, window_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 75  # percent
PARTS = 100 + SIMILARITY  # sets of n and m shingles are linked if PARTS * shared >= SIMILARITY * (n + m)
BANDS, ROWS = 32, 4  # two texts of similarity 0.75 agree on no band once in 200,000 times
SKETCH_BITS = 512
MAX_ODD_BITS = 104  # 57 expected at similarity 0.75; more than this once in about 100,000 pairs

_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles, A-Z lower-cased.

    Fewer than five words make one shingle; a null text or one without words has none.
    """
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples (sets, BANDS * ROWS) of non-empty sets."""
    out = np.empty((len(sets), len(_FACTORS)), np.uint64)
    first = 0
    while first < len(sets):  # as many sets at once as fit a processor's cache
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= 16_384):
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        mixed = np.empty_like(values)
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
            np.multiply(values, factor, out=mixed)
            np.add(mixed, shift, out=mixed)
            out[first:last, i] = np.minimum.reduceat(mixed, starts)
        first = last
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set and band."""
    grouped = samples.reshape(len(samples), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2]).copy()
    for i in range(ROWS):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, i]
    return key ^ (key >> np.uint64(29))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples as SKETCH_BITS / 64 integers for each set."""
    n, k = samples.shape
    mixed = (samples + np.arange(k, dtype=np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
    bit = (mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    flat = (np.arange(n)[:, None] * SKETCH_BITS + bit).ravel()
    parity = np.bincount(flat, minlength=n * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64).reshape(n, SKETCH_BITS // 64)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().view(np.int64)))


def _sketched(batches):
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        full = np.array([len(s) > 0 for s in sets], bool)
        samples = min_hashes([s for s in sets if len(s)])
        lists = np.where(full, np.cumsum(full) - 1, 0)
        take = pa.array(lists, mask=~full)
        none = pa.nulls(len(sets), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                _lists(band_keys(samples)).take(take) if full.any() else none,
                _lists(odd_sketches(samples)).take(take) if full.any() else none,
            ],
            ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
        )


def _sets(batches):
    for batch in batches:
        sets = [shingle_set(t).view(np.int64) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _odd_bits(a: Column, b: Column) -> Column:
    bits = [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)]
    return sum(bits[1:], bits[0])


def _links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    known = lookup(sketches)
    likely = (
        pairs.join(known.toDF("a", "sketch_a"), "a").join(known.toDF("b", "sketch_b"), "b")
        .where(_odd_bits(F.col("sketch_a"), F.col("sketch_b")) <= MAX_ODD_BITS).select("a", "b")
    )
    compared = stored(likely, "candidates").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return compared.where(100 * shared >= SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _centre_pairs(buckets: DataFrame) -> DataFrame:
    """The members of a bucket with its centre, the member of highest ``rank``, if components keep them apart."""
    highest = F.max_by(F.struct("id", "component"), F.struct("rank", "id")).alias("centre")
    apart = lookup_join(buckets, buckets.groupBy("key").agg(highest), ["key"], "inner").where("component != centre.component")
    return _ordered(apart.select(F.col("id").alias("a"), F.col("centre.id").alias("b")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mixed(buckets: DataFrame) -> DataFrame:
    """The buckets that hold several components, with the size of their smallest set."""
    spans = buckets.groupBy("key").agg(F.min("n_shingles").alias("smallest"), F.min("component").alias("low"), F.max("component").alias("high"))
    return lookup_join(buckets, spans.where("low < high").select("key", "smallest"), ["key"], "inner")


def _similar_enough(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles are linked if ``shared`` of them are the same."""
    return 100 * shared >= SIMILARITY * (n + m - shared)


def _with_shared(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """``mixed`` with ``shared``, the shingles of each set that other components have as well."""
    members = lookup(stored(mixed.select("id", "component").distinct(), "lookup"))
    shingles = sets.withColumnRenamed("doc_id", "id").join(members, "id").select("id", "component", F.explode("shingles").alias("shingle"))
    spans = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    across = lookup_join(shingles.select("id", "shingle"), spans.where("low < high").select("shingle"), ["shingle"], "left_semi")
    return lookup_join(mixed, across.groupBy("id").agg(F.count("*").alias("shared")), ["id"]).fillna(0, ["shared"])


def _placed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """``buckets`` with the component of each member, its own id if it has no links yet."""
    known = components.toDF("id", "found")
    return lookup_join(buckets.drop("component"), known, ["id"]).withColumn("component", F.coalesce("found", "id")).drop("found")


def _undecided(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of mixed buckets that may have links to other components.

    Texts of two components have no more in common than either shares with any other component.
    That proves most of the merely related texts unlinked one by one, without a look at their pairs.
    """
    rows = _with_shared(stored(_mixed(buckets), "mixed-buckets"), sets)
    partner = F.greatest("smallest", "shared")  # shingles that a partner has at least
    return stored(rows.where(_similar_enough(F.col("shared"), F.col("n_shingles"), partner)).drop("smallest"), "undecided")


def _differences(undecided: DataFrame, sets: DataFrame) -> DataFrame:
    """How the members of mixed buckets differ from the centre of their bucket, one row per centre and member.

    ``differences`` holds the shingles that the member lacks, and those that only it has, as
    complements. ``need`` is 75 times its size and 175 times what it lacks: two members x and y of a
    centre c are linked just if 175 * (shared differences) >= need(x) + need(y) - 175 * |c|. The
    centre is the member that is in most buckets, so most buckets have the same one.
    """
    rows = stored(_mixed(undecided).select("key", "id", "component", "n_shingles"), "mixed-members")
    ranked = lookup_join(rows, rows.groupBy("id").agg(F.count("*").alias("reach")), ["id"])
    centres = ranked.groupBy("key").agg(F.max_by("id", F.struct("reach", "id")).alias("centre"))
    members = lookup_join(rows, centres, ["key"]).select("centre", "id", "component", "n_shingles").distinct()
    both = members.join(sets.toDF("id", "own"), "id").join(sets.toDF("centre", "its"), "centre")
    lacks, adds = F.array_except("its", "own"), F.transform(F.array_except("own", "its"), lambda s: F.bitwise_not(s))
    return stored(both.select(
        "centre", "id", "component", F.concat(lacks, adds).alias("differences"),
        (SIMILARITY * F.col("n_shingles") + PARTS * F.size(lacks)).alias("need"), (PARTS * F.size("its")).alias("room"),
    ), "differences")


def _cross_pairs(undecided: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from mixed buckets that components keep apart and that may be links.

    Members that are linked whatever differences they share are paired with the one of least need in
    another component, which connects them all. Other links share differences. These are put in
    order, rare ones first, and a link has so many in common that the first of them comes early in
    both lists; only such pairs are made. Copies of one text that are just too different from each
    other thus meet only over a change that few of them have.
    """
    rows = _differences(undecided, sets)
    least = F.min(F.struct("need", "id", "component"))
    first = stored(rows.groupBy("centre").agg(least.alias("first")), "least-needs")
    others = lookup_join(rows, first, ["centre"])
    second = others.where("component != first.component").groupBy("centre").agg(least.alias("second"))
    rows = lookup_join(others, second, ["centre"], "inner")
    rows = rows.withColumn("nearest", F.when(F.col("component") != F.col("first.component"), F.col("first")).otherwise(F.col("second")))
    rows = stored(rows.withColumn("open", F.col("need") + F.col("nearest.need") - F.col("room")).drop("first", "second"), "needs")
    certain = rows.where("open <= 0").select(F.col("id").alias("a"), F.col("nearest.id").alias("b"))

    single = rows.select("centre", "id", F.explode("differences").alias("difference"))
    counts = lookup_join(single, single.groupBy("centre", "difference").agg(F.count("*").alias("n")).where("n > 1"), ["centre", "difference"])
    ordered = counts.groupBy("centre", "id").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "difference"))).alias("ordered"))
    common = F.greatest(F.ceil(F.col("open") / PARTS), F.lit(1))  # differences shared with any link, at least
    size = F.size("ordered")
    early = ordered.join(rows.drop("differences"), ["centre", "id"]).select(
        "centre", "id", "component", "need", "room", size.alias("size"), F.posexplode(F.slice("ordered", F.lit(1), F.greatest(size - common + 1, F.lit(0)).cast("int"))).alias("at", "d")
    )
    early = stored(early.where("d.n > 1").select("centre", "d.difference", "id", "component", "need", "room", (F.col("size") - F.col("at")).alias("left")), "early-differences")
    other = early.select("centre", "difference", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "need", "left")])
    enough = PARTS * F.least("left", "other_left") >= F.col("need") + F.col("other_need") - F.col("room")
    pairs = early.join(other, ["centre", "difference"]).where(enough & (F.col("id") > F.col("other_id")) & (F.col("component") != F.col("other_component")))
    return _ordered(certain.union(pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b"))))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Texts are linked if they share 75 percent of their shingles; ``component_id`` is the smallest
    id that links lead to, and only its document is kept. Null and empty texts are linked with
    nothing. Rows repeated under one id are one document, kept or not together. Rows without an
    id can't be named by a component; they are kept and their component is null.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch array<bigint>"
    rows = stored(texts.mapInArrow(_sketched, schema), "sketches")
    named = rows.where("doc_id is not null and set_id is not null")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n"))
    classes = stored(classes, "classes")

    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(lookup_join(buckets, shared, ["key"], "inner"), "buckets")
    members = stored(buckets.groupBy("id").agg(F.sum("size").alias("met")), "members")
    sketches = stored(classes.select("id", "sketch").join(lookup(members), "id", "left_semi"), "member-sketches")
    wanted = texts.join(lookup(members).withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    sets = stored(wanted.mapInArrow(_sets, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]), "member-sets")

    # The first centres are texts that meet the most others; the next share the most with other components.
    ranked = buckets.join(lookup(members), "id").select("key", "id", F.col("id").alias("component"), "n_shingles", F.col("met").alias("rank"))
    links = stored(_links(_centre_pairs(ranked), sketches, sets), "links")
    undecided = _undecided(_placed(buckets, connected_components(links)), sets)
    links = links.union(stored(_links(_centre_pairs(undecided.withColumn("rank", F.col("shared") / F.col("n_shingles"))), sketches, sets), "links"))
    more = _links(_cross_pairs(_placed(undecided, connected_components(links)), sets), sketches, sets)
    components = connected_components(links.union(more))

    known = classes.join(components.withColumnRenamed("node", "id"), "id", "left").where("n > 1 or component is not null")
    known = known.select("set_id", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        lookup_join(rows.select("doc_id", "n_shingles", "set_id"), known, ["set_id"])
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one document of each that stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
