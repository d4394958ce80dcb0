"""The trie of turns that conversations begin with, and the tokens that sharing them saves.

A node is a distinct sequence of first turns; the conversations that begin with it are its members.

1. Each prefix gets a 124-bit digest: a running sum over hashes of its turns and their positions.
2. A count-min sketch counts the digests. It never estimates too low, so an estimate of one proves
   that a prefix belongs to a single conversation. All that follows it there is a chain of nodes of
   one member, and is written where it is read.
3. Only prefixes that may be shared are shuffled and grouped exactly.
4. A node is named by its smallest member. That conversation names the nodes below it too, down to
   its end, so each conversation owns one path of the trie. Totals of a subtree are what its paths
   add up to, and each path reports to the prefixes of its own conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import stored
from tessella.operators.running import SUM_RANGE, running_sums

MAX_CELLS = 1 << 25  # of each of the sketch's two rows; every worker holds a bit for each cell
WORD = r"[^\x20\x09-\x0D]+"
NO_IDS = hashlib.sha256(b"").hexdigest()


def prefix_digests(turns: DataFrame) -> DataFrame:
    """One row per turn: the digest (a, b) of the prefix it ends, and (up_a, up_b) of the one before."""
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(*content).alias("x"), F.xxhash64(F.lit("second"), *content).alias("y"),
        F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"),
    )
    placed = running_sums(rows, "conv_id", ["turn", "x", "y"]).withColumnRenamed("position", "depth")
    marks = [F.shiftrightunsigned(F.xxhash64("depth", c), 2).alias(c) for c in ("x", "y")]
    summed = running_sums(placed.select("conv_id", "depth", "words", F.col("last").alias("ends"), *marks), "conv_id", ["depth"], ("x", "y"))
    return summed.select(
        "conv_id", "depth", "words", "ends", F.col("x_sum").alias("a"), F.col("y_sum").alias("b"),
        F.pmod(F.col("x_sum") - F.col("x"), F.lit(SUM_RANGE)).alias("up_a"), F.pmod(F.col("y_sum") - F.col("y"), F.lit(SUM_RANGE)).alias("up_b"),
    )


def shared_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of the digests, as a bit for each cell: whether it counts more than one.

    ``cells`` is a power of two. The cells of the first row come before those of the second.
    """
    cell = F.explode(F.array(F.col("a").bitwiseAND(cells - 1), F.col("b").bitwiseAND(cells - 1) + cells))
    full = prefixes.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    octets = full.groupBy(F.shiftright("cell", 3).alias("octet")).agg(F.expr("sum(shiftleft(1, int(cell % 8)))").alias("bits"))
    found = octets.select("octet", F.col("bits").cast("int").alias("bits")).toArrow()
    out = np.zeros(2 * cells // 8, np.uint8)
    out[found["octet"].to_numpy()] = found["bits"].to_numpy()
    return out


def _screened(prefixes: DataFrame, sketch: np.ndarray, cells: int) -> DataFrame:
    """``prefixes`` with ``alone`` and ``up_alone``: whether the sketch proves it and its parent singletons."""
    known = prefixes.sparkSession.sparkContext.broadcast(sketch)
    columns = prefixes.columns

    def alone(a: pa.Array, b: pa.Array) -> np.ndarray:
        counts = [(a.to_numpy() & (cells - 1)), (b.to_numpy() & (cells - 1)) + cells]
        bits = [known.value[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in counts]
        return (bits[0] & bits[1]) == 0

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = batch.column("depth").to_numpy() == 1
            own, up = alone(batch.column("a"), batch.column("b")), alone(batch.column("up_a"), batch.column("up_b"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(up & ~top)], [*columns, "alone", "up_alone"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(screen, schema + ", alone boolean, up_alone boolean")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (a, b, conv_id) as comma-joined ids of each (a, b)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        starts = np.r_[0, cuts]
        lists = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts)]
        yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(lists)], ["a", "b", "first", "ids"])


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (a, b, first) as one SHA-256 for each (a, b); a list is hashed piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])


def _end_hashes(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) over the ids of all conversations that end at a node, smallest first."""
    order = ["a", "b", "conv_id"]
    lists = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_id_lists, "a bigint, b bigint, first bigint, ids string")
    return lists.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_list_hashes, "a bigint, b bigint, ends_sha256 string")


def _lone_ends(ends: Column) -> Column:
    return F.when(ends, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_IDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), with these columns:

    conv_id, the smallest member; depth, the number of turns; parent_conv_id, null for the root;
    n_convs, the members; n_children; n_leaves, the childless nodes of the subtree, itself
    included; saved_tokens, over the subtree, the words of each node's last turn times its members
    but one; ends_sha256, of the comma-joined ids of the conversations that end here.

    Turns come in the order of ``turn``, null first; turns of one number in a fixed order that
    depends on their content. A null role or text is empty. Rows without a conv_id belong to no
    conversation. ``conversations`` (conv_id) may name conversations without turns; these end at
    the root. Without any conversation there are no nodes. Other columns are ignored.
    """
    prefixes = stored(prefix_digests(turns), "prefixes")
    cells = min(MAX_CELLS, 1 << max(16, int(8 * prefixes.count()).bit_length()))
    screened = stored(_screened(prefixes, shared_cells(prefixes, cells), cells), "screened-prefixes")

    tails = screened.where("up_alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), _lone_ends(F.col("ends")).alias("ends_sha256"),
    )

    started = screened.where("depth = 1").select("conv_id")
    roots = started.select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        roots = roots.union(ids.join(started, "conv_id", "left_anti").select("conv_id", F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = roots.select("conv_id", zero.alias("depth"), zero.alias("words"), "ends", *[zero.alias(c) for c in ("a", "b", "up_a", "up_b")], F.lit(False).alias("alone"))
    shared = stored(screened.where("not up_alone").drop("up_alone").union(roots), "shared-prefixes")
    return _exact_nodes(shared).union(tails)


def _exact_nodes(prefixes: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared; below one that is ``alone`` there may be a tail."""
    nodes = prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), ((F.count("*") - 1) * F.max("words")).alias("saved"),
        F.max(F.col("alone") & ~F.col("ends")).alias("tail"), F.count_if("ends").alias("n_ends"), F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("end"),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("below"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("below", F.coalesce("below", F.lit(0)))
    nodes = running_sums(nodes, "conv_id", ["depth"], ("saved",)).drop("position", "last")

    bottom = F.max_by(F.when(F.col("below") == 0, 1).otherwise(0), "depth")
    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("path_saved"), bottom.cast("long").alias("leaf"))
    paths = stored(paths, "paths")
    other = paths.where("top > 0 and (path_saved > 0 or leaf > 0)")
    above = prefixes.select("conv_id", "depth", "a", "b").join(other, "conv_id").where("depth < top")
    above = above.groupBy("a", "b").agg(F.sum("path_saved").alias("other_saved"), F.sum("leaf").alias("other_leaves"))

    tops = nodes.join(paths.select("conv_id", F.col("top").alias("depth")), ["conv_id", "depth"]).where("depth > 0")
    names = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    parents = stored(tops.select("conv_id", "up_a", "up_b").join(names, ["up_a", "up_b"]).select("conv_id", "parent"), "path-parents")

    many = nodes.where("n_ends > 1").select("a", "b")
    hashes = _end_hashes(prefixes.where("ends").select("a", "b", "conv_id").join(many, ["a", "b"], "left_semi"))
    one = F.when(F.col("n_ends") == 1, F.sha2(F.col("end").cast("string").cast("binary"), 256)).otherwise(NO_IDS)
    return (
        nodes.join(above, ["a", "b"], "left").join(hashes, ["a", "b"], "left").join(paths, "conv_id").join(parents, "conv_id", "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
            "n_convs", (F.col("below") + F.col("tail").cast("long")).alias("n_children"),
            (F.col("leaf") + F.coalesce("other_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("path_saved") - F.col("saved_sum") + F.col("saved") + F.coalesce("other_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", one).alias("ends_sha256"),
        )
    )
