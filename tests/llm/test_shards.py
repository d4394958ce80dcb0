"""Sharding through virtual slots: sizes, places, stored maps and moves."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from tessella.llm.shards import balanced_map, load_map, rebalanced_map, sharded_documents, store_map
from tessella.session import new_work_dir


def test_documents_fill_shards_evenly(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", "é" * 50, *("x" * int(n) for n in rng.pareto(1.5, 600) * 100 + 1)]
    rows = [(i, t, 9, "x") for i, t in enumerate(texts)] + [(7, "again", 9, "x"), (None, "no id", 9, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, shard int, size string")
    got = sharded_documents(table, new_work_dir(spark, "map"), 8).collect()
    expected = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(expected)
    places, sizes = defaultdict(list), Counter()
    for r in got:
        places[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    fair = sum(sizes.values()) / 8
    assert max(sizes.values()) <= max(1.02 * fair, max(r["size"] for r in got) + 10)
    assert {r["law"] for r in got} == {"bytes"}
    assert sharded_documents(table.limit(0), new_work_dir(spark, "map"), 8).count() == 0


def test_a_new_shard_takes_slots_and_no_others_move(spark):
    held = np.random.default_rng(7).integers(0, 2000, 4096).tolist()
    before = balanced_map(held, 16)
    after = rebalanced_map(before, held, 17)
    assert {b for a, b in zip(before, after) if a != b} == {16}
    loads = np.bincount(after, held, 17)
    assert loads.max() < 1.01 * loads.mean() and loads.min() > 0.99 * loads.mean()
    assert rebalanced_map(after, held, 17) == after
    grown = [h * (5 if s == 3 else 1) for h, s in zip(held, after)]  # one shard grows fivefold
    again = rebalanced_map(after, grown, 17)
    loads = np.bincount(again, grown, 17)
    assert loads.max() < 1.02 * loads.mean() and {a for a, b in zip(after, again) if a != b} == {3}
    folder = new_work_dir(spark, "map")
    store_map(spark, folder, 1, before)
    store_map(spark, folder, 2, after)
    assert [r["shard"] for r in load_map(spark, folder, 1).orderBy("virtual_slot").collect()] == before
