"""Periodic runs against brute force over all starts and periods."""

from __future__ import annotations

import hashlib
import time

import numpy as np

from tessella.llm.periodic_runs import periodic_runs, runs_of
from tessella.llm.text import word_hashes


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that a period of words fills at least four times, found period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)  # smaller periods come first
            start = end - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def odd_texts() -> list[str]:
    rng = np.random.default_rng(4)
    texts = ["", "a", "a a a a a", "a a a a a a", "b a a a a a a b", "a b " * 9, " ".join("ab" * 4 + "a"), "x " * 700 + "y " * 9]
    for size in (2, 2, 2, 3, 3, 5):
        for _ in range(40):
            texts.append(" ".join("abcde"[i] for i in rng.integers(0, size, rng.integers(1, 90))))
    for _ in range(60):  # periods of other periods, cut anywhere
        inner = "abcdefgh"[: rng.integers(1, 8)] * rng.integers(1, 6) + "z" * rng.integers(0, 2)
        texts.append(" ".join("qr"[: rng.integers(0, 3)] + (inner * 12)[: rng.integers(10, 150)] + "st"))
    return texts


def test_runs_equal_brute_force():
    texts = odd_texts()
    got = runs_of([word_hashes(t.encode()) for t in texts])
    for text, runs in zip(texts, got):
        assert runs == plain_runs(text.split()), text
    assert sum(map(len, got)) > 200
    assert runs_of([]) == [] and runs_of([word_hashes(None)]) == [[]]


def test_long_texts_take_time_in_proportion():
    rng = np.random.default_rng(5)
    began = time.process_time()
    line = "one two three four five six"  # after a different word each time
    texts = ["a " * 100_000, " ".join(f"w{i} {line}" for i in range(20_000)), " ".join(f"w{i}" for i in rng.integers(0, 9_000, 10_000)) * 9]
    runs = runs_of([word_hashes(t.encode()) for t in texts])
    assert runs[0] == [(0, 100_000, 1)] and runs[1] == [] and len(runs[2]) == 1
    assert time.process_time() - began < 60


def test_documents_with_odd_rows(spark):
    rows = [(1, None, 5, "x"), (1, "c a b a b a b a b d", 5, "x"), (None, "é é é é é é", 5, "x"), (4, "a\tb", 5, "x"), (5, " \n", 5, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, start int, runs string")
    got = {(r["doc_id"], r["n_runs"]): r for r in periodic_runs(table).collect()}
    assert len(got) == 5
    run = got[1, 1]
    assert (run["start"], run["length"], run["period"], run["exponent_milli"]) == (1, 8, 2, 4000)
    assert bytes(run["collapsed"]) == b"c a b d" and run["runs_sha256"] == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert bytes(got[None, 1]["collapsed"]) == "é".encode() and bytes(got[4, 0]["collapsed"]) == b"a b"
    assert got[1, 0]["start"] is None and got[5, 0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(table.limit(0)).count() == 0
    assert "runs" not in periodic_runs(table, texts=False).columns
