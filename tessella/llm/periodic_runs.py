"""Stretches of text that repeat a period of words at least four times.

Two equal word strings that can't be extended together to the left or to the right are a maximal
pair. One of length n at a distance of q words, n >= 3 * q, is a run of n + q words with period q.
All such pairs come from one pass over the suffixes of a text:

1. Suffixes are sorted by prefix doubling. Runs need strings of five equal words, so only suffixes
   whose first five words occur again in the text take part.
2. The tree of LCP intervals is built bottom-up. The suffixes below an interval are listed in text
   order, each in the class of the word to its left. Lists that meet come from different branches,
   so their strings differ on the right; a pair of different classes differs on the left as well.
3. The two ends of a run's pair are neighbours in text order, so only neighbours are compared. Any
   smaller period would put another occurrence between them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessella.llm.text import window_hashes

MIN_WORDS, MIN_PERIODS = 6, 4
SEED = 5  # no run has a pair of fewer equal words
CHUNK_WORDS = 400_000  # texts are taken together up to so many words; a longer text by itself

Run = tuple[int, int, int]  # start, length, period


def runs_of(texts: list[np.ndarray]) -> list[list[Run]]:
    """The runs of each text, a text being an array of word hashes; sorted by start, then period."""
    out: list[list[Run]] = [[] for _ in texts]
    numbers = _with_repeats(texts)
    if not numbers:
        return out
    sizes = np.array([len(texts[i]) for i in numbers])
    words, owner = np.concatenate([texts[i] for i in numbers]), np.repeat(np.arange(len(numbers)), sizes)
    ends = np.cumsum(sizes)
    suffixes, lcp, seed = _sorted_suffixes(words, owner, ends[owner])
    if not len(suffixes):  # equal hashes of different words
        return out
    left = np.r_[np.uint64(0), words[:-1]]
    for start, stop in _groups_with_close_suffixes(suffixes, lcp, seed):
        at = suffixes[start:stop]
        text = owner[at[0]]
        first = int(ends[text] - sizes[text])
        for begin, length, period in _maximal_pairs(at.tolist(), lcp[start:stop].tolist(), dict(zip(at.tolist(), left[at].tolist())), first):
            out[numbers[text]].append((begin - first, length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _with_repeats(texts: list[np.ndarray]) -> list[int]:
    """The numbers of the texts in which some SEED words occur again; others have no runs."""
    keys = [window_hashes(t, SEED) ^ np.uint64(i * 0x9E3779B97F4A7C15 % 2**64) for i, t in enumerate(texts)]
    owner = np.repeat(np.arange(len(texts)), [len(k) for k in keys])
    if not len(owner):
        return []
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    return np.unique(owner[order[1:][keys[order[1:]] == keys[order[:-1]]]]).tolist()


def _sorted_suffixes(words: np.ndarray, owner: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes whose first SEED words occur again in their text, in order; what each shares with
    the one before; and a number for these first words.

    Suffixes of one rank agree in their first ``span`` words. The rank of what follows these words
    splits them, which doubles the span.
    """
    n, span = len(words), SEED
    rows = np.arange(n)
    heads = [np.where(rows + i < end, words[np.minimum(rows + i, n - 1)], np.uint64(0)) for i in range(SEED)]
    order = np.lexsort([*reversed(heads), owner])
    new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in (*heads, owner)], axis=0)]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, rows, 0))
    seeds = open_ = order[~(new & np.r_[new[1:], True])]
    levels = []
    while len(open_):
        levels.append((span, rank))
        after = open_ + span
        follows = np.where(after < end[open_], rank[np.minimum(after, n - 1)], -1)
        keys = rank[open_] * (n + 1) + follows + 1
        order = np.argsort(keys)
        open_, keys = open_[order], keys[order]
        old = rank[open_]
        new_old, new = np.r_[True, old[1:] != old[:-1]], np.r_[True, keys[1:] != keys[:-1]]
        rows = np.arange(len(open_))
        rank = rank.copy()
        rank[open_] = old + np.maximum.accumulate(np.where(new, rows, 0)) - np.maximum.accumulate(np.where(new_old, rows, 0))
        open_ = open_[~(new & np.r_[new[1:], True])]
        span *= 2
    if not levels:
        return seeds, seeds, seeds
    suffixes = seeds[np.argsort(rank[seeds])]
    a, b = suffixes[:-1], suffixes[1:]
    shared = np.zeros(len(a), np.int64)
    for span, ranks in [*reversed(levels), *[(1, words)] * (SEED - 1)]:
        i, j = np.minimum(a + shared, n - 1), np.minimum(b + shared, n - 1)
        shared += span * ((a + shared < end[a]) & (b + shared < end[b]) & (ranks[i] == ranks[j]))
    return suffixes, np.r_[0, shared], levels[0][1][suffixes]


def _groups_with_close_suffixes(suffixes: np.ndarray, lcp: np.ndarray, seed: np.ndarray) -> Iterator[tuple[int, int]]:
    """The groups of suffixes with the same first words, as ranges of rows, in which some suffixes lie close enough for a run."""
    starts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
    inner = lcp.copy()
    inner[starts] = 0
    longest = np.maximum.reduceat(inner, starts)
    placed = np.sort(seed * (suffixes.max() + 1) + suffixes)
    gaps = np.r_[0, np.diff(placed)]
    gaps[starts] = np.iinfo(np.int64).max // 8
    closest = np.minimum.reduceat(gaps, starts)
    stops = np.r_[starts[1:], len(suffixes)]
    for i in np.flatnonzero((MIN_PERIODS - 1) * closest <= longest):
        yield int(starts[i]), int(stops[i])


def _maximal_pairs(suffixes: list[int], lcp: list[int], left: dict[int, int], first: int) -> Iterator[Run]:
    """Runs from the interval tree over sorted ``suffixes`` of a text that begins at ``first``."""
    lists, shares = [[suffixes[0]]], []

    def join() -> Iterator[Run]:
        small, large, n = lists.pop(), lists.pop(), shares.pop()
        if len(small) > len(large):
            small, large = large, small
        for x in small:
            i = bisect(large, x)
            for y in large[max(i - 1, 0) : i + 1]:
                q = abs(x - y)
                if (MIN_PERIODS - 1) * q <= n and n + q >= MIN_WORDS and (min(x, y) == first or left[x] != left[y]):
                    yield min(x, y), n + q, q
        if len(small) < 16:
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        lists.append(large)

    for at, n in zip(suffixes[1:], lcp[1:]):
        while shares and shares[-1] > n:
            yield from join()
        lists.append([at])
        shares.append(n)
    while shares:
        yield from join()


def _described(words: list[bytes], runs: list[Run]) -> tuple:
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    collapsed = b" ".join(words)
    return (len(runs), *(best or (None, None, None)), 1000 * best[1] // best[2] if best else None, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest(), collapsed, runs)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FIELDS = [
    ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()), ("exponent_milli", pa.int64()),
    ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string()), ("collapsed", pa.binary()), ("runs", pa.list_(_RUN)),
]
_SCHEMA = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string, collapsed binary, runs array<struct<start:bigint,length:bigint,period:bigint>>"
)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _in_chunks(texts: Iterator[bytes | None]) -> Iterator[tuple]:
    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if held and size + len(words) > CHUNK_WORDS:
            yield from map(_described, held, runs_of(list(map(_hashes, held))))
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield from map(_described, held, runs_of(list(map(_hashes, held))))


def periodic_runs(documents: DataFrame, texts: bool = True) -> DataFrame:
    """The runs of every row of ``documents`` (doc_id, text).

    ``runs`` lists them as start (a word number from 0), length and smallest period, in words:
    stretches of at least six words and four periods that no neighbouring word continues. ``start``,
    ``length``, ``period`` and ``exponent_milli`` describe the one with most periods, and are null
    without runs. ``collapsed`` is the text with only the first period of each run left, its words
    joined by single spaces; the hashes are of the runs as lines ``start,length,period``, and of
    ``collapsed``. A null text has no words. Repeated rows and rows without a doc_id are taken one by one.
    With ``texts`` false, ``collapsed`` and ``runs`` are left out. Other columns are ignored.
    """
    fields = _FIELDS if texts else _FIELDS[:-2]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*_in_chunks(t.as_py() for t in batch.column(1)))) or [[]] * len(_FIELDS)
            columns = [pa.array(list(map(_as_run_dicts, c)) if name == "runs" else c, kind) for (name, kind), c in zip(fields, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(name for name, _ in fields)])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(find, _SCHEMA if texts else _SCHEMA[: _SCHEMA.index(", collapsed binary")])


def _as_run_dicts(runs: list[Run]) -> list[dict]:
    return [{"start": s, "length": n, "period": p} for s, n, p in runs]
