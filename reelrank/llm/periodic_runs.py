"""Finds stretches of words that repeat with a period, such as looping output or stuttering scrapes.

A run is a longest possible stretch in which words one period apart are equal.  Documents are
partitioned by Spark; each task handles a few megabytes of text at a time:

1. Prefix doubling ranks the suffixes of all texts and keeps the ranks of every doubled length,
   from which the longest common prefix (LCP) of neighbours follows.  A suffix whose first words
   occur once in its text drops out early, so ordinary prose costs little.
2. Neighbouring suffixes are united in the order of decreasing LCP.  Each class holds its positions
   in order.  Two positions that become neighbours in a class at a distance well within the LCP
   start a run, whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6  # in a run
MIN_PERIODS = 4  # in a run
TEXT_BYTES = 4 << 20  # texts handled together; a longer text is handled whole
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_codes(texts: list[list[bytes]]) -> np.ndarray:
    """All words as numbers that are equal only within a text; a number of its own ends each text."""
    fresh, codes = count().__next__, []
    for words in texts:
        codes += map(defaultdict(fresh).__getitem__, words)
        codes.append(fresh())
    return np.array(codes, np.int64)


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their next 1, 2, 4, ... codes, until no two are equal.

    A rank is the number of positions that come before; equal prefixes share one.
    """
    sizes = np.bincount(codes)
    rank = (np.cumsum(sizes) - sizes)[codes]
    shared, found, width = np.flatnonzero(sizes[codes] > 1), [rank.astype(np.int32)], 1
    while len(shared):
        # The last code of a text is unique, so a shared prefix never reaches past the end.
        key = rank[shared] * len(codes) + rank[shared + width]
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        place, old = np.arange(len(key)), rank[shared]
        first = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, place, 0))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        rank[shared] = old + first - group
        found.append(rank.astype(np.int32))
        shared = shared[np.bincount(first, minlength=len(key))[first] > 1]
        width *= 2
    return found


def common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes from positions ``a`` and ``b`` on are equal."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        length += (ranks[level][a + length] == ranks[level][b + length]).astype(np.int64) << level
    return length


def united_neighbours(slots: list[int], lcp: list[int], order: list[int],
                      periods: int) -> Iterator[tuple[int, int, int]]:
    """``(position, next position, LCP)`` of positions that meet within a class as it grows.

    ``lcp[i]`` belongs to ``slots[i]`` and ``slots[i + 1]``, which ``order`` lists by decreasing
    LCP.  Only pairs at least ``periods - 1`` times closer than the LCP are given.
    """
    parent = list(range(len(slots)))
    members: list = [[p] for p in slots]

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for edge in order:
        a, b, shared = find(edge), find(edge + 1), lcp[edge]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small, reach = members[a], members[b], shared // (periods - 1)
        for i, p in enumerate(small):
            at = bisect_left(large, p)
            if at and p - large[at - 1] <= reach and (i == 0 or small[i - 1] < large[at - 1]):
                yield large[at - 1], p, shared
            if at < len(large) and large[at] - p <= reach and (i + 1 == len(small) or small[i + 1] > large[at]):
                yield p, large[at], shared
        if small[0] > large[-1]:
            large += small
        elif len(small) == 1:
            large.insert(bisect_left(large, small[0]), small[0])
        else:
            large += small
            large.sort()
        parent[b], members[b] = a, None


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period."""
    least = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))
    ranks = suffix_ranks(codes)
    level = min(least.bit_length() - 1, len(ranks) - 1)  # its prefixes are no longer than ``least``
    slots = np.flatnonzero(np.bincount(ranks[level], minlength=len(codes))[ranks[level]] > 1)
    slots = slots[np.argsort(ranks[-1][slots])]
    lcp = common_prefix(ranks, slots[:-1], slots[1:])
    order = np.argsort(-lcp, kind="stable")
    order = order[lcp[order] >= least]
    met = list(united_neighbours(slots.tolist(), lcp.tolist(), order.tolist(), min_periods))
    start, later, shared = np.array(met, np.int64).reshape(-1, 3).T
    period = later - start
    whole = (start == 0) | (codes[start - 1] != codes[later - 1])  # no word before continues the run
    runs = np.stack([start, shared + period, period], axis=1)[whole & (shared + period >= min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left when every run keeps its first period only."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists start, length and period in words, by start, then period; a run has at least
    ``min_words`` words and ``min_periods`` (two or more) periods.  ``collapsed`` is the text with
    single spaces in which every run keeps its first period only.  Words are separated by ASCII
    white space.  A null or blank text has no runs and an empty ``collapsed``; repeated rows and
    null ids are answered one by one; an empty table gives no rows.
    """
    def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(words) + 1 for words in texts])
        found = find_runs(word_codes(texts), min_words, min_periods)
        owner = np.searchsorted(ends, found[:, 0], "right")
        runs: list[list] = [[] for _ in texts]
        for text, (start, length, period) in zip(owner.tolist(), found.tolist()):
            runs[text].append((start - int(ends[text]) + len(texts[text]) + 1, length, period))
        kept = [b" ".join(without_repeats(words, r)).decode() for words, r in zip(texts, runs)]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        named = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(named, kind), pa.array(kept, pa.string())],
                               names=["id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                octets = text.as_py() or b""
                ids.append(key)
                texts.append(octets.split())
                size += len(octets)
                if size >= TEXT_BYTES:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield rows(ids, texts)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id long, runs {RUNS}, collapsed string"))


def longest_run(runs: Column) -> Column:
    """The run with the most words; ties go to the smallest start, then period.  Null without runs."""
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), (-best["shortness"]).alias("length"),
                                             best["period"].alias("period")))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("longest", longest_run(F.col("runs")))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "longest.start",
        "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
