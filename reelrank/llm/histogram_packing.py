"""Packs documents into fixed-length token sequences without padding, shortest pack first.

The number of documents of each length is a histogram with at most as many entries as a sequence
has tokens.  Packing is planned on it, however many documents there are: lengths are placed longest
first, always into the pack that is shortest so far.  A plan entry is a packing pattern with the
number of sequences that share it, and placing a length updates these counts.  When a document is
longer than the room in the shortest pack, it is cut there, and its rest is placed when its
length comes up.

There are as many packs as the tokens fill.  The few tokens that do not fill a whole sequence make
sequences of a power of two, which training takes without padding.

Documents learn their places by rank: each task numbers its documents of each length as it encodes
them, and counts per task and length turn these numbers into ranks over the whole corpus.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heapreplace, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import no_cycle_search, read_documents, stored
from reelrank.llm.packing import MAX_TOKENS, TOKENIZER_FILE, token_ids, tokenizer, word_memo

END_ID = 2  # closes every document
TEXTS_AT_ONCE = 500
RANK_BITS = 44  # a key holds a length above a rank


def plan(histogram: dict[int, int], size: int = MAX_TOKENS) -> np.ndarray:
    """Rows ``(length, rank, times, start, taken, sequence, offset)`` that place every token.

    The ``times`` documents of ``length`` from ``rank`` on put ``taken`` tokens from ``start`` on
    into as many sequences from ``sequence`` on, at ``offset``.  Lengths are below ``size``.
    """
    full, rest = divmod(sum(n * c for n, c in histogram.items()), size)
    # A pattern: room left, first sequence, number of sequences, tokens so far.
    packs = [(-size, 0, full, 0)] if full else []
    packs += [(-(1 << bit), full + i, 1, 0)
              for i, bit in enumerate(b for b in range(size.bit_length()) if rest >> b & 1)]
    heapify(packs)
    waiting = defaultdict(list, {n: [(n, 0, c, 0)] for n, c in histogram.items() if c})
    rows = []
    for n in range(max(waiting, default=0), 0, -1):
        for length, rank, times, start in waiting.pop(n, ()):
            while times:
                room, sequence, held, used = packs[0]
                some, taken = min(times, held), min(n, -room)
                rows.append((length, rank, some, start, taken, sequence, used))
                if taken < -room:
                    heapreplace(packs, (room + taken, sequence, some, used + taken))
                else:
                    heappop(packs)
                if some < held:
                    heappush(packs, (room, sequence + some, held - some, used))
                if taken < n:
                    waiting[n - taken].append((length, rank, some, start + taken))
                rank, times = rank + some, times - some
    return np.array(rows, np.int64).reshape(-1, 7)


class Places:
    """The plan as a lookup from a length and a rank to the pieces of that document."""

    def __init__(self, made: np.ndarray):
        length, rank, times = made[:, 0], made[:, 1], made[:, 2]
        key = length << RANK_BITS | rank
        self.keys = np.unique(key)
        # Documents between two neighbouring keys are cut alike; an entry may span several of them.
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key + times)
        entry = np.repeat(np.arange(len(made)), high - low)
        at = np.arange(len(entry)) - np.repeat(np.cumsum(high - low) - high, high - low)
        order = np.lexsort((made[entry, 3], at))
        self.first = np.searchsorted(at[order], np.arange(len(self.keys) + 1))
        taken = made[entry[order]]
        self.start, self.taken, self.offset = taken[:, 3], taken[:, 4], taken[:, 6]
        self.sequence = taken[:, 5] - taken[:, 1]  # of rank 0

    def find(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """``(start, taken, sequence, offset)`` of each piece."""
        at = np.searchsorted(self.keys, length << RANK_BITS | rank, "right") - 1
        span = slice(self.first[at], self.first[at + 1])
        yield from zip(self.start[span].tolist(), self.taken[span].tolist(),
                       (self.sequence[span] + rank).tolist(), self.offset[span].tolist())


def numbered_tokens(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(id, part, rest, nth, filled, ids)``: the ids of each document, closed by ``END_ID``.

    ``rest`` is what whole sequences leave of its length.  ``nth`` counts the documents with this
    rest, and ``filled`` the whole sequences, that come before it in the same task, ``part``.
    """
    end = np.uint32(END_ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, part = word_memo(tokenizer(tokenizer_path)), TaskContext.get().partitionId()
        seen, filled = defaultdict(int), 0
        with no_cycle_search():
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    keys, texts = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                    rows = []
                    for key, ids in zip(keys, token_ids([t or b"" for t in texts], memo)):
                        ids += end
                        whole, rest = divmod(len(ids) // 4, size)
                        rows.append((key, part, rest, seen[rest], filled, ids))
                        seen[rest] += 1
                        filled += whole
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["id", "part", "rest", "nth", "filled", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id long, part long, rest long, nth long, filled long, ids binary"))


def pack_without_padding(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                         size: int = MAX_TOKENS) -> DataFrame:
    """``(id, start, length, doc_tokens, sequence_id, offset, ids)``, one row for each piece of each document.

    ``start`` counts the document's tokens before the piece, ``offset`` those before it in its
    sequence.  Pieces that fill a sequence alone have negative sequence ids.  A null text counts as
    empty and gives the closing id alone; repeated rows and null ids are packed one by one; an
    empty table gives no rows.
    """
    rows = stored(numbered_tokens(docs, tokenizer_path, id_col, text_col, size), "numbered-tokens")
    counts = stored(rows.groupBy("rest", "part").agg(F.count("*").alias("n")), "rests")
    totals = counts.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n"))
    places = Places(plan({r["rest"]: r["n"] for r in totals.collect()}, size))  # fewer than ``size`` rows
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("rest", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                found = []
                columns = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                for key, part, rest, rank, filled, ids in zip(*columns):
                    total = len(ids) // 4
                    pieces = [(n * size, size, -(part << 33 | filled + n) - 1, 0) for n in range(total // size)]
                    if rest:
                        pieces += [(total - rest + start, *place) for start, *place in places.find(rest, rank)]
                    found += [(key, start, taken, total, sequence, offset, ids[4 * start:4 * (start + taken)])
                              for start, taken, sequence, offset in pieces]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (*[pa.int64()] * 6, pa.binary()))],
                                      names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (rows.join(bases, ["rest", "part"])
            .select("id", "part", "rest", (F.col("base") + F.col("nth")).alias("rank"), "filled", "ids")
            .mapInArrow(cut, "id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                             "ids binary"))


def pack_without_padding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into full sequences, with the checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = pack_without_padding(read_documents(spark, data_dir), path)
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                        "doc_tokens", "sequence_id", "offset")
