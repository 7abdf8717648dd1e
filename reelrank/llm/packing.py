"""Packs documents into fixed-length token sequences with little padding.

The number of pieces of each length is a histogram with at most as many entries as
a sequence has tokens, whatever the size of the corpus.  Packing is planned on it:

1. Lengths are grouped into coarse steps, and all patterns of up to four steps that
   fill a sequence are enumerated.
2. Non-negative least squares finds how often each pattern must repeat to use up the
   histogram; the counts are rounded.
3. Each pattern is carried out with real lengths: the last place goes to the longest
   piece that still fits.  What is left over is packed by best fit.

The plan says which ranks among the pieces of one length go to which sequences, so
Spark only has to rank the pieces of each length and look their places up.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.common import Recent, no_cycle_search, read_documents, stored

MAX_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1  # closes every document
STEPS = 64  # coarse length steps of a sequence
PATTERN_PIECES = 4
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+").findall
# A task remembers the ids of words for at most twice so many bytes, and of so many short parts of words.
MEMO_BYTES = 64 << 20
MEMO_PARTS = 200_000
PART_LENGTH = 32
ENTRY_BYTES = 200  # what Python needs for an entry besides its contents
SALTS = 64  # parts in which the pieces of one length are ranked


# --- tokens ---------------------------------------------------------------------------

@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True  # their strings in a text are ordinary text
    return found


def encode_words(words: list[bytes], model: Tokenizer, pieces: dict[str, bytes]) -> list[bytes]:
    """Ids of words without white space, packed; ``pieces`` remembers the parts they share.

    Printable ASCII words are split by ``ASCII_PIECES``, which does what the tokenizer's own
    normalizer and splitter do to them; all others go through those.
    """
    normal, split = model.normalizer.normalize_str, model.pre_tokenizer.pre_tokenize_str
    merge, found = model.model.tokenize, []
    for word in words:
        text = word.decode()
        parts = (ASCII_PIECES(text.lower()) if text.isascii() and text.isprintable()
                 else [p for p, _ in split(normal(text))])
        ids = []
        for part in parts:
            known = pieces.get(part)
            if known is None:
                known = array("I", [t.id for t in merge(part)]).tobytes()
                if len(part) <= PART_LENGTH:
                    pieces[part] = known
            ids.append(known)
        found.append(b"".join(ids))
    return found


def word_memo(model: Tokenizer) -> Recent:
    """Remembers the ids of words and of the parts they share."""
    pieces: dict[str, bytes] = {}

    def make(words: list[bytes]) -> list[bytes]:
        if len(pieces) > MEMO_PARTS:
            pieces.clear()
        return encode_words(words, model, pieces)

    return Recent(MEMO_BYTES, make, lambda word, ids: len(word) + len(ids) + ENTRY_BYTES)


def token_ids(texts: list[bytes], memo: Recent) -> list[bytes]:
    """Ids of each text as 32-bit integers; this vocabulary drops white space, so words are
    encoded on their own."""
    words = [t.split() for t in texts]
    ids = memo.look_up(set().union(*words))
    return [b"".join(map(ids, w)) for w in words]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(id, piece, start, length, ids)``: each document's ids, closed by ``END_ID``.

    Only documents of more than ``max_tokens`` ids are cut.  A null text counts as
    empty and gives the closing id alone.
    """
    end = np.uint32(END_ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo(tokenizer(tokenizer_path))
        with no_cycle_search():
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    yield cut(batch.slice(at, 500), memo)

    def cut(part: pa.RecordBatch, memo: Recent) -> pa.RecordBatch:
        rows = []
        texts = [t or b"" for t in part.column(1).to_pylist()]
        for key, ids in zip(part.column(0).to_pylist(), token_ids(texts, memo)):
            ids += end
            for n, a in enumerate(range(0, len(ids), 4 * max_tokens)):
                piece = ids[a:a + 4 * max_tokens]
                rows.append((key, n, a // 4, len(piece) // 4, piece))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            names=["id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id long, piece int, start long, length long, ids binary"))


# --- the plan -------------------------------------------------------------------------

def patterns(steps: int = STEPS, pieces: int = PATTERN_PIECES) -> list[tuple[int, ...]]:
    """All descending tuples of up to ``pieces`` steps that add up to ``steps``."""
    found = []

    def extend(head: tuple[int, ...], left: int) -> None:
        if left == 0:
            found.append(head)
        elif len(head) < pieces:
            for step in range(min(left, head[-1] if head else left), 0, -1):
                extend((*head, step), left - step)

    extend((), steps)
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    scale = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= scale:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            ratio = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += ratio * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                trial = x
                break
        x = trial
    return x


class _Stock:
    """How many pieces of each length are left, with the longest that fits on request."""

    def __init__(self, histogram: dict[int, int]):
        self.count = {n: c for n, c in histogram.items() if c > 0}
        self.lengths = sorted(self.count)

    def longest(self, room: int, used: dict[int, int]) -> int:
        at = bisect_right(self.lengths, room)
        while at and self.count[self.lengths[at - 1]] <= used.get(self.lengths[at - 1], 0):
            at -= 1
        return self.lengths[at - 1] if at else 0

    def take(self, used: dict[int, int], times: int) -> None:
        for n, c in used.items():
            self.count[n] -= c * times
            if not self.count[n]:
                self.lengths.remove(n)


def plan(histogram: dict[int, int], size: int = MAX_TOKENS, steps: int = STEPS,
         pieces: int = PATTERN_PIECES) -> list[tuple[list[int], int]]:
    """``(lengths, repeats)``: how many sequences hold pieces of these lengths.

    Each entry uses up a length or a pattern, so the plan's size depends on the
    sequence length only, not on the number of documents.
    """
    stock, made = _Stock(histogram), []

    def fill(limits: tuple[int, ...], most: int | None) -> int:
        """Sequences like one that starts within the limits and continues by best fit."""
        lengths, used, room = [], {}, size
        for limit in limits:
            if n := stock.longest(min(limit, room), used):
                lengths.append(n)
                used[n] = used.get(n, 0) + 1
                room -= n
        while n := stock.longest(room, used):
            lengths.append(n)
            used[n] = used.get(n, 0) + 1
            room -= n
        if not lengths:
            return 0
        times = min(stock.count[n] // c for n, c in used.items())
        times = max(1, min(times, most) if most else times)
        stock.take(used, times)
        made.append((lengths, times))
        return times

    width = size / steps
    shapes = patterns(steps, pieces)
    wanted = np.zeros(steps)
    for n, c in stock.count.items():
        wanted[max(1, round(n / width)) - 1] += c
    uses = np.zeros((steps, len(shapes)))
    for column, shape in enumerate(shapes):
        for step in shape:
            uses[step - 1, column] += 1
    repeats = np.rint(nonnegative_least_squares(uses, wanted)).astype(int)
    for column in sorted(np.flatnonzero(repeats), key=lambda i: shapes[i], reverse=True):
        left = int(repeats[column])
        while left > 0 and stock.lengths:
            left -= fill(tuple(int((s + 0.5) * width) for s in shapes[column][:-1]), left)
    while stock.lengths:
        fill((), None)
    return made


def places(made: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """The plan as a lookup: from ranks among the pieces of a length to sequence and offset.

    Entry i serves ``uses`` pieces of each of ``repeats`` sequences, from ``key`` on.
    """
    rows, next_rank, sequence = [], {}, 0
    for lengths, times in made:
        offset = 0
        for n in lengths:
            rank = next_rank.get(n, 0)
            rows.append((n << 44 | rank, sequence, offset))
            next_rank[n] = rank + times
            offset += n
        sequence += times
    keys, firsts, offsets = (np.array(c, np.int64) for c in zip(*sorted(rows)))
    return {"key": keys, "first": firsts, "offset": offsets}


# --- the operator ---------------------------------------------------------------------

def pack(pieces: DataFrame, size: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` (with ``id``, ``piece``, ``length`` from 1 to ``size``) plus ``sequence_id``
    and ``offset``.

    Pieces of one length are ranked in ``SALTS`` parts, whose sizes are summed
    first, so that a length shared by a third of all pieces is not sorted in one task.
    An empty table gives no rows.
    """
    columns = pieces.columns
    spread = pieces.withColumn("_salt", F.pmod(F.xxhash64("id", "piece"), F.lit(SALTS)))
    counts = stored(spread.groupBy("length", "_salt").agg(F.count("*").alias("n")), "lengths")
    totals = {r["length"]: r["n"] for r in
              counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    if not totals:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                             F.lit(0).cast("long").alias("offset"))
    before = (Window.partitionBy("length").orderBy("_salt")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_salt").orderBy("id", "piece")
    ranked = (spread.withColumn("_rank", F.row_number().over(order) - 1)
              .join(starts, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")))
    table = places(plan(totals, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            key = length << 44 | rank
            at = np.searchsorted(table["key"], key, "right") - 1
            sequence = table["first"][at] + key - table["key"][at]
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(sequence),
                                   pa.array(table["offset"][at])],
                                  names=[*columns, "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns, "_rank").mapInArrow(
        place, f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids.

    The ids themselves are not moved: ``token_pieces`` gives them again by id and
    piece when sequences are written out.
    """
    rows = token_pieces(docs, tokenizer_path).select("id", "piece", "start", "length",
                                                     F.crc32("ids").alias("ids_crc32"))
    return pack(stored(rows, "token-pieces")).withColumnRenamed("id", "doc_id")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_documents(spark, data_dir), path)
