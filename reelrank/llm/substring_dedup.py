"""Finds and removes passages that repeat across documents.

Texts are cut into chunks where their content says so: at a word whose gear rolling hash is no
larger than those of the words beside it.  An insertion therefore moves only the cuts next to it.
Chunks are compared by digest with the whole corpus.  Neighbouring matches with one place of one
earlier text join and are extended to both sides byte by byte as far as that text agrees.  What then
reaches the least size is a repeated passage, whose whole text the earlier document holds.

Equal chunks that a task sees together are matched there, and only the first of them takes part in
the search over the corpus, so a line that all documents share costs that search a few rows a task.

Passages start and end between words, or between characters of scripts written without spaces.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import read_documents

MIN_BYTES = 72  # of a repeated passage, about a dozen words
GRAM = 8  # bytes that the rolling hash covers
BESIDE = 2  # words on each side whose hashes are compared with a cut's
SPAN = 12  # bytes that a chunk has at least; shorter ones join the next
MAX_SPAN = 1 << 14
LONG = 128  # one of so many positions within words may be a cut too, for texts without white space
TEXT_BYTES = 4 << 20  # texts whose equal chunks are matched together
REACH = 128  # bytes compared on each side of a match
SPOT = (1 << 48) - 1  # a text's key and a position in it
GEAR = np.random.default_rng(42).integers(0, 1 << 32, 256, dtype=np.uint32)
# Of the characters below U+2000, the letters and digits of Thai, Lao, Tibetan, Burmese, Khmer and Tai scripts.
UNSPACED = np.zeros(1 << 13, bool)
for _first, _last in ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF)):
    UNSPACED[_first:_last + 1] = [not unicodedata.category(chr(c)).startswith("M")
                                  for c in range(_first, _last + 1)]


def gear_hash(octets: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last ``GRAM`` bytes, each shifted by its distance."""
    hashes, shift = GEAR[octets], 1
    while shift < GRAM:
        later = hashes.copy()
        later[shift:] += hashes[:-shift] << np.uint32(shift)
        hashes, shift = later, 2 * shift
    return hashes


def word_places(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a passage may start and where it may end."""
    space = np.concatenate([[True], (octets == 32) | ((octets >= 9) & (octets <= 13)), [True]])
    before, after = space[:-1], space[1:]
    padded = np.concatenate([[0], octets, [0, 0, 0]])
    lead = padded[1:-2]
    # Characters of scripts without spaces stand for a word each, together with their marks.
    code = (lead & 1).astype(np.int64) << 12 | (padded[2:-1] & 63).astype(np.int64) << 6
    code |= padded[3:] & 63
    apart = (padded[:-3] >= 0x80) & ((lead >= 0xE3) | ((lead & 0xFE) == 0xE0) & UNSPACED[code])
    starts = (before & ~after) | apart
    ends = starts | (after & ~before)
    starts[0] = ends[-1] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def chunk_spans(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the chunks that are compared, which depend on the bytes around them alone."""
    ahead = gear_hash(np.concatenate([octets, np.zeros(GRAM - 1, np.uint8)]))[GRAM - 1:]  # of the next bytes
    places = word_places(octets)[0]
    places = np.union1d(places[places < len(octets)], np.flatnonzero(ahead % LONG == 0))
    hashes = np.pad(ahead[places], BESIDE, constant_values=np.iinfo(np.uint32).max)
    low = ahead[places] == np.lib.stride_tricks.sliding_window_view(hashes, 2 * BESIDE + 1).min(axis=1)
    low[:1] = True  # a text's start is a cut as well
    cuts = places[low]
    ends = np.append(cuts, len(octets))[np.searchsorted(cuts, cuts + SPAN)]
    ends = np.minimum(ends, cuts + MAX_SPAN)
    whole = ends - cuts >= SPAN
    return cuts[whole], ends[whole]


def text_key(text: bytes) -> int:
    """Tells apart different texts under one id."""
    return xxhash.xxh32_intdigest(text) & 0xFFFF


def chunks(docs: DataFrame) -> DataFrame:
    """``(key, id, spot)`` of all chunks of ``docs (id, text)``; rows of one key are equal chunks.

    ``spot`` holds the position in the text's UTF-8 bytes (32 bits), the text's key (16) and the
    chunk's size (15).  ``key`` is the digest of the chunk.  Of equal chunks in the same few
    megabytes of text only the first has this key; it is listed again, with the others, under one
    that no other texts use.
    """
    def rows(parts: list[tuple]) -> pa.RecordBatch:
        ids, spots, keys = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((spots, ids, keys))
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        # Rows stay in the order of the texts, which compresses well.
        first = np.empty_like(order)
        first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.flatnonzero(first != np.arange(len(order)))
        both = np.unique(first[later])
        # A first chunk and the later ones beside it share a key of their own, scattered by a multiplication.
        own = keys ^ ((ids * 31 + spots) * np.int64(-7046029254386353131))
        keys[later] = own[first[later]]
        return pa.record_batch([pa.array(np.concatenate(c)) for c in (
            (keys, own[both]), (ids, ids[both]), (spots, spots[both]))], names=["key", "id", "spot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, parts, size = xxhash.xxh3_64_intdigest, [], 0
        for batch in batches:
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                if len(text) < SPAN:
                    continue
                starts, ends = chunk_spans(np.frombuffer(text, np.uint8))
                if len(starts):
                    found = [digest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    parts.append((np.full(len(starts), i, np.int64),
                                  starts | text_key(text) << 32 | (ends - starts) << 48,
                                  np.array(found, np.uint64).view(np.int64)))
                    size += len(text)
                if size >= TEXT_BYTES:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    return docs.mapInArrow(run, "key long, id long, spot long")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the matches of each text that continue one another, and keeps those that others do not cover."""
    for batch in batches:
        if not batch.num_rows:
            continue
        found = batch.column("found")
        spot, first_id, first_spot = (found.flatten().field(c).to_numpy() for c in range(3))
        size, spot, first_spot = spot >> 48, spot & SPOT, first_spot & SPOT
        row = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
        order = np.lexsort((spot, spot - first_spot, first_id, row))
        row, spot, size, first_id, first_spot = (a[order] for a in (row, spot, size, first_id, first_spot))
        new = np.ones(len(row), bool)
        new[1:] = ((np.diff(row) != 0) | (np.diff(first_id) != 0) | (np.diff(spot - first_spot) != 0)
                   | (np.diff(spot) > size[:-1]))
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(row)) - 1
        end = spot[last] + size[last]
        order = np.lexsort((-end, spot[at], row[at]))
        kept: list[tuple] = []
        for match in zip(*(a[order].tolist() for a in (row[at], spot[at], end, first_id[at], first_spot[at]))):
            if kept and kept[-1][0] == match[0]:
                if match[2] <= kept[-1][2]:
                    continue
                if len(kept) > 1 and kept[-2][0] == match[0] and match[1] <= kept[-2][2]:
                    kept.pop()
            kept.append(match)
        row, spot, end, first_id, first_spot = (np.array(a, np.int64) for a in zip(*kept))
        yield pa.record_batch([batch.column("id").take(pa.array(row)), pa.array(spot), pa.array(end - spot),
                               pa.array(first_id), pa.array(first_spot)],
                              names=["id", "spot", "size", "first_id", "first_spot"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the places asked for."""
    for batch in batches:
        rows = []
        for i, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places"))):
            key = text_key(text)
            for p in places:
                start = p["first_spot"] & 0xFFFFFFFF
                if p["first_spot"] >> 32 == key:
                    end = start + p["size"]
                    rows.append((i, p["first_spot"], p["size"], text[max(start - REACH, 0):start],
                                 text[end:end + REACH]))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                  names=["first_id", "first_spot", "size", "before", "after"])


def _agreeing(a: bytes, b: bytes) -> int:
    """How many bytes agree from the start."""
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extended(min_bytes: int):
    """Extends the matches of each text as far as the earlier text agrees, up to whole words."""
    def passages(i: int, text: bytes, matches: list[dict]) -> Iterator[tuple]:
        key, done = text_key(text), 0
        matches = sorted((m for m in matches if m["spot"] >> 32 == key), key=lambda m: m["spot"])
        if not matches:
            return
        starts, ends = word_places(np.frombuffer(text, np.uint8))
        for m in matches:
            start = m["spot"] & 0xFFFFFFFF
            end = start + m["size"]
            left = _agreeing(text[max(start - REACH, 0):start][::-1], m["before"][::-1])
            right = _agreeing(text[end:end + REACH], m["after"])
            if m["first_id"] == i and m["first_spot"] >> 32 == key:  # the earlier place itself stays
                room = max(m["spot"] - m["first_spot"] - m["size"], 0)
                left = min(left, room)
                right = min(right, room - left)
            a, b = np.searchsorted(starts, start - left), np.searchsorted(ends, end + right, "right") - 1
            if a == len(starts) or ends[b] - starts[a] < min_bytes:
                continue
            start, end = max(int(starts[a]), done), int(ends[b])
            if start < end:
                yield i, key, start, end - start, m["first_id"]
                done = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [p for row in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "matches")))
                    for p in passages(*row)]
            if rows:
                ids, keys, starts, sizes, firsts = zip(*rows)
                yield pa.record_batch([pa.array(ids), pa.array(keys, pa.int32()), pa.array(starts),
                                       pa.array(sizes), pa.array(firsts)],
                                      names=["id", "copy", "start", "size", "first_id"])

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(id, copy, start, size, first_id)`` for each passage that occurred earlier.

    ``copy`` is the text's key; ``start`` and ``size`` count bytes of the UTF-8 text.  ``first_id`` is an
    earlier document, or an earlier place in the same one, whose text holds the whole passage; where
    two passages overlap, the second is listed from the end of the first.  Null and empty texts have
    no passages, and rows without an id are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    earliest = F.first(F.struct("id", "spot")).over(Window.partitionBy("key").orderBy("id", "spot"))
    # A text may repeat itself, but only beside the earlier place, not across it.
    matches = (chunks(texts).withColumn("first", earliest)
               .where("id <> first.id OR spot - first.spot >= shiftright(spot, 48)")
               .groupBy("id").agg(F.collect_list(F.struct("spot", F.col("first.id").alias("first_id"),
                                                          F.col("first.spot").alias("first_spot"))).alias("found"))
               .mapInArrow(_joined, "id long, spot long, size long, first_id long, first_spot long"))
    places = (matches.groupBy(F.col("first_id").alias("id"))
              .agg(F.collect_set(F.struct("first_spot", "size")).alias("places")))
    around = (texts.join(places, "id")
              .mapInArrow(_surroundings, "first_id long, first_spot long, size long, before binary, after binary")
              .dropDuplicates(["first_id", "first_spot", "size"]))
    whole = (matches.join(around, ["first_id", "first_spot", "size"])
             .groupBy("id").agg(F.collect_list(F.struct(
                 "spot", "size", "first_id", "first_spot", "before", "after")).alias("matches")))
    return (texts.join(whole, "id")
            .mapInArrow(_extended(min_bytes), "id long, copy int, start long, size long, first_id long")
            .distinct())


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of its texts; every row and column stays."""
    cuts = (passages.groupBy("id").agg(F.collect_list(F.struct("copy", "start", "size")).alias("cuts")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_col].alias("key"))
    joined = rows.join(cuts, rows["key"] == cuts["id"], "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            if text is None or spans is None:
                return text
            octets, kept, at = text.encode(), [], 0
            key = text_key(octets)
            for span in sorted((s["start"], s["size"]) for s in spans if s["copy"] == key):
                kept.append(octets[at:span[0]])
                at = span[0] + span[1]
            return b"".join([*kept, octets[at:]]).decode()
        return pd.Series([one(t, c) for t, c in zip(texts, cuts)])

    text = F.col("row")[text_col]
    return joined.select(*(
        F.when(F.col("cuts").isNull(), text).otherwise(cut(text, F.col("cuts"))).alias(c) if c == text_col
        else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the corpus that repeats an earlier one, with the document that keeps it."""
    found = repeated_passages(read_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.col("first_id").alias("first_doc_id"),
                        "start", "size")
