"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
hashes of the document's word shingles, repeats included.  Documents whose
fingerprints differ in at most three bits are linked.

Three differing bits leave one of the two 32-bit halves with at most one.  So
each fingerprint is filed under its two halves and looked up in the ball of
radius one around each half.  Of two halves that differ in one bit, the one
without the bit does the lookup, which saves half of the probes.  Every match is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import connected_components, read_documents, stored

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
SHORT_RUN = 8
ONES = np.uint64(1) << np.arange(32, dtype=np.uint64)


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 for a text without words or null."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(words, len(parts)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)),
                         np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        octets = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))],
                                  names=["id", "fp"])

    ids = docs.select(F.col(id_col).cast("long").alias("id"),
                      F.col(text_col).cast("binary").alias("text"))
    return ids.mapInArrow(run, "id long, fp long")


def _probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File every fingerprint under its halves and their neighbours with one more bit."""
    for batch in batches:
        whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(whole), 1 << 14):
            part = whole[at:at + (1 << 14)]
            for side, half in ((0, part & np.uint64(0xFFFFFFFF)), (1, part >> np.uint64(32))):
                tag = np.uint64(side << 32)
                row, bit = np.nonzero((half[:, None] & ONES) == 0)
                keys = np.concatenate([half, half[row] | ONES[bit]]) | tag
                fps = np.concatenate([part, part[row]])
                own = np.concatenate([np.ones(len(part), bool), np.zeros(len(row), bool)])
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(fps.view(np.int64)),
                                       pa.array(own)], names=["key", "fp", "own"])


def _walk(run: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """Groups of a run that links hold together, as (first member, others).

    A breadth-first walk compares each reached fingerprint only with those not
    yet reached, so a dense group of copies costs little more than linear time
    and gives one link for each member.
    """
    found = []
    left = run
    while len(left):
        first, left = left[0], left[1:]
        queue, members = [first], []
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= bits
            reached, left = left[near], left[~near]
            queue.extend(reached)
            members.append(reached)
        if members and (others := np.concatenate(members)).size:
            found.append((first, others))
    return found


def _verify(bits: int):
    """Links among fingerprints that share a key; the input is sorted by key."""
    def links(keys: np.ndarray, fps: np.ndarray, own: np.ndarray) -> tuple[list, list]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        filed = np.add.reduceat(own.astype(np.int64), starts) > 0
        a, b = [], []
        short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN) & filed, sizes)
        k, f = keys[short], fps[short]
        for step in range(1, SHORT_RUN):
            near = (k[step:] == k[:-step]) & (np.bitwise_count(f[step:] ^ f[:-step]) <= bits)
            a.append(f[:-step][near])
            b.append(f[step:][near])
        for i in np.flatnonzero((sizes > SHORT_RUN) & filed):
            for first, others in _walk(fps[starts[i]:starts[i] + sizes[i]], bits):
                a.append(np.full(len(others), first, np.uint64))
                b.append(others)
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in _then_none(batches):
            if batch is not None:
                now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                now[1] = now[1].view(np.uint64)
                if not len(now[0]):
                    continue
                if now[0][0] == now[0][-1] and (not held or held[-1][0][-1] == now[0][0]):
                    held.append(now)  # the run goes on
                    continue
                last = int(np.searchsorted(now[0], now[0][-1]))
                held.append([x[:last] for x in now])
                rest = [[x[last:] for x in now]]
            else:
                rest = []
            if held:
                a, b = links(*(np.concatenate(x) for x in zip(*held)))
                if a and (a := np.concatenate(a)).size:
                    yield pa.record_batch([pa.array(a.view(np.int64)),
                                           pa.array(np.concatenate(b).view(np.int64))],
                                          names=["a", "b"])
            held = rest

    return run


def _then_none(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``(id, fp, component)``: each row's fingerprint and the smallest id it is linked to.

    Equal fingerprints collapse to one before any lookup, so exact copies cost
    nothing.  A task keeps 8 bytes for each distinct fingerprint of the key it
    works on.  ``bits`` may be 0 to 3, which the lookup radius of one covers.
    A null text has fingerprint 0 and is linked like any other; repeated rows
    stay repeated; an empty table gives no rows.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first"))
    links = (distinct.select("fp").mapInArrow(_probes, "key long, fp long, own boolean")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_verify(bits), "a long, b long"))
    classes = connected_components(links)
    groups = (distinct.join(classes.withColumnRenamed("id", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    lowest = groups.groupBy("component").agg(F.min("first").alias("lowest"))
    named = groups.join(lowest, "component").select("fp", F.col("lowest").alias("component"))
    return rows.join(named, "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each near-duplicate group, all columns kept."""
    found = near_duplicates(docs, id_col, text_col)
    dropped = stored(found.groupBy(F.col("id").alias("_id"))
                     .agg(F.bool_or(F.col("id") == F.col("component")).alias("kept"))
                     .where("not kept").select("_id"), "dropped")
    return docs.join(dropped, docs[id_col].cast("long") == dropped["_id"], "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, over whole texts."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
