"""Judges URLs by a list of rules, however long the list is.

A rule names a host and a path prefix, and covers the host's subdomains.  The rules that
can fit a URL are therefore few: one for each pair of a parent domain and a path prefix.
A blocked Bloom filter of the listed rules drops nearly all of those candidates where
the URL is read; the remaining ones are joined with the list itself, which removes false
positives.  The longest rule wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import table_path

BITS_PER_RULE = 16
PROBES = 6
MAX_FILTER_BYTES = 32 << 20  # a longer list gets more false positives, never a larger filter
# host, path prefix, verdict
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class BlockedBloomFilter:
    """Each key sets ``PROBES`` bits within one 64-byte block, so a lookup reads one cache line."""

    def __init__(self, keys: int, octets: bytes | None = None):
        wanted = min(max(keys * BITS_PER_RULE // 8, 64), MAX_FILTER_BYTES)
        self.blocks = -(-wanted // 64)
        self.words = (np.zeros(self.blocks * 8, np.uint64) if octets is None
                      else np.frombuffer(octets, np.uint64))

    def places(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each key a row of word numbers and one of bits."""
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
        block = (hashes >> np.uint64(32)) % np.uint64(self.blocks)
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        at = (mixed[:, None] >> (np.arange(PROBES, dtype=np.uint64) * np.uint64(9))) & np.uint64(511)
        return (block[:, None] * np.uint64(8) + at // np.uint64(64)).astype(np.int64), \
            np.uint64(1) << (at % np.uint64(64))

    def may_hold(self, keys: list[str]) -> np.ndarray:
        word, bit = self.places(keys)
        return ((self.words[word] & bit) != 0).all(axis=1)


def build_filter(rules: DataFrame, size: int) -> BlockedBloomFilter:
    """The filter of all ``size`` rules; Spark merges each word's bits before they are collected."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = BlockedBloomFilter(size)
        for batch in batches:
            word, bit = empty.places(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array(word.ravel()), pa.array(bit.ravel().view(np.int64))],
                                  names=["word", "bits"])

    found = BlockedBloomFilter(size)
    words = (rules.select("rule").mapInArrow(bits, "word long, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    found.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The rule is null and the verdict
    ``allow`` where no rule fits, which includes null URLs and those without ``://``.
    A rule listed twice counts once; if its verdicts differ, ``block`` wins.
    """
    listed = (rules.where("host is not null and path is not null")
              .groupBy(F.concat("host", "path").alias("rule"), "host", "path")
              .agg(F.max("verdict").alias("listed"))
              .withColumn("key", F.concat_ws("\n", "host", "path")))
    shape = listed.agg(F.count("*"), F.max(F.size(F.split("host", r"\."))),
                       F.collect_set(F.length("path"))).first()
    size, labels, lengths = shape[0], shape[1] or 0, sorted(shape[2])
    bloom = build_filter(listed.select(F.col("key").alias("rule")), size)
    shared = pages.sparkSession.sparkContext.broadcast(bloom.words.tobytes())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BlockedBloomFilter(size, shared.value)
        for batch in batches:
            keys, rows = [], []
            for row, (host, path) in enumerate(zip(batch.column(1).to_pylist(),
                                                   batch.column(2).to_pylist())):
                heads = [path[:n] for n in lengths if n <= len(path)]
                names = host.split(".")[-labels:] if host and labels else []
                for i in range(len(names)):
                    parent = ".".join(names[i:])
                    keys.extend([f"{parent}\n{head}" for head in heads])
                    rows.extend([row] * len(heads))
            hits: list[list[str]] = [[] for _ in range(batch.num_rows)]
            if keys:
                for i in np.flatnonzero(known.may_hold(keys)).tolist():
                    hits[rows[i]].append(keys[i])
            yield pa.record_batch([*batch.columns, pa.array(hits, pa.list_(pa.string()))],
                                  names=["id", "host", "path", "hits"])

    parts = pages.select(F.col(id_col).cast("long").alias("id"),
                         host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    found = parts.mapInArrow(candidates, "id long, host string, path string, hits array<string>")
    # Pages with the same hits share an answer, so each set of hits is looked up once.
    answers = (found.where(F.size("hits") > 0).select("hits").distinct()
               .select("hits", F.explode("hits").alias("key"))
               .join(listed.select("key", "rule", "listed"), "key")
               .groupBy("hits").agg(F.max_by(F.struct("rule", "listed"), F.length("rule")).alias("best")))
    return (found.join(answers, "hits", "left")
            .select("id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.listed", F.lit("allow")).alias("verdict")))


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge(spark.read.parquet(table_path(data_dir, "pages")), rules)
    return found.withColumnRenamed("id", "page_id")
