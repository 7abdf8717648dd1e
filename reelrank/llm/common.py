"""Helpers shared by the corpus operators: stored intermediate tables and components."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import scratch_path
from reelrank.sources.tables import table_path

# ASCII white space, the only separator of words in all corpus statistics.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read files that survive lost executors instead of recomputing
    the lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Recent:
    """Values computed for keys that were used recently.

    Once ``size`` keys have gathered, they are set aside; a key that is used again moves back, the
    others go when the next generation is full.  With ``weigh``, ``size`` bounds the sum of what
    that gives for each key and value.
    """

    def __init__(self, size: int, make: Callable[[list], list], weigh: Callable | None = None):
        self.size, self.make, self.weigh, self.held = size, make, weigh, 0
        self.now: dict = {}
        self.past: dict = {}

    def look_up(self, keys: set) -> Callable:
        """A function from each of ``keys`` to its value."""
        if self.held > self.size:
            self.now, self.past, self.held = {}, self.now, 0
        new = keys - self.now.keys()
        known = new & self.past.keys()
        missing = list(new - known)
        added = [(k, self.past[k]) for k in known]
        added += zip(missing, self.make(missing))
        self.now.update(added)
        self.held += sum([self.weigh(k, v) for k, v in added]) if self.weigh else len(added)
        return self.now.__getitem__


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for cyclic garbage while a task holds millions of plain objects."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links (a, b)``; a component is its smallest id.

    Large-star and small-star rounds alternate: each replaces links by links to
    the smallest neighbour, so components shrink to stars in a logarithmic
    number of rounds.  Only aggregates and joins are used, and a hot centre is
    pre-aggregated on the map side.  Null ids and self links are ignored.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    edges, mark = _settled(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(
                     F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges, now = _settled(small)
        if now == mark:
            break
        mark = now
    centres = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a stored table, and a mark that changes when any link does."""
    edges = stored(edges, "links")
    mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, tuple(mark)
