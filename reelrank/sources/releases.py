"""Versions of stored tables and models behind one pointer.

A release lists the folder of every table or model by name.  New data is written to new folders,
and a release that names them is added last, as a single small file.  Readers follow the newest
release, so they see either all old folders or all new ones, and a job that stops half-way changes
nothing.  One job at a time may publish to a store.

Superseded folders stay until their owner deletes them; ``superseded`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.streaming.common import read_batches, write_batch

RELEASE = "name string, path string, batch_id int"


def releases(spark: SparkSession, store: str) -> DataFrame:
    """All releases as ``(name, path, batch_id)``; the greatest ``batch_id`` is the newest."""
    found = read_batches(spark, f"{store}/releases", RELEASE)
    return spark.createDataFrame([], RELEASE) if found is None else found


def _newest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    # A store holds a few names, and the newest of its releases only is collected.
    found = releases(spark, store)
    last = found.agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1, {}
    return last, {r["name"]: r["path"] for r in found.where(F.col("batch_id") == last).collect()}


def current(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each name in the newest release; empty before the first one."""
    return _newest(spark, store)[1]


def publish(spark: SparkSession, store: str, paths: dict[str, str]) -> None:
    """Point the given names at new folders in one step; all other names stay as they are."""
    last, known = _newest(spark, store)
    rows = spark.createDataFrame(sorted((known | paths).items()), "name string, path string")
    write_batch(rows.coalesce(1), f"{store}/releases", last + 1)


def superseded(spark: SparkSession, store: str) -> DataFrame:
    """Folders that earlier releases named and the newest does not, for deletion by their owner."""
    now = list(current(spark, store).values())
    return releases(spark, store).where(~F.col("path").isin(now)).select("name", "path").distinct()
