"""Exact duplicates by a stateful stream whose keyed state lives on disk.

A first pass turns every document into a small arrival row: the digest of its
normalised text, its id, and the file that holds it.  A stream groups arrivals by digest in a
RocksDB state store.  The state never expires and keeps, for each digest, the
smallest id, where that row's content lies, and how many rows have arrived.  Later
runs with the same folders continue from that state.

A digest that has arrived more than once is a hit.  The full texts of hits are then
read again and compared byte for byte; texts that only share a digest form
groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import SPACES, read_documents, stored
from reelrank.session import scratch_path

ARRIVAL = "digest binary, id long, source string"
STATE = "digest binary, first struct<id: long, source: string>, arrived long, batch long"

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Small stores neither reserve disk space ahead nor upload whole snapshots each time.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SALTS = 16


def normalised(text: Column) -> Column:
    """The text that is compared: runs of white space count as one space, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def arrivals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One small row per document for the stream: digest, id and content locator."""
    return docs.select(digest(normalised(F.col(text_col))).alias("digest"),
                       F.col(id_col).cast("long").alias("id"),
                       F.input_file_name().alias("source"))


def update_state(spark: SparkSession, landing: str, state_dir: str, checkpoint: str) -> DataFrame:
    """Process new arrival files and return the current state, one row per digest.

    Arrivals are summed on the map side before they reach the state, so a digest
    with a third of all rows costs one row per task.  Each micro-batch writes the
    digests it changed to a folder named by its number; a repeated batch replaces
    the same folder.
    """
    session = spark.newSession()
    for name, value in {**STATE_STORE, "spark.sql.shuffle.partitions":
                        spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(name, value)
    grouped = (session.readStream.schema(ARRIVAL).parquet(landing)
               .groupBy("digest").agg(F.min(F.struct("id", "source")).alias("first"),
                                      F.count("*").alias("arrived")))

    def keep(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch).cast("long"))
         .write.mode("overwrite").parquet(f"{state_dir}/run={batch}"))

    query = (grouped.writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    changes = spark.read.schema(STATE).parquet(f"{state_dir}/run=*")
    return (changes.groupBy("digest").agg(F.max_by(F.struct("first", "arrived"), "batch").alias("s"))
            .select("digest", "s.first", "s.arrived"))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(id, digest, keep_id, group_size, kept)``, one row per row of ``docs``.

    The smallest id of equal texts is kept.  Rows that repeat both id and text
    are listed as often as they occur, and one of them is kept.  A null text
    equals an empty one.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    landing = scratch_path(spark, "arrivals")
    arrivals(docs, id_col, text_col, digest).write.parquet(landing)
    rows = spark.read.schema(ARRIVAL).parquet(landing)
    state = stored(update_state(spark, landing, scratch_path(spark, "digest-state"),
                                scratch_path(spark, "digest-stream")), "digests")
    hits = state.where("arrived > 1").select("digest")
    texts = docs.select(digest(normalised(F.col(text_col))).alias("digest"),
                        F.col(id_col).cast("long").alias("id"),
                        normalised(F.col(text_col)).alias("content"))
    # A hot group is compared in parts, whose lowest and highest texts then meet.
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")
    parts = hits.select("digest", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1))).alias("salt"))
    same = (texts.select("*", salt).join(parts.hint("shuffle_hash"), ["digest", "salt"])
            .groupBy("digest", "salt").agg(F.min("content").alias("low"), F.max("content").alias("high"))
            .groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    mixed = stored(same.where("low <> high").select("digest"), "shared-digests")
    groups = state.select("digest", F.col("first.id").alias("keep_id"),
                          F.col("arrived").alias("group_size"))
    counted = rows.groupBy("digest", "id").agg(F.count("*").alias("n"))
    if mixed.isEmpty():
        found = counted.join(groups, "digest")
    else:
        apart = (texts.join(mixed, "digest").groupBy("digest", "content", "id")
                 .agg(F.count("*").alias("n")))
        own = (apart.groupBy("digest", "content")
               .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size")))
        found = (counted.join(mixed, "digest", "left_anti").join(groups, "digest")
                 .unionByName(apart.join(own, ["digest", "content"]).drop("content")))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")
    return (found.select("id", "digest", "keep_id", "group_size", copy)
            .select("id", "digest", "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    found = stored(duplicates(docs, id_col, text_col), "duplicates")
    text = sha256(normalised(docs[text_col]))
    gone = (found.groupBy("id", "digest").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
            .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "kept", "n"))
    dropped = stored(gone.where("not kept"), "dropped")
    repeated = stored(gone.where("kept and n > 1"), "repeated")
    match = lambda other: docs[id_col].cast("long").eqNullSafe(other["_id"]) & (text == other["_digest"])
    rest = docs.join(dropped, match(dropped), "left_anti")
    if repeated.isEmpty():
        return rest
    once = docs.join(repeated, match(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return rest.join(repeated, match(repeated), "left_anti").unionByName(once)


def duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the id that stands for its text, dropped ones included."""
    found = duplicates(read_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
