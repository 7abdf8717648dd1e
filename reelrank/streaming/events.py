"""Viewing-event streams: a de-duplicated event table and hourly trending counts.

Both read events in arrival order.  Copies of one event share every field
except received_at, so they share their playback day and hour; the stored
tables are partitioned by that time, and checking a micro-batch against what
is already stored reads only the partitions the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import utc_date
from reelrank.streaming.common import (WATCH_EVENT_SCHEMA, read_batches, read_landing,
                                       run_until_caught_up, write_batch)

EVENT_COLUMNS = ["event_id", "user_id", "movie_id", "started_at", "received_at",
                 "seconds_watched", "device"]
# Events count for an hourly window when they arrive at most this long after it ends.
ALLOWED_LATENESS_SECONDS = 2 * 3600
WINDOW_SECONDS = 3600
WINDOW_SCHEMA = "window_start timestamp, movie_id bigint, n_events bigint, n_viewers bigint"


def earliest_copies(batch: DataFrame) -> DataFrame:
    """Within one batch, the copy of each event_id that arrived first."""
    cols = [c for c in EVENT_COLUMNS if c != "event_id"]
    return (batch.groupBy("event_id")
            .agg(F.min_by(F.struct(*cols), "received_at").alias("e"))
            .select("event_id", *[F.col("e." + c).alias(c) for c in cols]))


def _not_stored(spark: SparkSession, fresh: DataFrame, root: str, batch_id: int,
                part_col: str) -> DataFrame:
    """Rows of ``fresh`` whose event_id no earlier batch stored.

    Copies of an event share its partition, so only the partitions this batch
    touches are read; their values (a batch spans few days) are listed
    explicitly, which lets Spark prune every other partition of the table.
    """
    stored = read_batches(spark, root)
    if stored is None:
        return fresh
    touched = [r[0] for r in fresh.select(part_col).distinct().collect()]
    if not touched:
        return fresh
    earlier = (stored.where(F.col(part_col).isin(touched) & (F.col("batch_id") < batch_id))
               .select("event_id"))
    return fresh.join(earlier, "event_id", "left_anti")


def dedup_events_stream(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest events into ``table_dir`` so each event_id appears once, as its first copy.

    Restarting with the same checkpoint resumes after the last committed batch;
    a batch replayed after a stop rewrites only its own folder.
    """
    events = read_landing(spark, landing_dir, WATCH_EVENT_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_copies(batch).withColumn("day", utc_date("started_at"))
        new = _not_stored(spark, fresh, table_dir, batch_id, "day")
        write_batch(new, table_dir, batch_id, ["day"])

    run_until_caught_up(events.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", checkpoint_dir))
    return read_dedup_table(spark, table_dir)


def read_dedup_table(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = read_batches(spark, table_dir)
    if stored is None:
        return spark.createDataFrame([], WATCH_EVENT_SCHEMA)
    return stored.select(*EVENT_COLUMNS)


def _hour(ts) -> F.Column:
    """Index of the UTC clock hour holding ``ts`` (hours since the epoch)."""
    return F.floor(F.unix_seconds(ts) / WINDOW_SECONDS).cast("long")


def _hour_start(hour) -> F.Column:
    return F.timestamp_seconds(hour * WINDOW_SECONDS)


def trending_hourly_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None,
                           flush: bool = False) -> DataFrame:
    """Views and viewers per movie and UTC hour, counting events up to two hours late.

    Lateness is a property of each event (arrival versus its window's end), so
    late copies are filtered without state.  On-time events are stored once per
    event_id, partitioned by playback day and carrying their hour.  A window is
    emitted exactly once, in the batch whose arrivals first pass its end plus
    the allowed lateness; ``flush`` also shows the windows still open when the
    input is exhausted.  Open windows have a folder of their own, which every run
    replaces, and give way to the final counts once they close.
    """
    events = read_landing(spark, landing_dir, WATCH_EVENT_SCHEMA, max_files_per_trigger)
    store, progress = f"{out_dir}/events", f"{out_dir}/progress"
    lateness = F.expr(f"INTERVAL {ALLOWED_LATENESS_SECONDS} SECONDS")
    window_len = F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")

    def count_windows(lo: int | None, hi: int | None, batch_id: int) -> DataFrame | None:
        """The windows of hours in [lo, hi) (open-ended where None)."""
        stored = read_batches(spark, store)
        if stored is None:
            return None
        cond = F.col("batch_id") <= batch_id
        if lo is not None:
            cond = cond & (F.col("hour") >= lo) & (F.col("day") >= F.date_from_unix_date(
                F.lit(lo // 24)))
        if hi is not None:
            cond = cond & (F.col("hour") < hi) & (F.col("day") <= F.date_from_unix_date(
                F.lit((hi - 1) // 24)))
        return (stored.where(cond)
                .groupBy(_hour_start(F.col("hour")).alias("window_start"), "movie_id")
                .agg(F.count("*").alias("n_events"),
                     F.count_distinct("user_id").alias("n_viewers")))

    # Hours h whose window can no longer change once arrivals reach ``hw``:
    # (h + 1) hours + lateness < hw, i.e. h < ceil((hw - 1 hour - lateness) / 1 hour).
    closed_below = F.ceil((F.unix_micros(F.max("received_at"))
                           - (WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS) * 1_000_000)
                          / (WINDOW_SECONDS * 1_000_000)).cast("long")

    def process(batch: DataFrame, batch_id: int) -> None:
        window_end = _hour_start(_hour(F.col("started_at"))) + window_len
        on_time = batch.where(F.col("received_at") <= window_end + lateness)
        fresh = (earliest_copies(on_time).withColumn("hour", _hour(F.col("started_at")))
                 .withColumn("day", utc_date("started_at")))
        new = _not_stored(spark, fresh, store, batch_id, "day")
        write_batch(new.select("event_id", "user_id", "movie_id", "hour", "day"),
                    store, batch_id, ["day"])
        write_batch(batch.agg(closed_below.alias("closed_below")), progress, batch_id)
        marks = read_batches(spark, progress)
        before = marks.where(F.col("batch_id") < batch_id).agg(F.max("closed_below")).first()[0]
        now = marks.where(F.col("batch_id") <= batch_id).agg(F.max("closed_below")).first()[0]
        if now is not None and (before is None or now > before):
            closed = count_windows(before, now, batch_id)
            if closed is not None:
                write_batch(closed, f"{out_dir}/windows", batch_id)

    run_until_caught_up(events.writeStream.foreachBatch(process)
                        .option("checkpointLocation", checkpoint_dir))
    marks = read_batches(spark, progress)
    if marks is not None:
        below, last_batch = marks.agg(F.max("closed_below"), F.max("batch_id")).first()
        still_open = count_windows(below, None, last_batch)
        if still_open is not None:
            write_batch(still_open if flush else still_open.limit(0), f"{out_dir}/open", 0)
    return read_trending(spark, out_dir)


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed windows, and the open ones if the last run flushed them."""
    windows = spark.createDataFrame([], WINDOW_SCHEMA)
    closed = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
    if closed is not None:
        windows = closed.select(*windows.columns)
    flushed = read_batches(spark, f"{out_dir}/open", WINDOW_SCHEMA)
    if flushed is not None:
        # A run that stopped after closing windows may not have replaced the open ones yet.
        below = read_batches(spark, f"{out_dir}/progress").agg(F.max("closed_below")).first()[0]
        if below is not None:
            flushed = flushed.where(F.col("window_start") >= _hour_start(F.lit(below)))
        windows = windows.unionByName(flushed.select(*windows.columns))
    return windows
