"""Rating streams and the incremental current-ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import utc_date
from reelrank.plans.ratings import latest_rating_per_pair
from reelrank.session import scratch_path
from reelrank.sources.tables import Tables
from reelrank.streaming.common import (RATING_SCHEMA, read_batches, read_landing,
                                       run_until_caught_up, write_batch)

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]


def ratings_to_history_stream(spark: SparkSession, landing_dir: str, history_dir: str,
                              rejects_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving ratings to ``history_dir``; rows without a rating go to ``rejects_dir``.

    Both outputs are Spark file sinks, whose commit log makes each row appear
    exactly once across stops and restarts; each has its own checkpoint.
    """
    ratings = read_landing(spark, landing_dir, RATING_SCHEMA, max_files_per_trigger)
    rated = F.col("rating").isNotNull()
    run_until_caught_up(ratings.where(rated).writeStream.format("parquet")
                        .option("checkpointLocation", f"{checkpoint_dir}/history")
                        .option("path", history_dir))
    run_until_caught_up(ratings.where(~rated)
                        .writeStream.format("parquet")
                        .option("checkpointLocation", f"{checkpoint_dir}/rejects")
                        .option("path", rejects_dir))
    return spark.read.schema(RATING_SCHEMA).parquet(history_dir).select(*RATING_COLUMNS)


def live_movie_stats_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                            checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie rating count and mean, kept up to date as ratings arrive.

    A streaming aggregation in update mode: after each batch the movies it
    touched are published with their running totals (state lives in the
    checkpoint), and the current table is each movie's latest published row.
    """
    ratings = read_landing(spark, landing_dir, RATING_SCHEMA, max_files_per_trigger)
    totals = (ratings.groupBy("movie_id")
              .agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(publish)
                        .option("checkpointLocation", checkpoint_dir))
    return current_movie_stats(spark, out_dir)


def current_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    published = read_batches(spark, out_dir)
    if published is None:
        return spark.createDataFrame([], "movie_id bigint, n_ratings bigint, mean_rating double")
    latest = (published.groupBy("movie_id")
              .agg(F.max_by(F.struct("n_ratings", "sum_rating"), "batch_id").alias("t")))
    return latest.select("movie_id", F.col("t.n_ratings").alias("n_ratings"),
                         (F.col("t.sum_rating") / F.col("t.n_ratings")).alias("mean_rating"))


def upsert_daily_batches(ratings: DataFrame, table_dir: str,
                         through_day: str | None = None) -> DataFrame:
    """Merge each UTC day of delivered ratings (by loaded_at) into a current-ratings table.

    The table holds one row per (user, movie): the latest by rated_at, then
    loaded_at, then rating.  Each run merges the last applied day again, for
    rows delivered since, and all days after it (up to ``through_day``) into a
    new snapshot and then records the last applied day, so a stopped run is
    simply run again; re-applying a day changes nothing because the merge keeps
    the maximum.
    """
    spark = ratings.sparkSession
    progress = f"{table_dir}/progress"
    done = read_batches(spark, progress)
    last = done.agg(F.max("last_day")).first()[0] if done is not None else None
    run_id = (done.agg(F.max("batch_id")).first()[0] + 1) if done is not None else 0
    day = utc_date("loaded_at")
    pending = ratings.where(F.col("rating").isNotNull())
    if last is not None:
        pending = pending.where(day >= F.lit(last))
    if through_day is not None:
        pending = pending.where(day <= F.lit(through_day).cast("date"))
    newest = pending.agg(F.max(day)).first()[0]
    if newest is None:
        return read_current(spark, table_dir)
    current = read_current(spark, table_dir)
    merged = latest_rating_per_pair(current.unionByName(pending.select(*RATING_COLUMNS)))
    write_batch(merged, f"{table_dir}/snapshots", run_id)
    write_batch(spark.createDataFrame([(newest,)], "last_day date"), progress, run_id)
    return read_current(spark, table_dir)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The snapshot of the last completed run (one whose progress record exists)."""
    done = read_batches(spark, f"{table_dir}/progress")
    if done is None:
        return spark.createDataFrame([], RATING_SCHEMA)
    run_id = done.agg(F.max("batch_id")).first()[0]
    return (spark.read.schema(RATING_SCHEMA)
            .parquet(f"{table_dir}/snapshots/batch_id={run_id}").select(*RATING_COLUMNS))


def incremental_history_upsert_job(spark: SparkSession, data_dir: str,
                                   table_dir: str | None = None) -> DataFrame:
    """Apply every delivered day of movie_ratings to a current-ratings table."""
    table_dir = table_dir or scratch_path(spark, "current-ratings")
    return upsert_daily_batches(Tables(spark, data_dir).movie_ratings, table_dir)
