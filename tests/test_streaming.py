"""Streams give the same final tables when stopped and restarted between files."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans import ratings as rating_plans
from reelrank.sources.tables import Tables
from reelrank.streaming import events as event_streams
from reelrank.streaming import ratings as rating_streams


def _stage(df, order, n_files, folder):
    """Write ``df`` as n_files Parquet files whose modification times follow ``order``."""
    tmp = folder + "_all"
    df.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(tmp)
    parts = sorted(f for f in os.listdir(tmp) if f.startswith("part-"))
    return tmp, parts


def _release(tmp, parts, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(parts[:upto]):
        dst = os.path.join(landing, f)
        if not os.path.exists(dst):
            os.link(os.path.join(tmp, f), dst)
            os.utime(dst, (1_000_000_000 + i, 1_000_000_000 + i))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return Tables(spark, sf0001).watch_events


@pytest.fixture(scope="module")
def movie_ratings(spark, sf0001):
    return Tables(spark, sf0001).movie_ratings


def test_dedup_stream_survives_restart(spark, events, tmp_path):
    tmp, parts = _stage(events, ["received_at", "event_id"], 4, str(tmp_path / "ev"))
    landing = str(tmp_path / "landing")
    _release(tmp, parts, landing, 2)
    args = (str(tmp_path / "table"), str(tmp_path / "ckpt"))
    event_streams.dedup_events_stream(spark, landing, *args, max_files_per_trigger=1)
    _release(tmp, parts, landing, 4)
    got = event_streams.dedup_events_stream(spark, landing, *args, max_files_per_trigger=1)
    want = (events.groupBy("event_id")
            .agg(F.min_by(F.struct(*event_streams.EVENT_COLUMNS[1:]), "received_at").alias("e"))
            .select("event_id", "e.*"))
    assert _rows(got) == _rows(want)


def test_trending_stream_survives_restart(spark, events, tmp_path):
    tmp, parts = _stage(events, ["received_at", "event_id"], 4, str(tmp_path / "ev"))
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _release(tmp, parts, landing, 1)
    event_streams.trending_hourly_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    _release(tmp, parts, landing, 4)
    got = event_streams.trending_hourly_stream(spark, landing, out, ckpt,
                                               max_files_per_trigger=1, flush=True)
    first = (events.groupBy("event_id")
             .agg(F.min("received_at").alias("arrival"),
                  F.min_by(F.struct("user_id", "movie_id", "started_at"), "received_at").alias("e"))
             .select("arrival", "e.*"))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("started_at") / 3600) * 3600)
    want = (first.withColumn("window_start", start)
            .where(F.col("arrival") <= F.col("window_start") + F.expr("INTERVAL 3 HOURS"))
            .groupBy("window_start", "movie_id")
            .agg(F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_viewers")))
    assert _rows(got) == _rows(want)
    assert got.groupBy("window_start", "movie_id").count().where("count > 1").count() == 0


def test_flushed_windows_give_way_to_later_counts(spark, events, tmp_path):
    tmp, parts = _stage(events, ["received_at", "event_id"], 4, str(tmp_path / "ev"))

    def run(name, *releases):
        for upto in releases:
            _release(tmp, parts, str(tmp_path / name), upto)
            found = event_streams.trending_hourly_stream(
                spark, str(tmp_path / name), str(tmp_path / f"{name}-out"),
                str(tmp_path / f"{name}-ckpt"), flush=True)
        return _rows(found)

    assert run("stepwise", 2, 3, 4) == run("at-once", 4)


def test_history_stream_is_exactly_once(spark, movie_ratings, tmp_path):
    tmp, parts = _stage(movie_ratings, ["loaded_at"], 4, str(tmp_path / "r"))
    landing = str(tmp_path / "landing")
    args = [str(tmp_path / x) for x in ("history", "rejects", "ckpt")]
    _release(tmp, parts, landing, 3)
    rating_streams.ratings_to_history_stream(spark, landing, *args, max_files_per_trigger=1)
    rating_streams.ratings_to_history_stream(spark, landing, *args, max_files_per_trigger=1)
    _release(tmp, parts, landing, 4)
    got = rating_streams.ratings_to_history_stream(spark, landing, *args)
    assert _rows(got) == _rows(movie_ratings.where(F.col("rating").isNotNull()))
    rejects = spark.read.parquet(args[1])
    assert rejects.count() == movie_ratings.where(F.col("rating").isNull()).count()


def test_live_stats_match_batch_stats(spark, movie_ratings, tmp_path):
    tmp, parts = _stage(movie_ratings, ["loaded_at"], 4, str(tmp_path / "r"))
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _release(tmp, parts, landing, 2)
    rating_streams.live_movie_stats_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    _release(tmp, parts, landing, 4)
    got = {r.movie_id: r for r in
           rating_streams.live_movie_stats_stream(spark, landing, out, ckpt).collect()}
    want = rating_plans.movie_rating_stats(movie_ratings).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[w.movie_id]
        assert g.n_ratings == w.n_ratings
        assert (g.mean_rating is None) == (w.mean_rating is None)
        if w.mean_rating is not None:
            assert abs(g.mean_rating - w.mean_rating) < 1e-9


def test_upsert_resumes_and_equals_latest_ratings(spark, movie_ratings, tmp_path):
    table = str(tmp_path / "current")
    rating_streams.upsert_daily_batches(movie_ratings, table, through_day="2022-06-30")
    rating_streams.upsert_daily_batches(movie_ratings, table, through_day="2022-06-30")
    got = rating_streams.upsert_daily_batches(movie_ratings, table)
    assert _rows(got) == _rows(rating_plans.latest_rating_per_pair(movie_ratings))
    again = rating_streams.upsert_daily_batches(movie_ratings, table)
    assert _rows(again) == _rows(got)


def test_upsert_takes_rows_that_arrive_later_on_an_applied_day(spark, tmp_path):
    rows = spark.sql("""
        SELECT 1L AS user_id, id AS movie_id, 3.0D AS rating, TIMESTAMP'2022-01-01 08:00' AS rated_at,
               TIMESTAMP'2022-01-02 08:00' + make_interval(0, 0, 0, 0, CAST(id AS INT)) AS loaded_at
        FROM range(2)""")
    table = str(tmp_path / "current")
    rating_streams.upsert_daily_batches(rows.where("movie_id = 0"), table)
    got = rating_streams.upsert_daily_batches(rows, table)
    assert sorted(r["movie_id"] for r in got.collect()) == [0, 1]


def _forget_last_commit(checkpoint):
    """Make the next run replay the last batch, as after a stop between write and commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def test_replayed_batches_change_nothing(spark, events, movie_ratings, tmp_path):
    tmp, parts = _stage(events, ["received_at", "event_id"], 3, str(tmp_path / "ev"))
    landing = str(tmp_path / "landing")
    _release(tmp, parts, landing, 3)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = _rows(event_streams.dedup_events_stream(spark, landing, table, ckpt,
                                                    max_files_per_trigger=1))
    _forget_last_commit(ckpt)
    again = _rows(event_streams.dedup_events_stream(spark, landing, table, ckpt,
                                                    max_files_per_trigger=1))
    assert again == first and len({r[0] for r in again}) == len(again)

    out, ckpt2 = str(tmp_path / "trend"), str(tmp_path / "ckpt2")
    first = _rows(event_streams.trending_hourly_stream(spark, landing, out, ckpt2,
                                                       max_files_per_trigger=1, flush=True))
    _forget_last_commit(ckpt2)
    again = _rows(event_streams.trending_hourly_stream(spark, landing, out, ckpt2,
                                                       max_files_per_trigger=1, flush=True))
    assert again == first

    rtmp, rparts = _stage(movie_ratings, ["loaded_at"], 3, str(tmp_path / "r"))
    rlanding = str(tmp_path / "rlanding")
    _release(rtmp, rparts, rlanding, 3)
    stats, ckpt3 = str(tmp_path / "stats"), str(tmp_path / "ckpt3")
    first = _rows(rating_streams.live_movie_stats_stream(spark, rlanding, stats, ckpt3,
                                                         max_files_per_trigger=1))
    _forget_last_commit(ckpt3)
    again = _rows(rating_streams.live_movie_stats_stream(spark, rlanding, stats, ckpt3,
                                                         max_files_per_trigger=1))
    assert again == first
