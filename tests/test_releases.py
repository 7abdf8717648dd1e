"""Stored tables behind one pointer: erasing users and promoting models."""

import datetime as dt
import hashlib
from pathlib import Path

import pytest

from reelrank.plans import erasure
from reelrank.sources import releases

UTC = dt.timezone.utc


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id long")


@pytest.fixture
def store(spark, tmp_path):
    """Ratings and raw lines, some of them malformed on purpose."""
    spark.createDataFrame([(1, 5), (1, 5), (2, 5), (12, 6), (None, 7)], "user_id long, movie_id long") \
        .write.parquet(f"{tmp_path}/ratings")
    lines = ["1,5,4.0,0", " +1;5", "1", "12,6,3", "userId,movieId", "", None, "x1,5", "99999999999999999999,1"]
    spark.createDataFrame([(t,) for t in lines], "line string").write.parquet(f"{tmp_path}/lines")
    releases.publish(spark, str(tmp_path), {"ratings": f"{tmp_path}/ratings", "lines": f"{tmp_path}/lines"})
    return str(tmp_path)


def counts(df):
    return {r.table_name: (r.n_removed, r.n_kept) for r in df.collect()}


def rows(spark, store):
    return {name: sorted(map(repr, spark.read.parquet(path).collect()))
            for name, path in releases.current(spark, store).items()}


def test_erased_users_are_gone_and_stay_gone(spark, store):
    assert counts(erasure.erase_users(spark, store, users(spark, 1, 1, 77, None))) == {"ratings": (2, 3), "lines": (3, 6)}
    after = rows(spark, store)
    assert counts(erasure.erase_users(spark, store, users(spark, 1))) == {"ratings": (0, 3), "lines": (0, 6)}
    assert rows(spark, store) == after
    assert releases.superseded(spark, store).count() == 4


def test_two_sets_in_turn_equal_their_union(spark, store):
    first = releases.current(spark, store)
    erasure.erase_users(spark, store, users(spark, 1))
    erasure.erase_users(spark, store, users(spark, 12))
    in_turn = rows(spark, store)
    releases.publish(spark, store, first)
    erasure.erase_users(spark, store, users(spark, 1, 12))
    assert rows(spark, store) == in_turn


def test_a_stop_half_way_leaves_the_old_tables(spark, store, monkeypatch):
    before, pointed = rows(spark, store), releases.current(spark, store)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(releases, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_users(spark, store, users(spark, 1))
    assert releases.current(spark, store) == pointed and rows(spark, store) == before


def test_tables_that_still_hold_a_user_are_not_published(spark, store, monkeypatch):
    pointed = releases.current(spark, store)
    monkeypatch.setattr(erasure, "without_users", lambda table, _: table)
    with pytest.raises(RuntimeError, match="still holds"):
        erasure.erase_users(spark, store, users(spark, 1))
    assert releases.current(spark, store) == pointed


RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


@pytest.fixture
def rated(spark):
    """Users and movies whose product is the rating, before and after the split."""
    return spark.createDataFrame([(u, m, float(1 + (u * m) % 5), dt.datetime(2026, month, 2, tzinfo=UTC))
                                  for u in range(12) for m in range(12) for month in (1, 8) if (u + m + month) % 3],
                                 RATINGS)


def fingerprint(path):
    return {f.name: hashlib.sha256(f.read_bytes()).hexdigest() for f in Path(path).rglob("*") if f.is_file()}
