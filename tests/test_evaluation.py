"""Ranking measures against a table worked out by hand."""

import datetime as dt
import math

import pytest

from reelrank.plans.evaluation import ranking_evaluation

OLD, NEW = (dt.datetime(2026, month, 1, 12, tzinfo=dt.timezone.utc) for month in (9, 10))


@pytest.fixture
def tables(spark):
    """Movie 1 scores best for all users and movie 8 worst; movies 7 and 8 are the popular ones."""
    factors = "long, features array<float>"
    users = spark.createDataFrame([(u, [1.0]) for u in (1, 2, 3)], f"user_id {factors}")
    movies = spark.createDataFrame([(m, [-float(m)]) for m in range(1, 9)], f"movie_id {factors}")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, OLD), (1, 1, 4.0, OLD), (9, 8, 1.0, OLD), (8, 8, 1.0, OLD), (9, 7, 2.0, OLD), (9, 6, None, OLD),
         (7, 5, 5.0, NEW)], "user_id long, movie_id long, rating double, rated_at timestamp")
    events = spark.createDataFrame(
        [(1, 1, NEW), (1, 2, NEW), (1, 2, NEW), (1, 8, NEW),  # movie 1 is known
         (2, 99, NEW),  # relevant, but the model does not have it
         (3, 3, OLD), (4, 1, NEW)], "user_id long, movie_id long, started_at timestamp")
    return users, movies, ratings, events


def test_measures_match_the_hand_worked_table(tables):
    got = {r.list_name: tuple(r)[1:] for r in ranking_evaluation(*tables).collect()}
    # User 1 is listed 2 3 4 5 6 by the model, and 8 7 2 3 4 by popularity; user 2 has no hit.
    ideal = 1 + 1 / math.log2(3)
    assert got["model"] == pytest.approx((2, 1, 0.5, 0.25, 1 / ideal / 2))
    assert got["popular"] == pytest.approx((2, 2, 0.5, 0.5, (1 + 1 / 2) / ideal / 2))


def test_without_users_the_means_are_null(tables):
    users, movies, ratings, events = tables
    got = ranking_evaluation(users, movies, ratings, events.limit(0)).collect()
    assert sorted(tuple(r) for r in got) == [(n, 0, 0, None, None, None) for n in ("model", "popular")]
