"""The factor top-k operator: exact ties, exclusions, cosine, and all three strategies."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.operators import topk
from reelrank.operators.topk import factor_top_k, top_k_per_group


def _frame(spark, rows, id_col):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows],
                                 f"{id_col} long, features array<float>")


def _brute(q_rows, c_rows, k, metric="dot", exclude_self=False, exclude=None):
    out = []
    for qi, qv in q_rows:
        scored = []
        for ci, cv in c_rows:
            if exclude_self and ci == qi:
                continue
            if exclude and ci in exclude.get(qi, ()):
                continue
            s = float(np.dot(qv, cv))
            if metric == "cosine":
                s = s / np.sqrt(float(np.dot(qv, qv)) * float(np.dot(cv, cv)))
            scored.append((-s, ci))
        scored.sort()
        out += [(qi, p + 1, ci, -ns) for p, (ns, ci) in enumerate(scored[:k])]
    return sorted(out)


def test_ties_go_to_the_smaller_id(spark):
    users = _frame(spark, [(1, [1, 0])], "user_id")
    items = _frame(spark, [(10, [2, 1]), (20, [3, 0.5]), (40, [2, 1])], "movie_id")
    got = factor_top_k(users, items, 2, query_id="user_id", cand_id="movie_id").collect()
    assert [(r.pos, r.movie_id, r.score) for r in got] == [(1, 20, 3.0), (2, 10, 2.0)]


def test_fewer_candidates_than_k(spark):
    users = _frame(spark, [(1, [1, 0]), (2, [0, 1])], "user_id")
    items = _frame(spark, [(7, [1, 1])], "movie_id")
    got = factor_top_k(users, items, 5, query_id="user_id", cand_id="movie_id").collect()
    assert sorted((r.user_id, r.pos, r.movie_id) for r in got) == [(1, 1, 7), (2, 1, 7)]


@pytest.mark.parametrize("budget", [None, 2000, 300])
def test_strategies_agree_with_brute_force(spark, budget):
    rng = np.random.default_rng(7)
    # Values on a 1/8 grid so that exact ties occur.
    q_rows = [(i, list(np.round(rng.normal(size=4) * 8) / 8)) for i in range(40)]
    c_rows = [(100 + i, list(np.round(rng.normal(size=4) * 8) / 8)) for i in range(90)]
    q, c = _frame(spark, q_rows, "user_id"), _frame(spark, c_rows, "movie_id")
    got = factor_top_k(q, c, 5, query_id="user_id", cand_id="movie_id",
                       max_broadcast_bytes=budget).collect()
    assert sorted(tuple(r) for r in got) == _brute(q_rows, c_rows, 5)


@pytest.mark.parametrize("budget", [None, 2000, 300])
def test_cosine_excluding_self(spark, budget):
    rng = np.random.default_rng(3)
    rows = [(i, list(rng.integers(-3, 4, size=3).astype(float))) for i in range(30)]
    rows = [(i, v) for i, v in rows if any(v)]
    df = _frame(spark, rows, "movie_id")
    got = factor_top_k(df, df, 4, query_id="movie_id", cand_id="movie_id", metric="cosine",
                       exclude_self=True, out_names=("movie_id", "pos", "other", "sim"),
                       max_broadcast_bytes=budget).collect()
    want = _brute(rows, rows, 4, metric="cosine", exclude_self=True)
    got = sorted(tuple(r) for r in got)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want])


def test_excluded_candidates_are_skipped(spark):
    q_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    c_rows = [(10, [3.0, 0.0]), (20, [2.0, 2.0]), (30, [0.0, 3.0]), (40, [1.0, 1.0])]
    exclude = {1: [10, 20], 3: [10, 20, 30, 40, 99]}
    q = spark.createDataFrame([(i, v, exclude.get(i)) for i, v in q_rows],
                              "user_id long, features array<float>, rated array<long>")
    c = _frame(spark, c_rows, "movie_id")
    got = factor_top_k(q, c, 2, query_id="user_id", cand_id="movie_id",
                       exclude_col="rated").collect()
    assert sorted(tuple(r) for r in got) == _brute(q_rows, c_rows, 2, exclude=exclude)


def test_two_large_sides_meet_in_tasks(spark, monkeypatch):
    def collected(*_):
        raise AssertionError("a factor table reached the driver")

    monkeypatch.setattr(topk, "collect_factors", collected)
    rng = np.random.default_rng(5)
    # Both sides take more than 1 MB; values on a 1/8 grid make exact ties.
    q_mat = np.round(rng.normal(size=(13_000, 10)) * 8) / 8
    c_mat = np.round(rng.normal(size=(12_500, 10)) * 8) / 8
    q, c = (spark.createDataFrame(pd.DataFrame({name: range(len(mat)), "features": list(mat)}))
            for name, mat in (("user_id", q_mat), ("movie_id", c_mat)))
    got = factor_top_k(q, c, 3, query_id="user_id", cand_id="movie_id",
                       max_broadcast_bytes=1 << 20).toPandas().sort_values(["user_id", "pos"])
    scores = q_mat @ c_mat.T
    want = []
    for row in scores:
        near = np.flatnonzero(row >= np.partition(row, -3)[-3])
        want.append(near[np.lexsort((near, -row[near]))][:3])
    want = np.concatenate(want)
    users = np.repeat(np.arange(len(q_mat)), 3)
    assert got["user_id"].tolist() == users.tolist()
    assert got["movie_id"].tolist() == want.tolist()
    assert got["score"].tolist() == scores[users, want].tolist()


def test_two_large_sides_with_exclusions(spark):
    rng = np.random.default_rng(6)
    q_rows = [(i, (np.round(rng.normal(size=3) * 8) / 8).tolist()) for i in range(30)]
    c_rows = [(i, (np.round(rng.normal(size=3) * 8) / 8).tolist()) for i in range(50)]
    exclude = {i: list(range(i, 50, 2)) for i in range(0, 30, 3)} | {7: list(range(50))}
    q = spark.createDataFrame([(i, v, exclude.get(i)) for i, v in q_rows],
                              "user_id int, features array<float>, rated array<int>")
    got = factor_top_k(q, _frame(spark, c_rows, "movie_id"), 4, query_id="user_id",
                       cand_id="movie_id", exclude_col="rated", max_broadcast_bytes=300).collect()
    assert sorted(tuple(r) for r in got) == _brute(q_rows, c_rows, 4, exclude=exclude)


def test_group_top_k_uses_window_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    top = top_k_per_group(df, ["g"], [F.desc("v")], 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.count() == 21


def test_score_matrix_in_chunks_equals_single_broadcast(spark):
    from reelrank.plans.recommend import score_matrix
    rng = np.random.default_rng(11)
    users = _frame(spark, [(i, list(rng.normal(size=3))) for i in range(15)], "user_id")
    movies = _frame(spark, [(100 + i, list(rng.normal(size=3))) for i in range(25)], "movie_id")
    whole = sorted(score_matrix(users, movies, 0.1).collect())
    spark.conf.set("reelrank.broadcast.maxBytes", "200")
    try:
        chunked = sorted(score_matrix(users, movies, 0.1).collect())
    finally:
        spark.conf.unset("reelrank.broadcast.maxBytes")
    assert whole == chunked and len(whole) > 0


def test_blocks_too_short_for_the_score_are_skipped(spark):
    from reelrank.plans import recommend
    rng = np.random.default_rng(12)
    # Lengths fall off quickly, as those of rarely rated movies do.
    u = rng.normal(size=(1024, 4)) * np.exp(-np.arange(1024) / 200)[:, None]
    m = rng.normal(size=(300, 4)) * np.exp(-np.arange(300) / 60)[:, None]
    user_lengths, movie_lengths = (-np.sort(-np.linalg.norm(x, axis=1)) for x in (u, m))
    blocks = list(recommend.blocks_within_reach(user_lengths, movie_lengths, 2.0))
    assert len(blocks) < 4  # of four blocks of users
    assert sum(256 * near.stop for _, near in blocks) < 1024 * 300 / 4
    assert len(list(recommend.blocks_within_reach(user_lengths, movie_lengths, None))) == 1
    users, movies = _frame(spark, enumerate(u), "user_id"), _frame(spark, enumerate(m), "movie_id")
    got = {(r.user_id, r.movie_id) for r in recommend.score_matrix(users, movies, 2.0).collect()}
    u, m = u.astype(np.float32).astype(float), m.astype(np.float32).astype(float)
    assert got == set(zip(*(x.tolist() for x in np.nonzero(u @ m.T >= 2.0)))) and got


def test_partial_merge_with_coalesced_candidates(spark, monkeypatch):
    from reelrank.operators import topk
    rng = np.random.default_rng(9)
    q_rows = [(i, list(rng.normal(size=3))) for i in range(6)]
    c_rows = [(50 + i, list(rng.normal(size=3))) for i in range(200)]
    q = _frame(spark, q_rows, "user_id")
    c = _frame(spark, c_rows, "movie_id").repartition(12)
    monkeypatch.setattr(topk, "PARTIAL_ROWS_BUDGET", 40)
    got = factor_top_k(q, c, 3, query_id="user_id", cand_id="movie_id",
                       max_broadcast_bytes=600).collect()
    want = _brute(q_rows, c_rows, 3)
    got = sorted(tuple(r) for r in got)
    assert [g[:3] for g in got] == [w[:3] for w in want]


def test_memory_stays_bounded_with_many_broadcast_queries():
    rng = np.random.default_rng(3)
    queries, found = rng.integers(-9, 9, (60_000, 2)).astype(float), rng.integers(-9, 9, (2_000, 2))
    batch = pa.record_batch([pa.array(range(2_000)), pa.array(found.astype(float).tolist())],
                            names=["c", "features"])
    run = topk._query_kernel(np.arange(60_000), queries, 2, "dot", False, "c", ("q", "pos", "c", "s"))
    tracemalloc.start()
    out = next(run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000_000  # all scores at once take three times that
    scores = queries[:50] @ found.T
    want = [int(c) for row in scores for c in np.lexsort((np.arange(2_000), -row))[:2]]
    assert out.column(2).to_pylist()[:100] == want


def test_no_candidates_give_no_rows(spark):
    queries = spark.createDataFrame([(1, [1.0, 2.0])], "q long, features array<float>")
    none = spark.createDataFrame([], "c long, features array<float>")
    assert topk.factor_top_k(queries, none, 3, query_id="q", cand_id="c").count() == 0


def test_many_queries_of_one_partition_are_scored_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(topk, "SCORES_PER_TASK", 5000)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (200, 4)) + 0.5
    # Made-up factors; every fifth vector repeats the one before, so that similarities tie.
    vectors[1::5] = vectors[::5]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, features array<double>").coalesce(1)
    got = topk.factor_top_k(df, df, 3, query_id="id", cand_id="id", metric="cosine", exclude_self=True,
                            out_names=("id", "pos", "other", "score"))
    assert got.rdd.getNumPartitions() == 8
    scores = (vectors @ vectors.T) / np.sqrt(np.outer((vectors ** 2).sum(1), (vectors ** 2).sum(1)))
    np.fill_diagonal(scores, -np.inf)
    best = [(i, p, int(j)) for i, row in enumerate(scores) for p, j in enumerate(np.lexsort((np.arange(200), -row))[:3], 1)]
    assert sorted((r.id, r.pos, r.other) for r in got.collect()) == best
