"""Recommendations and audiences from a factor model.

The score of a user and a movie is the dot product of their factor vectors.
Every ranking here goes through ``factor_top_k``: the smaller factor table is
broadcast after a size check and the other side is scored in Arrow batches,
so the user x movie product is never shuffled or stored, only the k best per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import dot, fold_title, norm_sq, title_key
from reelrank.functions.vectors import factor_rank
from reelrank.operators.topk import (SCORE_CELLS_PER_STEP, broadcast_budget, collect_factors,
                                     factor_matrix, factor_side_stats, factor_top_k, preview)
from reelrank.plans.catalog import MOVIE_GENRES_CTE, movie_genres
from reelrank.session import scratch_path
from reelrank.sources.files import write_csv, write_parquet
from reelrank.sources.lines import as_text_export
from reelrank.sources.tables import Tables

TOP_K = 5
PREVIEW_ROWS = 15
USERS_PER_BLOCK = 256  # users of similar vector length that share one bound on their scores


def top_movies_per_user(user_factors: DataFrame, movie_factors: DataFrame,
                        k: int = TOP_K) -> DataFrame:
    """(user_id, pos, movie_id, score): each user's k best movies, ties to the smaller id."""
    return factor_top_k(user_factors, movie_factors, k, query_id="user_id", cand_id="movie_id",
                        out_names=("user_id", "pos", "movie_id", "score"))


def flatten_recommendations(nested: DataFrame, key: str, item: str,
                            list_col: str = "recommendations") -> DataFrame:
    """One row per entry of nested (item, rating) lists, with pos counted from 1."""
    return (nested.select(F.col(key).cast("long").alias(key),
                          F.posexplode(list_col).alias("p", "r"))
            .select(key, (F.col("p") + 1).alias("pos"), F.col("r." + item).cast("long").alias(item),
                    F.col("r.rating").cast("double").alias("score")))


def model_top_movies(model, k: int = TOP_K) -> DataFrame:
    """Top k per user by ``ALSModel.recommendForAllUsers``; equal scores come in no fixed order.

    The library call plans a blocked cross product of the factor tables; the
    broadcast kernel of ``top_movies_per_user`` gives the same lists without it.
    """
    return flatten_recommendations(model.recommendForAllUsers(k), model.getUserCol(),
                                   model.getItemCol())


def top_users_per_movie(user_factors: DataFrame, movie_factors: DataFrame,
                        k: int = TOP_K) -> DataFrame:
    """(movie_id, pos, user_id, score): each movie's k likeliest users, ties to the smaller id."""
    return factor_top_k(movie_factors, user_factors, k, query_id="movie_id", cand_id="user_id",
                        out_names=("movie_id", "pos", "user_id", "score"))


def result_export(recs: DataFrame) -> DataFrame:
    """The legacy ``result`` export: userId and movieId as text, one row per recommendation."""
    return as_text_export(recs, {"userId": "user_id", "movieId": "movie_id"})


def result_preview(recs: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n recommendation rows in (user_id, pos) order."""
    return preview(recs, n, ["user_id", "pos"]).select("user_id", "pos", "movie_id")


def recommendation_coverage(recs: DataFrame) -> DataFrame:
    """Per recommended movie: in how many lists it appears and how often first."""
    return (recs.groupBy("movie_id")
            .agg(F.count("*").alias("n_users"),
                 F.count_if(F.col("pos") == 1).alias("n_first")))


def titled(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendations joined to every catalog row of their movie; uncatalogued ones drop out."""
    return (recs.join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "pos", "movie_id", "title", "score"))


def recommendation_diversity(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user: how many movies were recommended and how many distinct genres they span.

    Genres are those of the catalog (``catalog.movie_genres``); recommended
    movies missing from the catalog count as recommended but add no genre.
    """
    genres = recs.select("user_id", "movie_id").join(movie_genres(movies), "movie_id")
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n_recommended"))
    spans = genres.groupBy("user_id").agg(F.count_distinct("genre").alias("n_genres"))
    return (per_user.join(spans, "user_id", "left")
            .select("user_id", "n_recommended",
                    F.coalesce("n_genres", F.lit(0)).alias("n_genres")))


def recommended_titles_for_user(user_factors: DataFrame, movie_factors: DataFrame,
                                movies: DataFrame, users: DataFrame | list[int]) -> DataFrame:
    """The titled top-5 of the given users (ids, or a frame of user_id); unknown users get none.

    The filter runs before scoring, so only the requested users are scored.
    """
    if isinstance(users, DataFrame):
        chosen = user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    else:
        chosen = user_factors.where(F.col("user_id").isin([int(u) for u in users]))
    return titled(top_movies_per_user(chosen, movie_factors), movies) \
        .select("pos", "movie_id", "title", "score")


def audience_for_title(user_factors: DataFrame, movie_factors: DataFrame, movies: DataFrame,
                       title: str | DataFrame, k: int = TOP_K) -> DataFrame:
    """The k likeliest users of every movie whose title matches (trim, NFC, case-fold).

    ``title`` is a text, or a one-column frame of already folded keys.
    """
    keyed = movies.where(F.col("title").isNotNull()).select(
        "movie_id", title_key("title").alias("key"))
    if isinstance(title, str):
        matching = keyed.where(F.col("key") == F.lit(fold_title(title)))
    else:
        matching = keyed.join(title.toDF("key"), "key", "left_semi")
    wanted = movie_factors.join(matching.select("movie_id").distinct(), "movie_id", "left_semi")
    return top_users_per_movie(user_factors, wanted, k)


def most_shared_title(movies: DataFrame) -> DataFrame:
    """The title key carried by the most movie ids (ties to the smallest key), as a 1-row frame."""
    keys = (movies.where(F.col("title").isNotNull())
            .select("movie_id", title_key("title").alias("key"))
            .groupBy("key").agg(F.count_distinct("movie_id").alias("n")))
    return keys.orderBy(F.desc("n"), "key").limit(1).select("key")


def recommend_unseen(user_factors: DataFrame, movie_factors: DataFrame, ratings: DataFrame,
                     k: int = TOP_K) -> DataFrame:
    """Each user's k best movies among those without any rating row of theirs.

    A user's rated set has at most one entry per catalog movie, so it travels
    with the user's row into the scoring kernel, which skips those movies.
    """
    rated = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    queries = user_factors.join(rated, "user_id", "left")
    return factor_top_k(queries, movie_factors, k, query_id="user_id", cand_id="movie_id",
                        exclude_col="rated", out_names=("user_id", "pos", "movie_id", "score"))


def _nonzero(factors: DataFrame) -> DataFrame:
    return factors.where(norm_sq("features") > 0)


def similar_movies(movie_factors: DataFrame, k: int = 10) -> DataFrame:
    """Each movie's k most similar other movies by cosine of factor vectors."""
    m = _nonzero(movie_factors)
    return factor_top_k(m, m, k, query_id="movie_id", cand_id="movie_id", metric="cosine",
                        exclude_self=True,
                        out_names=("movie_id", "pos", "other_movie_id", "similarity"))


def similar_users(user_factors: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k most similar other users by cosine of factor vectors."""
    u = _nonzero(user_factors)
    return factor_top_k(u, u, k, query_id="user_id", cand_id="user_id", metric="cosine",
                        exclude_self=True,
                        out_names=("user_id", "pos", "other_user_id", "similarity"))


def score_matrix(user_factors: DataFrame, movie_factors: DataFrame,
                 min_score: float | None = None) -> DataFrame:
    """(user_id, movie_id, score) for every user x movie pair, or those scoring >= min_score.

    The output can be the product of the two tables, so it is only ever
    streamed to storage: the movie side is broadcast after a size check (in hash
    chunks when it exceeds the budget) and each Arrow batch of users expands into
    its block of scores.  With ``min_score``, blocks of vectors too short to
    reach it are skipped.
    """
    spark = user_factors.sparkSession
    n_movies, rank = factor_side_stats(movie_factors)
    n_chunks = max(1, -(-n_movies * (rank * 8 + 8) // broadcast_budget(spark)))
    users = user_factors.select(F.col("user_id").cast("long").alias("user_id"), "features")
    if n_chunks == 1:
        return _score_block(users, movie_factors, min_score)
    chunk = F.pmod(F.xxhash64("movie_id"), F.lit(n_chunks))
    parts = [_score_block(users, movie_factors.where(chunk == c), min_score)
             for c in range(n_chunks)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blocks_within_reach(user_lengths: np.ndarray, movie_lengths: np.ndarray,
                        min_score: float | None) -> Iterator[tuple[slice, slice]]:
    """Blocks of users and movies that hold every pair scoring at least ``min_score``.

    Both sides are sorted by vector length, longest first.  A score is at most the product of the
    two lengths, so each block of users needs only the first movies, up to where even its longest
    user can no longer reach ``min_score``.
    """
    step = max(1, SCORE_CELLS_PER_STEP // max(1, len(movie_lengths)))
    if min_score is not None and min_score > 0:
        step = min(step, USERS_PER_BLOCK)
    for lo in range(0, len(user_lengths), step):
        n = len(movie_lengths)
        if min_score is not None and min_score > 0:
            # The margin covers rounding of lengths and scores.
            bound = user_lengths[lo] * movie_lengths * (1 + 1e-9)
            n = n - int(np.searchsorted(bound[::-1], min_score))
        if n:
            yield slice(lo, lo + step), slice(0, n)


def _score_block(users: DataFrame, movie_factors: DataFrame,
                 min_score: float | None) -> DataFrame:
    spark = users.sparkSession
    movie_ids, mat = collect_factors(movie_factors, "movie_id")
    lengths = np.nan_to_num(np.linalg.norm(mat, axis=1))
    order = np.argsort(-lengths, kind="stable")
    bc = spark.sparkContext.broadcast((movie_ids[order], mat[order], lengths[order]))
    threshold = -np.inf if min_score is None else float(min_score)

    def expand(batches):
        ids, m, movie_lengths = bc.value
        for batch in batches:
            if batch.num_rows == 0 or len(ids) == 0:
                continue
            uids = batch.column("user_id").to_numpy(zero_copy_only=False).astype(np.int64)
            u = factor_matrix(batch.column("features"), batch.num_rows)
            user_lengths = np.nan_to_num(np.linalg.norm(u, axis=1))
            by_length = np.argsort(-user_lengths, kind="stable")
            uids, u, user_lengths = uids[by_length], u[by_length], user_lengths[by_length]
            for some, near in blocks_within_reach(user_lengths, movie_lengths, min_score):
                s = u[some] @ m[near].T
                rows, cols = np.nonzero(s >= threshold)
                if len(rows) == 0:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(uids[some][rows]), pa.array(ids[cols]),
                     pa.array(s[rows, cols])], names=["user_id", "movie_id", "score"])

    return users.mapInArrow(expand, "user_id long, movie_id long, score double")


def score_pairs(ratings: DataFrame, user_factors: DataFrame,
                movie_factors: DataFrame) -> DataFrame:
    """Every rating row whose user and movie have factors, with the model's score."""
    u = user_factors.select("user_id", F.col("features").alias("uf"))
    m = movie_factors.select("movie_id", F.col("features").alias("mf"))
    rank = factor_rank(movie_factors)
    return (ratings.select("user_id", "movie_id", "rating")
            .join(u, "user_id").join(m, "movie_id")
            .select("user_id", "movie_id", "rating", dot("uf", "mf", rank).alias("score")))


def training_rmse(ratings: DataFrame, user_factors: DataFrame,
                  movie_factors: DataFrame) -> DataFrame:
    """Fit of the model on the rated pairs it knows: n, RMSE and the RMSE of the mean."""
    pairs = score_pairs(ratings.where(F.col("rating").isNotNull()), user_factors, movie_factors)
    err = F.col("rating") - F.col("score")
    return pairs.agg(F.count("*").alias("n"),
                     F.sqrt(F.avg(err * err)).alias("rmse"),
                     F.stddev_pop("rating").alias("mean_rmse"))


def cold_start_users(ratings: DataFrame, events: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Users active in ratings or viewing but missing from the model, with their activity."""
    r = ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    w = events.groupBy("user_id").agg(F.count_distinct("event_id").alias("n_watch_events"))
    return (r.join(w, "user_id", "full")
            .join(user_factors.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    F.coalesce("n_watch_events", F.lit(0)).alias("n_watch_events")))


def popular_fallback(ratings: DataFrame, movies: DataFrame, user_factors: DataFrame,
                     k: int = TOP_K) -> DataFrame:
    """For users the model does not know: the k most-rated catalog movies they have not rated.

    Popularity is a one-dimensional score, so the same ranking kernel applies:
    each cold user is a query with weight 1 that skips its rated movies.
    """
    catalog = movies.select("movie_id").distinct()
    raters = (ratings.where(F.col("rating").isNotNull())
              .groupBy("movie_id").agg(F.count_distinct("user_id").alias("n_raters")))
    popularity = (catalog.join(raters, "movie_id", "left")
                  .select("movie_id", F.array(F.coalesce("n_raters", F.lit(0))
                                              .cast("double")).alias("features")))
    rated = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    cold = (rated.join(user_factors.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.array(F.lit(1.0).cast("float")).alias("features"), "rated"))
    ranked = factor_top_k(cold, popularity, k, query_id="user_id", cand_id="movie_id",
                          exclude_col="rated", out_names=("user_id", "pos", "movie_id", "score"))
    return ranked.select("user_id", "pos", "movie_id", F.col("score").cast("bigint")
                         .alias("n_raters"))


# ---- jobs over a data folder -------------------------------------------------------------

def _factors(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.user_factors, t.movie_factors


def recommend_top5_all_users_job(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Top 5 per user, stored as a typed table and as the legacy ``result`` CSV export."""
    users, movies = _factors(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "recommendations")
    write_parquet(top_movies_per_user(users, movies), f"{out_dir}/recommendations",
                  sort_within=["user_id", "pos"])
    recs = spark.read.parquet(f"{out_dir}/recommendations")
    write_csv(result_export(recs), f"{out_dir}/result")
    return recs


def result_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first recommendation rows; only the users they can belong to are scored."""
    users, movies = _factors(spark, data_dir)
    return result_preview(top_movies_per_user(preview(users, PREVIEW_ROWS, ["user_id"]), movies))


def recommendation_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation_coverage(top_movies_per_user(*_factors(spark, data_dir)))


def titled_recommendations_all_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return titled(top_movies_per_user(t.user_factors, t.movie_factors), t.movies)


def recommendation_diversity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recommendation_diversity(top_movies_per_user(t.user_factors, t.movie_factors), t.movies)


def recommended_titles_for_user_job(spark: SparkSession, data_dir: str,
                                    user_id: int | None = None) -> DataFrame:
    """Titled top 5 of one user; by default the smallest user id of the model."""
    t = Tables(spark, data_dir)
    users = t.user_factors.agg(F.min("user_id").alias("user_id")) if user_id is None \
        else [user_id]
    return recommended_titles_for_user(t.user_factors, t.movie_factors, t.movies, users)


def top_users_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_per_movie(*_factors(spark, data_dir))


def audience_for_title_job(spark: SparkSession, data_dir: str,
                           title: str | None = None) -> DataFrame:
    """Audience of a title; by default the title shared by the most movie ids."""
    t = Tables(spark, data_dir)
    wanted = title if title is not None else most_shared_title(t.movies)
    return audience_for_title(t.user_factors, t.movie_factors, t.movies, wanted)


def recommend_unseen_top5_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recommend_unseen(t.user_factors, t.movie_factors, t.movie_ratings)


def similar_movies_by_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(Tables(spark, data_dir).movie_factors)


def similar_users_by_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_users(Tables(spark, data_dir).user_factors)


def rating_matrix_export_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Store the full predicted rating matrix as Parquet and return the stored rows."""
    out_dir = out_dir or scratch_path(spark, "rating-matrix")
    write_parquet(score_matrix(*_factors(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def rating_matrix_above_threshold_job(spark: SparkSession, data_dir: str,
                                      min_score: float = 0.5,
                                      out_dir: str | None = None) -> DataFrame:
    """Store only the pairs scoring at least ``min_score`` and return the stored rows."""
    out_dir = out_dir or scratch_path(spark, "rating-matrix-min")
    users, movies = _factors(spark, data_dir)
    write_parquet(score_matrix(users, movies, min_score), out_dir)
    return spark.read.parquet(out_dir)


def score_rating_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return score_pairs(t.movie_ratings, t.user_factors, t.movie_factors)


def training_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return training_rmse(t.movie_ratings, t.user_factors, t.movie_factors)


def cold_start_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cold_start_users(t.movie_ratings, t.watch_events, t.user_factors)


def cold_start_popular_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return popular_fallback(t.movie_ratings, t.movies, t.user_factors)


_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[]))"

RECOMMEND_TOP5_ALL_USERS_SQL = f"""
SELECT user_id, CAST(pos AS INTEGER) AS pos, movie_id, score FROM (
  SELECT u.user_id, m.movie_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY {_DOT} DESC, m.movie_id) AS pos
  FROM user_factors u, movie_factors m)
WHERE pos <= 5
"""

RESULT_PREVIEW_SQL = f"""
SELECT user_id, pos, movie_id FROM ({RECOMMEND_TOP5_ALL_USERS_SQL})
ORDER BY user_id, pos LIMIT 15
"""

RECOMMENDATION_COVERAGE_SQL = f"""
SELECT movie_id, count(*) AS n_users, count(*) FILTER (WHERE pos = 1) AS n_first
FROM ({RECOMMEND_TOP5_ALL_USERS_SQL}) GROUP BY movie_id
"""

TITLED_RECOMMENDATIONS_ALL_USERS_SQL = f"""
SELECT r.user_id, r.pos, r.movie_id, mv.title, r.score
FROM ({RECOMMEND_TOP5_ALL_USERS_SQL}) r JOIN movies mv ON mv.movie_id = r.movie_id
"""

RECOMMENDED_TITLES_FOR_USER_SQL = f"""
SELECT pos, movie_id, title, score FROM ({TITLED_RECOMMENDATIONS_ALL_USERS_SQL})
WHERE user_id = (SELECT min(user_id) FROM user_factors)
"""

TOP_USERS_PER_MOVIE_SQL = f"""
SELECT movie_id, CAST(pos AS INTEGER) AS pos, user_id, score FROM (
  SELECT m.movie_id, u.user_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY m.movie_id ORDER BY {_DOT} DESC, u.user_id) AS pos
  FROM user_factors u, movie_factors m)
WHERE pos <= 5
"""

RECOMMEND_UNSEEN_TOP5_SQL = f"""
SELECT user_id, CAST(pos AS INTEGER) AS pos, movie_id, score FROM (
  SELECT u.user_id, m.movie_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY {_DOT} DESC, m.movie_id) AS pos
  FROM user_factors u, movie_factors m
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r
                    WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id))
WHERE pos <= 5
"""


def _cosine_sql(table: str, id_col: str, other: str, k: int) -> str:
    a = f"CAST(a.features AS DOUBLE[])"
    b = f"CAST(b.features AS DOUBLE[])"
    sim = (f"list_dot_product({a}, {b}) / sqrt(list_dot_product({a}, {a}) * "
           f"list_dot_product({b}, {b}))")
    return f"""
SELECT {id_col}, CAST(pos AS INTEGER) AS pos, {other}, similarity FROM (
  SELECT a.{id_col} AS {id_col}, b.{id_col} AS {other}, {sim} AS similarity,
         row_number() OVER (PARTITION BY a.{id_col} ORDER BY {sim} DESC, b.{id_col}) AS pos
  FROM {table} a, {table} b
  WHERE a.{id_col} <> b.{id_col}
    AND list_dot_product({a}, {a}) > 0 AND list_dot_product({b}, {b}) > 0)
WHERE pos <= {k}
"""


SIMILAR_MOVIES_BY_FACTORS_SQL = _cosine_sql("movie_factors", "movie_id", "other_movie_id", 10)
SIMILAR_USERS_BY_FACTORS_SQL = _cosine_sql("user_factors", "user_id", "other_user_id", 5)

RATING_MATRIX_EXPORT_SQL = f"""
SELECT u.user_id, m.movie_id, {_DOT} AS score FROM user_factors u, movie_factors m
"""

RATING_MATRIX_ABOVE_THRESHOLD_SQL = f"""
SELECT u.user_id, m.movie_id, {_DOT} AS score FROM user_factors u, movie_factors m
WHERE {_DOT} >= 0.5
"""

SCORE_RATING_PAIRS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, {_DOT} AS score
FROM movie_ratings r JOIN user_factors u ON u.user_id = r.user_id
JOIN movie_factors m ON m.movie_id = r.movie_id
"""

TRAINING_RMSE_SQL = f"""
SELECT count(*) AS n, sqrt(avg(pow(r.rating - {_DOT}, 2))) AS rmse,
       stddev_pop(r.rating) AS mean_rmse
FROM movie_ratings r JOIN user_factors u ON u.user_id = r.user_id
JOIN movie_factors m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
"""

COLD_START_USERS_SQL = """
WITH r AS (SELECT user_id, count(*) AS n_ratings FROM movie_ratings GROUP BY user_id),
     w AS (SELECT user_id, count(DISTINCT event_id) AS n_watch_events FROM watch_events
           GROUP BY user_id)
SELECT coalesce(r.user_id, w.user_id) AS user_id, coalesce(n_ratings, 0) AS n_ratings,
       coalesce(n_watch_events, 0) AS n_watch_events
FROM r FULL JOIN w ON r.user_id = w.user_id
WHERE coalesce(r.user_id, w.user_id) NOT IN (SELECT user_id FROM user_factors)
"""

COLD_START_POPULAR_FALLBACK_SQL = """
WITH pop AS (
  SELECT c.movie_id, count(DISTINCT r.user_id) AS n_raters
  FROM (SELECT DISTINCT movie_id FROM movies) c
  LEFT JOIN movie_ratings r ON r.movie_id = c.movie_id AND r.rating IS NOT NULL
  GROUP BY c.movie_id),
cold AS (SELECT DISTINCT user_id FROM movie_ratings
         WHERE user_id NOT IN (SELECT user_id FROM user_factors))
SELECT user_id, CAST(pos AS INTEGER) AS pos, movie_id, n_raters FROM (
  SELECT c.user_id, p.movie_id, p.n_raters,
         row_number() OVER (PARTITION BY c.user_id ORDER BY p.n_raters DESC, p.movie_id) AS pos
  FROM cold c, pop p
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r
                    WHERE r.user_id = c.user_id AND r.movie_id = p.movie_id))
WHERE pos <= 5
"""

AUDIENCE_FOR_TITLE_SQL = f"""
WITH keyed AS (SELECT movie_id, lower(nfc_normalize(trim(title))) AS key
               FROM movies WHERE title IS NOT NULL),
chosen AS (SELECT key FROM keyed GROUP BY key
           ORDER BY count(DISTINCT movie_id) DESC, key LIMIT 1),
wanted AS (SELECT DISTINCT movie_id FROM keyed WHERE key IN (SELECT key FROM chosen))
SELECT movie_id, CAST(pos AS INTEGER) AS pos, user_id, score FROM (
  SELECT m.movie_id, u.user_id, {_DOT} AS score,
         row_number() OVER (PARTITION BY m.movie_id ORDER BY {_DOT} DESC, u.user_id) AS pos
  FROM user_factors u, movie_factors m WHERE m.movie_id IN (SELECT movie_id FROM wanted))
WHERE pos <= 5
"""

RECOMMENDATION_DIVERSITY_SQL = f"""
WITH {MOVIE_GENRES_CTE},
r AS ({RECOMMEND_TOP5_ALL_USERS_SQL})
SELECT r.user_id, count(DISTINCT r.movie_id) AS n_recommended, count(DISTINCT g.genre) AS n_genres
FROM r LEFT JOIN movie_genres g ON g.movie_id = r.movie_id
GROUP BY r.user_id
"""
