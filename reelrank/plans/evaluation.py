"""How well recommended lists foresee what people go on to watch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.topk import factor_top_k
from reelrank.sources.tables import Tables

CUTOFF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
TOP_K = 5


def popular_unknown(users: DataFrame, ranking: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(user_id, pos, movie_id)``: the first k movies of one shared ranking that each user does not know.

    ``users`` has ``user_id`` and ``known``, an array of movie ids; ``ranking`` has ``movie_id`` and
    ``rank`` from 1.  With n known movies the list ends within the first n + k ranks, so a user
    never meets the whole catalog.
    """
    ranks = (users.select("user_id", F.explode("known").alias("movie_id")).join(ranking, "movie_id")
             .groupBy("user_id").agg(F.collect_set("rank").alias("taken")))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + k), "taken"), 1, k)
    listed = (users.select("user_id").join(ranks, "user_id", "left")
              .withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
              .select("user_id", F.posexplode(free).alias("at", "rank")))
    return listed.join(ranking, "rank").select("user_id", (F.col("at") + 1).alias("pos"), "movie_id")


def popularity_ranking(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(movie_id, rank)`` of the given movies by distinct raters, unrated ones last, ties to the smaller id.

    The ranking has one row per movie of the catalog, which does not grow with the ratings.
    """
    raters = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
              .agg(F.count_distinct("user_id").alias("n")))
    order = Window.orderBy(F.desc(F.coalesce("n", F.lit(0))), "movie_id")
    return (movies.select("movie_id").join(raters, "movie_id", "left")
            .select("movie_id", F.row_number().over(order).alias("rank")))


def ranking_measures(lists: DataFrame, relevant: DataFrame, names: list[str], k: int = TOP_K) -> DataFrame:
    """Hits, hit rate, recall and nDCG of ``lists (list_name, user_id, pos, movie_id)``, one row per name.

    Every user of ``relevant (user_id, movie_id)`` counts for every list, also without a hit.
    """
    gain = lambda pos: 1 / F.log2(pos + 1)
    users = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    hits = (lists.join(relevant, ["user_id", "movie_id"]).groupBy("list_name", "user_id")
            .agg(F.count("*").alias("hits"), F.sum(gain(F.col("pos"))).alias("dcg")))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_relevant").cast("int"))), F.lit(0.0),
                       lambda total, pos: total + gain(pos))
    found, score = F.coalesce("hits", F.lit(0)), F.coalesce("dcg", F.lit(0.0))
    named = users.select("*", F.explode(F.array(*map(F.lit, names))).alias("list_name"))
    rows = (named.join(hits, ["list_name", "user_id"], "left").groupBy("list_name")
            .agg(F.count("*").alias("n_users"), F.sum(found).alias("n_hits"),
                 F.avg((found > 0).cast("double")).alias("hit_rate"),
                 F.avg(found / F.col("n_relevant")).alias("recall"), F.avg(score / best).alias("ndcg")))
    every = lists.sparkSession.createDataFrame([(n,) for n in names], "list_name string")
    return every.join(rows, "list_name", "left").select(
        "list_name", F.coalesce("n_users", F.lit(0)).alias("n_users"),
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"), "hit_rate", "recall", "ndcg")


def ranking_evaluation(user_factors: DataFrame, movie_factors: DataFrame, ratings: DataFrame, events: DataFrame,
                       cutoff: dt.datetime = CUTOFF, k: int = TOP_K) -> DataFrame:
    """The model's lists and plain popularity, both made from the past, against what was watched later.

    Movies that a user rated before ``cutoff`` are known and neither listed nor relevant.  Only the
    model's users who watched something new after it are scored.
    """
    past = ratings.where(F.col("rated_at") < F.lit(cutoff))
    rated = past.select("user_id", "movie_id").distinct()
    relevant = (events.where(F.col("started_at") >= F.lit(cutoff)).select("user_id", "movie_id").distinct()
                .join(rated, ["user_id", "movie_id"], "left_anti")
                .join(user_factors.select("user_id"), "user_id", "left_semi"))
    known = rated.groupBy("user_id").agg(F.collect_list("movie_id").alias("known"))
    users = (user_factors.join(relevant.select("user_id").distinct(), "user_id", "left_semi")
             .join(known, "user_id", "left"))
    model = factor_top_k(users, movie_factors, k, query_id="user_id", cand_id="movie_id", exclude_col="known",
                         out_names=("user_id", "pos", "movie_id", "score"))
    popular = popular_unknown(users, popularity_ranking(past, movie_factors), k)
    lists = (model.select(F.lit("model").alias("list_name"), "user_id", "pos", "movie_id")
             .unionByName(popular.withColumn("list_name", F.lit("popular"))))
    return ranking_measures(lists, relevant, ["model", "popular"], k)


def recommendation_ranking_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ranking_evaluation(t.user_factors, t.movie_factors, t.movie_ratings, t.watch_events)


RECOMMENDATION_RANKING_EVALUATION_SQL = """
WITH past AS (SELECT * FROM movie_ratings WHERE rated_at < TIMESTAMP '2026-10-01 00:00:00'),
relevant AS (
  SELECT DISTINCT user_id, movie_id FROM watch_events e
  WHERE started_at >= TIMESTAMP '2026-10-01 00:00:00' AND user_id IN (SELECT user_id FROM user_factors)
    AND NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = e.user_id AND p.movie_id = e.movie_id)),
users AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id),
raters AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM past WHERE rating IS NOT NULL GROUP BY movie_id),
scored AS (
  SELECT u.user_id, m.movie_id, coalesce(r.n, 0) AS popular,
         list_dot_product(f.features::DOUBLE[], m.features::DOUBLE[]) AS model
  FROM users u JOIN user_factors f USING (user_id), movie_factors m LEFT JOIN raters r ON r.movie_id = m.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.user_id = u.user_id AND p.movie_id = m.movie_id)),
lists AS (
  SELECT 'model' AS list_name, user_id, movie_id,
         row_number() OVER (PARTITION BY user_id ORDER BY model DESC, movie_id) AS pos FROM scored
  UNION ALL
  SELECT 'popular', user_id, movie_id,
         row_number() OVER (PARTITION BY user_id ORDER BY popular DESC, movie_id) FROM scored),
hits AS (SELECT list_name, user_id, count(*) AS hits, sum(1 / log2(pos + 1)) AS dcg
         FROM lists JOIN relevant USING (user_id, movie_id) WHERE pos <= 5 GROUP BY 1, 2),
per_user AS (
  SELECT n.list_name, coalesce(h.hits, 0) AS hits, u.n_relevant, coalesce(h.dcg, 0)
         / list_sum(list_transform(range(1, least(5, n_relevant) + 1), lambda p: 1 / log2(p + 1))) AS ndcg
  FROM users u CROSS JOIN (VALUES ('model'), ('popular')) n(list_name)
  LEFT JOIN hits h ON h.user_id = u.user_id AND h.list_name = n.list_name)
SELECT n.list_name, count(p.hits) AS n_users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
       avg(CAST(hits > 0 AS INTEGER)) AS hit_rate, avg(hits / n_relevant) AS recall, avg(ndcg) AS ndcg
FROM (VALUES ('model'), ('popular')) n(list_name) LEFT JOIN per_user p USING (list_name)
GROUP BY n.list_name
"""
