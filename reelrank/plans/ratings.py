"""Rating reports: data quality, de-duplication, current ratings and activity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import is_half_star, utc_month
from reelrank.sources.tables import Tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
# A row is late when it reached the platform more than this long after it was rated.
LATE_AFTER_SECONDS = 2 * 86400
# Fewest distinct raters a movie needs to enter the best-rated list.
MIN_RATERS = 50
# A month whose mix of rating values moved further than this from the month before raises an alert.
SCALE_CHANGE_ALERT = 0.1


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct movie ids of the catalog, the small side of every catalog lookup."""
    return movies.select("movie_id").distinct()


def ratings_quality_report(ratings: DataFrame, movies: DataFrame, *by: str) -> DataFrame:
    """One row per data-quality check with the number of rows it flags, for each group of ``by``."""
    known = catalog_ids(movies).withColumn("known", F.lit(True))
    late = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) > LATE_AFTER_SECONDS * 1_000_000
    totals = (ratings.join(known, "movie_id", "left").groupBy(*by)
              .agg(F.count("*").alias("rows"),
                   F.count_if(F.col("rating").isNull()).alias("null_rating"),
                   F.count_if(F.col("rating").isNotNull() & ~is_half_star("rating"))
                    .alias("invalid_rating"),
                   F.count_distinct(F.struct(*RATING_COLUMNS)).alias("distinct_rows"),
                   F.count_distinct("user_id", "movie_id").alias("distinct_pairs"),
                   F.count_if(F.col("known").isNull()).alias("unknown_movie"),
                   F.count_if(late).alias("late_rows")))
    checks = [("rows", F.col("rows")),
              ("null_rating", F.col("null_rating")),
              ("invalid_rating", F.col("invalid_rating")),
              ("repeated_rows", F.col("rows") - F.col("distinct_rows")),
              ("repeated_pairs", F.col("rows") - F.col("distinct_pairs")),
              ("unknown_movie", F.col("unknown_movie")),
              ("late_rows", F.col("late_rows"))]
    return totals.select(*by, F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("n"))
        for name, value in checks])).alias("c")).select(*by, "c.check", "c.n")


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with rows delivered twice collapsed; re-ratings stay."""
    return ratings.select(*RATING_COLUMNS).distinct()


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): latest rated_at, then latest loaded_at, then largest rating.

    A plain aggregation of a struct maximum, so it combines map-side and a busy
    user or movie never has to be sorted in one task.
    """
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "loaded_at", "rating")).alias("best"))
            .select("user_id", "movie_id", "best.rating", "best.rated_at", "best.loaded_at"))


def ratings_unknown_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of movies missing from the catalog, per movie."""
    return (ratings.join(catalog_ids(movies), "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.max("rated_at").alias("last_rated_at")))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: count, distinct raters, mean, min and max of its non-null ratings."""
    rated = F.col("rating").isNotNull()
    return (ratings.groupBy("movie_id")
            .agg(F.count("rating").alias("n_ratings"),
                 F.count_distinct(F.when(rated, F.col("user_id"))).alias("n_users"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating and first and last rating time."""
    return (ratings.groupBy("user_id")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("movie_id").alias("n_movies"),
                 F.avg("rating").alias("mean_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20,
                     min_raters: int = MIN_RATERS) -> DataFrame:
    """The n catalog movies with the best mean in-range rating among those with enough raters."""
    order = [F.desc("mean_rating"), F.desc("n_users"), F.asc("movie_id")]
    stats = (ratings.where(F.col("rating").between(0.5, 5.0))
             .join(catalog_ids(movies), "movie_id", "left_semi")
             .groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("n_users"),
                  F.avg("rating").alias("mean_rating"))
             .where(F.col("n_users") >= min_raters))
    best = stats.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("pos"),
                       "movie_id", "n_users", "mean_rating")


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """How often each rating value occurs, null included, and its share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n"))
    # The aggregate has one row per distinct value, so the total is a window over a tiny frame.
    return counts.select("rating", "n", (F.col("n") / F.sum("n").over(Window.partitionBy()))
                         .alias("share"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows, users and movies per UTC calendar month of rated_at."""
    return (ratings.groupBy(utc_month("rated_at").alias("month"))
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies")))


def rating_values_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rated_at and rating value (null included): rows and share of the month.

    A change in which values occur (a new scale, a burst of invalid values)
    shows up as a shift of the monthly shares.
    """
    month = utc_month("rated_at").alias("month")
    counts = ratings.groupBy(month, "rating").agg(F.count("*").alias("n"))
    return counts.select("month", "rating", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("month")))
                         .alias("share"))


def rating_scale_changes(ratings: DataFrame) -> DataFrame:
    """Per month: how far its mix of rating values moved from the previous month's.

    The distance is the total variation between the two months' shares of each
    value (null included): half the sum of absolute share differences, 0 when
    the mix is unchanged and 1 when no value is shared.  The first month has no
    previous month and no row.
    """
    shares = rating_values_by_month(ratings).select("month", "rating", "share")
    # One row per month with data: a small frame, so ordering it in one window is cheap.
    months = shares.select("month").distinct()
    chain = months.select(F.col("month").alias("previous_month"),
                          F.lead("month").over(Window.orderBy("month")).alias("month")) \
        .where(F.col("month").isNotNull())
    before = (shares.withColumnRenamed("month", "previous_month")
              .join(chain, "previous_month")
              .select(F.col("month").alias("m0"), F.col("previous_month").alias("p0"),
                      F.col("rating").alias("r0"), F.col("share").alias("s0")))
    now = (shares.join(chain, "month")
           .select(F.col("month").alias("m1"), F.col("previous_month").alias("p1"),
                   F.col("rating").alias("r1"), F.col("share").alias("s1")))
    both = now.join(before, (F.col("m1") == F.col("m0")) & F.col("r1").eqNullSafe(F.col("r0")),
                    "full")
    diff = F.abs(F.coalesce("s1", F.lit(0.0)) - F.coalesce("s0", F.lit(0.0)))
    return (both.select(F.coalesce("m1", "m0").alias("month"),
                        F.coalesce("p1", "p0").alias("previous_month"), diff.alias("d"))
            .groupBy("month", "previous_month").agg((F.sum("d") / 2).alias("distance")))


def sharp_scale_changes(ratings: DataFrame, threshold: float) -> DataFrame:
    """(month, distance) of the months whose mix of rating values moved by more than ``threshold``."""
    return (rating_scale_changes(ratings).where(F.round("distance", 9) > threshold)
            .select("month", "distance"))


def rating_scale_alerts(ratings: DataFrame, movies: DataFrame,
                        threshold: float = SCALE_CHANGE_ALERT) -> DataFrame:
    """The months with a sharp change of the rating scale, each with its data-quality checks."""
    alerts = sharp_scale_changes(ratings, threshold)
    rows = ratings.withColumn("month", utc_month("rated_at"))
    rows = rows.join(alerts.select("month"), "month", "left_semi")
    return (ratings_quality_report(rows, movies, "month").join(alerts, "month")
            .select("month", "distance", "check", "n"))


def rating_scale_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_scale_alerts(t.movie_ratings, t.movies)


def ratings_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings_quality_report(t.movie_ratings, t.movies)


def distinct_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_ratings(Tables(spark, data_dir).movie_ratings)


def latest_rating_per_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rating_per_pair(Tables(spark, data_dir).movie_ratings)


def ratings_unknown_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings_unknown_movies(t.movie_ratings, t.movies)


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(Tables(spark, data_dir).movie_ratings)


def user_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_stats(Tables(spark, data_dir).movie_ratings)


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_rated_movies(t.movie_ratings, t.movies)


def rating_value_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_value_histogram(Tables(spark, data_dir).movie_ratings)


def rating_values_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_values_by_month(Tables(spark, data_dir).movie_ratings)


def rating_scale_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_scale_changes(Tables(spark, data_dir).movie_ratings)


def monthly_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rating_counts(Tables(spark, data_dir).movie_ratings)


_HALF_STAR = "rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)"

RATINGS_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT ({_HALF_STAR})) AS invalid_rating,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)) AS repeated_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings))
           AS repeated_pairs,
         count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
         count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 172800000000) AS late_rows
  FROM movie_ratings)
SELECT 'rows' AS "check", rows AS n FROM t UNION ALL
SELECT 'null_rating', null_rating FROM t UNION ALL
SELECT 'invalid_rating', invalid_rating FROM t UNION ALL
SELECT 'repeated_rows', repeated_rows FROM t UNION ALL
SELECT 'repeated_pairs', repeated_pairs FROM t UNION ALL
SELECT 'unknown_movie', unknown_movie FROM t UNION ALL
SELECT 'late_rows', late_rows FROM t
"""

DISTINCT_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM movie_ratings
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
  FROM movie_ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""

RATINGS_UNKNOWN_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       max(rated_at) AS last_rated_at
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS n_ratings,
       count(DISTINCT user_id) FILTER (WHERE rating IS NOT NULL) AS n_users,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM movie_ratings GROUP BY user_id
"""

TOP_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_users DESC, movie_id) AS INTEGER) AS pos,
       movie_id, n_users, mean_rating
FROM (SELECT movie_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
      FROM movie_ratings
      WHERE rating BETWEEN 0.5 AND 5.0 AND movie_id IN (SELECT movie_id FROM movies)
      GROUP BY movie_id HAVING count(DISTINCT user_id) >= 50)
ORDER BY pos LIMIT 20
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM movie_ratings GROUP BY rating
"""

RATING_VALUES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, rating,
       count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE)) AS share
FROM movie_ratings GROUP BY 1, 2
"""

RATING_SCALE_CHANGES_SQL = f"""
WITH s AS ({RATING_VALUES_BY_MONTH_SQL}),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous_month
      FROM (SELECT DISTINCT month FROM s)),
cur AS (SELECT m.month, m.previous_month, s.rating, s.share
        FROM s JOIN m ON s.month = m.month WHERE m.previous_month IS NOT NULL),
prev AS (SELECT m.month, m.previous_month, s.rating, s.share
         FROM s JOIN m ON s.month = m.previous_month)
SELECT coalesce(cur.month, prev.month) AS month,
       coalesce(cur.previous_month, prev.previous_month) AS previous_month,
       sum(abs(coalesce(cur.share, 0) - coalesce(prev.share, 0))) / 2 AS distance
FROM cur FULL JOIN prev ON cur.month = prev.month AND cur.rating IS NOT DISTINCT FROM prev.rating
GROUP BY 1, 2
"""

RATING_SCALE_ALERTS_SQL = f"""
WITH a AS (SELECT month, distance FROM ({RATING_SCALE_CHANGES_SQL}) WHERE round(distance, 9) > 0.1),
t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS rows,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE rating IS NOT NULL AND NOT ({_HALF_STAR})) AS invalid_rating,
         count(*) - count(DISTINCT {{'u': user_id, 'm': movie_id, 'r': rating, 'a': rated_at,
                                    'l': loaded_at}}) AS repeated_rows,
         count(*) - count(DISTINCT {{'u': user_id, 'm': movie_id}}) AS repeated_pairs,
         count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
         count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 172800000000) AS late_rows
  FROM movie_ratings GROUP BY 1)
SELECT month, distance, "check", n FROM a JOIN (
  UNPIVOT t ON rows, null_rating, invalid_rating, repeated_rows, repeated_pairs, unknown_movie,
               late_rows INTO NAME "check" VALUE n) USING (month)
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM movie_ratings GROUP BY 1
"""


# Accuracy of the quantile sketch: rank error at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def approx_median_rating_per_movie(ratings: DataFrame,
                                   accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact rating count and a median from a mergeable quantile sketch, per movie."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"),
                 F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


def approx_median_rating_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_rating_per_movie(Tables(spark, data_dir).movie_ratings)
