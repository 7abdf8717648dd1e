"""Replaces the saved model only by one that predicts recent ratings better."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import dot, is_half_star
from reelrank.functions.vectors import factor_rank
from reelrank.operators.als import train_als
from reelrank.plans.modeling import HOLDOUT_SPLIT
from reelrank.session import scratch_path
from reelrank.sources import releases
from reelrank.sources.models import load_factor_tables, model_factors, save_factor_tables, save_model
from reelrank.sources.tables import Tables

MODEL = "model"  # its name in a store of releases


def compare_models(test: DataFrame, saved: tuple[DataFrame, DataFrame],
                   new: tuple[DataFrame, DataFrame]) -> tuple[int, float | None, float | None]:
    """The rows of ``test`` whose user and movie both models know, and each model's error on them.

    The error is the root mean squared difference from the dot product of the factors.
    """
    rows, errors = test, []
    for name, (users, movies) in (("saved", saved), ("new", new)):
        rows = (rows.join(users.select("user_id", F.col("features").alias(f"{name}_user")), "user_id")
                .join(movies.select("movie_id", F.col("features").alias(f"{name}_movie")), "movie_id"))
        error = F.col("rating") - dot(f"{name}_user", f"{name}_movie", factor_rank(movies))
        errors.append(F.sqrt(F.avg(error * error)).alias(name))
    found = rows.agg(F.count("*").alias("n"), *errors).first()
    return found["n"], found["saved"], found["new"]


def promote_better_model(ratings: DataFrame, store: str, split: dt.datetime = HOLDOUT_SPLIT, **params) -> DataFrame:
    """Train on ratings before ``split``; if later ones are predicted better than by the saved model, replace it.

    Returns one row ``(n_train, n_test, rmse_saved, rmse_new, promoted)``.  Only valid half-star
    ratings are used.  A promoted model is trained anew on all of them and saved to its own folder,
    and the store's pointer then moves to it in one step; otherwise the saved folder and the pointer
    are not touched.  Without test rows, or without ratings to train on, nothing is promoted.
    """
    spark = ratings.sparkSession
    valid = ratings.where(is_half_star("rating")).select("user_id", "movie_id", "rating", "rated_at")
    past, n_test, errors = valid.where(F.col("rated_at") < F.lit(split)), 0, (None, None)
    n_train = past.count()
    if n_train:
        saved = load_factor_tables(spark, releases.current(spark, store)[MODEL])
        new = model_factors(train_als(past, n_rows=n_train, **params))
        n_test, *errors = compare_models(valid.where(F.col("rated_at") >= F.lit(split)), saved, new)
    promoted = n_test > 0 and errors[1] < errors[0]
    if promoted:
        path = f"{store}/models/{uuid.uuid4().hex[:12]}"
        save_model(train_als(valid, **params), path)
        releases.publish(spark, store, {MODEL: path})
    return spark.createDataFrame([(n_train, n_test, *errors, promoted)],
                                 "n_train long, n_test long, rmse_saved double, rmse_new double, promoted boolean")


def promote_better_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold a new model against the one in the tables of factors."""
    t, store = Tables(spark, data_dir), scratch_path(spark, "model-store")
    save_factor_tables(t.user_factors, t.movie_factors, f"{store}/models/first")
    releases.publish(spark, store, {MODEL: f"{store}/models/first"})
    return promote_better_model(t.movie_ratings, store)
