"""Parameterised lookups: known and unknown users, titles typed loosely."""

from pyspark.sql import functions as F

from reelrank.plans import recommend
from reelrank.sources.tables import Tables


def test_known_user_gets_titled_top_five(spark, sf001):
    t = Tables(spark, sf001)
    first = t.user_factors.agg(F.min("user_id")).first()[0]
    got = recommend.recommended_titles_for_user_job(spark, sf001, first).collect()
    assert 0 < len(got) and all(1 <= r.pos <= 5 for r in got)
    assert sorted(tuple(r) for r in got) == sorted(
        tuple(r) for r in recommend.recommended_titles_for_user_job(spark, sf001).collect())


def test_audience_ignores_case_and_surrounding_spaces(spark, sf001):
    t = Tables(spark, sf001)
    shared = (t.movies.where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count_distinct("movie_id").alias("n"))
              .orderBy(F.desc("n"), "title").first().title)
    loose = "  " + shared.upper() + " "
    a = recommend.audience_for_title_job(spark, sf001, shared).collect()
    b = recommend.audience_for_title_job(spark, sf001, loose).collect()
    assert len(a) > 0 and sorted(a) == sorted(b)
    assert recommend.audience_for_title_job(spark, sf001, "no such title (1900)").count() == 0
    movies = {r.movie_id for r in a}
    assert all(len([r for r in a if r.movie_id == m]) <= 5 for m in movies)
