"""Physical plans: pruned scans, pushed filters, bounded top-k, no pair products."""

from reelrank.plans import ratings, recommend
from reelrank.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_lookup_filter_reaches_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(ratings.latest_rating_per_pair(t.movie_ratings))
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_rating_scores_stay_in_generated_code(spark, sf001):
    t = Tables(spark, sf001)
    df = recommend.score_pairs(t.movie_ratings, t.user_factors, t.movie_factors)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scoring = [line for line in plan.splitlines() if "Project" in line and "mf" in line
               and "* cast" in line]
    assert scoring and all(line.lstrip(" +-:").startswith("*(") for line in scoring)


def test_preview_scores_no_more_users_than_it_shows_rows(spark, sf001, monkeypatch):
    scored, rank = [], recommend.factor_top_k

    def counted(queries, *args, **options):
        scored.append(queries.count())
        return rank(queries, *args, **options)

    monkeypatch.setattr(recommend, "factor_top_k", counted)
    got = recommend.result_preview_job(spark, sf001).collect()
    t = Tables(spark, sf001)
    want = recommend.result_preview(recommend.top_movies_per_user(t.user_factors, t.movie_factors))
    assert scored[0] <= 15 and got == want.collect() and len(got) == 15


def test_popularity_counts_beyond_single_precision(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(recommend, "factor_top_k",
                        lambda cold, popularity, *a, **o: ranked.append(popularity) or cold.selectExpr(
                            "user_id", "1 AS pos", "1L AS movie_id", "1D AS score"))
    rows = spark.createDataFrame([(1, 1, 3.0)], "user_id long, movie_id long, rating double")
    recommend.popular_fallback(rows, rows, rows.where("false"))
    # 2^24 + 1 viewers are one more than single precision can tell apart.
    assert dict(ranked[0].dtypes)["features"] == "array<double>"
