"""Days, months and epoch times are UTC whatever the session time zone is."""

import pytest

from reelrank.plans import ratings
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (ratings.monthly_rating_counts_job, ratings.MONTHLY_RATING_COUNTS_SQL),
])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
