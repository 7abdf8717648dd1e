"""The command-line runner finds jobs by name and writes their results."""

import pytest

from reelrank import cli


def test_every_job_name_resolves():
    assert cli.find_job("movie_rating_stats").__name__ == "movie_rating_stats_job"
    assert cli.find_job("incremental_history_upsert").__name__ == "incremental_history_upsert_job"
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_runner_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "stats")
    cli.main(["movie_rating_stats", "--data", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == \
        cli.find_job("movie_rating_stats")(spark, sf0001).count()
