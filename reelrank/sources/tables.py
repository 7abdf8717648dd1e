"""Typed access to the platform's Parquet tables.

Each table is read with the column list below, so Catalyst prunes every other
column at the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the tables the jobs read.
TABLE_COLUMNS = {
    "movies": ["movie_id", "title", "genres"],
    "movie_lines": ["file_name", "line_no", "line"],
    "rating_lines": ["file_name", "line_no", "line"],
    "movie_ratings": ["user_id", "movie_id", "rating", "rated_at", "loaded_at"],
    "watch_events": ["event_id", "user_id", "movie_id", "started_at", "received_at",
                     "seconds_watched", "device"],
    "user_factors": ["user_id", "features"],
    "movie_factors": ["movie_id", "features"],
    "tags": ["user_id", "movie_id", "tag", "tagged_at"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` by name, with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
