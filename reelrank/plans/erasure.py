"""Removes users from every stored table, so that no later refresh brings them back."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import releases

# Tables that hold data of users: typed rows, raw lines and the model's factors.
USER_TABLES = ("movie_ratings", "rating_lines", "watch_events", "tags", "user_factors")
# The number a raw rating line starts with; malformed lines may have nothing else to go by.
LEADING_ID = r"(?U)^\s*[+-]?([0-9]+)"


def owner(table: DataFrame) -> Column:
    """The user a row belongs to, or null: its ``user_id``, or the number its raw line starts with."""
    if "user_id" in table.columns:
        return F.col("user_id").cast("long")
    digits = F.regexp_extract("line", LEADING_ID, 1)
    return F.when(digits != "", digits.try_cast("long"))


def without_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """``table`` without the rows of ``users (user_id)``; rows that belong to nobody stay."""
    gone = users.select(F.col("user_id").cast("long").alias("_erased")).where("_erased IS NOT NULL").distinct()
    return table.join(gone, owner(table) == F.col("_erased"), "left_anti")


def erase_users(spark: SparkSession, store: str, users: DataFrame) -> DataFrame:
    """Write every table of a store anew without the given users, and switch to the new tables together.

    Returns ``(table_name, n_removed, n_kept)``.  Each table is read back and searched for the users
    before the release that names the new folders is published; until then readers see the old
    tables.  Erasing the same users again removes nothing.  ``releases.superseded`` lists the old
    folders, which still hold the users until they are deleted.
    """
    run, paths, counts = uuid.uuid4().hex[:12], {}, []
    for name, path in sorted(releases.current(spark, store).items()):
        table = spark.read.parquet(path)
        paths[name] = f"{store}/tables/{name}-{run}"
        without_users(table, users).write.parquet(paths[name])
        written = spark.read.schema(table.schema).parquet(paths[name])
        left = written.join(users.select(F.col("user_id").cast("long").alias("_erased")),
                            owner(written) == F.col("_erased"), "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{name} still holds erased users; the old tables stay in use")
        kept = written.count()
        counts.append((name, table.count() - kept, kept))
    releases.publish(spark, store, paths)
    return spark.createDataFrame(counts, "table_name string, n_removed long, n_kept long")
