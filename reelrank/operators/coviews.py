"""Scores every unwatched movie of every user by the viewers it shares with what they watched.

A movie with few viewers shares few with any other, so its score has a bound.  Movies are scored in
rounds, the most viewed first, and a user is done once no movie left can be among their k best:

1. The round's movies are cut into blocks of columns.  How many viewers each shares with every movie
   that an open user watched is counted once, from the sets of the users who watched one of the block.
2. A task adds up one block for one group of open users and gives their k best movies of the block.

A set goes only to blocks with a movie that shares a viewer with it.  So the shuffled bytes follow the
viewing and the few movies that can win, not users times movies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.topk import top_k_per_group
from reelrank.session import scratch_path

BLOCK_CELLS = 32 * 1024 * 1024  # counts held by a task, 4 bytes each
TASK_UPDATES = 4_000_000_000  # counts added up by a task
FIRST_MOVIES = 1024  # scored in the first round; each later one takes ``GROWTH`` times as many
GROWTH = 4
COUNTS = "block long, seen int, columns array<smallint>, viewers array<int>"
MAX_WIDTH = 2**15  # columns of a block, numbered by small integers
ROW_STEP = 1024  # rows of a block added at once


def stored(df: DataFrame, name: str, schema: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back, so that it is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def _blocks(batches, columns: list[str]):
    """The rows of a task's batches with their block, which changes rarely."""
    for batch in batches:
        yield from zip(batch.column("block").to_pylist(), *(batch.column(c) for c in columns))


def shared_viewers(units: DataFrame, n_seen: int, width: int, n_blocks: int, groups: int) -> DataFrame:
    """For each movie ``seen`` and block, the block's columns that share viewers with it, and how many.

    ``units (user_id, block, seen, columns)`` has what each user watched, as numbers of both kinds.
    """
    def count(batches):
        def rows(block, counts):
            for first in range(0, n_seen, ROW_STEP):
                part = counts[first:first + ROW_STEP]
                row, column = np.nonzero(part)
                if len(row):
                    found, at = np.unique(row, return_index=True)
                    ends = pa.array(np.append(at, len(row)).astype(np.int32))
                    yield pa.record_batch(
                        [pa.array(np.full(len(found), block)), pa.array((found + first).astype(np.int32)),
                         pa.ListArray.from_arrays(ends, pa.array(column.astype(np.int16))),
                         pa.ListArray.from_arrays(ends, pa.array(part[row, column]))],
                        names=["block", "seen", "columns", "viewers"])

        current, counts = None, None
        for block, seen, columns in _blocks(batches, ["seen", "columns"]):
            if block != current:
                if current is not None:
                    yield from rows(current, counts)
                current, counts = block, np.zeros((n_seen, width), np.int32)
            counts[seen.values.to_numpy()[:, None], columns.values.to_numpy()[None, :]] += 1
        if current is not None:
            yield from rows(current, counts)

    counted = (units.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
               .repartition(n_blocks * groups, "block", "part").sortWithinPartitions("block", "part")
               .select("block", "seen", "columns").mapInArrow(count, COUNTS))
    if groups == 1:
        return counted
    pairs = counted.select("block", "seen", F.explode(F.arrays_zip("columns", "viewers")).alias("p"))
    return (pairs.groupBy("block", "seen", "p.columns").agg(F.sum("p.viewers").cast("int").alias("viewers"))
            .groupBy("block", "seen").agg(F.collect_list(F.struct("columns", "viewers")).alias("p"))
            .select("block", "seen", "p.columns", "p.viewers"))


def block_scores(counts: DataFrame, users: DataFrame, k: int, n_seen: int, width: int, n_blocks: int,
                 groups: int) -> DataFrame:
    """``(user_id, block, column, score)``: the k best columns of each block for each of its users.

    ``users (user_id, block, seen, columns)`` has the movies that count for a user, and the block's
    columns that they watched, or null.
    """
    def score(batches):
        def listed(found):
            return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)],
                                   names=["user_id", "block", "column", "score"])

        current, matrix, found = None, None, []
        for block, part, row, user, seen, columns, viewers in _blocks(
                batches, ["part", "row", "user_id", "seen", "columns", "viewers"]):
            if (block, part) != current:
                current, matrix = (block, part), np.zeros((n_seen, width), np.int32)
            if row.is_valid:
                matrix[row.as_py(), columns.values.to_numpy()] = viewers.values.to_numpy()
                continue
            scores, at = np.zeros(width, np.int64), seen.values.to_numpy()
            for step in range(0, len(at), ROW_STEP):
                scores += matrix[at[step:step + ROW_STEP]].sum(axis=0, dtype=np.int64)
            if columns.is_valid:
                scores[columns.values.to_numpy()] = 0
            least = np.partition(scores, -k)[-k] if width > k else 1
            best = np.flatnonzero(scores >= max(least, 1))
            best = best[np.lexsort((best, -scores[best]))][:k]
            if len(best):
                found.append((np.full(len(best), user.as_py()), np.full(len(best), block), best.astype(np.int16),
                              scores[best]))
            if len(found) == ROW_STEP:
                yield listed(found)
                found = []
        if found:
            yield listed(found)

    part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")
    rows = (counts.select("block", part, F.col("seen").alias("row"), "columns", "viewers")
            .unionByName(users.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(groups))),
                         allowMissingColumns=True))
    # A group's counts come before its users.
    return (rows.repartition(n_blocks * groups, "block", "part")
            .sortWithinPartitions("block", "part", F.col("row").asc_nulls_last())
            .select("block", "part", "row", "user_id", "seen", "columns", "viewers")
            .mapInArrow(score, "user_id long, block long, column smallint, score long"))


def coviewed_scores_top_k(pairs: DataFrame, k: int = 5, block_cells: int = BLOCK_CELLS,
                          task_updates: int = TASK_UPDATES) -> DataFrame:
    """``(user_id, pos, movie_id, score)``: each user's k unwatched movies with the highest score.

    A movie's score is the sum of the viewers it shares with each movie the user watched; movies that
    share none are not listed, and ties go to the smaller id.  Repeated rows count once, and rows
    without a user or movie are ignored.
    """
    pairs = stored(pairs.where("user_id IS NOT NULL AND movie_id IS NOT NULL")
                   .select(F.col("user_id").cast("long").alias("user_id"), "movie_id").distinct(), "watched")
    # Numbered by windows over the catalog, which does not grow with the viewing.
    sizes = pairs.groupBy("user_id").agg(F.count("*").alias("size"))
    movies = stored(pairs.join(sizes, "user_id").groupBy("movie_id")
                    .agg(F.count("*").alias("n"), F.sum("size").alias("views"))
                    .withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "movie_id")) - 1), "movies")
    watched = pairs.join(movies.select("movie_id", "n"), "movie_id")
    squares = movies.agg(F.sum("views")).first()[0] or 0
    n_movies, done, size = movies.count(), 0, FIRST_MOVIES
    left, best = watched, None
    while True:
        seen = stored(left.select("movie_id").distinct()
                      .select("movie_id", (F.row_number().over(Window.orderBy("movie_id")) - 1).alias("seen")), "seen")
        n_seen, n_columns = max(seen.count(), 1), max(min(size, n_movies - done), 1)
        width = max(1, min(n_columns, block_cells // n_seen, MAX_WIDTH))
        n_blocks = -(-n_columns // width)
        at = F.row_number().over(Window.orderBy("movie_id")) - 1
        columns = (movies.where(F.col("place").between(done, done + size - 1))
                   .select("movie_id", F.floor(at / width).alias("block"), (at % width).cast("smallint").alias("column")))
        own = (pairs.join(columns, "movie_id").groupBy("user_id", "block")
               .agg(F.collect_list("column").alias("columns")))
        sets = pairs.join(seen, "movie_id").groupBy("user_id").agg(F.collect_list("seen").alias("seen"))
        counts = stored(shared_viewers(own.join(sets, "user_id"), n_seen, width, n_blocks,
                                       int(squares // (n_blocks * task_updates)) + 1), "shared-viewers", COUNTS)
        users = (left.join(seen, "movie_id").join(counts.select("seen", "block"), "seen")
                 .groupBy("user_id", "block").agg(F.collect_list("seen").alias("seen")).join(own, ["user_id", "block"], "left"))
        groups = int(left.count() * n_columns // (n_blocks * task_updates)) + 1
        scored = (block_scores(counts, users, k, n_seen, width, n_blocks, groups)
                  .join(columns, ["block", "column"]).select("user_id", "movie_id", "score"))
        if best is not None:
            scored = scored.unionByName(best.select("user_id", "movie_id", "score"))
        best = stored(top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("movie_id")], k)
                      .select("user_id", "pos", "movie_id", "score"), "best")
        done, size = done + size, size * GROWTH
        if done >= n_movies:
            return best
        # A movie shares no more viewers with another than it has, and in all no more than these viewers watched.
        n, views = movies.where(F.col("place") >= done).agg(F.max("n"), F.max("views")).first()
        marks = best.where(F.col("pos") == k).select("user_id", F.col("score").alias("mark"))
        still = (left.groupBy("user_id").agg(F.least(F.sum(F.least("n", F.lit(n))), F.lit(views)).alias("bound"))
                 .join(marks, "user_id", "left").where("mark IS NULL OR bound >= mark").select("user_id"))
        still = stored(still, "open-users")
        if still.isEmpty():
            return best
        left = watched.join(still, "user_id", "left_semi")
