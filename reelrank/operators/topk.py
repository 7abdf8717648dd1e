"""Top-k operators.

``top_k_per_group`` ranks rows inside groups with a window; Spark plans it with
a ``WindowGroupLimit`` that keeps only k rows per group on the map side, so a
hot group is cut down before the shuffle.

``factor_top_k`` finds, for every query vector, the k candidate vectors with
the highest dot product (or cosine).  It never materialises the
query x candidate product as rows: the smaller side is broadcast after a size
check and an Arrow-batched NumPy kernel scores blocks of the other side,
keeping only k per query.  If both sides are too large for that, a shuffle
brings their blocks together in pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most bytes of factor matrix broadcast to every executor at once.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Bytes of each of the two blocks that a task scores when neither side can be broadcast.
BLOCK_BYTES = 64 * 1024 * 1024
# Scores computed per kernel step: rows x candidates, bounding task memory to ~64 MB.
SCORE_CELLS_PER_STEP = 8 * 1024 * 1024
# Scores that one task computes; more queries are dealt to more tasks.
SCORES_PER_TASK = 2_000_000_000
# Groups of candidates per wanted result; their maxima bound the results from below.
GROUPS_PER_RESULT = 64
# Most partial (query, candidate) rows the per-partition top-k may send to the final merge.
PARTIAL_ROWS_BUDGET = 200_000_000


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    pos_col: str = "pos") -> DataFrame:
    """Keep the first k rows of every group under ``order_cols``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(pos_col, F.row_number().over(w))
            .where(F.col(pos_col) <= k))


def broadcast_budget(spark) -> int:
    value = spark.conf.get("reelrank.broadcast.maxBytes", None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_BYTES


def factor_matrix(features: pa.Array, n: int) -> np.ndarray:
    """A list<float> Arrow column as an (n, rank) float64 matrix."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else np.zeros((0, 0))


def _select_top(scores: np.ndarray, k: int, exact=None, slack: float = 0.0):
    """Per row, the k best columns by (score desc, column asc) and their scores.

    Excluded cells hold -inf and are never returned, so a row may get fewer than k.  ``exact(row,
    columns)`` gives the scores to rank by where ``scores`` are right only to within half of ``slack``.
    """
    n_rows, n_cand = scores.shape
    kk = min(k, n_cand)
    if kk == 0:
        return [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in range(n_rows)]
    # At least kk columns reach the kk-th best of the maxima of groups of columns.
    maxima = np.fmax.reduceat(scores, np.arange(0, n_cand, max(1, n_cand // (GROUPS_PER_RESULT * kk))), axis=1)
    maxima[np.isnan(maxima)] = -np.inf
    least = np.partition(maxima, -kk, axis=1)[:, -kk]
    near = scores >= (least - scores.dtype.type(slack))[:, None]
    out = []
    for i in range(n_rows):
        idx = np.flatnonzero(near[i])
        idx = idx[np.isfinite(scores[i, idx])]
        values = scores[i, idx] if exact is None else exact(i, idx)
        if len(idx) > kk:
            # Ties at the cut: every candidate above it, then the tied ones by id.
            kth = np.partition(values, -kk)[-kk]
            above = np.flatnonzero(values > kth)
            kept = np.concatenate([above, np.flatnonzero(values == kth)[: kk - len(above)]])
            idx, values = idx[kept], values[kept]
        order = np.lexsort((idx, -values))
        out.append((idx[order], values[order]))
    return out


def _kernel(cand_ids: np.ndarray, cand: np.ndarray, k: int, metric: str, exclude_self: bool,
            query_id: str, exclude_col: str | None, out_names: tuple[str, str, str, str]):
    """A mapInArrow function scoring each batch of queries against broadcast candidates."""
    if metric == "cosine":
        cand_sq = (cand * cand).sum(axis=1)
        # Single precision finds the few candidates whose cosine is then computed in full.
        unit = (cand / np.sqrt(cand_sq)[:, None]).astype(np.float32)
    slack = 4 * (cand.shape[1] + 4) * float(np.finfo(np.float32).eps) if metric == "cosine" else 0.0
    step = max(1, SCORE_CELLS_PER_STEP // max(1, len(cand_ids)))
    q_name, pos_name, c_name, s_name = out_names

    def score_batches(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            qids = batch.column(query_id).to_numpy(zero_copy_only=False).astype(np.int64)
            qmat = factor_matrix(batch.column("features"), n)
            excl = batch.column(exclude_col) if exclude_col else None
            out_q, out_pos, out_c, out_s = [], [], [], []
            for lo in range(0, n, step):
                hi = min(n, lo + step)
                some, exact = qmat[lo:hi], None
                if metric == "cosine":
                    q_sq = (some * some).sum(axis=1)
                    s = (some / np.sqrt(q_sq)[:, None]).astype(np.float32) @ unit.T

                    def exact(row, columns, some=some, q_sq=q_sq):
                        return (cand[columns] * some[row]).sum(axis=1) / np.sqrt(q_sq[row] * cand_sq[columns])
                else:
                    s = some @ cand.T
                if exclude_self:
                    at = np.searchsorted(cand_ids, qids[lo:hi])
                    ok = (at < len(cand_ids))
                    ok[ok] = cand_ids[at[ok]] == qids[lo:hi][ok]
                    s[np.flatnonzero(ok), at[ok]] = -np.inf
                if excl is not None:
                    for r in range(lo, hi):
                        ids = excl[r].values
                        if ids is None or len(ids) == 0:
                            continue
                        ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
                        at = np.searchsorted(cand_ids, ids)
                        inside = at < len(cand_ids)
                        at = at[inside][cand_ids[at[inside]] == ids[inside]]
                        s[r - lo, at] = -np.inf
                for r, (idx, values) in enumerate(_select_top(s, k, exact, slack)):
                    m = len(idx)
                    if m == 0:
                        continue
                    out_q.append(np.full(m, qids[lo + r], dtype=np.int64))
                    out_pos.append(np.arange(1, m + 1, dtype=np.int32))
                    out_c.append(cand_ids[idx])
                    out_s.append(values)
            if out_q:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_q)), pa.array(np.concatenate(out_pos)),
                     pa.array(np.concatenate(out_c)), pa.array(np.concatenate(out_s))],
                    names=[q_name, pos_name, c_name, s_name])

    return score_batches


def sorted_factors(table: pa.Table, id_col: str, features: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """A table of factors as (ascending ids, float64 matrix)."""
    ids = table.column(id_col).to_numpy().astype(np.int64)
    mat = factor_matrix(table.column(features), len(ids))
    order = np.argsort(ids, kind="stable")
    return ids[order], mat[order]


def collect_factors(df: DataFrame, id_col: str):
    """Collect a size-checked factor side as (sorted ids, float64 matrix)."""
    return sorted_factors(df.select(F.col(id_col).cast("long").alias("id"), "features").toArrow(), "id")


def factor_side_stats(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("r")).first()
    return int(row["n"]), int(row["r"] or 0)


def factor_top_k(queries: DataFrame, candidates: DataFrame, k: int, *,
                 query_id: str, cand_id: str, metric: str = "dot",
                 exclude_self: bool = False, exclude_col: str | None = None,
                 out_names: tuple[str, str, str, str] | None = None,
                 max_broadcast_bytes: int | None = None) -> DataFrame:
    """For every query row, the k candidates with the highest score, best first.

    ``queries`` has ``query_id`` and ``features`` (plus ``exclude_col``, an
    array of candidate ids to skip); ``candidates`` has ``cand_id`` and
    ``features``.  Scores are float64 dot products (or cosines); ties go to the
    smaller candidate id.  Output: (query_id, pos, cand_id, score).
    """
    spark = queries.sparkSession
    out_names = out_names or (query_id, "pos", cand_id, "score")
    if len(set(out_names)) != 4:
        raise ValueError(f"output column names must differ: {out_names}")
    q_name, pos_name, c_name, s_name = out_names
    schema = f"{q_name} long, {pos_name} int, {c_name} long, {s_name} double"
    budget = max_broadcast_bytes or broadcast_budget(spark)
    n_cand, rank = factor_side_stats(candidates)
    if n_cand == 0:
        return spark.createDataFrame([], schema)
    cand_bytes = n_cand * (rank * 8 + 8)
    qcols = [F.col(query_id).cast("long").alias(query_id), "features"]
    if exclude_col:
        qcols.append(exclude_col)
    queries = queries.select(*qcols)

    # The smaller side is broadcast; queries with their own exclusions stay distributed.
    n_query = n_cand if exclude_col else factor_side_stats(queries)[0]
    if n_query < n_cand and n_query * (rank * 8 + 8) <= budget:
        # Fewer queries than candidates: broadcast the queries, keep a running
        # top k per query within each candidate partition, then merge the
        # partial lists, so each partition sends at most k rows per query.
        partial = _broadcast_queries(spark, queries, candidates, k, query_id, cand_id, metric,
                                     exclude_self, out_names, schema)
        merged = top_k_per_group(partial.drop(pos_name), [q_name],
                                 [F.desc(s_name), F.asc(c_name)], k, pos_name)
        return merged.select(q_name, pos_name, c_name, s_name)

    if cand_bytes <= budget:
        # A small file of queries would be one task, however long they take.
        tasks = -(-n_query * n_cand // SCORES_PER_TASK)
        if not exclude_col and tasks > 1:
            queries = queries.repartition(tasks, query_id)
        return _broadcast_candidates(spark, queries, candidates, k, query_id, cand_id, metric,
                                     exclude_self, exclude_col, out_names, schema)

    partial = _block_grid(queries, candidates, k, query_id, cand_id, metric, exclude_self,
                          exclude_col, out_names, schema, cand_bytes, min(budget, BLOCK_BYTES))
    return top_k_per_group(partial.drop(pos_name), [q_name], [F.desc(s_name), F.asc(c_name)],
                           k, pos_name).select(q_name, pos_name, c_name, s_name)


def _block_grid(queries, candidates, k, query_id, cand_id, metric, exclude_self, exclude_col,
                out_names, schema, cand_bytes, block_bytes):
    """Each query's best k within every block of candidates.

    Both sides are hashed into blocks of about ``block_bytes``.  A shuffle brings every pair of
    blocks together in a task of its own, so neither side passes through Spark's driver.
    """
    cand_id_long = F.col(cand_id).cast("long")
    held = F.lit(0) if exclude_col is None else F.greatest(F.size(exclude_col), F.lit(0))
    n, rank, excluded = queries.agg(F.count("*"), F.max(F.size("features")), F.sum(held)).first()
    n_cand = -(-cand_bytes // block_bytes)
    n_query = max(1, -(-(n * ((rank or 0) * 8 + 8) + (excluded or 0) * 8 // n_cand) // block_bytes))

    def block(value, blocks):
        return F.pmod(F.xxhash64(value), F.lit(blocks))

    def every(blocks):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    left = queries.select("*", block(F.col(query_id), n_query).alias("query_block"),
                          every(n_cand).alias("cand_block"))
    if exclude_col:  # a block needs only the exclusions among its own candidates
        left = left.withColumn(exclude_col, F.filter(
            F.col(exclude_col), lambda c: block(c.cast("long"), n_cand) == F.col("cand_block")))
    # Another name tells the sides apart where both come from one table.
    right = candidates.select(cand_id_long.alias("cand"), F.col("features").alias("vector"),
                              block(cand_id_long, n_cand).alias("cand_block"),
                              every(n_query).alias("query_block"))
    types = pa.schema(list(zip(out_names, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))))

    def score(some: pa.Table, cands: pa.Table) -> pa.Table:
        if not some.num_rows or not cands.num_rows:
            return types.empty_table()
        run = _kernel(*sorted_factors(cands, "cand", "vector"), k, metric, exclude_self, query_id,
                      exclude_col, out_names)
        return pa.Table.from_batches(run(some.combine_chunks().to_batches()), types)

    keys = ["query_block", "cand_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, schema)


def _broadcast_candidates(spark, queries, candidates, k, query_id, cand_id, metric,
                          exclude_self, exclude_col, out_names, schema):
    cand_ids, cand = collect_factors(candidates, cand_id)
    bc = spark.sparkContext.broadcast((cand_ids, cand))

    def run(batches):
        ids, mat = bc.value
        yield from _kernel(ids, mat, k, metric, exclude_self, query_id, exclude_col,
                           out_names)(batches)

    return queries.mapInArrow(run, schema)


def _merge_top(best_s, best_i, new_s, new_i, k):
    """Row-wise merge of two candidate lists, keeping k by (score desc, id asc)."""
    s = np.concatenate([best_s, new_s], axis=1)
    i = np.concatenate([best_i, new_i], axis=1)
    order = np.lexsort((i, -s), axis=-1)[:, :k]
    return np.take_along_axis(s, order, axis=1), np.take_along_axis(i, order, axis=1)


def _query_kernel(qids: np.ndarray, qmat: np.ndarray, k: int, metric: str, exclude_self: bool,
                  cand_id: str, out_names: tuple[str, str, str, str]):
    """A mapInArrow function keeping each broadcast query's best k over a candidate partition."""
    nq = len(qids)
    q_sq = (qmat * qmat).sum(axis=1)

    def score_batches(batches):
        best_s = np.full((nq, k), -np.inf)
        best_i = np.full((nq, k), np.iinfo(np.int64).max)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cids = batch.column(cand_id).to_numpy(zero_copy_only=False).astype(np.int64)
            cmat = factor_matrix(batch.column("features"), n)
            step = max(1, SCORE_CELLS_PER_STEP // n)
            for lo in range(0, nq, step):
                at = slice(lo, lo + step)
                s = qmat[at] @ cmat.T
                if metric == "cosine":
                    s = s / np.sqrt(q_sq[at, None] * (cmat * cmat).sum(axis=1)[None, :])
                if exclude_self:
                    s[qids[at, None] == cids[None, :]] = -np.inf
                kk = min(k, n)
                part = np.argpartition(-s, kk - 1, axis=1)[:, :kk]
                # Cells tied with a row's cut value are all kept so the id order decides.
                kth = np.take_along_axis(s, part, axis=1).min(axis=1)
                keep = s >= kth[:, None]
                width = int(keep.sum(axis=1).max())
                order = np.argsort(~keep, axis=1, kind="stable")[:, :width]
                cand_s = np.take_along_axis(s, order, axis=1)
                cand_s[~np.take_along_axis(keep, order, axis=1)] = -np.inf
                best_s[at], best_i[at] = _merge_top(best_s[at], best_i[at], cand_s, cids[order], k)
        found = np.isfinite(best_s)
        if found.any():
            rows = np.nonzero(found)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(qids[rows]), pa.array((found.cumsum(axis=1)[found]).astype(np.int32)),
                 pa.array(best_i[found]), pa.array(best_s[found])], names=list(out_names))

    return score_batches


def _broadcast_queries(spark, queries, candidates, k, query_id, cand_id, metric,
                       exclude_self, out_names, schema):
    q_ids, q_mat = collect_factors(queries, query_id)
    bc = spark.sparkContext.broadcast((q_ids, q_mat))

    def run(batches):
        yield from _query_kernel(*bc.value, k, metric, exclude_self, cand_id, out_names)(batches)

    # Every candidate partition sends up to k rows per query to the merge, so
    # merge partitions (no shuffle) until that volume fits the budget.
    cands = candidates.select(F.col(cand_id).cast("long").alias(cand_id), "features")
    max_parts = max(1, PARTIAL_ROWS_BUDGET // max(1, len(q_ids) * k))
    if cands.rdd.getNumPartitions() > max_parts:
        cands = cands.coalesce(max_parts)
    return cands.mapInArrow(run, schema)


def preview(df: DataFrame, n: int, order_by: list | None = None) -> DataFrame:
    """The first n rows; with ``order_by`` they are the same rows on every run.

    Spark plans an ordered limit as a per-partition top n followed by one small
    merge, so only n rows per partition ever move.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
