"""Exact top-k search by inner product, a block of rows at a time.

Rows are kept in blocks with the highest and lowest value of every component.  For each
query these bound what any row of a block can score, so blocks are scored in the order of
their bounds, through the block's own matrix, until the next bound falls below the k-th
best score found.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from peerbook.llm.common import cut, read_table

K = 20
BLOCK = 2_048       # rows in a block
QUERIES = 2_048     # queries that a task answers
ROWS = 65_536       # rows that a task searches, about
_NONE = -(1 << 62)


def integer_vectors(df: DataFrame, key: str, vector: str, factor: int = 64) -> DataFrame:
    """(id, v): components times ``factor``, rounded down.

    Rows with a null vector, or one holding a null or a value that isn't finite, are left out.
    """
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return df.where(F.col(vector).isNotNull() & ~F.exists(vector, bad)).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of integers; vectors shorter than ``width`` go on with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in enumerate(vectors):
        out[row, :len(v)] = v
    return out


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best results; ties go to smaller ids."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query, "left")
    return order[np.arange(len(order)) - first < k]


def search_blocks(queries: pd.DataFrame, rows: pd.DataFrame, k: int, block: int = BLOCK) -> pd.DataFrame:
    """The k best rows for each query among ``rows``; both have ``id`` and ``v``."""
    width = max(queries["v"].map(len).max(), rows["v"].map(len).max())
    q, d = _matrix(queries["v"], width), _matrix(rows["v"], width)
    qid, did = queries["id"].to_numpy(), rows["id"].to_numpy()
    # Rows alike in their strongest component share blocks, which tightens the bounds.
    strongest = np.abs(d).argmax(1) if width else np.zeros(len(d), int)
    order = np.lexsort((did, strongest))
    blocks = [np.sort(b) for b in np.array_split(order, -(-len(order) // block))]
    blocks = [b[np.argsort(did[b], kind="stable")] for b in blocks]
    if width * float(np.abs(q).max(initial=0)) * float(np.abs(d).max(initial=0)) < 2 ** 53:
        q, d = q.astype(np.float64), d.astype(np.float64)  # exact at this size, and faster
    high, low = np.array([d[b].max(0) for b in blocks]), np.array([d[b].min(0) for b in blocks])
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(q), k), _NONE, np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for turn in turns.T:
        live = np.flatnonzero(bounds[np.arange(len(q)), turn] >= best[:, 0])
        if not len(live):
            break
        for b in np.unique(turn[live]):
            at, ids = live[turn[live] == b], did[blocks[b]]
            score = (q[at] @ d[blocks[b]].T).astype(np.int64)
            lo, hi = np.searchsorted(ids, qid[at], "left"), np.searchsorted(ids, qid[at], "right")
            for own in np.flatnonzero(hi > lo):
                score[own, lo[own]:hi[own]] = _NONE
            kth = -np.partition(-score, k - 1, 1)[:, k - 1] if score.shape[1] > k else np.full(len(at), _NONE)
            floor = np.maximum(kth, best[at, 0])[:, None]
            keep = score >= floor
            if keep.sum() > 4 * k * len(at):  # of many equal scores, the first k ids do
                tie = score == floor
                keep &= ~tie | (np.cumsum(tie, 1) <= k)
            keep &= score > _NONE
            row, col = np.nonzero(keep)
            found.append((at[row], ids[col], score[row, col]))
            top = np.where(keep, score, _NONE)
            top = np.partition(top, -k, 1)[:, -k:] if top.shape[1] > k else top
            best[at] = np.sort(np.concatenate([best[at], top], 1), 1)[:, -k:]
    query, ids, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    keep = _best(query, ids, score, k)
    return pd.DataFrame({"query_id": qid[query[keep]], "id": ids[keep], "score": score[keep]})


def top_k(queries: DataFrame, rows: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, id, score): each query's k highest inner products among ``rows``.

    Both tables have ``id`` and ``v``.  A row with the query's own id is no result; ties go
    to the smaller id; a query with fewer candidates gets them all.  Batches of queries
    meet groups of rows, and only each group's k best go on to the last ranking.
    """
    n_queries, n_rows = queries.count(), rows.count()
    batches, groups = -(-n_queries // QUERIES), -(-n_rows // ROWS)

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(max(1, copies) - 1))).alias(other))

    left = spread(queries, "batch", batches, "group", groups).groupBy("batch", "group")
    right = spread(rows, "group", groups, "batch", batches).groupBy("batch", "group")

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        return search_blocks(a, b, k)

    near = left.cogroup(right).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = cut(integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"))
    return top_k(vectors.where("id % 20 = 0"), vectors).withColumnRenamed("id", "vec_id")
