"""Nearest vectors by a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by its nearest pivots in order of their
nearness; vectors that see the pivots in a similar order lie close together. An inverted file lists for each
pivot the vectors that rank it, with the rank. For a query, the files of its own pivots are read, which gives
Spearman's footrule distance between its order and that of every vector listed; the vectors with the smallest
distance are then ranked by their exact cosine.

The work is done in blocks: each block of the index meets each block of queries in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.session import materialize

#: Pivots, how many of them represent a vector, and the share of the index that is ranked by cosine. With these,
#: recall is above 0.9 even for vectors without any clusters.
PIVOTS, ORDERED, RERANKED = 512, 32, 0.12
#: Most vectors of an index block, and most queries that meet it at once.
INDEX_BLOCK, QUERY_BLOCK = 65_536, 8_192


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, finite in every component, and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def pivot_order(units: np.ndarray, pivots: np.ndarray, ordered: int) -> np.ndarray:
    """For each vector its ``ordered`` nearest pivots, nearest first."""
    near = units @ pivots.T
    ordered = min(ordered, near.shape[1])
    best = np.argpartition(-near, ordered - 1, axis=1)[:, :ordered]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)


def search_block(units: np.ndarray, queries: np.ndarray, pivots: np.ndarray, nearest: int, ordered: int,
                 reranked: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and cosines of the ``nearest`` vectors found in a block, nearest first."""
    order = pivot_order(units, pivots, ordered)
    ordered = order.shape[1]
    by_pivot = np.argsort(order, axis=None, kind="stable")
    files = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    vectors, ranks = by_pivot // ordered, by_pivot % ordered
    n_exact = min(len(units), max(64 * nearest, math.ceil(reranked * len(units))))
    found = []
    for query, own in zip(queries, pivot_order(queries, pivots, ordered), strict=True):
        parts = [slice(files[p], files[p + 1]) for p in own]
        # A pivot that both rank lowers the footrule distance by twice what the larger rank leaves to the end.
        saved = np.concatenate([ordered - np.maximum(ranks[part], rank) for rank, part in enumerate(parts)])
        closeness = np.bincount(np.concatenate([vectors[part] for part in parts]), saved, len(units))
        chosen = np.argpartition(-closeness, n_exact - 1)[:n_exact] if n_exact < len(units) else np.arange(len(units))
        cosine = units[chosen] @ query
        best = np.argsort(-cosine, kind="stable")
        best = best[cosine[best] >= cosine[best[min(nearest, len(best)) - 1]]]
        found.append((chosen[best], cosine[best]))
    return found


def _search(index: pa.Table, queries: pa.Table, pivots: np.ndarray, nearest: int) -> pa.Table:
    width = pivots.shape[1]
    results = []
    if index.num_rows and queries.num_rows:
        of = queries["of"].to_numpy()
        units, asked = (unit_rows(t["vector"].combine_chunks(), width) for t in (index, queries))
        same = index["node"].to_numpy()
        results = [(np.full(len(places), q), same[places], cosines) for q, (places, cosines) in zip(
            of, search_block(units, asked, pivots, nearest, ORDERED, RERANKED), strict=True)]
    columns = [np.concatenate([r[i] for r in results]) if results else np.zeros(0, kind) for i, kind in enumerate((np.int64, np.int64, np.float64))]
    return pa.table(dict(zip(("of", "node", "score"), map(pa.array, columns), strict=True)))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """The ``nearest`` other vectors found for each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; equal scores are in order
    of vec_id. Pivots are the vectors with the smallest hashes of their ids, ``PIVOTS`` at most; every vector is
    indexed.

    Equal vectors are indexed and searched for once. Vectors that are null, zero, of another length than most, or
    hold a null or non-finite component take no part, nor do rows without a vec_id; of repeated ids all rows
    count. A table of one vector gives no rows. Other columns are ignored.
    """
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"),
                           is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    common = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = materialize(valid.where(F.size("vector") == common.width).withColumns(
        {"hash": F.xxhash64("vector"), "hash2": F.xxhash64(F.lit(1), "vector")}), "vectors")
    distinct = materialize(valid.groupBy("hash", "hash2").agg(
        F.min("vec_id").alias("node"), F.first("vector").alias("vector"), F.max("asks").alias("asks")), "vectors-distinct")
    chosen = distinct.orderBy(F.xxhash64("node"), "node").limit(PIVOTS).select("vector").toArrow()
    pivots = unit_rows(chosen["vector"].combine_chunks(), common.width)

    n_index, n_queries = distinct.agg(F.count("*"), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    index_blocks = max(math.ceil(n_index / INDEX_BLOCK), min(cores, math.ceil(n_index / 4096)))
    query_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(n)).cast("int")
    all_blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select("node", "vector", block(index_blocks, 1).alias("i"), all_blocks(query_blocks).alias("q"))
    queries = distinct.where("asks").select(F.col("node").alias("of"), "vector", block(query_blocks, 2).alias("q"), all_blocks(index_blocks).alias("i"))
    met = index.groupBy("i", "q").cogroup(queries.groupBy("i", "q")).applyInArrow(
        lambda left, right: _search(left, right, pivots, nearest + 1), "of long, node long, score double")
    # Of the vectors found, as many ids as can matter: one more than asked for, as a query doesn't find itself.
    best = lambda *keys: Window.partitionBy(*keys)
    top = met.withColumn("place", F.rank().over(best("of").orderBy(F.desc("score")))).where(F.col("place") <= nearest + 1)
    ids = (valid.join(distinct.select("hash", "hash2", "node"), ["hash", "hash2"]).select("node", "vec_id")
           .withColumn("n", F.row_number().over(best("node").orderBy("vec_id"))).where(F.col("n") <= nearest + 1))
    candidates = materialize(
        top.join(ids, "node").withColumn("n", F.row_number().over(best("of").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("n") <= nearest + 1).select("of", "vec_id", "score"), "vectors-found")
    asking = valid.where("asks").join(distinct.select("hash", "hash2", F.col("node").alias("of")), ["hash", "hash2"]).select(
        F.col("vec_id").alias("query_id"), "of").distinct()
    order = best("query_id").orderBy(F.desc("score"), "vec_id")
    return asking.join(candidates, "of").where("query_id != vec_id").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
