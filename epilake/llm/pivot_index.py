"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots.  The vectors of a segment
are posted in one inverted file per pivot, in order of the pivot's place in their
permutation.  A query reads the files of its own nearest pivots and ranks the vectors by
Spearman footrule distance between permutations, a missing pivot standing at the end;
the best share of every segment is ranked again by exact inner products.

Queries and vectors are dealt out in blocks: each block of queries meets each segment
in a task of its own, which returns only the nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector takes part: not NULL or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def permutations(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    near = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :length]


class InvertedFiles:
    """Per pivot, the vectors that have it in their permutation, with its place there."""

    def __init__(self, permuted: np.ndarray, pivots: int):
        self.rows, self.length = permuted.shape
        by_place = permuted.T.ravel()
        order = np.argsort(by_place, kind="stable")
        self.row, self.place = (order % self.rows).astype(np.int32), (order // self.rows).astype(np.int32)
        self.starts = np.searchsorted(by_place[order], np.arange(pivots + 1))

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Footrule distance of every vector to the query's permutation, up to a constant.

        Two permutations without a common pivot are farthest apart; a common pivot at
        places i and j brings them nearer by (length - i) + (length - j) - |i - j|.
        """
        nearer = np.zeros(self.rows, np.int32)
        for i, pivot in enumerate(permutation.tolist()):
            own = slice(self.starts[pivot], self.starts[pivot + 1])
            nearer[self.row[own]] += 2 * (self.length - np.maximum(self.place[own], i))
        return -nearer


def _search(pivots: np.ndarray, length: int, share: float, least: int, k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            ids, asked = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            known, wanted = (np.stack(t.column("vector").to_numpy()).astype(float) for t in (vectors, queries))
            files = InvertedFiles(permutations(known, pivots, length), len(pivots))
            keep = min(len(ids), max(least, int(share * len(ids))))
            for query, vector, permutation in zip(asked, wanted, permutations(wanted, pivots, length)):
                near = np.argpartition(files.footrule(permutation), keep - 1)[:keep]
                near = near[ids[near] != query]
                # Summed row by row, a score doesn't depend on which rows stand beside it.
                scores = np.einsum("ij,j->i", known[near], vector)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((query, ids[near][best], scores[best]))
        rows = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))],
                        names=["query_id", "ids", "scores"])
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            pivots: int = 256, length: int = 96, share: float = 0.1, least: int = 1_000,
            segment_rows: int = 25_000, query_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, the id, score.

    Nearness is the inner product in double precision; ties go to the smaller id.
    Queries are the rows where ``is_query`` holds; a query is no neighbour of its own id.
    Pivots are a bounded sample of ``pivots`` vectors; every vector is indexed.  Of each
    segment the nearest ``share``, but ``least`` vectors at least, are compared exactly.
    Vectors that are NULL, zero, hold NULL or non-finite components, or differ in length
    from the pivots take no part, nor do rows without an id; of rows that repeat an id
    one is used.  Other columns are ignored.
    """
    rows = (vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .groupBy("id").agg(F.max(F.struct("vector", "asks")).alias("v")).select("id", "v.vector", "v.asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    sizes = [len(r["vector"]) for r in sample]
    size = max(set(sizes), key=sizes.count) if sizes else 0
    points = np.array([r["vector"] for r in sample if len(r["vector"]) == size]).reshape(-1, max(size, 1))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = rows.where(F.size("vector") == size)
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    segments, blocks = -(-total // segment_rows) or 1, -(-asking // query_rows) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    known = rows.select("id", "vector", part(segments).alias("segment"), every(blocks).alias("block"))
    wanted = rows.where("asks").select("id", "vector", part(blocks).alias("block"), every(segments).alias("segment"))
    found = (known.groupBy("segment", "block").cogroup(wanted.groupBy("segment", "block"))
             .applyInArrow(_search(points, length, share, least, k), "query_id long, ids array<long>, scores array<double>"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("f"))
            .select("query_id", F.col("f.ids").alias("id"), F.col("f.scores").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
