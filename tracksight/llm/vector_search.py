"""Exact top-k inner products of integer vectors, term at a time.

A vector's components are weighted terms.  Candidates are dealt into blocks,
and every block meets every block of queries in a task of its own.  There each
term's postings (the candidates that have it, with their weights) are added to
the dense scores of all queries that have the term, the best of each query are
selected by partition, and the blocks' selections are merged.

Vectors that are null, or hold a null or a number that is not finite, take no
part.  Rows with one id are one vector: the least of them counts, and it never
finds itself.  Vectors of different lengths meet in the terms they share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksight.llm.columns import partial_rows
from tracksight.session import Scratch

CANDIDATES = 4096
QUERIES = 1024


def quantized(vector: str = "embedding", scale: float = 64.0) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class Postings:
    """Candidates by term: who has it, and with which weight. Terms that most have are kept for all."""

    def __init__(self, vectors: list[list[int]], most: int):
        table = _matrix(vectors)
        safe = float(np.abs(table).max(initial=0)) * most * table.shape[1] < 2**31
        self.kind, self.size = np.int32 if safe else np.int64, len(table)
        self.terms = []
        for weights in np.ascontiguousarray(table.T.astype(self.kind)):
            having = np.flatnonzero(weights)
            self.terms.append((None, weights) if 2 * len(having) > self.size else (having, weights[having]))

    def scores(self, query: list[int]) -> np.ndarray:
        """Of all candidates, one term of the query after the other."""
        out, added = np.zeros(self.size, self.kind), np.empty(self.size, self.kind)
        for weight, (having, weights) in zip(query, self.terms):
            if weight and having is None:
                out += np.multiply(weights, weight, out=added)
            elif weight:
                out[having] += weights * weight
        return out


def top_k(vectors: DataFrame, is_query: Column, scratch: Scratch, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` from ``vectors(vec_id, vector)``; equal scores go to the smaller id."""
    own = scratch.save(vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))).df
    asked = own.where(is_query)
    n_blocks, n_query_blocks = max(1, -(-own.count() // CANDIDATES)), max(1, -(-asked.count() // QUERIES))
    held = F.collect_list(F.struct("vec_id", "vector"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    candidates = own.groupBy(block(n_blocks).alias("block")).agg(held.alias("candidates"))
    queries = asked.groupBy(block(n_query_blocks).alias("asking")).agg(held.alias("queries"))
    deal = lambda df, other, n: df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    met = deal(candidates, "asking", n_query_blocks).join(deal(queries, "block", n_blocks), ["block", "asking"]).select("queries", "candidates")

    def run(rows):
        for queries, candidates in rows:
            candidates = sorted(candidates, key=lambda c: c["vec_id"])
            ids = np.array([c["vec_id"] for c in candidates])
            postings = Postings([c["vector"] for c in candidates], max((abs(x) for q in queries for x in q["vector"]), default=0))
            best = []
            for query in queries:
                scores = postings.scores(query["vector"]).astype(np.int64)
                own = np.searchsorted(ids, query["vec_id"])
                if own < len(ids) and ids[own] == query["vec_id"]:
                    scores[own] = np.iinfo(np.int64).min
                others = np.arange(len(ids))
                if len(ids) > k + 1:
                    others = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
                others = others[ids[others] != query["vec_id"]]
                others = others[np.lexsort((others, -scores[others]))[:k]]
                best.append((np.full(len(others), query["vec_id"]), ids[others], scores[others]))
            yield dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*best))))

    found = partial_rows(met, run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
