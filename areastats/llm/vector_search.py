"""Approximate nearest neighbours with a permutation index.

A few sampled vectors serve as pivots. Each vector is represented by the order
in which it sees them, nearest first, and posted in the lists of its nearest
pivots. A query visits the lists of its own nearest pivots, ranks their entries
by footrule distance (how far the pivots moved between the two orders) and
computes exact inner products for the best of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

PIVOTS = 128  # 256 at most; more pivots make shorter lists
POSTED = 10  # lists that hold each vector
PROBED = 16  # lists that a query visits
BLOCK = 8192  # entries of one list that one task ranks; longer lists are cut
RANKED_SHARE, RANKED_LEAST = 0.1, 400  # entries per list and query that get exact products


def _usable(vector: str) -> Column:
    """Not null, not zero, and finite in every component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    ``vectors``: vec_id and embedding (array of numbers, one length); ``queries``:
    condition that marks the rows to search for. A row is never its own
    neighbour. Vectors that are null, zero or hold null or non-finite components
    take no part. Equal scores go to the smaller vec_id, and equal rows count
    once. With vectors of different length (norm), one more component evens the
    norms out for the index only, so that near pivots mean large products.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = stage(rows.where(_usable("v")), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    n, top = rows.agg(F.count("*"), F.max(square)).first()
    columns = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], columns)
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(pivots, n // 8))).collect()
    centres = np.array([r["v"] for r in chosen])
    centres = np.column_stack((centres, np.sqrt(np.maximum(top - (centres**2).sum(axis=1), 0))))
    posted, probed = min(POSTED, len(centres)), min(PROBED, len(centres))

    @F.pandas_udf("own: array<int>, own_ranks: binary, asked: array<int>, asked_ranks: binary")
    def order(batch: pd.Series) -> pd.DataFrame:
        v = np.stack(batch.to_numpy())
        norm = (v**2).sum(axis=1)
        own = _orders(np.column_stack((v, np.sqrt(np.maximum(top - norm, 0)))) @ centres.T)
        asked = own if np.allclose(norm, top) else _orders(v @ centres[:, :-1].T)
        out = {}
        for name, near, count in (("own", own, posted), ("asked", asked, probed)):
            ranks = np.argsort(near, axis=1).astype(np.uint8)
            out |= {name: list(near[:, :count].astype(np.int32)), f"{name}_ranks": [r.tobytes() for r in ranks]}
        return pd.DataFrame(out)

    indexed = stage(rows.select("vec_id", "v", "asked", order("v").alias("o")), "permutations")
    blocks = -(-n * posted // (len(centres) * BLOCK))
    lists = indexed.select("vec_id", "v", F.col("o.own_ranks").alias("ranks"), F.explode("o.own").alias("pivot"))
    lists = lists.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    visits = indexed.where("asked").select("vec_id", "v", F.col("o.asked_ranks").alias("ranks"), F.explode("o.asked").alias("pivot"))
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(asked: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(entries):
            entries = entries.drop_duplicates("vec_id").sort_values("vec_id")
            ids, v = entries["vec_id"].to_numpy(), np.stack(entries["v"].to_numpy())
            ranks = np.ascontiguousarray(np.frombuffer(b"".join(entries["ranks"]), np.uint8).reshape(len(ids), -1).T)
            best = max(RANKED_LEAST, int(len(ids) * RANKED_SHARE))
            for query, q, r in zip(asked["vec_id"], asked["v"], asked["ranks"], strict=True):
                own = np.frombuffer(r, np.uint8)[:, None]
                moved = (np.maximum(ranks, own) - np.minimum(ranks, own)).sum(axis=0, dtype=np.uint16)
                near = np.sort(np.argsort(moved, kind="stable")[: best + 1])
                near = near[ids[near] != query]
                score = (v[near] * q).sum(axis=1)
                first = np.argsort(-score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[first]], "score": score[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = visits.groupBy("pivot", "block").cogroup(lists.groupBy("pivot", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _orders(products: np.ndarray) -> np.ndarray:
    """Pivots of each row from the largest product down."""
    return np.argsort(-products, axis=1, kind="stable")


def search_embedding_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id of the ``embeddings`` table."""
    return nearest(Tables(spark, folder)["embeddings"], F.col("vec_id") % 20 == 0)
