"""Exact top-k search by inner product with a table of distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import written

PIVOTS = 32
BLOCK = 4096


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((x[:, None, :] - pivots[None]) ** 2).sum(axis=2))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), float)


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query, id, score)`` of one block for each query, its own id left out.

    By the triangle inequality, the distance of a query and a vector is at
    least the difference of their distances to any pivot. The largest such
    difference bounds the inner product from above. Vectors are scored in the
    order of their bounds until the next bound lies below the k-th best score.
    """
    table, norms, out = _distances(x, pivots), (x**2).sum(axis=1), []
    for own, q, near in zip(query_ids, queries, _distances(queries, pivots), strict=True):
        least = np.abs(table - near).max(axis=1)
        bound = (norms + (q**2).sum() - least**2) / 2 * (1 + 1e-12) + 1e-3
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != own]
        found, scores, at, step = np.zeros(0, int), np.zeros(0), 0, 64
        while at < len(order) and (len(found) < k or bound[order[at]] >= scores[-1]):
            more = order[at : at + step]
            found, scores = np.append(found, more), np.append(scores, x[more] @ q)
            best = np.lexsort((ids[found], -scores))[:k]
            found, scores, at, step = found[best], scores[best], at + step, 2 * step
        out += [(int(own), int(ids[i]), int(s)) for i, s in zip(found, scores, strict=True)]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds ``vec_id`` and ``v``, arrays of whole numbers whose
    products stay below 2^53. Ties go to the smaller ``vec_id``. Vectors are
    dealt to blocks of about ``BLOCK`` by their nearest pivot. Each query first
    searches one block of its own pivot; the k-th score found there rules out
    the blocks whose bound lies below it, and the query goes to the rest. Rows
    that repeat a ``vec_id`` with the same vector count once; vectors only meet vectors of their length.
    """
    ship_package()
    rows = written(vectors.select("vec_id", "v", F.size("v").alias("dim"), is_query.alias("q")).filter("vec_id is not null and dim > 0").dropDuplicates(["vec_id", "v"]), "vectors")
    chosen = rows.select("dim", "vec_id", "v", F.row_number().over(W.partitionBy("dim").orderBy(F.xxhash64("v"), "vec_id")).alias("n"))
    by_dim: dict[int, list] = {}
    for r in chosen.filter(F.col("n") <= PIVOTS).select("dim", "v").collect():
        by_dim.setdefault(r["dim"], []).append(r["v"])
    pivots = {d: np.array(v, float) for d, v in by_dim.items()}

    def nearest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for dim, own in part.groupby("dim"):
                yield own.assign(pivot=_distances(_matrix(own["v"]), pivots[dim]).argmin(axis=1))

    rows = written(rows.mapInPandas(nearest, "vec_id long, v array<long>, dim int, q boolean, pivot int"), "vectors")
    sizes = rows.groupBy("dim", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts"))
    rows = written(rows.join(F.broadcast(sizes), ["dim", "pivot"]).withColumn("cut", F.pmod(F.xxhash64("vec_id"), F.col("cuts")).cast("int")), "vectors")
    keys = ["dim", "pivot", "cut"]

    def ranges(part: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(part["v"])
        table = _distances(x, pivots[int(part["dim"].iloc[0])])
        return part[keys].head(1).assign(low=[table.min(axis=0)], high=[table.max(axis=0)], norm=(x**2).sum(axis=1).max())

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(part) and len(asked):
            part = part.drop_duplicates("vec_id")
            found = search_block(part["vec_id"].to_numpy(), _matrix(part["v"]), asked["vec_id"].to_numpy(), _matrix(asked["v"]), pivots[int(part["dim"].iloc[0])], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(asked: DataFrame) -> DataFrame:
        return written(rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long"), "found")

    queries = rows.filter("q").select("vec_id", "v", *keys)
    first = searched(queries)
    # Two numbers per pivot and block: a two-hundredth of the vectors at most.
    blocks = rows.groupBy(*keys).applyInPandas(ranges, "dim int, pivot int, cut int, low array<double>, high array<double>, norm double").toPandas()
    floor = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for dim, own in part.groupby("dim"):
                there = blocks[blocks["dim"] == dim]
                low, high, norm = _matrix(there["low"]), _matrix(there["high"]), there["norm"].to_numpy()
                for row, near in zip(own.itertuples(), _distances(_matrix(own["v"]), pivots[dim]), strict=True):
                    least = np.maximum(0, np.maximum(low - near, near - high)).max(axis=1)
                    bound = (norm + (np.array(row.v, float) ** 2).sum() - least**2) / 2 * (1 + 1e-12) + 1e-3
                    open_ = (np.isnan(row.floor) | (bound >= row.floor)) & ~((there["pivot"] == row.pivot) & (there["cut"] == row.cut)).to_numpy()
                    if open_.any():
                        yield there.loc[open_, keys].assign(vec_id=row.vec_id, v=[row.v] * int(open_.sum()))[["vec_id", "v", *keys]]

    asked = queries.join(floor.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("floor", F.col("floor").cast("double"))
    rest = searched(asked.mapInPandas(route, "vec_id long, v array<long>, dim int, pivot int, cut int"))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(rest).distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components scaled to whole numbers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_k(rows.filter(sound).select("vec_id", whole.alias("v")), F.col("vec_id") % 50 == 0)
