"""Exact top-k search by inner product.

Queries and candidates are dealt into blocks and shards.  Each pair of a block
and a shard is one tile: a matrix product followed by a partial selection of the
k best per query.  The tiles' short lists are merged in a tree, so no task sees
more than ``FAN_IN`` lists of a query at once.

Vectors that are null, or hold a null, NaN or infinite component, take no part,
and neither do rows without an id.  A shorter vector counts as padded with
zeros.  A row is never its own candidate; rows that share an id share one list.
Scores are exact while they stay below 2**53 in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.work import prepare, written
from plantilla.sources.tables import read_table

BLOCK = 1024
SHARD = 4096
FAN_IN = 32


def usable(vector: str | Column) -> Column:
    """True for a vector whose components are all finite numbers."""
    most = float(np.finfo(np.float64).max)
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & F.abs(x).between(0.0, most)), F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _best_of_tile(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query_id": [], "shard": [], "id": [], "score": []})
        shard = shard.sort_values("id")  # so that ties fall to the smaller id
        width = max(queries["vector"].map(len).max(), shard["vector"].map(len).max())
        ids, own = shard["id"].to_numpy(), queries["id"].to_numpy()
        scores = _matrix(queries["vector"], width) @ _matrix(shard["vector"], width).T
        scores[own[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
            above = scores > least
            level = scores == least
            keep = above | (level & (np.cumsum(level, 1) <= k - above.sum(1, keepdims=True)))
        else:
            keep = np.ones(scores.shape, bool)
        row, column = np.nonzero(keep & (scores > -np.inf))
        return pd.DataFrame({"query_id": own[row], "shard": shard["part"].iloc[0], "id": ids[column], "score": scores[row, column]})

    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of highest inner
    product for every query, ties to the smaller id."""
    spark = queries.sparkSession
    prepare(spark)

    def dealt(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = written(
            df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
                F.col("id").isNotNull() & usable("vector")
            ),
            name,
        )
        parts = max(1, -(-rows.count() // size))
        return rows.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")), parts

    asked, blocks = dealt(queries, BLOCK, "search-queries")
    stored, shards = dealt(candidates, SHARD, "search-shards")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumnRenamed("part", "block").withColumn("part", each(shards))
    right = stored.withColumn("block", each(blocks))
    tiles = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInPandas(_best_of_tile(k), "query_id long, shard int, id long, score double")
    )
    best = tiles
    while True:
        shards = -(-shards // FAN_IN)
        best = best.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, over
    components scaled to whole numbers."""
    scaled = read_table(spark, folder, "embeddings").select(
        "vec_id",
        F.when(usable("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))).alias("vector"),
    )
    found = top_k(scaled.filter(F.col("vec_id") % 20 == 0), scaled, 20)
    return found.withColumn("score", F.col("score").cast("long"))
