"""Exact top-k search by inner product, with a ball tree for each shard of the vectors."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.llm.storage import saved

#: Vectors of a leaf.
LEAF = 64
#: Comes after every id.
NOBODY = np.iinfo(np.int64).max


class BallTree:
    """Balls around halves of halves of the vectors, down to leaves; each ball is a slice of the reordered vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.root = self._ball(vectors, 0, len(ids))
        ordered = vectors[self.order]
        short = ordered.astype(np.float32)
        self.ids, self.vectors = ids[self.order], short if (short == ordered).all() else ordered
        del self.order

    def _ball(self, vectors: np.ndarray, low: int, high: int):
        rows = self.order[low:high]
        own = vectors[rows]
        centre = own.mean(axis=0)
        apart = np.sqrt(((own - centre) ** 2).sum(axis=1))
        children = ()
        if len(rows) > LEAF:
            far = own[apart.argmax()]
            other = own[((own - far) ** 2).sum(axis=1).argmax()]
            self.order[low:high] = rows[np.argsort(own @ (other - far), kind="stable")]
            middle = (low + high) // 2
            children = (self._ball(vectors, low, middle), self._ball(vectors, middle, high))
        return centre, apart.max() * (1 + 1e-9) + 1e-6, low, high, children

    def search(self, queries: np.ndarray, own: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
        """Improves each query's best scores in place, from the best ball to the worst.

        A ball is left out for the queries whose k-th score exceeds what any vector
        in it can reach. ``best`` is in descending order, with ``best_ids`` beside it.
        """
        norms = np.sqrt((queries**2).sum(axis=1))
        top = best.shape[1]

        def visit(ball, active: np.ndarray) -> None:
            _, _, low, high, children = ball
            if children:
                limits = [queries[active] @ c[0] + norms[active] * c[1] for c in children]
                first = limits[0] >= limits[1]
                for child, side in ((0, first), (1, first), (1, ~first), (0, ~first)):
                    chosen = active[side]
                    chosen = chosen[limits[child][side] * (1 + 1e-9) + 1e-6 >= best[chosen, -1]]
                    if len(chosen):
                        visit(children[child], chosen)
                return
            scores = queries[active] @ self.vectors[low:high].astype(np.float64).T
            scores[self.ids[low:high] == own[active, None]] = -np.inf
            better = (scores >= best[active, -1:]).any(axis=1)
            active, scores = active[better], scores[better]
            ids = np.where(np.isfinite(scores), self.ids[low:high], NOBODY)
            scores, ids = np.hstack((best[active], scores)), np.hstack((best_ids[active], ids))
            order = np.lexsort((ids, -scores), axis=1)[:, :top]
            best[active], best_ids[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

        visit(self.root, np.arange(len(queries)))


def _grow(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the tree over all vectors of a shard that have the same length."""
    tree = BallTree(rows["id"].to_numpy(), np.stack(rows["vector"]))
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "length": rows["length"].iloc[:1], "tree": [pickle.dumps(tree)]})


def top_inner_products(
    vectors: DataFrame, is_query: Column, top: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_rows: int = 16_384, lane_rows: int = 131_072,
) -> DataFrame:
    """The ``top`` other vectors with the highest inner product for each query row, exactly.

    Components are first turned into ``floor(scale * x)``; equal scores go to the
    smaller id. Vectors are dealt into shards of about ``shard_rows``, and each shard's
    tree is built once and stored. The queries then stream past the trees: first each
    past one tree, then past all others with the k-th score found there, which cuts most
    of them early. A task holds one tree and sees about ``lane_rows`` queries; more
    queries go to further tasks with a copy of the tree.

    Vectors that are null or hold a null or non-finite component take no part, nor do
    rows without an id. Vectors of different lengths are only compared with their like.
    Rows that share an id are never each other's results. An empty table gives no rows.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.size(vector_col).alias("length"), is_query.alias("is_query"))
    count, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, lanes = -(-count // shard_rows) or 1, -(-queries // lane_rows) or 1

    def dealt(seed: int, into: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(into)).cast("int")

    trees = saved(rows.select("id", "vector", "length", dealt(1, shards).alias("shard")).groupBy("shard", "length").applyInPandas(_grow, "shard int, length int, tree binary"), "trees")
    trees = trees.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    asked = rows.where("is_query").select("id", "vector", "length", dealt(2, lanes).alias("lane"), dealt(3, shards).alias("first"))

    def search(batches):
        tree = place = None
        for batch in batches:
            for here, part in batch.groupby(["shard", "lane", "length"], sort=False):
                if part["tree"].iloc[0] is not None:
                    tree, place, part = pickle.loads(part["tree"].iloc[0]), here, part.iloc[1:]
                if place != here or not len(part):
                    continue
                own = part["id"].to_numpy(np.int64)
                best = np.repeat(part["least"].to_numpy(np.float64)[:, None], top, axis=1)
                best_ids = np.full(best.shape, NOBODY)
                tree.search(np.stack(part["vector"]), own, best, best_ids)
                found = best_ids != NOBODY
                yield pd.DataFrame({"query_id": np.repeat(own, found.sum(axis=1)), "id": best_ids[found], "score": best[found].astype(np.int64)})

    def searched(queries: DataFrame) -> DataFrame:
        """Sends each query to the tree of its shard; every tree comes before its queries."""
        stream = queries.unionByName(trees, allowMissingColumns=True)
        placed = stream.repartitionById(shards * lanes, F.col("shard") * lanes + F.col("lane"))
        ordered = placed.sortWithinPartitions("shard", "lane", "length", F.col("tree").isNull())
        return ordered.mapInPandas(search, "query_id long, id long, score long")

    nothing = F.lit(float("-inf"))
    start = saved(searched(asked.select("id", "vector", "length", "lane", F.col("first").alias("shard"), nothing.alias("least"))), "first-shards")
    least = start.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= top, F.min("score").cast("double")).alias("least"))
    known = asked.join(least, "id", "left").withColumn("least", F.coalesce("least", nothing))
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != first").drop("first")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return start.union(searched(others)).withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", F.col("id").alias(id_col), "score")
