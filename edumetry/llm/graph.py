"""Connected components of a large graph, and groups dealt out in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the integer columns ``a`` and ``b``, in any order and number.
    Alternates two steps that hang nodes onto the smallest neighbour until
    nothing changes, which takes a number of rounds logarithmic in the longest
    path. Links stay distributed; each round is written to the shared folder.
    Returns ``node`` and ``component``; nodes without links are not listed.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        hung = links.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        links = saved(hung.select("link.a", "link.b").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def in_blocks(rows: DataFrame, keys: list[str], id_col: str, blocks: Column) -> DataFrame:
    """Deals each group out so that any two of its rows meet in one block.

    A group that ``blocks`` says to divide in n is dealt to n * (n + 1) / 2
    blocks, named by ``block``; a row is in n of them. Most groups have one.
    """
    n = F.greatest(blocks.cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64(id_col), n).cast("int")
    rows = rows.withColumns({"_n": n, "_own": own}).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return rows.withColumn("block", F.struct(F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))).drop("_n", "_own", "_other")


def reachable(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links, the first row that each row can reach."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] >= 0:
            continue
        found = np.zeros(len(linked), bool)
        found[start] = True
        new = found
        while new.any():
            more = linked[new].any(axis=0) & ~found
            found |= more
            new = more
        first[found] = start
    return first
