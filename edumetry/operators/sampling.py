"""Exact-size seeded sampling and stratified splitting without sorting the table or collecting rows.

Every row gets a seeded 64-bit hash of its content. Rows are wanted in hash
order, so a histogram over the top 16 hash bits (at most 65,536 counts per
group) tells which buckets fall wholly inside the quota; only the distinct
rows of the one boundary bucket per group are ranked. Identical copies share
a hash and are counted before ranking, so even a run of copies holding a
third of the table is one ranked row; which copy is taken cannot be told
apart, so results are fixed by the seed and the input.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16


def _hashed(df: DataFrame, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - _BUCKET_BITS).cast("int")})


_CHUNK = 1 << 16


def _repeat(df: DataFrame, count: str) -> DataFrame:
    """Each row repeated ``count`` times, generated in chunks of at most 65,536 so no task makes them all."""
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col(count) / _CHUNK) - 1, F.lit(0)))))
    chunks = chunks.withColumn("_size", F.least(F.lit(_CHUNK), F.col(count) - F.col("_chunk") * _CHUNK))
    chunks = chunks.filter(F.col("_size") > 0).repartition("_chunk", "_h")
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int")))).drop("_chunk", "_size", "_copy")


def _pick_smallest(hashed: DataFrame, quota, group_cols: list[str]) -> DataFrame:
    """Mark ``_picked`` on the ``quota`` rows of smallest hash in each group.

    ``quota`` is a frame of group_cols + ``quota``, or, with no group columns,
    a scalar column (a subquery), so a single group needs no join at all.

    Whole buckets are decided from the histogram. In the one boundary bucket
    per group, copies are first counted, so the ranking window sees each
    distinct row once; a run of copies that the quota cuts through is
    re-emitted from its count as picked and unpicked copies.
    """
    content = [c for c in hashed.columns if not c.startswith("_") and c not in group_cols]
    hist = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    plan = _matched(hist, quota, group_cols) if group_cols else hist.withColumn("quota", quota)
    plan = plan.select(
        *group_cols, "_b",
        F.when(F.col("_before") + F.col("_cnt") <= F.col("quota"), F.lit("all"))
        .when(F.col("_before") >= F.col("quota"), F.lit("none"))
        .otherwise(F.lit("part")).alias("_mode"),
        (F.col("quota") - F.col("_before")).alias("_need"),
    )
    marked = _matched(hashed, plan, group_cols + ["_b"])
    whole = marked.filter(F.col("_mode") != "part").withColumn("_picked", F.col("_mode") == "all")
    edge = marked.filter(F.col("_mode") == "part")
    distinct = edge.groupBy(*group_cols, "_b", "_h", "_need", *content).agg(F.count(F.lit(1)).alias("_m"))
    rank = Window.partitionBy(*group_cols, "_b").orderBy("_h", *content).rowsBetween(Window.unboundedPreceding, -1)
    distinct = distinct.withColumn("_cum", F.coalesce(F.sum("_m").over(rank), F.lit(0)))
    distinct = distinct.withColumn("_take", F.least(F.col("_m"), F.greatest(F.col("_need") - F.col("_cum"), F.lit(0))))
    decided = distinct.filter((F.col("_take") == 0) | (F.col("_take") == F.col("_m"))).select(
        *group_cols, "_b", "_h", *content, (F.col("_take") > 0).alias("_picked"))
    settled = _matched(edge, decided, list(dict.fromkeys([*group_cols, "_b", "_h", *content])))
    cut = distinct.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_m")))
    picked = _repeat(cut.withColumn("_k", F.col("_take")), "_k").withColumn("_picked", F.lit(True))
    unpicked = _repeat(cut.withColumn("_k", F.col("_m") - F.col("_take")), "_k").withColumn("_picked", F.lit(False))
    keep = [*hashed.columns, "_picked"]
    parts = [whole.select(*keep), settled.select(*keep), picked.select(*keep), unpicked.select(*keep)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _matched(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which nulls are equal, so that rows with nulls stay."""
    other = other.withColumnsRenamed({key: f"{key}__other" for key in keys})
    same = reduce(and_, [rows[key].eqNullSafe(other[f"{key}__other"]) for key in keys])
    return rows.join(other, same).drop(*[f"{key}__other" for key in keys])


def sample_rows(df: DataFrame, n: int = 300_000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every row equally likely, fixed by ``seed``."""
    cols = df.columns
    hashed = _hashed(df, seed)
    quota = hashed.agg(F.least(F.count(F.lit(1)), F.lit(n))).scalar()
    return _pick_smallest(hashed, quota, []).filter("_picked").select(*cols)


def split_quotas(label_counts: DataFrame, label: str, test_share: float) -> DataFrame:
    """Per-label test quotas: floor(share * rows) plus one for the largest remainders, summing to ceil(share * total)."""
    everything = Window.partitionBy()
    q = label_counts.withColumns({
        "_exact": F.col("_n") * F.lit(float(test_share)),
        "_total": F.ceil(F.sum("_n").over(everything) * F.lit(float(test_share))),
    }).withColumns({"_floor": F.floor("_exact")})
    q = q.withColumns({
        "_frac": F.col("_exact") - F.col("_floor"),
        "_left": F.col("_total") - F.sum("_floor").over(everything),
    })
    rank = F.row_number().over(Window.orderBy(F.desc("_frac"), F.asc(label)))
    return q.withColumn("quota", F.col("_floor") + F.when(rank <= F.col("_left"), 1).otherwise(0)).select(label, "quota")


def stratified_split(df: DataFrame, label: str = "is_correct", test_share: float = 0.25, seed: int = 42,
                     stratify: bool | None = True) -> DataFrame:
    """Tag every row 'train' or 'test': ceil(share * rows) test rows, each label within one row of its share.

    ``stratify=None`` stratifies only when every label has at least two rows;
    otherwise one quota applies to all rows together.
    """
    cols = df.columns
    hashed = _hashed(df, seed)
    counts = hashed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    if stratify is None:
        stats = counts.agg(F.count(F.lit(1)).alias("k"), F.min("_n").alias("m")).first()
        stratify = stats["k"] >= 2 and stats["m"] >= 2
    picked = (
        _pick_smallest(hashed, split_quotas(counts, label, test_share), [label]) if stratify
        else _pick_smallest(hashed, hashed.agg(F.ceil(F.count(F.lit(1)) * F.lit(float(test_share)))).scalar(), [])
    )
    return picked.select(*cols, F.when(F.col("_picked"), "test").otherwise("train").alias("split"))
