"""Running totals over ordered rows without one window partition per key.

A window over a key puts all of the key's rows in one task. When one key can
hold a large share of the data (a very active student, a diagnostic question,
one of a dozen skills), the rows are grouped into ordered blocks instead:
totals per block are computed by a hash aggregate, accumulated over blocks on
the small aggregated table, and only the rows of one block need a window to
get the running value inside it. ``blocks`` lists nested block columns, each
refining the previous one, and all must be non-decreasing in the row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEFORE = (Window.unboundedPreceding, -1)
NULL_TIME_BLOCK = 2 ** 62


def hour_block(ts: Column) -> Column:
    """Order-preserving block of a timestamp: hours since the epoch; null times form a last block."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(NULL_TIME_BLOCK)).cast("bigint")


def day_block(ts: Column) -> Column:
    """Order-preserving block of a timestamp: days since the epoch; null times form a last block."""
    return F.coalesce(F.unix_date(F.to_date(ts)).cast("bigint"), F.lit(NULL_TIME_BLOCK)).cast("bigint")


def running_before(df: DataFrame, keys: Sequence[str], blocks: Sequence[str], order: Sequence[Column],
                   values: dict[str, Column], prefix: str) -> DataFrame:
    """Add ``{prefix}_n`` and ``{prefix}_{name}``: row count and sums of earlier rows with the same keys.

    "Earlier" is the order (blocks..., order...). The rows are aggregated once and
    joined once; the levels meet on the aggregated table.
    """
    keys, blocks = list(keys), list(blocks)
    work = df.withColumns({f"__v_{name}": v.cast("bigint") for name, v in values.items()})
    vnames = [f"__v_{name}" for name in values]
    # Running value inside the finest block.
    inside = Window.partitionBy(*keys, *blocks).orderBy(*order).rowsBetween(*BEFORE)
    work = work.withColumns({"__in_n": F.coalesce(F.count(F.lit(1)).over(inside), F.lit(0))} | {
        f"__in_{v}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in vnames
    })
    finest = work.groupBy(*keys, *blocks).agg(
        F.count(F.lit(1)).alias("__t_n"), *[F.sum(v).alias(f"__t_{v}") for v in vnames]
    )
    # For each level, the totals of earlier blocks inside the enclosing block, gathered on the aggregated table.
    offsets = finest.select(*keys, *blocks)
    sums = ["n", *vnames]
    for level in range(len(blocks)):
        outer, this = blocks[:level], blocks[level]
        per = finest.groupBy(*keys, *blocks[: level + 1]).agg(*[F.sum(f"__t_{x}").alias(f"__b_{x}") for x in sums])
        w = Window.partitionBy(*keys, *outer).orderBy(this).rowsBetween(*BEFORE)
        per = per.select(*keys, *blocks[: level + 1], *[F.coalesce(F.sum(f"__b_{x}").over(w), F.lit(0)).alias(f"__o{level}_{x}") for x in sums])
        offsets = offsets.join(per, keys + blocks[: level + 1])
    earlier = [sum((F.col(f"__o{level}_{x}") for level in range(len(blocks))), F.lit(0)).alias(f"__o_{x}") for x in sums]
    work = work.join(offsets.select(*keys, *blocks, *earlier), keys + blocks, "left")
    out = work.withColumns({
        f"{prefix}_{name}": (F.col(f"__in_{x}") + F.coalesce(F.col(f"__o_{x}"), F.lit(0))).cast("bigint")
        for name, x in zip(["n", *values], sums)
    })
    drop = [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)


def previous_value(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column], value: str,
                   sort_key: Column, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row with the same keys in (block, order) order; null for the first.

    Inside a block this is a lag; the first row of a block takes the last
    value of the key's previous non-empty block, found on the aggregated
    per-block table. ``sort_key`` must order rows within a block like ``order``.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*order)
    work = df.withColumn("__lag", F.lag(value, 1).over(inside)).withColumn("__first", F.row_number().over(inside) == 1)
    last = df.groupBy(*keys, block).agg(F.max_by(F.col(value), sort_key).alias("__last"))
    last = last.withColumn("__prev_block_last", F.lag("__last", 1).over(Window.partitionBy(*keys).orderBy(block)))
    work = work.join(last.select(*keys, block, "__prev_block_last"), keys + [block], "left")
    return work.withColumn(out, F.when(F.col("__first"), F.col("__prev_block_last")).otherwise(F.col("__lag"))).drop(
        "__lag", "__first", "__prev_block_last")


def minute_block(ts: Column) -> Column:
    """Order-preserving block of a timestamp: minutes since the epoch; null times form a last block."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(60_000_000)), F.lit(NULL_TIME_BLOCK)).cast("bigint")


def running_max_before(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column], value: Column,
                       out: str) -> DataFrame:
    """``out`` = the largest non-null ``value`` among earlier rows with the same keys (null if none)."""
    keys = list(keys)
    work = df.withColumn("__mv", value)
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(*BEFORE)
    work = work.withColumn("__in_max", F.max("__mv").over(inside))
    per = work.groupBy(*keys, block).agg(F.max("__mv").alias("__b_max"))
    per = per.withColumn("__o_max", F.max("__b_max").over(Window.partitionBy(*keys).orderBy(block).rowsBetween(*BEFORE)))
    work = work.join(per.select(*keys, block, "__o_max"), keys + [block], "left")
    return work.withColumn(out, F.greatest(F.col("__in_max"), F.col("__o_max"))).drop("__mv", "__in_max", "__o_max")
