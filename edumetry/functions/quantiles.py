"""Exact quantiles without one task that holds all values.

Different values are counted, sorted over all tasks and checkpointed. The totals of
the sorted runs show which runs hold the wanted places, and only those are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.session import checkpoint_root


def exact_quantiles(df: DataFrame, features: dict[str, Column], shares: Sequence[float]) -> DataFrame:
    """(feature, quantiles): linearly interpolated quantiles of each feature's non-null values, null if it has none."""
    checkpoint_root(df.sparkSession)
    values = F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value")) for name, value in features.items()])
    counted = df.select(F.inline(values)).filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.repartitionByRange("feature", "value").withColumn("run", F.spark_partition_id()).checkpoint()

    of_feature = Window.partitionBy("feature")
    earlier = of_feature.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = counted.groupBy("feature", "run").agg(F.sum("n").alias("rows")).select(
        "feature", "run", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(of_feature).alias("total"))
    places = [F.lit(float(share)) * (F.col("total") - 1) for share in shares]
    ends = [end for place in places for end in (F.floor(place), F.ceil(place))]
    holds = F.lit(False)
    for end in ends:
        holds |= end.between(F.col("before"), F.col("before") + F.col("rows") - 1)

    up_to = F.sum("n").over(Window.partitionBy("feature", "run").orderBy("value"))
    numbered = counted.join(runs.filter(holds), ["feature", "run"]).withColumn("last", F.col("before") + up_to - 1)
    found = numbered.groupBy("feature", "total").agg(*[F.min(F.when(F.col("last") >= end, F.col("value"))).alias(f"v{k}") for k, end in enumerate(ends)])
    between = [F.col(f"v{2 * k}") + (F.col(f"v{2 * k + 1}") - F.col(f"v{2 * k}")) * (place - F.floor(place)) for k, place in enumerate(places)]
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(found.select("feature", F.array(*between).alias("quantiles")), "feature", "left")
