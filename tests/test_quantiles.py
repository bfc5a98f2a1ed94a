import numpy as np
import pytest
from pyspark.sql import functions as F

from edumetry.functions.quantiles import exact_quantiles
from edumetry.operators import encoding
from edumetry.plans import model_jobs

SHARES = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_equal_numpy(spark):
    """Many copies of one value, halves between values, a single value, and none."""
    rng = np.random.default_rng(0)
    columns = {"spread": rng.normal(size=999), "copies": np.where(rng.random(999) < 0.6, 7.0, rng.integers(-50, 50, 999)), "one": np.full(999, np.nan), "none": np.full(999, np.nan)}
    columns["one"][5] = 3.5
    rows = [[None if np.isnan(x) else float(x) for x in row] for row in np.array(list(columns.values())).T]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    found = {r.feature: r.quantiles for r in exact_quantiles(df, {c: F.col(c) for c in columns}, SHARES).collect()}
    assert found.pop("none") is None
    for name, quantiles in found.items():
        assert quantiles == pytest.approx(np.nanquantile(columns[name], SHARES).tolist()), name


def test_scaling_uses_filled_values(spark, small_dir):
    """Each mean and deviation again with numpy."""
    train = model_jobs.official_modeling_rows(spark, small_dir, sample_size=None).filter("split = 'train'").toPandas()
    found = {r.feature: r for r in model_jobs.standardize(spark, small_dir).collect()}
    assert set(found) == set(encoding.NUMERIC_FEATURES)
    for name, r in found.items():
        values = train[name].astype(float)
        values = values.fillna(values.median())
        assert (r["mean"], r["std"]) == pytest.approx((values.mean(), values.std(ddof=0)))
