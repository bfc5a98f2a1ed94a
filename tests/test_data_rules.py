"""Small cases with expected values written by hand."""

from pyspark.sql import functions as F

from edumetry.functions.columns import lenient_timestamp
from edumetry.operators import cohorts, sampling


def test_only_iso_timestamps_parse(spark):
    texts = ["2026-03-02T12:30:00Z", "2026-03-02T12:30:00.123456+00:00", "2026", "2026-03-02", "12:30", "not recorded", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = {r.k: r.t for r in rows.select("k", lenient_timestamp(F.col("t")).alias("t")).collect()}
    assert [found[k] is not None for k in range(7)] == [True, True, False, False, False, False, False]


def test_birth_year_needs_a_date(spark):
    rows = spark.createDataFrame([(1, 1, 1, "2009-05-01 00:00:00.000"), (2, 1, None, "12:30"), (3, 1, 0, "unknown")],
                                 "user_id long, gender int, premium_pupil int, date_of_birth string")
    assert {r.user_id: r.birth_year for r in cohorts.student_features(rows).collect()} == {1: 2009, 2: None, 3: None}


def test_sampling_keeps_rows_with_nulls(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("half"), F.lit(None).cast("int").alias("none"),
                                      (F.col("id") % 2).cast("int").alias("is_correct"))
    assert sampling.sample_rows(rows, n=1000).count() == 1000
    assert sampling.stratified_split(rows).count() == 20_000


def test_split_keeps_the_label_mix_beside_a_single_row(spark):
    rows = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(40, 2)], "id int, is_correct int")
    tests = sampling.stratified_split(rows).where("split = 'test'").groupBy("is_correct").count().collect()
    found = {r["is_correct"]: r["count"] for r in tests}
    assert found[0] == 5 and found[1] == 5
