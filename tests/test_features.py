import pytest

from edumetry.operators import features
from edumetry.plans import feature_jobs as jobs

from conftest import check_against_sql

CASES = [
    (jobs.infer_answer_key, features.INFER_ANSWER_KEY_SQL, ["question_id"]),
    (jobs.backfill_answer_key, features.BACKFILL_ANSWER_KEY_SQL, ["answer_id"]),
    (jobs.train_statistics, features.TRAIN_STATISTICS_SQL, ["key_type", "key_id"]),
    (jobs.loo_priors, features.LOO_PRIORS_SQL, None),
    (jobs.holdout_priors, features.HOLDOUT_PRIORS_SQL, ["answer_id"]),
    (jobs.split_coverage, features.SPLIT_COVERAGE_SQL, None),
    (jobs.feature_frame, features.FEATURE_FRAME_SQL, None),
    (jobs.modeling_table, features.MODELING_TABLE_SQL, None),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_feature_jobs_match_reference_sql(spark, sf_dir, job, sql, keys):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_feature_jobs_on_odd_rows(spark, odd_dir, job, sql, keys):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys)


def _answers(spark, rows):
    return spark.createDataFrame(rows, "answer_id long, user_id long, question_id long, is_correct int")


def test_leave_one_out_example(spark):
    train = _answers(spark, [(1, 1, 10, 1), (2, 1, 11, 1), (3, 1, 12, 0), (4, 2, 13, 1)])
    meta = spark.createDataFrame([(10, "[1]")], "question_id long, subject_ids string")
    got = {r.answer_id: (r.student_attempts_prior, r.student_accuracy_prior) for r in features.loo_priors(train, meta).collect()}
    assert got == {1: (2, 0.5), 2: (2, 0.5), 3: (2, 1.0), 4: (0, 0.75)}
    test = _answers(spark, [(9, 1, 10, 0), (8, 9, 10, 1)])
    held = {r.user_id: (r.student_attempts_prior, r.student_accuracy_prior) for r in features.holdout_priors(test, train, meta).collect()}
    assert held[1][0] == 3 and abs(held[1][1] - 2 / 3) < 1e-12
    assert held[9] == (0, 0.75)


def test_test_labels_never_change_priors(spark, sf_dir):
    from pyspark.sql import functions as F
    from edumetry.sources.tables import load
    responses, meta = load(spark, sf_dir, "responses"), load(spark, sf_dir, "question_meta")
    test = load(spark, sf_dir, "test_responses")
    flipped = test.withColumn("is_correct", 1 - F.col("is_correct"))
    cols = [c for c in features.PRIOR_COLUMNS]
    a = features.holdout_priors(test, responses, meta).select("answer_id", *cols).orderBy("answer_id").collect()
    b = features.holdout_priors(flipped, responses, meta).select("answer_id", *cols).orderBy("answer_id").collect()
    assert a == b
