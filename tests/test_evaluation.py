import pytest

from edumetry.operators import evaluation
from edumetry.plans import evaluation_jobs as jobs

from conftest import check_against_sql

CASES = [
    (jobs.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL, ["model"]),
    (jobs.roc_auc, evaluation.ROC_AUC_SQL, ["model"]),
    (jobs.probability_metrics, evaluation.PROBABILITY_METRICS_SQL, ["model"]),
    (jobs.class_report, evaluation.CLASS_REPORT_SQL, ["model", "label"]),
    (jobs.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL, ["model"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_evaluation_jobs_match_reference_sql(spark, sf_dir, job, sql, keys):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_evaluation_jobs_on_odd_rows(spark, odd_dir, job, sql, keys):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys)


def _fixed(spark):
    labels = [1, 1, 0, 1, 0, 0]
    probs = [0.9, 0.6, 0.6, 0.4, 0.3, 0.1]
    return spark.createDataFrame(
        [("m", y, int(p > 0.5), p, p) for y, p in zip(labels, probs)],
        "model string, label int, prediction int, score double, probability double",
    )


def test_metrics_worked_example(spark):
    s = _fixed(spark)
    m = evaluation.classification_metrics(s).collect()[0]
    for v in (m.accuracy, m.precision, m.recall, m.f1):
        assert abs(v - 2 / 3) < 1e-12
    assert abs(evaluation.roc_auc(s).collect()[0].roc_auc - 5 / 6) < 1e-12
    pm = evaluation.probability_metrics(s).collect()[0]
    assert abs(pm.log_loss - 0.485134) < 1e-6 and abs(pm.brier - 0.165) < 1e-12


def test_majority_like_scores(spark):
    s = spark.createDataFrame([("m", y, 1, 1.0, 1.0) for y in [1, 0, 1, 1]], "model string, label int, prediction int, score double, probability double")
    assert evaluation.roc_auc(s).collect()[0].roc_auc == 0.5
    m = evaluation.classification_metrics(s).collect()[0]
    assert m.recall == 1.0 and m.accuracy == 0.75
    one = spark.createDataFrame([("m", 1, 1, 0.3, 0.3)], "model string, label int, prediction int, score double, probability double")
    assert evaluation.roc_auc(one).collect()[0].roc_auc is None


def test_margin_only_model_has_no_probability_metrics(spark):
    s = spark.createDataFrame([("svm", 1, 1, 2.5, None), ("svm", 0, 0, -1.0, None)],
                              "model string, label int, prediction int, score double, probability double")
    r = evaluation.probability_metrics(s).collect()[0]
    assert r.log_loss is None and r.brier is None
