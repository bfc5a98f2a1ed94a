"""Forecasts of chosen options and of later months."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumetry.operators.forecasts import monthly_backtest, option_forecast
from edumetry.plans import assessment_jobs
from edumetry.sources.tables import load

ANSWERS = "answer_id long, question_id long, user_id long, is_correct int, correct_answer int, answer_value int"
DATES = "answer_id long, date_answered string, confidence double, group_id long, quiz_id long, scheme_of_work_id long"


def made_up_answers(months=4, students=20, questions=6):
    """Invented answers: question q is right with chance 1 - q / 7, and some rows are repeated."""
    random.seed(9)
    answers, dates = [], []
    for k in range(months * students * questions):
        student, question = k % students, random.randrange(questions)
        right = random.random() < 1 - question / 7
        answers.append((k, question, student + (100 if k % 50 == 0 else 0), int(right), 2, 2 if right else random.choice((1, 3, 3, 4))))
        dates += [(k, f"2020-{k * months // (months * students * questions) + 1:02d}-15 10:00:00.000", None, 1, 1, 1)]
    return answers + answers[:25], dates + [(0, "2021-05-01 00:00:00.000", None, 1, 1, 1), (3, None, None, 1, 1, 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_chances_of_options(spark, request, folder):
    responses = load(spark, request.getfixturevalue(folder), "responses")
    found = option_forecast(responses).toPandas()
    answers = responses.toPandas().drop_duplicates("answer_id")
    assert len(found) == found.answer_id.nunique() == math.ceil(len(answers) / 4)
    chances = found[["p1", "p2", "p3", "p4"]].to_numpy()
    assert np.allclose(chances.sum(axis=1), 1) and (chances > 0).all()
    assert (chances.argmax(axis=1) + 1 == found.predicted).all()
    if folder == "small_dir":
        train = answers[~answers.answer_id.isin(found.answer_id)]
        chosen, asked = train.groupby(["question_id", "answer_value"]).size(), train.groupby("question_id").size()
        plain = [(chosen.get((q, v), 0) + 1) / (asked.get(q, 0) + 4) for q, v in zip(found.question_id, found.answer_value, strict=True)]
        assert np.log(chances[np.arange(len(found)), found.answer_value - 1]).mean() > np.log(plain).mean() + 0.02


def test_held_out_outcomes_are_not_used(spark):
    answers = spark.createDataFrame(made_up_answers()[0], ANSWERS)
    first = {r.answer_id: r for r in option_forecast(answers).collect()}
    assert len(first) == 120
    unknown = option_forecast(spark.createDataFrame([(k, k, k, 1, 1, 1) for k in range(4)], ANSWERS)).collect()
    assert [(r.p1, r.p2, r.p3, r.p4, r.predicted) for r in unknown] == [(0.25, 0.25, 0.25, 0.25, 1)]
    assert option_forecast(answers.limit(0)).count() == 0


def test_later_months_change_nothing(spark, tmp_path):
    answers, dates = made_up_answers()
    log, meta = spark.createDataFrame(answers, ANSWERS), spark.createDataFrame(dates, DATES)
    report = monthly_backtest(log, meta, f"{tmp_path}/whole").collect()
    assert [(r.month, r.train_answers, r.answers) for r in report] == [("2020-02", 120, 120), ("2020-03", 240, 120), ("2020-04", 360, 120)]
    other = log.withColumn("is_correct", F.when(F.col("answer_id") >= 360, 1 - F.col("is_correct")).otherwise(F.col("is_correct")))
    assert monthly_backtest(other, meta, f"{tmp_path}/changed").collect()[:2] == report[:2]

    scores = spark.read.parquet(f"{tmp_path}/whole/scores").toPandas()
    for r in report:
        month = scores[scores.month.astype(str) == r.month]
        right, chance = month.is_correct.to_numpy(), month.probability.to_numpy()
        pairs = np.sign(chance[right == 1][:, None] - chance[right == 0][None, :])
        assert r.roc_auc == pytest.approx((pairs.mean() + 1) / 2)
        assert r.log_loss == pytest.approx(-np.log(np.where(right == 1, chance, 1 - chance)).mean())
        assert r.accuracy == pytest.approx(((chance > 0.5) == right).mean())
        first = {a[2] for a in answers if a[0] < r.train_answers}
        assert r.new_student_share == pytest.approx((~month.user_id.isin(first)).mean())


def test_more_months_need_no_more_passes(spark, tmp_path):
    jobs = []
    for months in (3, 10):
        answers, dates = made_up_answers(months)
        spark.sparkContext.setJobGroup(f"{tmp_path}-{months}", "backtest")
        report = monthly_backtest(spark.createDataFrame(answers, ANSWERS), spark.createDataFrame(dates, DATES), f"{tmp_path}/{months}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{tmp_path}-{months}")))
        assert report.count() == months - 1
    spark.sparkContext.setJobGroup("tests", "")
    assert 0 < jobs[0] and jobs[1] < jobs[0] + 20, jobs


def test_one_month_or_none(spark, tmp_path):
    answers, dates = made_up_answers(months=1)
    log, meta = spark.createDataFrame(answers, ANSWERS), spark.createDataFrame(dates, DATES)
    assert monthly_backtest(log, meta, f"{tmp_path}/one").count() == 0
    assert monthly_backtest(log.limit(0), meta, f"{tmp_path}/none").count() == 0


def test_backtest_of_odd_rows(spark, odd_dir):
    report = assessment_jobs.monthly_backtest(spark, odd_dir).collect()
    assert [r.month for r in report] == sorted({r.month for r in report})
