"""Evaluation jobs on stand-in scores: the three held-out accuracy priors, each treated as a fixed model.

They exercise the metric operators on the real held-out set without
training anything, which makes them quick to check against SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edumetry.operators import evaluation, features
from edumetry.sources.tables import load

STANDIN_MODELS = {
    "student_prior": "student_accuracy_prior",
    "question_prior": "question_accuracy_prior",
    "subject_prior": "subject_accuracy_prior",
}


def standin_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    priors = features.holdout_priors(
        load(spark, source_dir, "test_responses"), load(spark, source_dir, "responses"), load(spark, source_dir, "question_meta"))
    return evaluation.scores_from_columns(priors, STANDIN_MODELS)


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.classification_metrics(standin_scores(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.roc_auc(standin_scores(spark, source_dir))


def probability_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.probability_metrics(standin_scores(spark, source_dir))


def class_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.class_report(standin_scores(spark, source_dir))


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(standin_scores(spark, source_dir))
