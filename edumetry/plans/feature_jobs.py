"""Jobs building correctness features from the answer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edumetry.operators import features
from edumetry.sources.tables import load


def _t(spark, d, name):
    return load(spark, d, name)


def infer_answer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.infer_answer_key(_t(spark, source_dir, "responses"))


def backfill_answer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.backfill_answer_key(_t(spark, source_dir, "test_responses"), _t(spark, source_dir, "responses"))


def train_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.train_statistics(_t(spark, source_dir, "responses"), _t(spark, source_dir, "question_meta"))


def loo_priors(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.loo_priors(_t(spark, source_dir, "responses"), _t(spark, source_dir, "question_meta"))


def holdout_priors(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.holdout_priors(
        _t(spark, source_dir, "test_responses"), _t(spark, source_dir, "responses"), _t(spark, source_dir, "question_meta"))


def split_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.split_coverage(
        _t(spark, source_dir, "test_responses"), _t(spark, source_dir, "responses"), _t(spark, source_dir, "question_meta"))


def feature_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.feature_frame(
        _t(spark, source_dir, "responses"), _t(spark, source_dir, "question_meta"), _t(spark, source_dir, "student_meta"))


def modeling_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training answer (priors over the whole log) and every held-out answer, with the fifteen features."""
    responses = _t(spark, source_dir, "responses")
    return features.modeling_table(
        responses, _t(spark, source_dir, "test_responses"), responses,
        _t(spark, source_dir, "question_meta"), _t(spark, source_dir, "student_meta"))
