"""Jobs over the answer log and its metadata (``responses``, ``question_meta``, ``subject_meta``,
``student_meta``, ``answer_meta``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.operators import answers, assessment, cohorts, forecasts, ratings, subjects
from edumetry.session import checkpoint_root, run_folder
from edumetry.sources import scans
from edumetry.sources.scans import scan_responses as _scan_responses
from edumetry.sources.scans import scan_subject_meta as _scan_subject_meta
from edumetry.sources.tables import load


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "responses")


def student_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.student_stats(_responses(spark, source_dir))


def question_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.question_stats(_responses(spark, source_dir))


def answer_option_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.answer_option_summary(_responses(spark, source_dir))


def option_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.option_confusion(_responses(spark, source_dir))


def top_distractor(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.top_distractor(_responses(spark, source_dir))


def top_wrong_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.top_wrong_patterns(_responses(spark, source_dir))


def student_attempt_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.student_attempt_bins(spark, _responses(spark, source_dir))


def question_accuracy_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.question_accuracy_bins(spark, _responses(spark, source_dir))


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.dataset_summary(_responses(spark, source_dir))


def dataset_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.dataset_summary_approx(_responses(spark, source_dir))


def hardest_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.hardest_questions(_responses(spark, source_dir))


def question_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.question_subjects(load(spark, source_dir, "question_meta"))


def question_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.question_features(load(spark, source_dir, "question_meta"))


def question_subject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.question_subject_counts(_responses(spark, source_dir), load(spark, source_dir, "question_meta"))


def subject_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.subject_stats(
        _responses(spark, source_dir), load(spark, source_dir, "question_meta"), load(spark, source_dir, "subject_meta")
    )


def hardest_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.hardest_subjects(
        _responses(spark, source_dir), load(spark, source_dir, "question_meta"), load(spark, source_dir, "subject_meta")
    )


def easiest_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return subjects.easiest_subjects(
        _responses(spark, source_dir), load(spark, source_dir, "question_meta"), load(spark, source_dir, "subject_meta")
    )


def student_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.student_features(load(spark, source_dir, "student_meta"))


def accuracy_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.accuracy_by_gender(_responses(spark, source_dir), load(spark, source_dir, "student_meta"))


def accuracy_by_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.accuracy_by_premium(_responses(spark, source_dir), load(spark, source_dir, "student_meta"))


def accuracy_by_birth_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.accuracy_by_birth_year(_responses(spark, source_dir), load(spark, source_dir, "student_meta"))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.null_profile(
        {"student_meta": load(spark, source_dir, "student_meta"), "answer_meta": load(spark, source_dir, "answer_meta")}
    )


def answer_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.answer_time_range(load(spark, source_dir, "answer_meta"))


def answers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.answers_by_month(load(spark, source_dir, "answer_meta"))


def answers_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.answers_by_hour(load(spark, source_dir, "answer_meta"))


def scan_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_responses(_responses(spark, source_dir), load(spark, source_dir, "test_responses"))


def scan_subject_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scan_subject_meta(load(spark, source_dir, "subject_meta"))


def question_discrimination(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.question_discrimination(_responses(spark, source_dir))


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.daily_activity(load(spark, source_dir, "answer_meta"))


def distractor_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.distractor_cohorts(_responses(spark, source_dir), load(spark, source_dir, "student_meta"))


def scan_question_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return scans.scan_question_meta(load(spark, source_dir, "question_meta"))


def scan_student_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return scans.scan_student_meta(load(spark, source_dir, "student_meta"))


def scan_answer_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    return scans.scan_answer_meta(load(spark, source_dir, "answer_meta"))


def clean_answer_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the answer log without repeated rows, contradictory answers apart; returns both parts.

    ``log=clean`` and ``log=quarantine`` in the output folder hold the parts, written in one pass.
    """
    out = output_dir or run_folder(spark, "clean-answer-log")
    part = F.when(F.col("key_conflict") | F.col("label_conflict"), "quarantine").otherwise("clean")
    checked = answers.checked_answers(_responses(spark, source_dir))
    checked.withColumn("log", part).write.mode("overwrite").partitionBy("log").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def class_quiz_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return answers.class_quiz_report(_responses(spark, source_dir), load(spark, source_dir, "answer_meta"))


def misconception_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return answers.misconception_links(_responses(spark, source_dir))


def ability_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate all students and questions of the answer log together."""
    checkpoint_root(spark)
    return ratings.ability_difficulty(_responses(spark, source_dir))


def confident_mistakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return answers.confident_mistakes(_responses(spark, source_dir), load(spark, source_dir, "answer_meta"))


def question_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    return answers.question_bias(_responses(spark, source_dir), load(spark, source_dir, "student_meta"))


def option_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.option_forecast(_responses(spark, source_dir))


def monthly_backtest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The scored answers are kept in the output folder, a new one by default."""
    out = output_dir or run_folder(spark, "monthly-backtest")
    return forecasts.monthly_backtest(_responses(spark, source_dir), load(spark, source_dir, "answer_meta"), out)
