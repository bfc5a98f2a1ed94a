"""Jobs over the practice log (``interactions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edumetry.operators import practice, tracing
from edumetry.sources.scans import scan_interactions
from edumetry.sources.tables import load


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_interactions(load(spark, source_dir, "interactions"))


def skill_mastery(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.skill_mastery(_log(spark, source_dir))


def skill_mastery_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.skill_mastery_trend(_log(spark, source_dir))


def cohort_mastery(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.cohort_mastery(_log(spark, source_dir))


def interaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.interaction_summary(_log(spark, source_dir))


def skill_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.skill_summary(_log(spark, source_dir))


def question_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.question_summary(_log(spark, source_dir))


def student_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.student_kpis(_log(spark, source_dir))


def attempt_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice.attempt_trend(_log(spark, source_dir))


def student_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of every student who has new submissions waiting to be graded."""
    raw_log = load(spark, source_dir, "interactions")
    students = load(spark, source_dir, "submissions").select("student_id")
    return practice.student_history(spark, raw_log, students)


def scan_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _log(spark, source_dir)


def knowledge_tracing(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracing.knowledge_tracing(_log(spark, source_dir))
