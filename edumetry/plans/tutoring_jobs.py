"""Jobs over the tutoring tables (``questions``, ``interactions``, ``submissions``, ``actions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edumetry.operators import history, recommend, tutoring
from edumetry.sources.scans import scan_interactions, scan_questions
from edumetry.sources.tables import load


def _bank(spark, source_dir) -> DataFrame:
    return scan_questions(load(spark, source_dir, "questions"))


def _subs(spark, source_dir) -> DataFrame:
    return load(spark, source_dir, "submissions")


def _log(spark, source_dir) -> DataFrame:
    return scan_interactions(load(spark, source_dir, "interactions"))


def scan_questions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed bank with its required columns and row order (unused extra columns left out)."""
    return _bank(spark, source_dir).select(
        "question_id", "skill_id", "question_text", "answer", "answer_type", "difficulty", "seq"
    )


def grade_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.grade_submissions(_subs(spark, source_dir), _bank(spark, source_dir))


def diagnose_misconceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.diagnose_misconceptions(_bank(spark, source_dir))


def hint_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.hint_requests(_subs(spark, source_dir), _bank(spark, source_dir))


def tutor_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.tutor_turns(_subs(spark, source_dir), _bank(spark, source_dir))


def log_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.log_submissions(_subs(spark, source_dir), _bank(spark, source_dir))


def resolve_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tutoring.resolve_questions(_subs(spark, source_dir), _bank(spark, source_dir))


def unseen_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend.unseen_questions(_log(spark, source_dir), _bank(spark, source_dir))


def recommend_next(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next question for every student in the practice log or with pending submissions."""
    return recommend.recommend_next(_log(spark, source_dir), _bank(spark, source_dir), roster=_subs(spark, source_dir))


def hint_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.hint_levels(load(spark, source_dir, "actions"))


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history_features(_log(spark, source_dir))
