"""Load the named Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ASSESSMENT_TABLES = ("responses", "test_responses", "answer_meta", "student_meta", "question_meta", "subject_meta")
TUTORING_TABLES = ("questions", "interactions", "submissions", "actions")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))
