"""Typed scans of the raw tables: required columns checked, types fixed, text parsed.

Each scan takes the raw DataFrame (as read from Parquet, CSV or a stream) and
returns the typed form the operators expect. Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.functions.columns import dated_timestamp, lenient_timestamp, strip_space
from edumetry.functions.lists import parse_subject_list, subject_list_duckdb

QUESTION_COLUMNS = ("question_id", "skill_id", "question_text", "answer", "answer_type", "difficulty")
INTERACTION_COLUMNS = ("student_id", "question_id", "skill_id", "student_answer", "correct", "hint_used", "timestamp")


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; the message names every one."""


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")


def _cast_named(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.col(name).cast(kind) for name, kind in casts.items() if name in df.columns})


def scan_questions(raw: DataFrame) -> DataFrame:
    """The question bank with ids, skill and answer as text and difficulty as an integer.

    Nothing is trimmed or case-folded; a null answer stays null.
    """
    require_columns(raw, QUESTION_COLUMNS, "questions")
    return _cast_named(
        raw,
        {"question_id": "string", "skill_id": "string", "question_text": "string", "answer": "string",
         "answer_type": "string", "difficulty": "int", "seq": "bigint"},
    )


def scan_interactions(raw: DataFrame) -> DataFrame:
    """The practice log with integer flags and timestamps parsed as UTC (bad text gives null)."""
    require_columns(raw, INTERACTION_COLUMNS, "interactions")
    typed = _cast_named(
        raw,
        {"student_id": "string", "question_id": "string", "skill_id": "string", "student_answer": "string",
         "correct": "int", "hint_used": "int", "seq": "bigint"},
    )
    ts_type = dict(raw.dtypes)["timestamp"]
    if ts_type.startswith("timestamp"):
        return typed.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    return typed.withColumn("timestamp", lenient_timestamp(F.col("timestamp").cast("string")))


def scan_responses(responses: DataFrame, test_responses: DataFrame, cap: int | None = None) -> DataFrame:
    """Training and held-out answers in one frame tagged by ``split``.

    With ``cap`` each split keeps its ``cap`` rows of lowest ``answer_id``
    (a distributed top-k, not a full sort).
    """
    cols = ["question_id", "user_id", "answer_id", "is_correct"]
    train = responses.select(
        F.lit("train").alias("split"), *[F.col(c).cast("bigint" if c.endswith("_id") else "int") for c in cols],
        F.col("correct_answer").cast("int"), F.col("answer_value").cast("int"),
    )
    test = test_responses.select(
        F.lit("test").alias("split"), *[F.col(c).cast("bigint" if c.endswith("_id") else "int") for c in cols],
        F.lit(None).cast("int").alias("correct_answer"), F.lit(None).cast("int").alias("answer_value"),
    )
    if cap is not None:
        train = train.orderBy("answer_id").limit(cap)
        test = test.orderBy("answer_id").limit(cap)
    return train.unionByName(test)


def clean_parent_id(col):
    """Parent reference text to an integer: trimmed whole numbers only; 'NULL', blank and junk give null."""
    text = strip_space(col.cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def scan_subject_meta(raw: DataFrame) -> DataFrame:
    """The subject tree with ``parent_id`` cleaned to an integer."""
    return raw.select(
        F.col("subject_id").cast("int"), F.col("name").cast("string"),
        clean_parent_id(F.col("parent_id")).alias("parent_id"), F.col("level").cast("int"),
    )


def scan_question_meta(raw: DataFrame) -> DataFrame:
    """Questions with their subject list as integers, broadest first; empty where the text holds no valid list."""
    return raw.select(F.col("question_id").cast("bigint"), parse_subject_list(F.col("subject_ids")).alias("subject_ids"))


def scan_student_meta(raw: DataFrame) -> DataFrame:
    """Students with their date of birth as a date; text without a whole valid date gives null."""
    return raw.select(
        F.col("user_id").cast("bigint"), F.col("gender").cast("int"),
        F.to_date(dated_timestamp(F.col("date_of_birth").cast("string"))).alias("date_of_birth"),
        F.col("premium_pupil").cast("int"),
    )


def scan_answer_meta(raw: DataFrame) -> DataFrame:
    """Answer metadata, repeated rows included, with the answer time as a timestamp."""
    return raw.select(
        F.col("answer_id").cast("bigint"), dated_timestamp(F.col("date_answered").cast("string")).alias("date_answered"),
        F.col("confidence").cast("double"),
        *[F.col(c).cast("bigint") for c in ("group_id", "quiz_id", "scheme_of_work_id")],
    )


# Reference SQL (DuckDB) for the scans, over views named after the raw tables.
SCAN_INTERACTIONS_SQL = """
SELECT student_id, question_id, skill_id, student_answer, CAST(correct AS INTEGER) AS correct,
       CAST(hint_used AS INTEGER) AS hint_used, try_cast("timestamp" AS TIMESTAMPTZ) AS "timestamp", seq
FROM interactions
"""

SCAN_QUESTIONS_SQL = """
SELECT question_id, skill_id, question_text, answer, answer_type, CAST(difficulty AS INTEGER) AS difficulty, seq
FROM questions
"""

SCAN_RESPONSES_SQL = """
SELECT 'train' AS split, question_id, user_id, answer_id, is_correct, correct_answer, answer_value FROM responses
UNION ALL
SELECT 'test' AS split, question_id, user_id, answer_id, is_correct, NULL::INTEGER, NULL::INTEGER FROM test_responses
"""

SCAN_SUBJECT_META_SQL = """
SELECT subject_id, name,
       CASE WHEN regexp_full_match(trim(parent_id), '[+-]?[0-9]+') THEN try_cast(trim(parent_id) AS INTEGER) END AS parent_id,
       level
FROM subject_meta
"""

SCAN_QUESTION_META_SQL = f"SELECT question_id, {subject_list_duckdb('subject_ids')} AS subject_ids FROM question_meta"

SCAN_STUDENT_META_SQL = """
SELECT user_id, gender, CAST(try_cast(date_of_birth AS TIMESTAMP) AS DATE) AS date_of_birth, premium_pupil FROM student_meta
"""

SCAN_ANSWER_META_SQL = """
SELECT answer_id, try_cast(date_answered AS TIMESTAMP) AS date_answered, confidence, group_id, quiz_id, scheme_of_work_id
FROM answer_meta
"""
