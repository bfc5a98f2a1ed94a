"""Subject tags of questions: list expansion, per-question features and per-subject statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio
from edumetry.functions.lists import parse_subject_list, subject_list_duckdb
from edumetry.operators.assessment import question_stats
from edumetry.sources.scans import scan_subject_meta


def _subject_array(question_meta: DataFrame) -> DataFrame:
    text_col = "subject_ids" if "subject_ids" in question_meta.columns else "SubjectId"
    return question_meta.select(
        F.col("question_id").cast("bigint").alias("question_id"), parse_subject_list(F.col(text_col)).alias("subjects")
    )


def question_subjects(question_meta: DataFrame) -> DataFrame:
    """One row per (question, 1-based position, subject id); questions with an empty list give none."""
    return _subject_array(question_meta).select(
        "question_id", F.posexplode("subjects").alias("pos", "subject_id")
    ).select("question_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("subject_id").cast("int"))


def question_features(question_meta: DataFrame) -> DataFrame:
    """Per question: tag count, second tag (broad area) and last tag (leaf); -1 when absent."""
    arr = _subject_array(question_meta)
    return arr.select(
        "question_id",
        F.size("subjects").cast("int").alias("subject_count"),
        F.coalesce(F.try_element_at("subjects", F.lit(2)), F.lit(-1)).cast("int").alias("level1_subject_id"),
        F.coalesce(F.try_element_at("subjects", F.lit(-1)), F.lit(-1)).cast("int").alias("leaf_subject_id"),
    )


def question_subject_counts(responses: DataFrame, question_meta: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """For every answered question: tag count (null without metadata), attempts and accuracy."""
    stats = (stats if stats is not None else question_stats(responses, ordered=False)).select("question_id", "attempts", "correct")
    feats = question_features(question_meta).select("question_id", "subject_count")
    return stats.join(feats, "question_id", "left").select(
        "question_id", "subject_count", "attempts", ratio(F.col("correct"), F.col("attempts")).alias("accuracy")
    )


def subject_stats(responses: DataFrame, question_meta: DataFrame, subject_meta: DataFrame,
                  stats: DataFrame | None = None) -> DataFrame:
    """Per subject tag: distinct questions, summed attempts and correct, accuracy, difficulty and tree data.

    Question totals are aggregated first and only then joined to the tag rows,
    so the join sees one row per question, not one per answer.
    """
    stats = (stats if stats is not None else question_stats(responses, ordered=False)).select("question_id", "attempts", "correct")
    tags = question_subjects(question_meta).select("question_id", "subject_id")
    per_subject = tags.join(stats, "question_id", "inner").groupBy("subject_id").agg(
        F.count_distinct("question_id").alias("n_questions"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("correct").cast("bigint").alias("correct"),
    )
    subjects = scan_subject_meta(subject_meta)
    return (
        per_subject.withColumn("accuracy", ratio(F.col("correct"), F.col("attempts")))
        .withColumn("difficulty", F.lit(1.0) - F.col("accuracy"))
        .join(subjects, "subject_id", "left")
        .select("subject_id", "n_questions", "attempts", "correct", "accuracy", "difficulty", "name", "parent_id", "level")
        .orderBy(F.desc("difficulty"), F.desc("attempts"), "subject_id")
    )


def _ranked_subjects(stats: DataFrame, min_attempts: int, k: int, hardest: bool) -> DataFrame:
    order = [F.asc("accuracy") if hardest else F.desc("accuracy"), F.desc("attempts"), F.asc("subject_id")]
    top = stats.filter(F.col("attempts") >= F.lit(min_attempts)).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "subject_id",
        F.coalesce(F.col("name"), F.col("subject_id").cast("string")).alias("label"), "attempts", "accuracy",
    )


def hardest_subjects(responses, question_meta, subject_meta, min_attempts: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` least accurate subjects with at least ``min_attempts`` attempts, labelled by name or id."""
    return _ranked_subjects(subject_stats(responses, question_meta, subject_meta), min_attempts, k, hardest=True)


def easiest_subjects(responses, question_meta, subject_meta, min_attempts: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` most accurate subjects with at least ``min_attempts`` attempts."""
    return _ranked_subjects(subject_stats(responses, question_meta, subject_meta), min_attempts, k, hardest=False)


# Reference SQL (DuckDB) over the raw views.
_PARSED = "parsed AS (SELECT question_id, " + subject_list_duckdb("subject_ids") + " AS subjects FROM question_meta)"

QUESTION_SUBJECTS_SQL = "WITH " + _PARSED + """
SELECT question_id, CAST(generate_subscripts(subjects, 1) AS INTEGER) AS position, unnest(subjects) AS subject_id
FROM parsed
"""

QUESTION_FEATURES_SQL = "WITH " + _PARSED + """
SELECT question_id, CAST(len(subjects) AS INTEGER) AS subject_count,
       CAST(coalesce(subjects[2], -1) AS INTEGER) AS level1_subject_id,
       CAST(coalesce(CASE WHEN len(subjects) > 0 THEN subjects[len(subjects)] END, -1) AS INTEGER) AS leaf_subject_id
FROM parsed
"""

QUESTION_SUBJECT_COUNTS_SQL = "WITH " + _PARSED + """,
q AS (SELECT question_id, count(*)::BIGINT AS attempts, sum(is_correct)::DOUBLE / count(*) AS accuracy FROM responses GROUP BY 1)
SELECT q.question_id, CAST(len(parsed.subjects) AS INTEGER) AS subject_count, q.attempts, q.accuracy
FROM q LEFT JOIN parsed USING (question_id)
"""

_SUBJECT_STATS_BODY = "WITH " + _PARSED + """,
tags AS (SELECT question_id, unnest(subjects) AS subject_id FROM parsed),
q AS (SELECT question_id, count(*) AS attempts, sum(is_correct) AS correct FROM responses GROUP BY 1),
s AS (SELECT subject_id, count(DISTINCT question_id)::BIGINT AS n_questions, sum(attempts)::BIGINT AS attempts,
             sum(correct)::BIGINT AS correct FROM tags JOIN q USING (question_id) GROUP BY 1),
meta AS (SELECT subject_id, name,
                CASE WHEN regexp_full_match(trim(parent_id), '[+-]?[0-9]+') THEN try_cast(trim(parent_id) AS INTEGER) END AS parent_id,
                level FROM subject_meta),
stats AS (
  SELECT s.subject_id, n_questions, attempts, correct, correct::DOUBLE / attempts AS accuracy,
         1.0::DOUBLE - correct::DOUBLE / attempts AS difficulty, meta.name, meta.parent_id, meta.level
  FROM s LEFT JOIN meta USING (subject_id)
)"""

SUBJECT_STATS_SQL = _SUBJECT_STATS_BODY + """
SELECT * FROM stats ORDER BY difficulty DESC, attempts DESC, subject_id
"""

HARDEST_SUBJECTS_SQL = _SUBJECT_STATS_BODY + """
SELECT CAST(row_number() OVER (ORDER BY accuracy, attempts DESC, subject_id) AS INTEGER) AS rank, subject_id,
       coalesce(name, CAST(subject_id AS VARCHAR)) AS label, attempts, accuracy
FROM stats WHERE attempts >= 1000 ORDER BY rank LIMIT 10
"""

EASIEST_SUBJECTS_SQL = _SUBJECT_STATS_BODY + """
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, attempts DESC, subject_id) AS INTEGER) AS rank, subject_id,
       coalesce(name, CAST(subject_id AS VARCHAR)) AS label, attempts, accuracy
FROM stats WHERE attempts >= 1000 ORDER BY rank LIMIT 10
"""
