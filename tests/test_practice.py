import pytest

from edumetry.operators import practice
from edumetry.plans import practice_jobs

from conftest import check_against_sql

CASES = [
    (practice_jobs.skill_mastery, practice.SKILL_MASTERY_SQL, ["student_id", "skill_id"], False),
    (practice_jobs.interaction_summary, practice.INTERACTION_SUMMARY_SQL, None, False),
    (practice_jobs.skill_summary, practice.SKILL_SUMMARY_SQL, None, True),
    (practice_jobs.question_summary, practice.QUESTION_SUMMARY_SQL, ["question_id", "skill_id"], False),
    (practice_jobs.student_kpis, practice.STUDENT_KPIS_SQL, ["student_id"], False),
    (practice_jobs.attempt_trend, practice.ATTEMPT_TREND_SQL, ["seq"], False),
    (practice_jobs.student_history, practice.STUDENT_HISTORY_SQL, ["seq"], False),
    (practice_jobs.skill_mastery_trend, practice.SKILL_MASTERY_TREND_SQL, ["student_id", "skill_id", "day"], False),
]


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_practice_jobs_match_reference_sql(spark, sf_dir, job, sql, keys, ordered):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys, ordered=ordered)


@pytest.mark.parametrize("job,sql,keys,ordered", CASES[:2], ids=["mastery_odd", "summary_odd"])
def test_practice_jobs_on_odd_rows(spark, odd_dir, job, sql, keys, ordered):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys, ordered=ordered)


def test_mastery_worked_example(spark):
    rows = [
        ("u1", "b1", "fractions", c, h, f"2026-03-01T10:0{i}:00Z", i)
        for i, (c, h) in enumerate([(0, 3), (0, 2), (1, 1), (1, 0), (1, 0), (1, 0), (0, 0)])
    ]
    df = spark.createDataFrame(rows, "student_id string, question_id string, skill_id string, correct int, hint_used int, timestamp string, seq long")
    from edumetry.functions.columns import lenient_timestamp
    from pyspark.sql import functions as F
    out = practice.skill_mastery(df.withColumn("timestamp", lenient_timestamp(F.col("timestamp")))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.accuracy, r.recent_accuracy, r.avg_hint_used, r.mastery, r.status) == (0.571, 0.8, 0.857, 0.643, "developing")


def test_mastery_null_time_counts_as_latest(spark):
    rows = [("u", "k", 1, 0, "2026-03-01T10:00:00Z", i) for i in range(1, 6)] + [("u", "k", 0, 0, None, 6)]
    df = spark.createDataFrame(rows, "student_id string, skill_id string, correct int, hint_used int, timestamp string, seq long")
    from edumetry.functions.columns import lenient_timestamp
    from pyspark.sql import functions as F
    r = practice.skill_mastery(df.withColumn("timestamp", lenient_timestamp(F.col("timestamp")))).collect()[0]
    assert r.recent_accuracy == 0.8
    assert r.attempts == 6


def test_scans_name_every_missing_column(spark):
    from edumetry.sources import scans
    bank = spark.createDataFrame([("q1", "k")], "question_id string, skill_id string")
    with pytest.raises(scans.MissingColumnsError) as err:
        scans.scan_questions(bank)
    for name in ("question_text", "answer", "answer_type", "difficulty"):
        assert name in str(err.value)
    log = spark.createDataFrame([("s", 1)], "student_id string, correct int")
    with pytest.raises(scans.MissingColumnsError) as err:
        scans.scan_interactions(log)
    for name in ("question_id", "skill_id", "student_answer", "hint_used", "timestamp"):
        assert name in str(err.value)


def test_scan_keeps_answer_text_and_extra_columns(spark):
    from edumetry.sources import scans
    bank = spark.createDataFrame(
        [("q1", "k", "t", "4", "numeric", 1, "x"), ("q2", "k", "t", None, "text", 2, "y")],
        "question_id string, skill_id string, question_text string, answer string, answer_type string, difficulty int, extra string")
    rows = {r.question_id: r for r in scans.scan_questions(bank).collect()}
    assert rows["q1"].answer == "4" and rows["q2"].answer is None and rows["q1"].extra == "x"
