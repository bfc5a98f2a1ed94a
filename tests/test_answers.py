import pytest

from edumetry.operators import practice
from edumetry.sources import scans


def test_subject_lists_are_never_null(spark):
    raw = spark.createDataFrame([(1, "[3, 55, 55]"), (2, None), (3, "[3"), (4, "7")], "question_id long, subject_ids string")
    assert {r.question_id: r.subject_ids for r in scans.scan_question_meta(raw).collect()} == {1: [3, 55, 55], 2: [], 3: [], 4: []}


def test_dates_need_a_whole_date(spark):
    texts = ["2001-05-01 00:00:00.000", "2001-05-01", "12:30", "2001", "2001-13-01", "unknown", None]
    raw = spark.createDataFrame([(k, 1, t, 0) for k, t in enumerate(texts)], "user_id long, gender int, date_of_birth string, premium_pupil int")
    found = {r.user_id: str(r.date_of_birth) for r in scans.scan_student_meta(raw).collect()}
    assert found == {0: "2001-05-01", 1: "2001-05-01", 2: "None", 3: "None", 4: "None", 5: "None", 6: "None"}


def test_weeks_without_practice_keep_their_students(spark):
    rows = [("a", "k", 1, 0, "2026-03-02T10:00:00Z", 1), ("b", "k", 0, 3, "2026-03-17T10:00:00Z", 2), ("c", "other", 1, 0, None, 3)]
    log = spark.createDataFrame(rows, "student_id string, skill_id string, correct int, hint_used int, timestamp string, seq long")
    log = log.selectExpr("* EXCEPT (timestamp)", "CAST(timestamp AS TIMESTAMP) AS timestamp")
    found = sorted((r.skill_id, str(r.week_start), r.students, r.strong_share, r.weak_share) for r in practice.cohort_mastery(log).collect())
    assert found == [("k", "2026-03-02", 1, 1.0, 0.0), ("k", "2026-03-09", 1, 1.0, 0.0), ("k", "2026-03-16", 2, 0.5, 0.5), ("other", "2026-03-16", 1, 1.0, 0.0)]
    assert practice.cohort_mastery(log.where("skill_id = 'other'")).count() == 0
