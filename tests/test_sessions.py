import pytest

from edumetry.operators import tutoring
from edumetry.plans import sessions
from edumetry.sources.scans import scan_questions
from edumetry.sources.tables import load

from conftest import check_against_sql

CASES = [
    (sessions.assessment_profile, sessions.ASSESSMENT_PROFILE_SQL, ["result_name"]),
    (sessions.interaction_eda_export, sessions.INTERACTION_EDA_EXPORT_SQL, ["result_name"]),
    (sessions.append_interactions_job, sessions.APPEND_INTERACTIONS_SQL, ["seq", "student_id", "timestamp"]),
    (sessions.regrade_log, sessions.REGRADE_LOG_SQL, ["student_id", "skill_id"]),
    (sessions.tutor_batch_session, sessions.TUTOR_BATCH_SESSION_SQL, ["student_id"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_session_jobs_match_reference_sql(spark, sf_dir, job, sql, keys):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_session_jobs_on_odd_rows(spark, odd_dir, job, sql, keys):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys)


def test_append_creates_missing_log(spark, tmp_path):
    from edumetry.sources import sinks
    rows = spark.createDataFrame([("s1", "q1", 1)], "student_id string, question_id string, correct int")
    path = str(tmp_path / "log")
    first = sinks.append_rows(spark, rows, path)
    assert first.count() == 1
    more = spark.createDataFrame([("s2", "q2", 0, 3)], "student_id string, question_id string, correct int, hint_used int")
    after = sinks.append_rows(spark, more, path)
    got = sorted((r.student_id, r.hint_used) for r in after.collect())
    assert got == [("s1", None), ("s2", 3)]


def test_regrading_twice_changes_nothing(spark, small_dir, tmp_path):
    log, bank = load(spark, small_dir, "interactions"), scan_questions(load(spark, small_dir, "questions"))
    once = tutoring.regrade(log, bank)
    assert once.drop("changed").dtypes == log.dtypes and once.count() == log.count()
    assert once.filter("changed").count() > 0
    assert tutoring.regrade(once.drop("changed"), bank).filter("changed").count() == 0
