import pytest

from edumetry.operators import assessment, cohorts, subjects
from edumetry.plans import assessment_jobs as jobs
from edumetry.sources import scans

from conftest import check_against_sql

CASES = [
    (jobs.student_stats, assessment.STUDENT_STATS_SQL, None, True),
    (jobs.question_stats, assessment.QUESTION_STATS_SQL, None, True),
    (jobs.answer_option_summary, assessment.ANSWER_OPTION_SUMMARY_SQL, None, True),
    (jobs.option_confusion, assessment.OPTION_CONFUSION_SQL, None, True),
    (jobs.top_distractor, assessment.TOP_DISTRACTOR_SQL, ["question_id"], False),
    (jobs.top_wrong_patterns, assessment.TOP_WRONG_PATTERNS_SQL, None, True),
    (jobs.student_attempt_bins, assessment.STUDENT_ATTEMPT_BINS_SQL, None, True),
    (jobs.question_accuracy_bins, assessment.QUESTION_ACCURACY_BINS_SQL, None, True),
    (jobs.dataset_summary, assessment.DATASET_SUMMARY_SQL, None, True),
    (jobs.hardest_questions, assessment.HARDEST_QUESTIONS_SQL, None, True),
    (jobs.question_subjects, subjects.QUESTION_SUBJECTS_SQL, ["question_id", "position"], False),
    (jobs.question_features, subjects.QUESTION_FEATURES_SQL, ["question_id"], False),
    (jobs.question_subject_counts, subjects.QUESTION_SUBJECT_COUNTS_SQL, ["question_id"], False),
    (jobs.subject_stats, subjects.SUBJECT_STATS_SQL, None, True),
    (jobs.hardest_subjects, subjects.HARDEST_SUBJECTS_SQL, None, True),
    (jobs.easiest_subjects, subjects.EASIEST_SUBJECTS_SQL, None, True),
    (jobs.student_features, cohorts.STUDENT_FEATURES_SQL, ["user_id"], False),
    (jobs.accuracy_by_gender, cohorts.ACCURACY_BY_GENDER_SQL, None, True),
    (jobs.accuracy_by_premium, cohorts.ACCURACY_BY_PREMIUM_SQL, None, True),
    (jobs.accuracy_by_birth_year, cohorts.ACCURACY_BY_BIRTH_YEAR_SQL, None, True),
    (jobs.null_profile, cohorts.NULL_PROFILE_SQL, ["table_name", "field"], False),
    (jobs.answer_time_range, cohorts.ANSWER_TIME_RANGE_SQL, None, True),
    (jobs.answers_by_month, cohorts.ANSWERS_BY_MONTH_SQL, None, True),
    (jobs.answers_by_hour, cohorts.ANSWERS_BY_HOUR_SQL, None, True),
    (jobs.scan_responses, scans.SCAN_RESPONSES_SQL, None, False),
    (jobs.scan_subject_meta, scans.SCAN_SUBJECT_META_SQL, ["subject_id"], False),
    (jobs.question_discrimination, assessment.QUESTION_DISCRIMINATION_SQL, ["question_id"], False),
    (jobs.daily_activity, cohorts.DAILY_ACTIVITY_SQL, None, True),
    (jobs.distractor_cohorts, cohorts.DISTRACTOR_COHORTS_SQL, None, True),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=IDS)
def test_assessment_jobs_match_reference_sql(spark, sf_dir, job, sql, keys, ordered):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys, ordered=ordered)


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=IDS)
def test_assessment_jobs_on_odd_rows(spark, odd_dir, job, sql, keys, ordered):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys, ordered=ordered)


def test_approx_summary_within_bounds(spark, sf_dir):
    exact = jobs.dataset_summary(spark, sf_dir).collect()[0].asDict()
    approx = jobs.dataset_summary_approx(spark, sf_dir).collect()[0].asDict()
    for k in ("n_rows", "n_correct", "overall_accuracy"):
        assert approx[k] == exact[k]
    for k in ("n_students", "n_questions"):
        assert abs(approx[k] - exact[k]) <= 0.02 * exact[k]
    for k in ("questions_below_30_accuracy_share", "questions_above_70_accuracy_share"):
        assert abs(approx[k] - exact[k]) <= 0.01


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, i, 1, 1, 1, 1) for i in range(1)] * 0 + [
        (q, u, 0, 1, 1, 1) for u, n in [(1, 1), (2, 2), (3, 3), (4, 10)] for q in range(n)
    ], "question_id long, user_id long, answer_id long, is_correct int, correct_answer int, answer_value int")
    r = assessment.dataset_summary(df).collect()[0]
    assert (r.student_attempt_q1, r.student_attempt_median, r.student_attempt_q3) == (1.75, 2.5, 4.75)


def test_attempt_bins_edges(spark):
    rows = []
    for user, n in [(1, 10), (2, 11), (3, 1000), (4, 1001)]:
        rows += [(1, user, 0, 1, 1, 1)] * n
    df = spark.createDataFrame(rows, "question_id long, user_id long, answer_id long, is_correct int, correct_answer int, answer_value int")
    got = {r.bin: r.students for r in assessment.student_attempt_bins(spark, df).collect()}
    assert got == {"1-10": 1, "11-25": 1, "26-50": 0, "51-100": 0, "101-200": 0, "201-500": 0, "501-1000": 1, "1000+": 1}


def test_question_features_cases(spark):
    df = spark.createDataFrame([(1, "[3, 71, 98]"), (2, "[3]"), (3, "oops"), (4, None)], "question_id long, subject_ids string")
    got = {r.question_id: (r.subject_count, r.level1_subject_id, r.leaf_subject_id) for r in subjects.question_features(df).collect()}
    assert got == {1: (3, 71, 98), 2: (1, -1, 3), 3: (0, -1, -1), 4: (0, -1, -1)}
