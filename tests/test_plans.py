"""Physical plans of the batch jobs: no cross or nested-loop joins and no Python UDFs."""

import pytest

from edumetry.plans import assessment_jobs, evaluation_jobs, feature_jobs, model_jobs, practice_jobs, sessions, tutoring_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    practice_jobs.skill_mastery, practice_jobs.skill_mastery_trend, practice_jobs.attempt_trend, practice_jobs.student_history,
    tutoring_jobs.history_features, tutoring_jobs.hint_levels, tutoring_jobs.recommend_next,
    tutoring_jobs.unseen_questions, tutoring_jobs.resolve_questions, tutoring_jobs.tutor_turns,
    assessment_jobs.answer_option_summary, assessment_jobs.top_distractor, assessment_jobs.dataset_summary,
    assessment_jobs.subject_stats, assessment_jobs.accuracy_by_gender, assessment_jobs.null_profile,
    feature_jobs.modeling_table, feature_jobs.split_coverage, feature_jobs.train_statistics,
    model_jobs.sample_rows, model_jobs.stratified_split, model_jobs.one_hot_encode, model_jobs.ordinal_encode,
    evaluation_jobs.roc_auc, evaluation_jobs.class_report, evaluation_jobs.model_leaderboard,
    sessions.tutor_batch_session,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in JOBS])
def test_plan_has_no_cross_join_or_python(spark, small_dir, job):
    df = job(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN if name in plan]
