"""Whole-run jobs that write results: the answer-log profile, the practice-log export, a tutoring batch
session, log appends and the three streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.functions.lists import subject_list_duckdb as _subject_list_duckdb
from edumetry.operators import assessment, cohorts, models, practice, recommend, subjects, tutoring
from edumetry.operators.recommend import recommend_next_sql as _recommend_next_sql
from edumetry.operators.tutoring import LOG_SUBMISSIONS_SQL as _LOG_SUBMISSIONS_SQL
from edumetry.plans.model_jobs import official_modeling_rows
from edumetry.session import run_folder
from edumetry.sources import sinks
from edumetry.sources.scans import scan_interactions, scan_questions
from edumetry.sources.tables import load, table_path
from edumetry.streaming import grading as grading_stream
from edumetry.streaming import mastery as mastery_stream
from edumetry.streaming import scoring as scoring_stream
from edumetry.streaming.timefmt import iso_utc_text


def _counts_of_written(spark: SparkSession, written: dict[str, tuple[str, str]]) -> DataFrame:
    """(result_name, rows) counted by reading each written result back."""
    parts = []
    for name, (path, kind) in written.items():
        reader = spark.read.option("header", True).option("multiLine", True).csv(path) if kind == "csv" else spark.read.json(path)
        parts.append(reader.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("result_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_row_document(**frames: DataFrame) -> DataFrame:
    """Several one-row frames as one row of named structs (joined on a constant key)."""
    out = None
    for name, df in frames.items():
        part = df.select(F.lit(1).alias("_k"), F.struct(*df.columns).alias(name))
        out = part if out is None else out.join(part, "_k", "inner")
    return out.drop("_k")


def assessment_profile(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profile the whole answer log and write every result table (CSV with header) and a JSON summary.

    Per-student and per-question totals are written first and read back, so
    the bins, cohorts, subject tables and summary reuse them instead of
    rescanning the answers.
    """
    out = output_dir or run_folder(spark, "assessment-profile")
    responses = load(spark, source_dir, "responses")
    qmeta, smeta = load(spark, source_dir, "question_meta"), load(spark, source_dir, "subject_meta")
    stmeta, ameta = load(spark, source_dir, "student_meta"), load(spark, source_dir, "answer_meta")
    written = {}

    def put(name, df, kind="csv"):
        path = f"{out}/{name}"
        (sinks.write_csv if kind == "csv" else sinks.write_json_document)(df, path)
        written[name] = (path, kind)

    put("student_stats", assessment.student_stats(responses))
    put("question_stats", assessment.question_stats(responses))
    st_schema = "user_id bigint, attempts bigint, correct bigint, accuracy double"
    qs_schema = "question_id bigint, attempts bigint, correct bigint, wrong bigint, accuracy double, difficulty double"
    st = sinks.read_csv(spark, written["student_stats"][0], st_schema)
    qs = sinks.read_csv(spark, written["question_stats"][0], qs_schema)
    put("answer_option_summary", assessment.answer_option_summary(responses))
    put("option_confusion", assessment.option_confusion(responses))
    put("top_distractor", assessment.top_distractor(responses, stats=qs))
    put("student_attempt_bins", assessment.student_attempt_bins(spark, responses, stats=st))
    put("question_accuracy_bins", assessment.question_accuracy_bins(spark, responses, stats=qs))
    put("question_subject_counts", subjects.question_subject_counts(responses, qmeta, stats=qs))
    put("subject_stats", subjects.subject_stats(responses, qmeta, smeta, stats=qs))
    put("accuracy_by_gender", cohorts.accuracy_by_gender(responses, stmeta, stats=st))
    put("accuracy_by_premium", cohorts.accuracy_by_premium(responses, stmeta, stats=st))
    put("accuracy_by_birth_year", cohorts.accuracy_by_birth_year(responses, stmeta, stats=st))
    put("answers_by_month", cohorts.answers_by_month(ameta))
    put("answers_by_hour", cohorts.answers_by_hour(ameta))
    put("student_meta_missing", cohorts.null_profile({"student_meta": stmeta}))
    put("answer_meta_missing", cohorts.null_profile({"answer_meta": ameta}))
    summary = _one_row_document(
        dataset_summary=assessment.dataset_summary(None, student_totals=st, question_totals=qs),
        answer_time_range=cohorts.answer_time_range(ameta),
    )
    put("summary", summary, kind="json")
    return _counts_of_written(spark, written)


def interaction_eda_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the practice-log summary (JSON) and the per-skill and per-question summaries (CSV with header)."""
    out = output_dir or run_folder(spark, "interaction-eda")
    log = scan_interactions(load(spark, source_dir, "interactions"))
    sinks.write_json_document(practice.interaction_summary(log), f"{out}/interaction_summary")
    sinks.write_csv(practice.skill_summary(log), f"{out}/skill_summary")
    sinks.write_csv(practice.question_summary(log), f"{out}/question_summary")
    return _counts_of_written(spark, {
        "interaction_summary": (f"{out}/interaction_summary", "json"),
        "skill_summary": (f"{out}/skill_summary", "csv"),
        "question_summary": (f"{out}/question_summary", "csv"),
    })


def log_rows_as_text(new_rows: DataFrame) -> DataFrame:
    """Practice-log rows with the submission time as ISO text in UTC, the log's stored form."""
    return new_rows.withColumn("timestamp", iso_utc_text(F.col("timestamp"), new_rows.sparkSession))


def append_interactions(spark: SparkSession, new_rows: DataFrame, log_path: str, base: DataFrame | None = None) -> DataFrame:
    """Append new practice rows to the log folder ``log_path`` by column name (created when absent).

    A log that does not exist yet starts with the rows of ``base``, if given.
    Returns the whole log as read back; nothing already logged is rewritten or
    deduplicated.
    """
    if base is not None and sinks.try_read_parquet(spark, log_path) is None:
        sinks.append_rows(spark, base, log_path)
    is_time = dict(new_rows.dtypes).get("timestamp", "").startswith("timestamp")
    return sinks.append_rows(spark, log_rows_as_text(new_rows) if is_time else new_rows, log_path)


LOG_COLUMNS = ("student_id", "question_id", "skill_id", "student_answer", "correct", "hint_used", "timestamp", "seq")


def append_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a log of the source practice rows followed by the graded submissions, and return it."""
    log_path = run_folder(spark, "append-interactions") + "/practice_log"
    new_rows = tutoring.log_submissions(load(spark, source_dir, "submissions"), scan_questions(load(spark, source_dir, "questions")))
    return append_interactions(spark, new_rows, log_path, base=load(spark, source_dir, "interactions")).select(*LOG_COLUMNS)


def tutor_batch_session(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grade a batch of submissions, log them, refresh mastery and pick each submitting student's next question."""
    out = output_dir or run_folder(spark, "tutor-session")
    subs = load(spark, source_dir, "submissions")
    bank = scan_questions(load(spark, source_dir, "questions"))
    sinks.write_parquet(tutoring.tutor_turns(subs, bank), f"{out}/tutor_turns")
    appended = scan_interactions(append_interactions(
        spark, tutoring.log_submissions(subs, bank), f"{out}/practice_log", base=load(spark, source_dir, "interactions")))
    mastery_path = f"{out}/mastery"
    sinks.write_parquet(practice.skill_mastery(appended), mastery_path)
    mastery = spark.read.parquet(mastery_path)
    picks = recommend.recommend_next(appended, bank, roster=subs.select("student_id"), mastery=mastery)
    return picks.join(subs.select("student_id").distinct(), "student_id", "left_semi")


def regrade_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grade the whole practice log by the present question bank, write it, and compare every student's mastery.

    Returns for each student and skill ``attempts``, how many of them ``changed``, and
    mastery and status before and after. The given log is only read.
    """
    out = output_dir or run_folder(spark, "regraded")
    log = load(spark, source_dir, "interactions")
    sinks.write_parquet(tutoring.regrade(log, scan_questions(load(spark, source_dir, "questions"))), f"{out}/graded")
    graded = spark.read.parquet(f"{out}/graded")
    sinks.write_parquet(graded.drop("changed"), f"{out}/practice_log")
    keys = ["student_id", "skill_id"]
    changed = graded.groupBy(*keys).agg(F.count_if("changed").alias("changed"))
    before, after = (
        practice.skill_mastery(scan_interactions(rows)).select(*keys, "attempts", F.col("mastery").alias(f"mastery_{when}"), F.col("status").alias(f"status_{when}"))
        for rows, when in ((log, "before"), (spark.read.parquet(f"{out}/practice_log"), "after"))
    )
    return before.join(after.drop("attempts"), keys).join(changed, keys).select(
        *keys, "attempts", "changed", "mastery_before", "status_before", "mastery_after", "status_after")


def _arrivals(source_dir: str, name: str) -> str:
    """Glob of the files of table ``name`` that have landed in ``source_dir``."""
    return table_path(source_dir, name).replace(f"{name}.parquet", f"{name}*.parquet")


def stream_grading(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grade the submissions stream to completion, restart once on the same checkpoint, and return the turns."""
    out = output_dir or run_folder(spark, "stream-grading")
    bank = load(spark, source_dir, "questions")
    glob = _arrivals(source_dir, "submissions")
    grading_stream.run_grading(spark, glob, bank, out)
    return grading_stream.run_grading(spark, glob, bank, out)


def stream_mastery(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the mastery stream to completion, restart once on the same checkpoint, and return current mastery."""
    out = output_dir or run_folder(spark, "stream-mastery")
    glob = _arrivals(source_dir, "interactions")
    mastery_stream.run_mastery(spark, glob, out)
    return mastery_stream.run_mastery(spark, glob, out)


def stream_scoring(spark: SparkSession, source_dir: str, model_path: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Score the held-out answers as a stream with a saved model, restart once on the same checkpoint, and return the scores.

    Without ``model_path``, a decision tree is fitted on all training answers and saved first.
    """
    out = output_dir or run_folder(spark, "stream-scoring")
    if model_path is None:
        model_path = f"{out}/model"
        table = official_modeling_rows(spark, source_dir, sample_size=None)
        models.fit_model(spark, "model_decision_tree", table.filter(F.col("split") == "train")).pipeline.write().overwrite().save(model_path)
    tables = [load(spark, source_dir, name) for name in ("responses", "question_meta", "student_meta")]
    scoring_stream.save_knowledge(*tables, f"{out}/knowledge")
    arguments = (spark, _arrivals(source_dir, "test_responses"), model_path, f"{out}/knowledge", out)
    scoring_stream.run_scoring(*arguments)
    return scoring_stream.run_scoring(*arguments)


# Reference SQL (DuckDB) for the written results and the session outcome.

ASSESSMENT_PROFILE_SQL = """
WITH parsed AS (SELECT question_id, """ + _subject_list_duckdb("subject_ids") + """ AS subjects FROM question_meta),
sf AS (SELECT user_id, gender, premium_pupil, year(try_cast(date_of_birth AS TIMESTAMP)) AS birth_year FROM student_meta),
su AS (SELECT DISTINCT r.user_id, sf.gender, sf.premium_pupil, sf.birth_year FROM responses r LEFT JOIN sf USING (user_id))
SELECT * FROM (VALUES
  ('student_stats', (SELECT count(DISTINCT user_id) FROM responses)),
  ('question_stats', (SELECT count(DISTINCT question_id) FROM responses)),
  ('answer_option_summary', (SELECT count(*) FROM (SELECT answer_value FROM responses UNION SELECT correct_answer FROM responses))),
  ('option_confusion', (SELECT count(*) FROM (SELECT DISTINCT correct_answer, answer_value FROM responses))),
  ('top_distractor', (SELECT count(DISTINCT question_id) FROM responses WHERE is_correct = 0)),
  ('student_attempt_bins', 8),
  ('question_accuracy_bins', 10),
  ('question_subject_counts', (SELECT count(DISTINCT question_id) FROM responses)),
  ('subject_stats', (SELECT count(DISTINCT s) FROM (SELECT unnest(subjects) AS s FROM parsed
                     WHERE question_id IN (SELECT question_id FROM responses)))),
  ('accuracy_by_gender', (SELECT count(*) FROM (SELECT DISTINCT gender FROM su))),
  ('accuracy_by_premium', (SELECT count(*) FROM (SELECT DISTINCT premium_pupil FROM su))),
  ('accuracy_by_birth_year', (SELECT count(DISTINCT birth_year) FROM su)),
  ('answers_by_month', (SELECT count(DISTINCT substr(date_answered, 1, 7)) FROM answer_meta)),
  ('answers_by_hour', (SELECT count(DISTINCT substr(date_answered, 12, 2)) FROM answer_meta)),
  ('student_meta_missing', 4),
  ('answer_meta_missing', 6),
  ('summary', 1)
) AS t(result_name, rows)
"""

INTERACTION_EDA_EXPORT_SQL = """
SELECT * FROM (VALUES
  ('interaction_summary', 1),
  ('skill_summary', (SELECT count(DISTINCT skill_id) FROM interactions)),
  ('question_summary', (SELECT count(*) FROM (SELECT DISTINCT question_id, skill_id FROM interactions)))
) AS t(result_name, rows)
"""

_NEW_LOG_ROWS = "new_rows AS (" + _LOG_SUBMISSIONS_SQL.replace("ts AS \"timestamp\"", "strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS \"timestamp\"") + ")"

APPEND_INTERACTIONS_SQL = "WITH " + _NEW_LOG_ROWS + """
SELECT student_id, question_id, skill_id, student_answer, correct, hint_used, "timestamp", seq FROM interactions
UNION ALL
SELECT student_id, question_id, skill_id, student_answer, correct, hint_used, "timestamp", seq FROM new_rows
"""

REGRADE_LOG_SQL = tutoring.REGRADED_SQL + f""",
old AS ({practice.SKILL_MASTERY_SQL}),
new AS ({practice.SKILL_MASTERY_SQL.replace("FROM interactions", "FROM regraded")}),
changes AS (SELECT student_id, skill_id, count(*) FILTER (correct IS DISTINCT FROM correct_before)::BIGINT AS changed FROM regraded GROUP BY ALL)
SELECT student_id, skill_id, old.attempts, changed, old.mastery AS mastery_before, old.status AS status_before,
       new.mastery AS mastery_after, new.status AS status_after
FROM old JOIN new USING (student_id, skill_id) JOIN changes USING (student_id, skill_id)
"""

TUTOR_BATCH_SESSION_SQL = _recommend_next_sql(
    "(SELECT student_id, question_id, skill_id, student_answer, correct, hint_used, \"timestamp\", seq FROM interactions "
    "UNION ALL SELECT student_id, question_id, skill_id, student_answer, correct, hint_used, \"timestamp\", seq FROM new_rows)",
    prelude=_NEW_LOG_ROWS, only_submitters=True,
)
