import pytest
from pyspark.sql import functions as F

from edumetry.operators import history, recommend, tutoring
from edumetry.plans import tutoring_jobs as jobs
from edumetry.sources import scans

from conftest import check_against_sql

CASES = [
    (jobs.grade_submissions, tutoring.GRADE_SUBMISSIONS_SQL, ["seq"]),
    (jobs.diagnose_misconceptions, tutoring.DIAGNOSE_MISCONCEPTIONS_SQL, ["question_id"]),
    (jobs.hint_requests, tutoring.HINT_REQUESTS_SQL, ["seq"]),
    (jobs.tutor_turns, tutoring.TUTOR_TURNS_SQL, ["seq"]),
    (jobs.log_submissions, tutoring.LOG_SUBMISSIONS_SQL, ["seq"]),
    (jobs.resolve_questions, tutoring.RESOLVE_QUESTIONS_SQL, ["seq"]),
    (jobs.unseen_questions, recommend.UNSEEN_QUESTIONS_SQL, ["student_id", "question_id"]),
    (jobs.recommend_next, recommend.RECOMMEND_NEXT_SQL, ["student_id"]),
    (jobs.hint_levels, history.HINT_LEVELS_SQL, ["seq"]),
    (jobs.history_features, history.HISTORY_FEATURES_SQL, ["seq"]),
    (jobs.scan_questions_job, scans.SCAN_QUESTIONS_SQL, ["question_id"]),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_tutoring_jobs_match_reference_sql(spark, sf_dir, job, sql, keys):
    check_against_sql(job(spark, sf_dir), sql, sf_dir, keys=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=IDS)
def test_tutoring_jobs_on_odd_rows(spark, odd_dir, job, sql, keys):
    check_against_sql(job(spark, odd_dir), sql, odd_dir, keys=keys)


GRADING_CASES = [
    ("12.5", "12.5", "numeric", True),
    ("I got 12.50 cm", "12.5", "numeric", True),
    ("C)", "C", "multiple_choice", True),
    ("radius", "diameter", "text", False),
    ("4.01", "4", "numeric", True),
    ("0.51", "0.5", "numeric", False),
    ("3/4", "0.75", "numeric", False),
    (".5", "5", "numeric", True),
    ("none", "0", "numeric", False),
    ("(c)", "C", "multiple_choice", False),
    ("\tPrime\n", "prime", "essay", True),
    (None, "4", "numeric", False),
    ("a", None, "multiple_choice", False),
    ("７", "7", "numeric", False),
    ("  b. ", "B", " Multiple_Choice ", True),
]


def test_grading_rules(spark):
    rows = [(i, "s", f"q{i}", a, 1) for i, (a, _, _, _) in enumerate(GRADING_CASES)]
    subs = spark.createDataFrame(rows, "seq long, student_id string, question_id string, student_answer string, hint_level int")
    bank = spark.createDataFrame(
        [(f"q{i}", "k", "text", key, kind, 1, i) for i, (_, key, kind, _) in enumerate(GRADING_CASES)],
        "question_id string, skill_id string, question_text string, answer string, answer_type string, difficulty int, seq long",
    )
    got = {r.seq: r.correct for r in tutoring.grade_submissions(subs, bank).collect()}
    assert got == {i: c[3] for i, c in enumerate(GRADING_CASES)}


def test_misconception_rules(spark):
    cases = [
        ("Find the average of 2 and 8.", "stats", "possible_denominator_error"),
        ("What does 7 mean here?", "stats", "unknown_misconception"),
        ("Solve for x: x/2 = 3", "equations", "possible_fraction_operation_error"),
        ("Find y if y + 1 = 3", "equations", "possible_inverse_operation_error"),
        ("What is the probability of heads?", "chance", "possible_probability_reasoning_error"),
    ]
    bank = spark.createDataFrame([(f"q{i}", k, t) for i, (t, k, _) in enumerate(cases)], "question_id string, skill_id string, question_text string")
    got = {r.question_id: r.misconception_label for r in tutoring.diagnose_misconceptions(bank).collect()}
    assert got == {f"q{i}": c[2] for i, c in enumerate(cases)}


def _bank(spark):
    return spark.createDataFrame(
        [("b1", "fractions", 3, 1), ("b2", "fractions", 2, 2), ("b3", "ratios", 1, 3), ("b4", "geometry", 3, 4), ("b5", "geometry", 1, 5)],
        "question_id string, skill_id string, difficulty int, seq long",
    )


def _log(spark, rows):
    df = spark.createDataFrame(
        [(s, q, k, c, h, f"2026-03-01T10:{i:02d}:00Z", i) for i, (s, q, k, c, h) in enumerate(rows)],
        "student_id string, question_id string, skill_id string, correct int, hint_used int, timestamp string, seq long",
    )
    return scans.scan_interactions(df.withColumn("student_answer", F.lit("x")))


def test_recommendation_tiers(spark):
    u1 = [("u1", "b1", "fractions", c, h) for c, h in [(0, 3), (0, 2), (1, 1), (1, 0), (1, 0), (1, 0), (0, 0)]]
    rows = u1 + [("u1", "b3", "ratios", 1, 0), ("u2", "b3", "ratios", 0, 4),
                 ("u3", "b1", "fractions", 1, 0), ("u3", "b2", "fractions", 1, 1), ("u3", "b3", "ratios", 1, 3),
                 ("u3", "b4", "geometry", 0, 0), ("u3", "b5", "geometry", 1, 0),
                 ("u4", "b1", "fractions", 1, 0), ("u4", "b2", "fractions", 1, 1), ("u4", "b3", "ratios", 1, 3),
                 ("u4", "b4", "geometry", 0, 0), ("u4", "b5", "geometry", 1, 0), ("u4", "zz", "outside", 0, 0)]
    roster = spark.createDataFrame([("new",)], "student_id string")
    got = {r.student_id: (r.question_id, r.tier) for r in recommend.recommend_next(_log(spark, rows), _bank(spark), roster=roster).collect()}
    assert got["u1"] == ("b2", 1)
    assert got["u2"] == ("b5", 2)
    assert got["u3"] == ("b5", 3)
    assert got["new"] == ("b2", 1)
    assert got["u4"][1] == 4


def test_hint_levels_example(spark):
    acts = spark.createDataFrame(
        [("s", a, c, f"2026-03-01 10:0{i}:00", i) for i, (a, c) in enumerate([("hint", None), ("submit", 0), ("hint", None), ("submit", 1), ("submit", 0)])],
        "student_id string, action string, correct int, ts string, seq long",
    ).withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    assert [r.hint_level for r in history.hint_levels(acts).orderBy("seq").collect()] == [2, 3, 1]


def test_skill_prior_order(spark):
    rows = [("a", "q1", "k", 1, 0, "2026-03-01T10:00:00Z", 1), ("b", "q2", "k", 0, 0, "2026-03-01T09:00:00Z", 2)]
    df = spark.createDataFrame(rows, "student_id string, question_id string, skill_id string, correct int, hint_used int, timestamp string, seq long")
    log = scans.scan_interactions(df.withColumn("student_answer", F.lit("x")))
    default = {r.student_id: r.skill_prior_accuracy for r in history.history_features(log).collect()}
    timed = {r.student_id: r.skill_prior_accuracy for r in history.history_features(log, order="time").collect()}
    assert default == {"a": 0.5, "b": 1.0}
    assert timed == {"a": 0.0, "b": 0.5}


def test_history_time_order_matches_sql(spark, sf_dir):
    from edumetry.sources.tables import load
    log = scans.scan_interactions(load(spark, sf_dir, "interactions"))
    check_against_sql(history.history_features(log, order="time"), history.HISTORY_FEATURES_TIME_SQL, sf_dir, keys=["seq"])


def test_blocked_running_totals_equal_plain_windows(spark):
    """One very active student spread over many hours, plus null times, against a plain window."""
    from pyspark.sql import Window
    from edumetry.functions.running import hour_block, running_before

    rows = [("hot", f"2026-03-0{1 + i % 5}T{i % 24:02d}:{i % 60:02d}:00Z" if i % 37 else None, i, i % 3 == 0) for i in range(600)]
    rows += [("cold", "2026-03-01T10:00:00Z", 1000 + i, True) for i in range(3)]
    df = spark.createDataFrame(rows, "student_id string, t string, seq long, ok boolean").select(
        "student_id", F.try_to_timestamp("t").alias("timestamp"), "seq", F.col("ok").cast("int").alias("correct"))
    order = [F.col("timestamp").asc_nulls_last(), F.col("seq").asc()]
    got = running_before(df.withColumn("_hour", hour_block(F.col("timestamp"))), ["student_id"], ["_hour"], order,
                         {"c": F.col("correct")}, "_p")
    w = Window.partitionBy("student_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.coalesce(F.sum("correct").over(w), F.lit(0)).alias("c"))
    a = {r.seq: (r._p_n, r._p_c) for r in got.collect()}
    b = {r.seq: (r.n, r.c) for r in want.collect()}
    assert a == b
