"""Leakage-aware correctness features for the answer log.

Priors count a key's training answers (student, question, leaf subject):
training rows leave themselves out, held-out rows use training counts only,
and test labels never enter any count. All per-question information is
joined into one question-grain table first, so each answer row meets one
small dimension join plus one join to per-student totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio
from edumetry.functions.lists import subject_list_duckdb
from edumetry.operators.cohorts import student_features
from edumetry.operators.subjects import question_features

NUMERIC_FEATURES = (
    "student_attempts_prior", "student_accuracy_prior", "question_attempts_prior", "question_accuracy_prior",
    "subject_attempts_prior", "subject_accuracy_prior", "subject_count", "birth_year", "birth_year_missing",
    "premium_missing",
)
CATEGORICAL_FEATURES = ("gender", "premium_pupil", "correct_answer", "leaf_subject_id", "level1_subject_id")
PRIOR_KEYS = (("student", "user_id"), ("question", "question_id"), ("subject", "leaf_subject_id"))


def infer_answer_key(responses: DataFrame) -> DataFrame:
    """Each question's most frequent recorded key (ties to the lowest option), as a hash aggregate."""
    per_key = responses.groupBy("question_id", "correct_answer").agg(F.count(F.lit(1)).alias("n"))
    best = per_key.groupBy("question_id").agg(F.max(F.struct(F.col("n"), (-F.col("correct_answer")).alias("neg"))).alias("b"))
    return best.select("question_id", (-F.col("b.neg")).cast("int").alias("correct_answer"))


def backfill_answer_key(test_responses: DataFrame, responses: DataFrame) -> DataFrame:
    """Held-out answers with the key inferred from training answers; -1 for questions never seen in training."""
    keys = infer_answer_key(responses)
    return test_responses.join(keys, "question_id", "left").select(
        "answer_id", "user_id", "question_id", "is_correct",
        F.coalesce(F.col("correct_answer"), F.lit(-1)).cast("int").alias("correct_answer"),
    )


def _leaf_of(question_meta: DataFrame) -> DataFrame:
    return question_features(question_meta).select("question_id", "leaf_subject_id")


def _question_grain(responses: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Per answered question: count and correct sum, and its leaf subject (-1 without metadata)."""
    per_q = responses.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("question_n"), F.sum(F.col("is_correct").cast("bigint")).alias("question_s")
    )
    return per_q.join(_leaf_of(question_meta), "question_id", "left").withColumn(
        "leaf_subject_id", F.coalesce(F.col("leaf_subject_id"), F.lit(-1)).cast("int")
    )


def train_statistics(responses: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Attempts, correct and accuracy per user, question and leaf subject, plus one global row.

    Subject totals are rolled up from the question totals, not recounted from answers.
    """
    per_q = _question_grain(responses, question_meta)
    users = responses.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("is_correct").cast("bigint")).alias("correct")
    ).select(F.lit("user").alias("key_type"), F.col("user_id").alias("key_id"), "attempts", "correct")
    questions = per_q.select(F.lit("question").alias("key_type"), F.col("question_id").alias("key_id"),
                             F.col("question_n").alias("attempts"), F.col("question_s").alias("correct"))
    leaves = per_q.groupBy("leaf_subject_id").agg(F.sum("question_n").alias("attempts"), F.sum("question_s").alias("correct")).select(
        F.lit("leaf_subject").alias("key_type"), F.col("leaf_subject_id").cast("bigint").alias("key_id"), "attempts", "correct")
    total = per_q.agg(F.sum("question_n").alias("attempts"), F.sum("question_s").alias("correct")).select(
        F.lit("global").alias("key_type"), F.lit(None).cast("bigint").alias("key_id"), "attempts", "correct")
    out = users.unionByName(questions).unionByName(leaves).unionByName(total)
    return out.select("key_type", "key_id", F.col("attempts").cast("bigint"), F.col("correct").cast("bigint"),
                      ratio(F.col("correct"), F.col("attempts")).alias("accuracy"))


def _with_priors(rows: DataFrame, statistics_rows: DataFrame, question_meta: DataFrame, leave_one_out: bool) -> DataFrame:
    """``rows`` with ``leaf_subject_id`` and the six priors counted over ``statistics_rows``."""
    per_q = statistics_rows.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("question_n"), F.sum(F.col("is_correct").cast("bigint")).alias("question_s")
    )
    leaf = _leaf_of(question_meta)
    per_leaf = per_q.join(leaf, "question_id", "left").groupBy(
        F.coalesce(F.col("leaf_subject_id"), F.lit(-1)).cast("int").alias("leaf_subject_id")
    ).agg(F.sum("question_n").alias("subject_n"), F.sum("question_s").alias("subject_s"))
    per_user = statistics_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("student_n"), F.sum(F.col("is_correct").cast("bigint")).alias("student_s")
    )
    g = statistics_rows.agg(ratio(F.sum(F.col("is_correct").cast("bigint")), F.count(F.lit(1)))).scalar()
    joined = (
        rows.join(leaf, "question_id", "left")
        .withColumn("leaf_subject_id", F.coalesce(F.col("leaf_subject_id"), F.lit(-1)).cast("int"))
        .join(per_q, "question_id", "left")
        .join(per_leaf, "leaf_subject_id", "left")
        .join(per_user, "user_id", "left")
    )
    y = F.col("is_correct").cast("bigint")
    priors = {}
    for prefix, _ in PRIOR_KEYS:
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("bigint")
        s = F.coalesce(F.col(f"{prefix}_s"), F.lit(0)).cast("bigint")
        if leave_one_out:
            attempts = F.greatest(n - 1, F.lit(0))
            accuracy = F.when(n - 1 == 0, g).otherwise(ratio(F.greatest(s - y, F.lit(0)), n - 1))
        else:
            attempts = n
            accuracy = F.when(n == 0, g).otherwise(ratio(s, n))
        priors[f"{prefix}_attempts_prior"] = attempts.cast("bigint")
        priors[f"{prefix}_accuracy_prior"] = accuracy.cast("double")
    helper = [f"{p}_{k}" for p, _ in PRIOR_KEYS for k in ("n", "s")]
    return joined.withColumns(priors).drop(*helper)


PRIOR_COLUMNS = tuple(f"{p}_{k}_prior" for p, _ in PRIOR_KEYS for k in ("attempts", "accuracy"))
_PRIOR_OUTPUT = ("answer_id", "user_id", "question_id", "leaf_subject_id", "is_correct") + PRIOR_COLUMNS


def loo_priors(responses: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Every training answer with leave-one-out attempts and accuracy by student, question and leaf subject."""
    rows = responses.select("answer_id", "user_id", "question_id", "is_correct")
    return _with_priors(rows, responses, question_meta, leave_one_out=True).select(*_PRIOR_OUTPUT)


def holdout_priors(test_responses: DataFrame, responses: DataFrame, question_meta: DataFrame) -> DataFrame:
    """Every held-out answer with attempts and accuracy from training counts only (global accuracy for unseen keys)."""
    rows = test_responses.select("answer_id", "user_id", "question_id", "is_correct")
    return _with_priors(rows, responses, question_meta, leave_one_out=False).select(*_PRIOR_OUTPUT)


def split_coverage(test_responses: DataFrame, responses: DataFrame, question_meta: DataFrame, split: str = "public_test") -> DataFrame:
    """Shares of held-out rows whose user, question, leaf subject and answer key are known from training.

    The known keys are distinct-key aggregates of the training log, joined to
    the test rows; no row lists are collected.
    """
    leaf = _leaf_of(question_meta)
    users = responses.select("user_id").distinct().withColumn("known_user", F.lit(1))
    questions = responses.select("question_id").distinct()
    train_leaves = questions.join(leaf, "question_id", "left").select(
        F.coalesce(F.col("leaf_subject_id"), F.lit(-1)).alias("leaf_subject_id")).distinct().withColumn("known_subject", F.lit(1))
    t = test_responses.select("user_id", "question_id", "is_correct").join(leaf, "question_id", "left").withColumn(
        "leaf_subject_id", F.coalesce(F.col("leaf_subject_id"), F.lit(-1)))
    t = (t.join(users, "user_id", "left")
         .join(questions.withColumn("known_question", F.lit(1)), "question_id", "left")
         .join(train_leaves, "leaf_subject_id", "left"))

    def share(c):
        return F.avg(F.coalesce(F.col(c), F.lit(0)).cast("double"))

    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(F.col("is_correct").cast("double")).alias("accuracy"),
        share("known_user").alias("known_user_share"), share("known_question").alias("known_question_share"),
        share("known_subject").alias("known_subject_share"), share("known_question").alias("known_answer_key_share"),
    ).select(F.lit(split).alias("split"), "*")


def _int_text(col):
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("missing"))


def _attach_features(rows: DataFrame, question_meta: DataFrame, student_meta: DataFrame, keep=()) -> DataFrame:
    qf = question_features(question_meta)
    sf = student_features(student_meta).select("user_id", "gender", "premium_pupil", "birth_year", "birth_year_missing", "premium_missing")
    joined = rows.drop("leaf_subject_id").join(qf, "question_id", "left").join(sf, "user_id", "left")
    return joined.select(
        "answer_id", "user_id", "question_id", "is_correct", *keep,
        F.coalesce(F.col("subject_count"), F.lit(0)).cast("int").alias("subject_count"),
        F.col("birth_year").cast("double").alias("birth_year"),
        F.coalesce(F.col("birth_year_missing"), F.lit(1)).cast("int").alias("birth_year_missing"),
        F.coalesce(F.col("premium_missing"), F.lit(1)).cast("int").alias("premium_missing"),
        _int_text(F.col("gender")).alias("gender"),
        _int_text(F.col("premium_pupil")).alias("premium_pupil"),
        _int_text(F.col("correct_answer")).alias("correct_answer"),
        _int_text(F.coalesce(F.col("leaf_subject_id"), F.lit(-1))).alias("leaf_subject_id"),
        _int_text(F.coalesce(F.col("level1_subject_id"), F.lit(-1))).alias("level1_subject_id"),
    )


def feature_frame(rows: DataFrame, question_meta: DataFrame, student_meta: DataFrame) -> DataFrame:
    """Answers with question and student features attached; defaults for absent rows; categoricals as integer text."""
    return _attach_features(rows, question_meta, student_meta)


MODELING_COLUMNS = ("answer_id", "user_id", "question_id", "is_correct", "split") + NUMERIC_FEATURES + CATEGORICAL_FEATURES


def question_knowledge(statistics_rows: DataFrame, question_meta: DataFrame) -> DataFrame:
    """One row for every question with answers or metadata: subject features, answer key and training counts.

    ``question_n`` and ``question_s`` count its answers and correct ones, ``subject_n`` and
    ``subject_s`` those of all questions with its leaf subject.
    """
    per_key = statistics_rows.groupBy("question_id", "correct_answer").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_correct").cast("bigint")).alias("s"))
    per_q = per_key.groupBy("question_id").agg(
        F.sum("n").alias("question_n"), F.sum("s").alias("question_s"),
        F.negative(F.max(F.struct("n", F.negative("correct_answer").alias("key")))["key"]).cast("int").alias("answer_key"))
    known = question_features(question_meta).join(per_q, "question_id", "full").withColumns(
        {c: F.coalesce(F.col(c), F.lit(-1)).cast("int") for c in ("leaf_subject_id", "level1_subject_id")})
    per_leaf = known.groupBy("leaf_subject_id").agg(F.sum("question_n").alias("subject_n"), F.sum("question_s").alias("subject_s"))
    return known.join(per_leaf, "leaf_subject_id", "left")


def student_knowledge(statistics_rows: DataFrame, student_meta: DataFrame) -> DataFrame:
    """One row for every student with answers or metadata: student features and training counts."""
    per_user = statistics_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("student_n"), F.sum(F.col("is_correct").cast("bigint")).alias("student_s"))
    return student_features(student_meta).join(per_user, "user_id", "full")


def overall_knowledge(statistics_rows: DataFrame, questions: DataFrame) -> dict[str, DataFrame]:
    """One-value tables: the training accuracy, and the counts of questions without a leaf subject."""
    unlisted = questions.filter(F.col("leaf_subject_id") == -1)
    return {
        "accuracy": statistics_rows.agg(ratio(F.sum(F.col("is_correct").cast("bigint")), F.count(F.lit(1)))),
        "subject_n": unlisted.agg(F.coalesce(F.max("subject_n"), F.lit(0))),
        "subject_s": unlisted.agg(F.coalesce(F.max("subject_s"), F.lit(0))),
    }


def with_model_features(rows: DataFrame, questions: DataFrame, students: DataFrame, overall: dict[str, Column]) -> DataFrame:
    """The modeling columns of answers tagged by ``split``, from one join to questions and one to students.

    Training answers leave themselves out of their priors. Answers without a
    ``correct_answer`` get the question's inferred key, -1 if it has none.
    """
    joined = rows.join(questions, "question_id", "left").join(students, "user_id", "left")
    own = (F.col("split") == "train").cast("bigint")
    features = {}
    for prefix, _ in PRIOR_KEYS:
        n, s = (F.coalesce(F.col(f"{prefix}_{c}"), overall.get(f"{prefix}_{c}", F.lit(0))).cast("bigint") for c in ("n", "s"))
        features[f"{prefix}_attempts_prior"] = F.greatest(n - own, F.lit(0)).cast("bigint")
        features[f"{prefix}_accuracy_prior"] = F.when(n == own, overall["accuracy"]).otherwise(
            ratio(F.greatest(s - own * F.col("is_correct"), F.lit(0)), n - own)).cast("double")
    return joined.select(
        "answer_id", "user_id", "question_id", "is_correct", "split", *[value.alias(name) for name, value in features.items()],
        F.coalesce(F.col("subject_count"), F.lit(0)).cast("int").alias("subject_count"),
        F.col("birth_year").cast("double").alias("birth_year"),
        *[F.coalesce(F.col(c), F.lit(1)).cast("int").alias(c) for c in ("birth_year_missing", "premium_missing")],
        *[_int_text(F.col(c)).alias(c) for c in ("gender", "premium_pupil")],
        _int_text(F.coalesce("correct_answer", "answer_key", F.lit(-1))).alias("correct_answer"),
        *[_int_text(F.coalesce(F.col(c), F.lit(-1))).alias(c) for c in ("leaf_subject_id", "level1_subject_id")],
    )


def modeling_table(train_rows: DataFrame, test_rows: DataFrame, statistics_rows: DataFrame,
                   question_meta: DataFrame, student_meta: DataFrame) -> DataFrame:
    """Training and test rows with ids, label, split and the fifteen model features.

    ``statistics_rows`` are the training answers that priors and answer keys
    are counted over (the whole training log, or only a sampled part).
    Training rows get leave-one-out priors, test rows held-out priors and,
    when they carry no key of their own, the inferred answer key (-1 when unknown).
    """
    columns = ["answer_id", "user_id", "question_id", "is_correct", "correct_answer"]
    if "correct_answer" not in test_rows.columns:
        test_rows = test_rows.withColumn("correct_answer", F.lit(None).cast("int"))
    rows = train_rows.select(*columns, F.lit("train").alias("split")).unionByName(test_rows.select(*columns, F.lit("test").alias("split")))
    questions = question_knowledge(statistics_rows, question_meta)
    overall = {name: value.scalar() for name, value in overall_knowledge(statistics_rows, questions).items()}
    return with_model_features(rows, questions, student_knowledge(statistics_rows, student_meta), overall).select(*MODELING_COLUMNS)


# Reference SQL (DuckDB) over the raw views.
_LEAF_CTE = (
    "parsed AS (SELECT question_id, " + subject_list_duckdb("subject_ids") + " AS subjects FROM question_meta),\n"
    "qf AS (SELECT question_id, CAST(len(subjects) AS INTEGER) AS subject_count,\n"
    "              CAST(coalesce(subjects[2], -1) AS INTEGER) AS level1_subject_id,\n"
    "              CAST(coalesce(CASE WHEN len(subjects) > 0 THEN subjects[len(subjects)] END, -1) AS INTEGER) AS leaf_subject_id\n"
    "       FROM parsed),\n"
    "sf AS (SELECT user_id, gender, premium_pupil, CAST(year(try_cast(date_of_birth AS TIMESTAMP)) AS DOUBLE) AS birth_year,\n"
    "              CAST(try_cast(date_of_birth AS TIMESTAMP) IS NULL AS INTEGER) AS birth_year_missing,\n"
    "              CAST(premium_pupil IS NULL AS INTEGER) AS premium_missing FROM student_meta)"
)

_STATS_CTE = _LEAF_CTE + """,
g AS (SELECT sum(is_correct)::DOUBLE / count(*) AS g FROM responses),
tr AS (SELECT r.*, coalesce(qf.leaf_subject_id, -1) AS leaf FROM responses r LEFT JOIN qf USING (question_id)),
u AS (SELECT user_id, count(*) AS n, sum(is_correct) AS s FROM tr GROUP BY 1),
q AS (SELECT question_id, count(*) AS n, sum(is_correct) AS s FROM tr GROUP BY 1),
sb AS (SELECT leaf, count(*) AS n, sum(is_correct) AS s FROM tr GROUP BY 1)"""


def _prior_select(loo: bool) -> str:
    parts = []
    for prefix, alias in (("student", "u"), ("question", "q"), ("subject", "sb")):
        n, s = f"coalesce({alias}.n, 0)", f"coalesce({alias}.s, 0)"
        if loo:
            parts.append(f"greatest({n} - 1, 0)::BIGINT AS {prefix}_attempts_prior")
            parts.append(f"CASE WHEN {n} - 1 = 0 THEN g.g ELSE greatest({s} - x.is_correct, 0)::DOUBLE / ({n} - 1) END AS {prefix}_accuracy_prior")
        else:
            parts.append(f"{n}::BIGINT AS {prefix}_attempts_prior")
            parts.append(f"CASE WHEN {n} = 0 THEN g.g ELSE {s}::DOUBLE / {n} END AS {prefix}_accuracy_prior")
    return ",\n       ".join(parts)


def _prior_rows_sql(source: str, loo: bool) -> str:
    return f"""
SELECT x.answer_id, x.user_id, x.question_id, CAST(x.leaf AS INTEGER) AS leaf_subject_id, x.is_correct,
       {_prior_select(loo)}
FROM (SELECT t.*, coalesce(qf.leaf_subject_id, -1) AS leaf FROM {source} t LEFT JOIN qf USING (question_id)) x
LEFT JOIN u USING (user_id) LEFT JOIN q USING (question_id) LEFT JOIN sb USING (leaf), g
"""


LOO_PRIORS_SQL = "WITH " + _STATS_CTE + _prior_rows_sql("responses", True)
HOLDOUT_PRIORS_SQL = "WITH " + _STATS_CTE + _prior_rows_sql("test_responses", False)

INFER_ANSWER_KEY_SQL = """
SELECT question_id, CAST(correct_answer AS INTEGER) AS correct_answer FROM (
  SELECT question_id, correct_answer, row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, correct_answer) AS rn
  FROM responses GROUP BY question_id, correct_answer
) WHERE rn = 1
"""

BACKFILL_ANSWER_KEY_SQL = "WITH k AS (" + INFER_ANSWER_KEY_SQL + """)
SELECT t.answer_id, t.user_id, t.question_id, t.is_correct, CAST(coalesce(k.correct_answer, -1) AS INTEGER) AS correct_answer
FROM test_responses t LEFT JOIN k USING (question_id)
"""

TRAIN_STATISTICS_SQL = "WITH " + _STATS_CTE + """
SELECT 'user' AS key_type, CAST(user_id AS BIGINT) AS key_id, n::BIGINT AS attempts, s::BIGINT AS correct, s::DOUBLE / n AS accuracy FROM u
UNION ALL SELECT 'question', CAST(question_id AS BIGINT), n::BIGINT, s::BIGINT, s::DOUBLE / n FROM q
UNION ALL SELECT 'leaf_subject', CAST(leaf AS BIGINT), n::BIGINT, s::BIGINT, s::DOUBLE / n FROM sb
UNION ALL SELECT 'global', NULL, count(*)::BIGINT, sum(is_correct)::BIGINT, sum(is_correct)::DOUBLE / count(*) FROM responses
"""

SPLIT_COVERAGE_SQL = "WITH " + _LEAF_CTE + """,
tl AS (SELECT DISTINCT coalesce(qf.leaf_subject_id, -1) AS leaf FROM (SELECT DISTINCT question_id FROM responses) r LEFT JOIN qf USING (question_id)),
t AS (SELECT x.*, coalesce(qf.leaf_subject_id, -1) AS leaf FROM test_responses x LEFT JOIN qf USING (question_id))
SELECT 'public_test' AS split, count(*)::BIGINT AS rows, avg(is_correct)::DOUBLE AS accuracy,
       avg(CASE WHEN user_id IN (SELECT user_id FROM responses) THEN 1.0 ELSE 0.0 END)::DOUBLE AS known_user_share,
       avg(CASE WHEN question_id IN (SELECT question_id FROM responses) THEN 1.0 ELSE 0.0 END)::DOUBLE AS known_question_share,
       avg(CASE WHEN leaf IN (SELECT leaf FROM tl) THEN 1.0 ELSE 0.0 END)::DOUBLE AS known_subject_share,
       avg(CASE WHEN question_id IN (SELECT question_id FROM responses) THEN 1.0 ELSE 0.0 END)::DOUBLE AS known_answer_key_share
FROM t
"""


def _feature_select(alias: str) -> str:
    return f"""CAST(coalesce(qf.subject_count, 0) AS INTEGER) AS subject_count, sf.birth_year,
       CAST(coalesce(sf.birth_year_missing, 1) AS INTEGER) AS birth_year_missing,
       CAST(coalesce(sf.premium_missing, 1) AS INTEGER) AS premium_missing,
       coalesce(CAST(sf.gender AS VARCHAR), 'missing') AS gender,
       coalesce(CAST(sf.premium_pupil AS VARCHAR), 'missing') AS premium_pupil,
       coalesce(CAST({alias}.correct_answer AS VARCHAR), 'missing') AS correct_answer,
       CAST(coalesce(qf.leaf_subject_id, -1) AS VARCHAR) AS leaf_subject_id,
       CAST(coalesce(qf.level1_subject_id, -1) AS VARCHAR) AS level1_subject_id"""


FEATURE_FRAME_SQL = "WITH " + _LEAF_CTE + f"""
SELECT r.answer_id, r.user_id, r.question_id, r.is_correct, {_feature_select('r')}
FROM responses r LEFT JOIN qf USING (question_id) LEFT JOIN sf USING (user_id)
"""

MODELING_TABLE_SQL = "WITH " + _STATS_CTE + """,
k AS (""" + INFER_ANSWER_KEY_SQL + """),
trp AS (""" + _prior_rows_sql("responses", True).replace("SELECT x.answer_id,", "SELECT x.correct_answer, x.answer_id,") + """),
tep AS (""" + _prior_rows_sql("(SELECT t0.*, coalesce(k.correct_answer, -1) AS correct_answer FROM test_responses t0 LEFT JOIN k USING (question_id))", False).replace("SELECT x.answer_id,", "SELECT x.correct_answer, x.answer_id,") + """),
both_parts AS (SELECT *, 'train' AS split FROM trp UNION ALL SELECT *, 'test' AS split FROM tep)
SELECT b.answer_id, b.user_id, b.question_id, b.is_correct, b.split,
       b.student_attempts_prior, b.student_accuracy_prior, b.question_attempts_prior, b.question_accuracy_prior,
       b.subject_attempts_prior, b.subject_accuracy_prior, """ + _feature_select("b") + """
FROM both_parts b LEFT JOIN qf USING (question_id) LEFT JOIN sf USING (user_id)
"""
