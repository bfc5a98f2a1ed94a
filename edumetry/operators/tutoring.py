"""Tutoring on whole tables: grading, misconception labels, hint prompts, tutor turns and log rows.

Each submission is joined once to the question bank (small, so Spark
broadcasts it after checking its size) and every rule is a column
expression, so grading a billion submissions is one scan and one map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.functions.columns import (
    NUMBER_PATTERN,
    duck_first_number,
    duck_strip,
    first_number,
    float_text,
    strip_space,
)

NUMERIC_TOLERANCE = 1e-2

REASON_NUMERIC = "Numeric comparison with tolerance."
REASON_UNPARSED = "Could not parse numeric answer."
REASON_CHOICE = "Multiple-choice exact match."
REASON_TEXT = "Text exact match."

# Misconception rules in the order they are tried: label, confidence, explanation.
MISCONCEPTION_RULES = (
    ("possible_denominator_error", 0.75, "The student may have used the wrong number of values when dividing."),
    ("possible_fraction_operation_error", 0.65, "The student may be applying numerator/denominator operations incorrectly."),
    ("possible_inverse_operation_error", 0.60, "The student may have made an inverse-operation or algebraic manipulation error."),
    ("possible_probability_reasoning_error", 0.60, "The student may have confused favorable outcomes with total outcomes."),
)
FALLBACK_RULE = ("unknown_misconception", 0.30, "No specific rule matched. Use a general conceptual hint.")

FEEDBACK_CORRECT = "Correct. Nice work. To strengthen your understanding, explain in one sentence why this method works."
FEEDBACK_WRONG = (
    "Good attempt. Before checking the final answer, focus on the concept being tested. What quantity is the problem "
    "asking for, and what operation connects the given values to that quantity?"
)
REVEAL_FROM_LEVEL = 4


def _bank(questions: DataFrame) -> DataFrame:
    return questions.select(
        "question_id", "skill_id", "question_text", F.col("answer").alias("correct_answer"), "answer_type", "difficulty"
    )


def grade_columns(student_answer: Column, key: Column, answer_type: Column) -> dict[str, Column]:
    """Grading expressions for one answer against its key under the question's answer type."""
    kind = F.coalesce(F.lower(strip_space(answer_type)), F.lit("none"))
    s_num, c_num = first_number(student_answer), first_number(key)
    parsed = s_num.isNotNull() & c_num.isNotNull()
    close = F.abs(s_num - c_num) <= F.greatest(
        F.lit(1e-9) * F.greatest(F.abs(s_num), F.abs(c_num)), F.lit(NUMERIC_TOLERANCE)
    )
    text_s, text_c = F.lower(strip_space(student_answer)), F.lower(strip_space(key))
    choice_s = F.regexp_replace(text_s, r"[.)]", "")
    choice_c = F.regexp_replace(text_c, r"[.)]", "")
    is_num, is_choice = kind == "numeric", kind == "multiple_choice"
    correct = (
        F.when(is_num, parsed & close)
        .when(is_choice, choice_s == choice_c)
        .otherwise(text_s == text_c)
    )
    return {
        "correct": F.coalesce(correct, F.lit(False)),
        "reason": F.when(is_num, F.when(parsed, REASON_NUMERIC).otherwise(REASON_UNPARSED))
        .when(is_choice, REASON_CHOICE)
        .otherwise(REASON_TEXT),
        "student_number": F.when(is_num, s_num),
        "correct_number": F.when(is_num, c_num),
        "normalized_student_answer": F.when(is_num, F.when(parsed, float_text(s_num)).otherwise(student_answer))
        .when(is_choice, choice_s)
        .otherwise(text_s),
        "normalized_correct_answer": F.when(is_num, F.when(parsed, float_text(c_num)).otherwise(key))
        .when(is_choice, choice_c)
        .otherwise(text_c),
    }


def misconception_columns(question_text: Column, skill_id: Column) -> dict[str, Column]:
    """Label, confidence and explanation from the first keyword rule that holds."""
    text, skill = F.lower(question_text), F.lower(skill_id)
    conditions = [
        (text.contains("mean") | text.contains("average")) & (F.regexp_count(text, F.lit(NUMBER_PATTERN)) >= 2),
        skill.contains("fraction") | text.contains("/"),
        skill.contains("equation") | text.contains("solve for x"),
        skill.contains("probability") | text.contains("probability"),
    ]
    out = {}
    for idx, name in enumerate(("misconception_label", "confidence", "explanation")):
        expr = None
        for cond, rule in zip(conditions, MISCONCEPTION_RULES):
            value = F.lit(rule[idx])
            expr = F.when(F.coalesce(cond, F.lit(False)), value) if expr is None else expr.when(F.coalesce(cond, F.lit(False)), value)
        out[name] = expr.otherwise(F.lit(FALLBACK_RULE[idx]))
    out["confidence"] = out["confidence"].cast("double")
    return out


def graded(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Submissions joined to their bank question (exact id) with every grading column added."""
    joined = submissions.join(_bank(questions), "question_id", "inner")
    return joined.withColumns(grade_columns(F.col("student_answer"), F.col("correct_answer"), F.col("answer_type")))


def grade_submissions(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """One graded row per submission whose question is in the bank."""
    return graded(submissions, questions).select(
        "seq", "student_id", "question_id", "correct", "reason", "student_number", "correct_number",
        "normalized_student_answer", "normalized_correct_answer",
    )


def regrade(log: DataFrame, questions: DataFrame) -> DataFrame:
    """The practice log graded by the bank as it is now: all rows and columns, with ``changed`` where the grade differs.

    An attempt keeps its grade if its question is not in the bank or has no answer there,
    or if the student's answer is missing or blank.
    """
    bank = questions.select("question_id", F.col("answer").alias("_key"), F.col("answer_type").alias("_type"))
    grade = grade_columns(F.col("student_answer"), F.col("_key"), F.col("_type"))["correct"].cast("int")
    gradable = F.col("_key").isNotNull() & (strip_space(F.col("student_answer")) != "")
    now = F.when(gradable, grade).otherwise(F.col("correct")).cast(log.schema["correct"].dataType)
    joined = log.join(bank, "question_id", "left").withColumn("_now", now)
    columns = [F.col("_now").alias(c) if c == "correct" else F.col(c) for c in log.columns]
    return joined.select(*columns, (~F.col("_now").eqNullSafe(F.col("correct"))).alias("changed"))


def diagnose_misconceptions(questions: DataFrame) -> DataFrame:
    """The likely misconception behind a wrong answer to each bank question."""
    cols = misconception_columns(F.col("question_text"), F.col("skill_id"))
    return questions.select("question_id", *[c.alias(n) for n, c in cols.items()])


POLICY_REVEAL = "You may now show part of the working."
POLICY_WITHHOLD = "Ask something that moves them on, and keep the result to yourself."
#: Filled with the skill, question, student's and right answer, misconception and its explanation, hint level and policy.
PROMPT_TEMPLATE = (
    "A learner practising %s went wrong on this task:\n\n%s\n\n"
    "They wrote [%s] where [%s] is right. This looks like %s. %s "
    "Write hint number %d for them, in two or three friendly sentences. %s"
)


def _policy(reveal: Column) -> Column:
    return F.when(reveal, F.lit(POLICY_REVEAL)).otherwise(F.lit(POLICY_WITHHOLD))


def hint_requests(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """One tutoring prompt per wrong submission, with its diagnosis, hint level and reveal policy."""
    g = graded(submissions, questions).filter(~F.col("correct"))
    g = g.withColumns(misconception_columns(F.col("question_text"), F.col("skill_id")))
    reveal = F.col("hint_level") >= F.lit(REVEAL_FROM_LEVEL)
    prompt = F.format_string(
        PROMPT_TEMPLATE,
        F.col("skill_id"), F.col("question_text"), F.coalesce(F.col("student_answer"), F.lit("")),
        F.coalesce(F.col("correct_answer"), F.lit("")), F.col("misconception_label"), F.col("explanation"),
        F.col("hint_level"), _policy(reveal),
    )
    return g.select(
        "seq", "student_id", "question_id", "hint_level", "misconception_label",
        reveal.alias("reveal_allowed"), prompt.alias("prompt"),
    )


def tutor_turns(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """The tutor's response to every submission: grade, diagnosis and feedback; offline, so ``used_llm`` is false."""
    g = graded(submissions, questions)
    diag = misconception_columns(F.col("question_text"), F.col("skill_id"))
    right = F.col("correct")
    return g.select(
        "seq", "student_id", "question_id", "correct", "reason",
        F.when(right, F.lit("none")).otherwise(diag["misconception_label"]).alias("misconception_label"),
        F.when(right, F.lit(1.0)).otherwise(diag["confidence"]).alias("confidence"),
        F.when(right, F.lit(FEEDBACK_CORRECT)).otherwise(F.lit(FEEDBACK_WRONG)).alias("feedback"),
        F.lit(False).alias("used_llm"), "hint_level",
    )


def log_submissions(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Practice-log rows for graded submissions with a non-blank answer; ``hint_used = hint_level - 1``."""
    g = graded(submissions, questions).filter(
        F.col("student_answer").isNotNull() & (strip_space(F.col("student_answer")) != F.lit(""))
    )
    return g.select(
        "student_id", "question_id", "skill_id", "student_answer", F.col("correct").cast("int").alias("correct"),
        (F.col("hint_level") - 1).cast("int").alias("hint_used"), "timestamp", F.col("seq").cast("bigint"),
    )


def resolve_questions(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """The bank row for each requested id; unknown ids fall back to the bank's first question (smallest seq).

    The fallback id is a scalar subquery, so no row is paired with the whole bank.
    """
    bank_ids = questions.select(F.col("question_id").alias("_hit_id"))
    first_id = questions.agg(F.min_by("question_id", "seq")).scalar()
    marked = submissions.join(bank_ids, submissions["question_id"] == bank_ids["_hit_id"], "left").select(
        "seq", F.col("question_id").alias("requested_question_id"), F.col("_hit_id").isNotNull().alias("resolved"),
    )
    marked = marked.withColumn(
        "_lookup", F.when(F.col("resolved"), F.col("requested_question_id")).otherwise(first_id)
    )
    bank = questions.select("question_id", "skill_id", "question_text", "answer", "answer_type", "difficulty")
    return marked.join(bank, marked["_lookup"] == bank["question_id"], "inner").select(
        "seq", "requested_question_id", "resolved", "question_id", "skill_id", "question_text", "answer",
        "answer_type", "difficulty",
    )


# Reference SQL (DuckDB) over the raw ``submissions`` and ``questions`` views.
def _grading_sql() -> str:
    kind = f"coalesce(lower({duck_strip('q.answer_type')}), 'none')"
    s_num, c_num = duck_first_number("s.student_answer"), duck_first_number("q.answer")
    ts, tc = f"lower({duck_strip('s.student_answer')})", f"lower({duck_strip('q.answer')})"
    cs, cc = f"regexp_replace({ts}, '[.)]', '', 'g')", f"regexp_replace({tc}, '[.)]', '', 'g')"
    return f"""
g AS (
  SELECT s.seq, s.student_id, s.question_id, s.student_answer, s.hint_level, s."timestamp" AS ts,
         q.skill_id, q.question_text, q.answer, {kind} AS kind,
         {s_num} AS sn, {c_num} AS cn, {ts} AS ts_, {tc} AS tc_, {cs} AS cs_, {cc} AS cc_
  FROM submissions s JOIN questions q ON s.question_id = q.question_id
),
graded AS (
  SELECT *,
    coalesce(CASE WHEN kind = 'numeric' THEN sn IS NOT NULL AND cn IS NOT NULL
                       AND abs(sn - cn) <= greatest(1e-9 * greatest(abs(sn), abs(cn)), 0.01)
                  WHEN kind = 'multiple_choice' THEN cs_ = cc_
                  ELSE ts_ = tc_ END, false) AS correct,
    CASE WHEN kind = 'numeric' THEN CASE WHEN sn IS NOT NULL AND cn IS NOT NULL THEN '{REASON_NUMERIC}' ELSE '{REASON_UNPARSED}' END
         WHEN kind = 'multiple_choice' THEN '{REASON_CHOICE}' ELSE '{REASON_TEXT}' END AS reason,
    CASE WHEN kind = 'numeric' THEN sn END AS student_number,
    CASE WHEN kind = 'numeric' THEN cn END AS correct_number,
    CASE WHEN kind = 'numeric' THEN CASE WHEN sn IS NOT NULL AND cn IS NOT NULL THEN CAST(sn AS VARCHAR) ELSE student_answer END
         WHEN kind = 'multiple_choice' THEN cs_ ELSE ts_ END AS normalized_student_answer,
    CASE WHEN kind = 'numeric' THEN CASE WHEN sn IS NOT NULL AND cn IS NOT NULL THEN CAST(cn AS VARCHAR) ELSE answer END
         WHEN kind = 'multiple_choice' THEN cc_ ELSE tc_ END AS normalized_correct_answer
  FROM g
)"""


def _diagnosis_sql(text: str, skill: str) -> tuple[str, str, str]:
    t, k = f"lower({text})", f"lower({skill})"
    conds = [
        f"(contains({t}, 'mean') OR contains({t}, 'average')) AND len(regexp_extract_all({t}, '{NUMBER_PATTERN}', 0)) >= 2",
        f"contains({k}, 'fraction') OR contains({t}, '/')",
        f"contains({k}, 'equation') OR contains({t}, 'solve for x')",
        f"contains({k}, 'probability') OR contains({t}, 'probability')",
    ]
    label = "CASE " + " ".join(f"WHEN {c} THEN '{r[0]}'" for c, r in zip(conds, MISCONCEPTION_RULES)) + f" ELSE '{FALLBACK_RULE[0]}' END"
    conf = "CASE " + " ".join(f"WHEN {c} THEN {r[1]}::DOUBLE" for c, r in zip(conds, MISCONCEPTION_RULES)) + f" ELSE {FALLBACK_RULE[1]}::DOUBLE END"
    expl = "CASE " + " ".join(f"WHEN {c} THEN '{r[2]}'" for c, r in zip(conds, MISCONCEPTION_RULES)) + f" ELSE '{FALLBACK_RULE[2]}' END"
    return label, conf, expl


_LABEL_SQL, _CONF_SQL, _EXPL_SQL = _diagnosis_sql("question_text", "skill_id")

GRADE_SUBMISSIONS_SQL = "WITH " + _grading_sql() + """
SELECT seq, student_id, question_id, correct, reason, student_number, correct_number,
       normalized_student_answer, normalized_correct_answer
FROM graded
"""

DIAGNOSE_MISCONCEPTIONS_SQL = f"""
SELECT question_id, {_LABEL_SQL} AS misconception_label, {_CONF_SQL} AS confidence, {_EXPL_SQL} AS explanation
FROM questions
"""

TUTOR_TURNS_SQL = "WITH " + _grading_sql() + f"""
SELECT seq, student_id, question_id, correct, reason,
       CASE WHEN correct THEN 'none' ELSE {_LABEL_SQL} END AS misconception_label,
       CASE WHEN correct THEN 1.0::DOUBLE ELSE {_CONF_SQL} END AS confidence,
       CASE WHEN correct THEN '{FEEDBACK_CORRECT}' ELSE '{FEEDBACK_WRONG}' END AS feedback,
       false AS used_llm, hint_level
FROM graded
"""

HINT_REQUESTS_SQL = "WITH " + _grading_sql() + f"""
SELECT seq, student_id, question_id, hint_level, {_LABEL_SQL} AS misconception_label,
       hint_level >= {REVEAL_FROM_LEVEL} AS reveal_allowed,
       printf('{PROMPT_TEMPLATE.replace(chr(10), "' || chr(10) || '")}', skill_id, question_text, coalesce(student_answer, ''),
              coalesce(answer, ''), {_LABEL_SQL}, {_EXPL_SQL}, hint_level,
              CASE WHEN hint_level >= {REVEAL_FROM_LEVEL} THEN '{POLICY_REVEAL}' ELSE '{POLICY_WITHHOLD}' END) AS prompt
FROM graded WHERE NOT correct
"""

#: The logged attempts as if they were submitted today, with their old grade.
REGRADED_SQL = "WITH " + _grading_sql().replace("FROM submissions", "FROM (SELECT *, 1 AS hint_level FROM interactions)") + f""",
regraded AS (
  SELECT i.* REPLACE (CASE WHEN g.answer IS NOT NULL AND {duck_strip('i.student_answer')} <> '' THEN CAST(g.correct AS INTEGER) ELSE i.correct END AS correct),
         i.correct AS correct_before
  FROM interactions i LEFT JOIN (SELECT DISTINCT seq, answer, correct FROM graded) g USING (seq)
)"""

LOG_SUBMISSIONS_SQL = "WITH " + _grading_sql() + f"""
SELECT student_id, question_id, skill_id, student_answer, CAST(correct AS INTEGER) AS correct,
       CAST(hint_level - 1 AS INTEGER) AS hint_used, ts AS "timestamp", seq
FROM graded WHERE student_answer IS NOT NULL AND {duck_strip('student_answer')} <> ''
"""

RESOLVE_QUESTIONS_SQL = """
WITH first_q AS (SELECT question_id FROM questions ORDER BY seq LIMIT 1),
m AS (SELECT s.seq, s.question_id AS requested_question_id, q.question_id IS NOT NULL AS resolved,
             coalesce(q.question_id, (SELECT question_id FROM first_q)) AS lookup
      FROM submissions s LEFT JOIN questions q ON s.question_id = q.question_id)
SELECT m.seq, m.requested_question_id, m.resolved, b.question_id, b.skill_id, b.question_text, b.answer,
       b.answer_type, b.difficulty
FROM m JOIN questions b ON m.lookup = b.question_id
"""
