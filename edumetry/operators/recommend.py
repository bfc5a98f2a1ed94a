"""Unseen questions and next-question recommendation for every student, without pairing students with the whole bank.

The bank is ranked once per skill and overall by (difficulty, seq). What a student has
seen becomes a set of these ranks for each skill, at most as large as the bank. The
easiest unseen question is then the lowest rank missing from the set, so students and
questions never meet as rows on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.operators.practice import skill_mastery


def seeded_hash(col, seed: int):
    """A non-negative 32-bit hash of ``'<seed>|<value>'`` from its MD5 digest, reproducible in any SQL engine."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def ranked_bank(questions: DataFrame) -> DataFrame:
    """Bank questions with their easiest-first rank within the skill and overall, and the sizes."""
    bank = questions.select("question_id", "skill_id", F.col("difficulty").cast("int"), F.col("seq").cast("bigint"))
    easiest = [F.col("difficulty").asc_nulls_last(), F.col("seq").asc()]
    return bank.select(
        "*",
        F.row_number().over(Window.partitionBy("skill_id").orderBy(*easiest)).alias("skill_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("skill_id")).alias("skill_size"),
        F.row_number().over(Window.orderBy(*easiest)).alias("bank_rank"),
    )


def _seen(log: DataFrame, bank: DataFrame) -> DataFrame:
    """For each student and bank skill, the ranks of the questions attempted; a row without a skill for attempts outside the bank."""
    ranks = bank.select("question_id", F.col("skill_id"), "skill_rank", "bank_rank")
    return log.select("student_id", "question_id").join(ranks, "question_id", "left").groupBy("student_id", "skill_id").agg(
        F.collect_set("skill_rank").alias("skill_ranks"), F.collect_set("bank_rank").alias("bank_ranks"))


def _seen_overall(seen: DataFrame) -> DataFrame:
    return seen.groupBy("student_id").agg(F.flatten(F.collect_list("bank_ranks")).alias("bank_ranks"))


def _unseen(ranks: Column, upto: Column) -> Column:
    """The ranks from 1 to ``upto`` that are not in ``ranks``."""
    return F.when(upto > 0, F.array_except(F.sequence(F.lit(1), upto.cast("int")), ranks))


def _first_unseen(ranks: Column, size: Column) -> Column:
    """The lowest rank of ``size`` that is not in ``ranks``, null if there is none; of n ranks seen, it is n + 1 at most."""
    ranks = F.coalesce(ranks, F.array().cast("array<int>"))
    return F.array_min(_unseen(ranks, F.least(F.size(ranks) + 1, size)))


def unseen_questions(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Every (practising student, bank question) pair the student has never attempted."""
    bank = ranked_bank(questions)
    size = bank.agg(F.count(F.lit(1))).scalar()
    unseen = _seen_overall(_seen(log, bank)).select("student_id", F.explode(_unseen(F.col("bank_ranks"), size)).alias("bank_rank"))
    return unseen.join(bank.select("bank_rank", "question_id"), "bank_rank").select("student_id", "question_id")


def recommend_next(log: DataFrame, questions: DataFrame, roster: DataFrame | None = None,
                   mastery: DataFrame | None = None, seed: int = 42) -> DataFrame:
    """One next question per student through four fallback tiers.

    Skill list: the student's practised skills by rounded mastery ascending
    (ties by skill id); without history, the bank's skills by first appearance.
    1. easiest unseen question of the first listed skill that has one;
    2. easiest unseen question of any skill;
    3. easiest question of the first listed skill, as a repeat;
    4. if that skill is not in the bank, a bank question picked by a seeded hash.
    ``roster`` adds students without history (any frame with ``student_id``).
    """
    bank = ranked_bank(questions)
    mastery = mastery if mastery is not None else skill_mastery(log)
    seen = _seen(log, bank)
    students = log.select("student_id")
    if roster is not None:
        students = students.unionByName(roster.select("student_id"))
    students = students.distinct()

    skill_sizes = bank.select("skill_id", "skill_size").distinct()
    by_skill = bank.select("skill_id", "skill_rank", "question_id")
    by_bank = bank.select("bank_rank", "question_id")

    # Tier 1: practised skills that exist in the bank, first in list order with an unseen question.
    practised = mastery.select("student_id", "skill_id", "mastery").join(skill_sizes, "skill_id", "inner")
    best_in_skill = practised.join(seen, ["student_id", "skill_id"], "left").withColumn(
        "skill_rank", _first_unseen(F.col("skill_ranks"), F.col("skill_size"))).filter("skill_rank IS NOT NULL")
    tier1 = best_in_skill.groupBy("student_id").agg(
        F.min(F.struct("mastery", "skill_id", "skill_rank")).alias("pick")
    ).select("student_id", F.col("pick.skill_id").alias("skill_id"), F.col("pick.skill_rank").alias("skill_rank"))
    tier1 = tier1.join(by_skill, ["skill_id", "skill_rank"], "inner").select("student_id", "question_id", F.lit(1).alias("tier"))

    # Cold start: students with no mastery rows take the easiest question of the bank's first skill.
    first_skill = bank.agg(F.min_by("skill_id", "seq")).scalar()
    cold = students.join(mastery.select("student_id").distinct(), "student_id", "left_anti")
    cold1 = (
        cold.withColumn("skill_id", first_skill).withColumn("skill_rank", F.lit(1))
        .join(by_skill, ["skill_id", "skill_rank"], "inner").select("student_id", "question_id", F.lit(1).alias("tier"))
    )

    # Tier 2: easiest unseen question of the whole bank.
    bank_size = bank.agg(F.count(F.lit(1))).scalar()
    first2 = students.join(_seen_overall(seen), "student_id", "left").select(
        "student_id", _first_unseen(F.col("bank_ranks"), bank_size).alias("bank_rank"))
    tier2 = first2.join(by_bank, "bank_rank", "inner").select("student_id", "question_id", F.lit(2).alias("tier"))

    # Tiers 3 and 4 from the weakest listed skill.
    weakest = mastery.groupBy("student_id").agg(F.min(F.struct("mastery", "skill_id")).alias("w")).select(
        "student_id", F.col("w.skill_id").alias("skill_id")
    )
    tier3 = weakest.withColumn("skill_rank", F.lit(1)).join(by_skill, ["skill_id", "skill_rank"], "inner").select(
        "student_id", "question_id", F.lit(3).alias("tier")
    )
    outside = weakest.join(skill_sizes.select("skill_id"), "skill_id", "left_anti")
    tier4 = outside.select(
        "student_id", (F.pmod(seeded_hash(F.col("student_id"), seed), bank_size) + 1).alias("bank_rank")
    ).join(by_bank, "bank_rank", "inner").select("student_id", "question_id", F.lit(4).alias("tier"))

    options = tier1.unionByName(cold1).unionByName(tier2).unionByName(tier3).unionByName(tier4)
    chosen = options.groupBy("student_id").agg(F.min(F.struct("tier", "question_id")).alias("c")).select(
        "student_id", F.col("c.question_id").alias("question_id"), F.col("c.tier").alias("tier")
    )
    details = bank.select("question_id", "skill_id", "difficulty")
    return students.join(chosen, "student_id", "left").join(details, "question_id", "left").select(
        "student_id", "question_id", "skill_id", "difficulty", F.col("tier").cast("int")
    )


# Reference SQL (DuckDB): a brute-force version that pairs every student with the whole bank.
def recommend_next_sql(log_relation: str = "interactions", prelude: str | None = None, only_submitters: bool = False) -> str:
    """Brute-force recommendation SQL over ``log_relation`` (a view name or a parenthesised query)."""
    head = ("WITH " + prelude + ",") if prelude else "WITH"
    return head + f"""
raw_log AS (SELECT * FROM {log_relation}),
log AS (SELECT student_id, question_id, skill_id, correct, hint_used, seq, try_cast("timestamp" AS TIMESTAMPTZ) AS ts
        FROM raw_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id, skill_id ORDER BY ts DESC NULLS FIRST, seq DESC) AS rn FROM log),
agg AS (SELECT student_id, skill_id, avg(correct)::DOUBLE AS acc, avg(CASE WHEN rn <= 5 THEN correct END)::DOUBLE AS rec,
               avg(hint_used)::DOUBLE AS hint FROM ranked GROUP BY 1, 2),
m AS (SELECT student_id, skill_id,
             round_even((0.65::DOUBLE * acc + 0.25::DOUBLE * rec
                        + 0.10::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - least(hint, 3.0::DOUBLE) / 3.0::DOUBLE)) * 1000, 0) / 1000 AS mastery
      FROM agg),
bank AS (SELECT question_id, skill_id, difficulty, seq,
                row_number() OVER (ORDER BY difficulty, seq) AS br, count(*) OVER () AS bn FROM questions),
students AS (SELECT student_id FROM raw_log UNION SELECT student_id FROM submissions),
unseen AS (
  SELECT s.student_id, b.* FROM students s CROSS JOIN bank b
  WHERE NOT EXISTS (SELECT 1 FROM raw_log i WHERE i.student_id = s.student_id AND i.question_id = b.question_id)
),
t1 AS (
  SELECT u.student_id, u.question_id, 1 AS tier,
         row_number() OVER (PARTITION BY u.student_id ORDER BY m.mastery, m.skill_id, u.difficulty, u.seq) AS rn
  FROM unseen u JOIN m ON u.student_id = m.student_id AND u.skill_id = m.skill_id
),
cold AS (
  SELECT s.student_id,
         (SELECT question_id FROM bank WHERE skill_id = (SELECT skill_id FROM bank ORDER BY seq LIMIT 1)
          ORDER BY difficulty, seq LIMIT 1) AS question_id, 1 AS tier, 1 AS rn
  FROM students s WHERE s.student_id NOT IN (SELECT student_id FROM m)
),
t2 AS (SELECT student_id, question_id, 2 AS tier, row_number() OVER (PARTITION BY student_id ORDER BY difficulty, seq) AS rn FROM unseen),
weak AS (SELECT student_id, skill_id FROM (
           SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY mastery, skill_id) AS k FROM m) WHERE k = 1),
t3 AS (SELECT w.student_id, b.question_id, 3 AS tier, row_number() OVER (PARTITION BY w.student_id ORDER BY b.difficulty, b.seq) AS rn
       FROM weak w JOIN bank b ON w.skill_id = b.skill_id),
t4 AS (SELECT w.student_id, b.question_id, 4 AS tier, 1 AS rn
       FROM weak w JOIN bank b
         ON b.br = (CAST(('0x' || substr(md5('42|' || w.student_id), 1, 8)) AS BIGINT) % b.bn) + 1
       WHERE w.skill_id NOT IN (SELECT skill_id FROM bank)),
opts AS (SELECT * FROM t1 WHERE rn = 1 UNION ALL SELECT * FROM cold UNION ALL SELECT * FROM t2 WHERE rn = 1
         UNION ALL SELECT * FROM t3 WHERE rn = 1 UNION ALL SELECT * FROM t4),
pick AS (SELECT student_id, question_id, tier, row_number() OVER (PARTITION BY student_id ORDER BY tier) AS k FROM opts)
SELECT s.student_id, p.question_id, b.skill_id, b.difficulty, CAST(p.tier AS INTEGER) AS tier
FROM students s LEFT JOIN pick p ON p.student_id = s.student_id AND p.k = 1 LEFT JOIN bank b ON b.question_id = p.question_id
{"WHERE s.student_id IN (SELECT student_id FROM submissions)" if only_submitters else ""}
"""


UNSEEN_QUESTIONS_SQL = """
SELECT s.student_id, q.question_id
FROM (SELECT DISTINCT student_id FROM interactions) s CROSS JOIN questions q
WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.student_id = s.student_id AND i.question_id = q.question_id)
"""

RECOMMEND_NEXT_SQL = recommend_next_sql()
