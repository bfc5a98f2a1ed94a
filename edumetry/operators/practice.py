"""Practice-log analytics: summaries, per-student figures, attempt order and skill mastery.

Inputs are the typed practice log from ``scan_interactions`` (``timestamp``
already a timestamp) unless stated otherwise. Order within a student is time
ascending with null times last, then ``seq``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio, round3
from edumetry.operators.history import attempt_number


def _time_order():
    return [F.col("timestamp").asc_nulls_last(), F.col("seq").asc()]


def interaction_summary(log: DataFrame) -> DataFrame:
    """One row: rows, distinct students, questions and skills, mean correctness and mean hints."""
    return log.agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_distinct("question_id").alias("n_questions"),
        F.count_distinct("skill_id").alias("n_skills"),
        F.avg(F.col("correct").cast("double")).alias("overall_accuracy"),
        F.avg(F.col("hint_used").cast("double")).alias("avg_hint_used"),
    )


def _attempt_measures():
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg(F.col("hint_used").cast("double")).alias("avg_hint_used"),
    ]


def skill_summary(log: DataFrame) -> DataFrame:
    """Per logged skill: attempts, accuracy and mean hints, weakest skill first."""
    return log.groupBy("skill_id").agg(*_attempt_measures()).orderBy("accuracy", "skill_id")


def question_summary(log: DataFrame) -> DataFrame:
    """Per (question, logged skill): attempts, accuracy and mean hints."""
    return log.groupBy("question_id", "skill_id").agg(*_attempt_measures()).orderBy("question_id", "skill_id")


def student_kpis(log: DataFrame) -> DataFrame:
    """Per student: attempts, accuracy, mean hints and number of distinct skills practised."""
    return log.groupBy("student_id").agg(*_attempt_measures(), F.count_distinct("skill_id").alias("skills"))


def student_history(spark: SparkSession, log: DataFrame, students: Iterable[str] | DataFrame) -> DataFrame:
    """The log rows of the given students, ids compared as exact text (a left-semi join)."""
    if isinstance(students, DataFrame):
        wanted = students.select(F.col(students.columns[0]).cast("string").alias("student_id"))
    else:
        wanted = spark.createDataFrame([(s,) for s in students], "student_id string")
    return log.join(wanted.distinct(), on="student_id", how="left_semi")


def attempt_trend(log: DataFrame) -> DataFrame:
    """Each attempt numbered 1, 2, ... in the student's time order, with skill and correctness.

    Numbering uses hour blocks inside a student (see ``edumetry.functions.running``),
    so one very active student does not end up in a single task.
    """
    numbered = attempt_number(log.select("student_id", "seq", "skill_id", "correct", "timestamp"))
    return numbered.select("student_id", "seq", "attempt_number", "skill_id", "correct")


def mastery_measures() -> list[Column]:
    """Accuracy, recent accuracy, hints, mastery and status from ``accuracy_raw``, ``recent_raw`` and ``hint_raw``."""
    independence = F.greatest(F.lit(0.0), F.lit(1.0) - F.least(F.col("hint_raw"), F.lit(3.0)) / F.lit(3.0))
    mastery = F.lit(0.65) * F.col("accuracy_raw") + F.lit(0.25) * F.col("recent_raw") + F.lit(0.10) * independence
    status = F.when(mastery >= F.lit(0.80), "strong").when(mastery >= F.lit(0.60), "developing").otherwise("weak")
    return [
        round3(F.col("accuracy_raw")).alias("accuracy"), round3(F.col("recent_raw")).alias("recent_accuracy"),
        round3(F.col("hint_raw")).alias("avg_hint_used"), round3(mastery).alias("mastery"), status.alias("status"),
    ]


def skill_mastery(log: DataFrame, min_attempts: int = 1, recent_window: int = 5) -> DataFrame:
    """Mastery score and status for every (student, skill) with at least ``min_attempts`` attempts.

    ``recent_accuracy`` is the mean of the last ``recent_window`` attempts (null
    times count as the most recent). ``independence = max(0, 1 - min(avg hints, 3) / 3)``
    and ``mastery = 0.65 accuracy + 0.25 recent + 0.10 independence``; the status
    uses the unrounded score, and the four measures are then rounded to three
    places, halves to even.

    The totals are a plain hash aggregate; the recent attempts come from a
    row-number filter, which Spark turns into a per-partition top-k before the
    shuffle, so a very active student does not move all of their rows twice.
    """
    keys = ["student_id", "skill_id"]
    totals = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg(F.col("correct").cast("double")).alias("accuracy_raw"),
        F.avg(F.col("hint_used").cast("double")).alias("hint_raw"),
    ).filter(F.col("attempts") >= F.lit(min_attempts))
    latest = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc_nulls_first(), F.col("seq").desc())
    recent = (
        log.select(*keys, "correct", "timestamp", "seq")
        .withColumn("recent_rank", F.row_number().over(latest))
        .filter(F.col("recent_rank") <= F.lit(recent_window))
        .groupBy(*keys)
        .agg(F.avg(F.col("correct").cast("double")).alias("recent_raw"))
    )
    return totals.join(recent, on=keys, how="inner").select(*keys, F.col("attempts").cast("bigint"), *mastery_measures())


# Reference SQL (DuckDB) over the raw ``interactions`` view.
_TYPED_LOG = """
log AS (
  SELECT student_id, question_id, skill_id, student_answer, correct, hint_used, seq,
         try_cast("timestamp" AS TIMESTAMPTZ) AS ts
  FROM interactions
)"""

INTERACTION_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_interactions, count(DISTINCT student_id)::BIGINT AS n_students,
       count(DISTINCT question_id)::BIGINT AS n_questions, count(DISTINCT skill_id)::BIGINT AS n_skills,
       avg(correct)::DOUBLE AS overall_accuracy, avg(hint_used)::DOUBLE AS avg_hint_used
FROM interactions
"""

SKILL_SUMMARY_SQL = """
SELECT skill_id, count(*)::BIGINT AS attempts, avg(correct)::DOUBLE AS accuracy, avg(hint_used)::DOUBLE AS avg_hint_used
FROM interactions GROUP BY skill_id ORDER BY accuracy, skill_id
"""

QUESTION_SUMMARY_SQL = """
SELECT question_id, skill_id, count(*)::BIGINT AS attempts, avg(correct)::DOUBLE AS accuracy,
       avg(hint_used)::DOUBLE AS avg_hint_used
FROM interactions GROUP BY question_id, skill_id
"""

STUDENT_KPIS_SQL = """
SELECT student_id, count(*)::BIGINT AS attempts, avg(correct)::DOUBLE AS accuracy,
       avg(hint_used)::DOUBLE AS avg_hint_used, count(DISTINCT skill_id)::BIGINT AS skills
FROM interactions GROUP BY student_id
"""

STUDENT_HISTORY_SQL = """
SELECT * FROM interactions WHERE student_id IN (SELECT student_id FROM submissions)
"""

ATTEMPT_TREND_SQL = "WITH" + _TYPED_LOG + """
SELECT student_id, seq,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY ts ASC NULLS LAST, seq) AS INTEGER) AS attempt_number,
       skill_id, correct
FROM log
"""

SKILL_MASTERY_SQL = "WITH" + _TYPED_LOG + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, skill_id ORDER BY ts DESC NULLS FIRST, seq DESC) AS rn FROM log
),
agg AS (
  SELECT student_id, skill_id, count(*)::BIGINT AS attempts, avg(correct)::DOUBLE AS acc,
         avg(CASE WHEN rn <= 5 THEN correct END)::DOUBLE AS rec, avg(hint_used)::DOUBLE AS hint
  FROM ranked GROUP BY student_id, skill_id
),
scored AS (
  SELECT *, 0.65::DOUBLE * acc + 0.25::DOUBLE * rec
            + 0.10::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - least(hint, 3.0::DOUBLE) / 3.0::DOUBLE) AS m
  FROM agg
)
SELECT student_id, skill_id, attempts,
       round_even(acc * 1000, 0) / 1000 AS accuracy, round_even(rec * 1000, 0) / 1000 AS recent_accuracy,
       round_even(hint * 1000, 0) / 1000 AS avg_hint_used, round_even(m * 1000, 0) / 1000 AS mastery,
       CASE WHEN m >= 0.80::DOUBLE THEN 'strong' WHEN m >= 0.60::DOUBLE THEN 'developing' ELSE 'weak' END AS status
FROM scored
"""


def skill_mastery_trend(log: DataFrame, recent_window: int = 5) -> DataFrame:
    """Mastery of every (student, skill) as it stood at the end of each practice day.

    One row per (student, skill, day with attempts); the score uses every
    attempt up to and including that day, exactly as ``skill_mastery`` does
    for the whole log, so the last day of each key equals its current
    mastery. Attempts without a time count after every dated day, as day
    null. Everything is bounded per key and day: day totals are accumulated
    over days, and the latest attempts come from each day's own top five
    (limited before the shuffle), merged over the last five practice days.
    """
    keys = ["student_id", "skill_id"]
    undated = F.lit("9999-12-31").cast("date")  # sorts after every real day and joins like any other key
    rows = log.select(*keys, F.coalesce(F.to_date("timestamp"), undated).alias("day"), "timestamp", "seq",
                      F.col("correct").cast("int").alias("correct"), F.col("hint_used").cast("int").alias("hint_used"))
    day_order = F.col("day").asc()
    totals = rows.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("correct").alias("c"), F.sum("hint_used").alias("h"))
    upto = Window.partitionBy(*keys).orderBy(day_order).rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.select(*keys, "day", F.sum("n").over(upto).alias("attempts"),
                           F.sum("c").over(upto).alias("c_all"), F.sum("h").over(upto).alias("h_all"))
    latest = Window.partitionBy(*keys, "day").orderBy(F.col("timestamp").desc_nulls_first(), F.col("seq").desc())
    tops = (
        rows.withColumn("r", F.row_number().over(latest)).filter(F.col("r") <= recent_window)
        .groupBy(*keys, "day")
        .agg(F.collect_list(F.struct(F.coalesce(F.unix_micros("timestamp"), F.lit(2 ** 62)).alias("t"),
                                     F.col("seq").alias("s"), F.col("correct").alias("y"))).alias("top"))
    )
    last_days = Window.partitionBy(*keys).orderBy(day_order).rowsBetween(-(recent_window - 1), 0)
    merged = tops.select(*keys, "day", F.flatten(F.collect_list("top").over(last_days)).alias("cand"))
    recent = merged.select(*keys, "day", F.slice(F.sort_array("cand", asc=False), 1, recent_window).alias("rec"))
    recent = recent.select(*keys, "day", (F.aggregate("rec", F.lit(0), lambda acc, x: acc + x["y"]).cast("double")
                                          / F.size("rec")).alias("recent_raw"))
    scored = totals.join(recent, [*keys, "day"], "inner").withColumns({
        "accuracy_raw": ratio(F.col("c_all"), F.col("attempts")),
        "hint_raw": ratio(F.col("h_all"), F.col("attempts")),
    })
    return scored.select(
        *keys, F.when(F.col("day") != undated, F.date_format("day", "yyyy-MM-dd")).alias("day"),
        F.col("attempts").cast("bigint"), *mastery_measures(),
    )


SKILL_MASTERY_TREND_SQL = "WITH" + _TYPED_LOG + """,
d AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM log),
days AS (SELECT DISTINCT student_id, skill_id, day FROM d),
upto AS (
  SELECT k.student_id, k.skill_id, k.day, x.correct, x.hint_used, x.ts, x.seq
  FROM days k JOIN d x ON x.student_id = k.student_id AND x.skill_id = k.skill_id
   AND (k.day IS NULL OR (x.day IS NOT NULL AND x.day <= k.day))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id, skill_id, day ORDER BY ts DESC NULLS FIRST, seq DESC) AS rn FROM upto),
agg AS (
  SELECT student_id, skill_id, day, count(*)::BIGINT AS attempts, avg(correct)::DOUBLE AS acc,
         avg(CASE WHEN rn <= 5 THEN correct END)::DOUBLE AS rec, avg(hint_used)::DOUBLE AS hint
  FROM ranked GROUP BY 1, 2, 3
),
scored AS (
  SELECT *, 0.65::DOUBLE * acc + 0.25::DOUBLE * rec
            + 0.10::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - least(hint, 3.0::DOUBLE) / 3.0::DOUBLE) AS m
  FROM agg
)
SELECT student_id, skill_id, strftime(day, '%Y-%m-%d') AS day, attempts,
       round_even(acc * 1000, 0) / 1000 AS accuracy, round_even(rec * 1000, 0) / 1000 AS recent_accuracy,
       round_even(hint * 1000, 0) / 1000 AS avg_hint_used, round_even(m * 1000, 0) / 1000 AS mastery,
       CASE WHEN m >= 0.80::DOUBLE THEN 'strong' WHEN m >= 0.60::DOUBLE THEN 'developing' ELSE 'weak' END AS status
FROM scored
"""


def cohort_mastery(log: DataFrame) -> DataFrame:
    """Shares of strong, developing and weak students per skill at the end of each week.

    A student counts from the first attempt at the skill on, with the status of all
    attempts until then. Weeks start on Monday and run, without gaps, to the last one
    in the log. Attempts without a time count in that last week only.

    Each change of a status adds and removes one student in its week; running sums over
    these changes give the counts, so no student is repeated for the weeks between.
    """
    week = F.to_date(F.date_trunc("week", "timestamp"))
    last_week = F.lit(log.agg(F.max(week)).first()[0]).cast("date")
    keys = ["student_id", "skill_id"]
    by_week = skill_mastery_trend(log).groupBy(
        *keys, F.coalesce(F.to_date(F.date_trunc("week", "day")), last_week).alias("week_start")
    ).agg(F.max_by("status", F.coalesce("day", F.lit("undated"))).alias("status"))  # letters sort after digits
    before = F.lag("status").over(Window.partitionBy(*keys).orderBy("week_start"))
    statuses = ("strong", "developing", "weak")
    changes = by_week.withColumn("before", before).groupBy("skill_id", "week_start").agg(*[
        F.sum((F.col("status") == s).cast("long") - F.coalesce(F.col("before") == s, F.lit(False)).cast("long")).alias(s)
        for s in statuses
    ])
    weeks = changes.groupBy("skill_id").agg(F.min("week_start").alias("first")).where(last_week.isNotNull()).select(
        "skill_id", F.explode(F.sequence("first", last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    until_now = Window.partitionBy("skill_id").orderBy("week_start")
    counts = weeks.join(changes, ["skill_id", "week_start"], "left").select(
        "skill_id", "week_start", *[F.sum(F.coalesce(s, F.lit(0))).over(until_now).alias(s) for s in statuses])
    students = F.col("strong") + F.col("developing") + F.col("weak")
    return counts.select("skill_id", "week_start", students.alias("students"),
                         *[ratio(F.col(s), students).alias(f"{s}_share") for s in statuses])


COHORT_MASTERY_SQL = "WITH" + _TYPED_LOG + """,
d AS (SELECT *, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM log),
ends AS (SELECT max(week) AS last FROM d),
weeks AS (
  SELECT skill_id, CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS week_start, last
  FROM (SELECT skill_id, coalesce(min(week), any_value(last)) AS first, any_value(last) AS last FROM d, ends GROUP BY skill_id)
),
ranked AS (
  SELECT w.skill_id, w.week_start, d.student_id, d.correct, d.hint_used,
         row_number() OVER (PARTITION BY w.skill_id, w.week_start, d.student_id ORDER BY d.ts DESC NULLS FIRST, d.seq DESC) AS rn
  FROM weeks w JOIN d ON d.skill_id = w.skill_id AND (d.week <= w.week_start OR (d.week IS NULL AND w.week_start = w.last))
),
scored AS (
  SELECT skill_id, week_start, student_id,
         0.65::DOUBLE * avg(correct) + 0.25::DOUBLE * avg(CASE WHEN rn <= 5 THEN correct END)
         + 0.10::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - least(avg(hint_used), 3.0::DOUBLE) / 3.0::DOUBLE) AS m
  FROM ranked GROUP BY ALL
)
SELECT skill_id, week_start, count(*)::BIGINT AS students, avg((m >= 0.80::DOUBLE)::INTEGER) AS strong_share,
       avg((m >= 0.60::DOUBLE AND m < 0.80::DOUBLE)::INTEGER) AS developing_share, avg((m < 0.60::DOUBLE)::INTEGER) AS weak_share
FROM scored GROUP BY skill_id, week_start
"""
