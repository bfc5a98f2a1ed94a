"""Features from the order of practice: earlier-attempt counts and accuracies, previous hints, hint levels.

No window here spans a whole student, skill or question: running values use
the blocked totals of ``edumetry.functions.running`` (hour blocks inside a
student; student-range, student and hour blocks inside a skill or question
for the default order; day, hour and minute blocks for time order), so a key
that holds a large share of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio
from edumetry.session import checkpoint_root
from edumetry.functions.running import (
    NULL_TIME_BLOCK,
    day_block,
    hour_block,
    minute_block,
    previous_value,
    running_before,
    running_max_before,
)


def _time_order():
    return [F.col("timestamp").asc_nulls_last(), F.col("seq").asc()]


def _time_sort_key():
    return F.struct(F.coalesce(F.unix_micros("timestamp"), F.lit(NULL_TIME_BLOCK)), F.col("seq"))


def student_ranges(log: DataFrame, ranges: int | None = None) -> DataFrame:
    """(student_id, _range): contiguous ranges of student ids in text order, numbered upward.

    Range partitioning splits the distinct ids into about ``ranges`` ordered
    slices, so running totals over a few-valued key (a skill) can accumulate
    over slices first instead of over every student in one window. The map is
    checkpointed so every use sees the same slices.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = log.select("student_id").distinct().repartitionByRange(n, "student_id")
    return ids.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def history_features(log: DataFrame, order: str = "student") -> DataFrame:
    """Earlier-attempt features for every practice attempt.

    ``order='student'`` (default) ranks all rows by student id, then time
    (nulls last), then seq, so skill and question priors include every row of
    students whose id sorts first. ``order='time'`` ranks by time and seq only,
    which never looks into the future. Priors without earlier rows are 0.5;
    the first attempt's previous hint count is 0.
    """
    if order not in ("student", "time"):
        raise ValueError("order must be 'student' or 'time'")
    base = log.select(
        "seq", "student_id", "skill_id", "question_id", F.col("correct").cast("int"),
        F.col("hint_used").cast("int"), "timestamp",
    ).withColumns({"_hour": hour_block(F.col("timestamp"))})
    correct = {"c": F.col("correct")}
    base = running_before(base, ["student_id"], ["_hour"], _time_order(), correct, "_st")
    base = previous_value(base, ["student_id"], "_hour", _time_order(), "hint_used", _time_sort_key(), "_prev_hint")
    if order == "student":
        base = base.join(student_ranges(base), "student_id", "left")
        blocks = ["_range", "student_id", "_hour"]
    else:
        base = base.withColumns({"_day": day_block(F.col("timestamp")), "_minute": minute_block(F.col("timestamp"))})
        blocks = ["_day", "_hour", "_minute"]
    base = running_before(base, ["skill_id"], blocks, _time_order(), correct, "_sk")
    base = running_before(base, ["question_id"], blocks, _time_order(), correct, "_qu")

    def prior(p):
        return F.when(F.col(f"{p}_n") > 0, ratio(F.col(f"{p}_c"), F.col(f"{p}_n"))).otherwise(F.lit(0.5))

    return base.select(
        "seq", "student_id", "skill_id", "correct", F.col("_st_n").cast("int").alias("prior_attempts"),
        prior("_st").alias("student_prior_accuracy"), prior("_sk").alias("skill_prior_accuracy"),
        prior("_qu").alias("question_prior_accuracy"),
        F.coalesce(F.col("_prev_hint").cast("double"), F.lit(0.0)).alias("hint_used_prev"),
    )


def attempt_number(log: DataFrame) -> DataFrame:
    """Each attempt's 1-based position in its student's time order (null times last, then seq)."""
    base = log.withColumn("_hour", hour_block(F.col("timestamp")))
    numbered = running_before(base, ["student_id"], ["_hour"], _time_order(), {}, "_before")
    return numbered.withColumn("attempt_number", (F.col("_before_n") + 1).cast("int")).drop("_hour", "_before_n")


def hint_levels(actions: DataFrame) -> DataFrame:
    """The hint level in force at every submit, rebuilt from the action log.

    Per student in (timestamp, seq) order the level starts at 1, rises by one
    per 'hint', and resets to 1 after a correct 'submit' and at every 'next'.
    As running values: level = 1 + hints before this row - hints counted up
    to and including the latest earlier reset.
    """
    order = [F.col("timestamp").asc(), F.col("seq").asc()]
    is_hint = (F.col("action") == "hint").cast("int")
    is_reset = ((F.col("action") == "submit") & (F.coalesce(F.col("correct"), F.lit(0)) == 1)) | (F.col("action") == "next")
    steps = actions.select(
        "student_id", "seq", "timestamp", "action", F.col("correct").cast("int"), is_hint.alias("_h"),
        is_reset.alias("_r"), hour_block(F.col("timestamp")).alias("_hour"),
    )
    steps = running_before(steps, ["student_id"], ["_hour"], order, {"h": F.col("_h")}, "_hb")
    steps = running_max_before(steps, ["student_id"], "_hour", order,
                               F.when(F.col("_r"), F.col("_hb_h") + F.col("_h")), "_at_reset")
    return steps.filter(F.col("action") == "submit").select(
        "student_id", "seq", "timestamp", "correct",
        (F.lit(1) + F.col("_hb_h") - F.coalesce(F.col("_at_reset"), F.lit(0))).cast("int").alias("hint_level"),
    )


# Reference SQL (DuckDB) over the raw views.
HISTORY_FEATURES_SQL = """
WITH log AS (SELECT seq, student_id, skill_id, question_id, correct, hint_used,
                    try_cast("timestamp" AS TIMESTAMPTZ) AS ts FROM interactions),
f AS (
  SELECT seq, student_id, skill_id, correct,
    CAST(row_number() OVER (PARTITION BY student_id ORDER BY ts NULLS LAST, seq) - 1 AS INTEGER) AS prior_attempts,
    avg(correct) OVER (PARTITION BY student_id ORDER BY ts NULLS LAST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sp,
    avg(correct) OVER (PARTITION BY skill_id ORDER BY student_id, ts NULLS LAST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kp,
    avg(correct) OVER (PARTITION BY question_id ORDER BY student_id, ts NULLS LAST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS qp,
    coalesce(lag(hint_used) OVER (PARTITION BY student_id ORDER BY ts NULLS LAST, seq), 0)::DOUBLE AS hint_used_prev
  FROM log
)
SELECT seq, student_id, skill_id, correct, prior_attempts, coalesce(sp, 0.5)::DOUBLE AS student_prior_accuracy,
       coalesce(kp, 0.5)::DOUBLE AS skill_prior_accuracy, coalesce(qp, 0.5)::DOUBLE AS question_prior_accuracy, hint_used_prev
FROM f
"""

HISTORY_FEATURES_TIME_SQL = HISTORY_FEATURES_SQL.replace(
    "ORDER BY student_id, ts NULLS LAST, seq", "ORDER BY ts NULLS LAST, seq")

HINT_LEVELS_SQL = """
WITH a AS (
  SELECT student_id, seq, "timestamp", action, correct,
         CASE WHEN action = 'hint' THEN 1 ELSE 0 END AS h,
         (action = 'submit' AND coalesce(correct, 0) = 1) OR action = 'next' AS r
  FROM actions
),
b AS (
  SELECT *, sum(h) OVER (PARTITION BY student_id ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
  FROM a
),
c AS (
  SELECT *,
    coalesce(sum(h) OVER (PARTITION BY student_id ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hb,
    coalesce(max(CASE WHEN r THEN hi END) OVER (PARTITION BY student_id ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ar
  FROM b
)
SELECT student_id, seq, "timestamp", correct, CAST(1 + hb - ar AS INTEGER) AS hint_level FROM c WHERE action = 'submit'
"""
