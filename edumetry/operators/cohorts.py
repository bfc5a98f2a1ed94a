"""Student cohorts and metadata profiles: features, pooled accuracy per cohort, missing values, answer dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import dated_timestamp, ratio
from edumetry.operators.assessment import student_stats


def student_features(student_meta: DataFrame) -> DataFrame:
    """Per student: gender and premium flag as stored, birth year of a valid date, and missing flags."""
    birth_year = F.year(dated_timestamp(F.col("date_of_birth").cast("string"))).cast("int")
    return student_meta.select(
        F.col("user_id").cast("bigint"), F.col("gender").cast("int"), F.col("premium_pupil").cast("int"),
        birth_year.alias("birth_year"),
    ).select(
        "user_id", "gender", "premium_pupil", "birth_year",
        F.col("birth_year").isNull().cast("int").alias("birth_year_missing"),
        F.col("premium_pupil").isNull().cast("int").alias("premium_missing"),
    )


def _cohort(responses: DataFrame, student_meta: DataFrame, column: str, stats: DataFrame | None = None) -> DataFrame:
    """Per-student totals left-joined to student features, then pooled per cohort value."""
    stats = (stats if stats is not None else student_stats(responses, ordered=False)).select("user_id", "attempts", "correct")
    feats = student_features(student_meta).select("user_id", column)
    return stats.join(feats, "user_id", "left").groupBy(column).agg(
        F.count_distinct("user_id").alias("students"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("correct").cast("bigint").alias("correct"),
    ).withColumn("accuracy", ratio(F.col("correct"), F.col("attempts")))


def accuracy_by_gender(responses: DataFrame, student_meta: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Students, attempts and pooled accuracy per gender; students without metadata form the null group."""
    return _cohort(responses, student_meta, "gender", stats).orderBy(F.asc_nulls_last("gender"))


def accuracy_by_premium(responses: DataFrame, student_meta: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The same per premium-pupil flag; null flags and missing students form the null group."""
    return _cohort(responses, student_meta, "premium_pupil", stats).orderBy(F.asc_nulls_last("premium_pupil"))


def accuracy_by_birth_year(responses: DataFrame, student_meta: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The same per birth year, ascending; students with no valid birth year are dropped."""
    return _cohort(responses, student_meta, "birth_year", stats).filter(F.col("birth_year").isNotNull()).orderBy("birth_year")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): number and share of null values. One aggregate per table, then unpivoted."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        long = counts.unpivot("__rows", list(df.columns), "field", "missing_count")
        frames.append(long.select(
            F.lit(name).alias("table_name"), "field",
            ratio(F.col("missing_count"), F.col("__rows")).alias("missing_share"),
            F.col("missing_count").cast("bigint"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def answer_time_range(answer_meta: DataFrame) -> DataFrame:
    """One row: all rows counted, and the smallest and largest non-null answer date texts."""
    return answer_meta.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("date_answered").alias("date_min"), F.max("date_answered").alias("date_max"),
    )


def answers_by_month(answer_meta: DataFrame) -> DataFrame:
    """Answers per 'yyyy-MM' month text; null dates dropped."""
    return (
        answer_meta.filter(F.col("date_answered").isNotNull())
        .groupBy(F.substring("date_answered", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("answers"))
        .orderBy("month")
    )


def answers_by_hour(answer_meta: DataFrame) -> DataFrame:
    """Answers per two-character hour of the day; null dates dropped."""
    return (
        answer_meta.filter(F.col("date_answered").isNotNull())
        .groupBy(F.substring("date_answered", 12, 2).alias("hour"))
        .agg(F.count(F.lit(1)).alias("answers"))
        .orderBy("hour")
    )


# Reference SQL (DuckDB) over the raw views.
STUDENT_FEATURES_SQL = """
SELECT user_id, gender, premium_pupil, CAST(year(try_cast(date_of_birth AS TIMESTAMP)) AS INTEGER) AS birth_year,
       CAST(try_cast(date_of_birth AS TIMESTAMP) IS NULL AS INTEGER) AS birth_year_missing,
       CAST(premium_pupil IS NULL AS INTEGER) AS premium_missing
FROM student_meta
"""

_COHORT = """
WITH s AS (SELECT user_id, count(*) AS attempts, sum(is_correct) AS correct FROM responses GROUP BY 1),
f AS (SELECT user_id, gender, premium_pupil, CAST(year(try_cast(date_of_birth AS TIMESTAMP)) AS INTEGER) AS birth_year
      FROM student_meta)
SELECT {col}, count(DISTINCT s.user_id)::BIGINT AS students, sum(attempts)::BIGINT AS attempts,
       sum(correct)::BIGINT AS correct, sum(correct)::DOUBLE / sum(attempts) AS accuracy
FROM s LEFT JOIN f USING (user_id) {where} GROUP BY {col} ORDER BY {col} NULLS LAST
"""

ACCURACY_BY_GENDER_SQL = _COHORT.format(col="gender", where="")
ACCURACY_BY_PREMIUM_SQL = _COHORT.format(col="premium_pupil", where="")
ACCURACY_BY_BIRTH_YEAR_SQL = _COHORT.format(col="birth_year", where="WHERE birth_year IS NOT NULL")

NULL_PROFILE_SQL = """
WITH sm AS (
  UNPIVOT (SELECT count(*) - count(user_id) AS user_id, count(*) - count(gender) AS gender,
                  count(*) - count(date_of_birth) AS date_of_birth, count(*) - count(premium_pupil) AS premium_pupil,
                  count(*) AS n FROM student_meta)
  ON user_id, gender, date_of_birth, premium_pupil INTO NAME field VALUE missing_count
),
am AS (
  UNPIVOT (SELECT count(*) - count(answer_id) AS answer_id, count(*) - count(date_answered) AS date_answered,
                  count(*) - count(confidence) AS confidence, count(*) - count(group_id) AS group_id,
                  count(*) - count(quiz_id) AS quiz_id, count(*) - count(scheme_of_work_id) AS scheme_of_work_id,
                  count(*) AS n FROM answer_meta)
  ON answer_id, date_answered, confidence, group_id, quiz_id, scheme_of_work_id INTO NAME field VALUE missing_count
)
SELECT 'student_meta' AS table_name, field, missing_count::DOUBLE / n AS missing_share, missing_count::BIGINT AS missing_count FROM sm
UNION ALL
SELECT 'answer_meta', field, missing_count::DOUBLE / n, missing_count::BIGINT FROM am
"""

ANSWER_TIME_RANGE_SQL = """
SELECT count(*)::BIGINT AS n_rows, min(date_answered) AS date_min, max(date_answered) AS date_max FROM answer_meta
"""

ANSWERS_BY_MONTH_SQL = """
SELECT substr(date_answered, 1, 7) AS month, count(*)::BIGINT AS answers FROM answer_meta
WHERE date_answered IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ANSWERS_BY_HOUR_SQL = """
SELECT substr(date_answered, 12, 2) AS hour, count(*)::BIGINT AS answers FROM answer_meta
WHERE date_answered IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def daily_activity(answer_meta: DataFrame) -> DataFrame:
    """Per calendar day ('yyyy-MM-dd' of date_answered): answers, distinct quizzes and class groups; null dates dropped."""
    return (
        answer_meta.filter(F.col("date_answered").isNotNull())
        .groupBy(F.substring("date_answered", 1, 10).alias("day"))
        .agg(F.count(F.lit(1)).alias("answers"), F.count_distinct("quiz_id").alias("quizzes"),
             F.count_distinct("group_id").alias("groups"))
        .orderBy("day")
    )


DAILY_ACTIVITY_SQL = """
SELECT substr(date_answered, 1, 10) AS day, count(*)::BIGINT AS answers, count(DISTINCT quiz_id)::BIGINT AS quizzes,
       count(DISTINCT group_id)::BIGINT AS groups
FROM answer_meta WHERE date_answered IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def distractor_cohorts(responses: DataFrame, student_meta: DataFrame, column: str = "gender") -> DataFrame:
    """Per cohort value and chosen option: wrong answers and their share of the cohort's wrong answers.

    Options that take a much larger share of one cohort's mistakes than of
    another's point at wording or notation that misleads that group. Wrong
    answers are counted per (user, option) first, so the join to student
    features meets one row per student and option; students without a
    metadata row form the null cohort.
    """
    wrong = responses.filter(F.col("is_correct") == 0).groupBy("user_id", "answer_value").agg(F.count(F.lit(1)).alias("n"))
    feats = student_features(student_meta).select("user_id", column)
    per = wrong.join(feats, "user_id", "left").groupBy(column, "answer_value").agg(F.sum("n").cast("bigint").alias("wrong_count"))
    total = F.sum("wrong_count").over(Window.partitionBy(column))
    return per.select(column, "answer_value", "wrong_count", total.cast("bigint").alias("cohort_wrong"),
                      ratio(F.col("wrong_count"), total).alias("share")).orderBy(F.asc_nulls_last(column), "answer_value")


DISTRACTOR_COHORTS_SQL = """
WITH w AS (SELECT r.answer_value, s.gender FROM responses r LEFT JOIN student_meta s USING (user_id) WHERE r.is_correct = 0),
c AS (SELECT gender, answer_value, count(*) AS wrong_count FROM w GROUP BY 1, 2)
SELECT gender, answer_value, wrong_count::BIGINT AS wrong_count, (sum(wrong_count) OVER (PARTITION BY gender))::BIGINT AS cohort_wrong,
       wrong_count::DOUBLE / sum(wrong_count) OVER (PARTITION BY gender) AS share
FROM c ORDER BY gender NULLS LAST, answer_value
"""
