"""Answer-log profiling: per-student and per-question statistics, options, distractors and histograms.

Inputs are the ``responses`` table (one multiple-choice answer per row; every
row counts, repeated rows included). All results are hash aggregates split
into partial and final steps, so a question holding a tenth of the log costs
no more than any other key; per-question rankings run on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio
from edumetry.functions.quantiles import exact_quantiles

STUDENT_BIN_EDGES = (0, 10, 25, 50, 100, 200, 500, 1000)
STUDENT_BIN_LABELS = ("1-10", "11-25", "26-50", "51-100", "101-200", "201-500", "501-1000", "1000+")
# Accuracy histogram edges 0, 0.1, ..., 1.0 written as literals so 0.3 is the double nearest 0.3.
ACCURACY_BIN_EDGES = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
ACCURACY_BIN_LABELS = ("0-10%", "10-20%", "20-30%", "30-40%", "40-50%", "50-60%", "60-70%", "70-80%", "80-90%", "90-100%")


def _counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("is_correct").cast("bigint")).alias("correct")
    )


def student_stats(responses: DataFrame, ordered: bool = True) -> DataFrame:
    """Per user: attempts, correct and accuracy; most active first."""
    out = _counts(responses, "user_id").withColumn("accuracy", ratio(F.col("correct"), F.col("attempts")))
    return out.orderBy(F.desc("attempts"), F.desc("accuracy"), "user_id") if ordered else out


def question_stats(responses: DataFrame, ordered: bool = True) -> DataFrame:
    """Per question: attempts, correct, wrong, accuracy and difficulty = 1 - accuracy; hardest first."""
    out = (
        _counts(responses, "question_id")
        .withColumn("wrong", F.col("attempts") - F.col("correct"))
        .withColumn("accuracy", ratio(F.col("correct"), F.col("attempts")))
        .withColumn("difficulty", F.lit(1.0) - F.col("accuracy"))
        .select("question_id", "attempts", "correct", "wrong", "accuracy", "difficulty")
    )
    return out.orderBy(F.desc("difficulty"), F.desc("attempts"), "question_id") if ordered else out


def answer_option_summary(responses: DataFrame) -> DataFrame:
    """Per option value: times chosen, times it is the key, times chosen wrongly, and shares.

    One scan emits two rows per answer (the chosen option and the key), so a
    single aggregate yields all three counts; the totals are sums over the
    handful of option rows, not another pass over the log.
    """
    wrong = (F.col("is_correct") == 0).cast("bigint")
    stacked = responses.select(
        F.explode(
            F.array(
                F.struct(F.col("answer_value").alias("answer_value"), F.lit(1).cast("bigint").alias("sel"),
                         F.lit(0).cast("bigint").alias("key"), wrong.alias("wrong")),
                F.struct(F.col("correct_answer").alias("answer_value"), F.lit(0).cast("bigint").alias("sel"),
                         F.lit(1).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("wrong")),
            )
        ).alias("o")
    ).select("o.*")
    per_option = stacked.groupBy("answer_value").agg(
        F.sum("sel").alias("selected_count"), F.sum("key").alias("correct_answer_count"),
        F.sum("wrong").alias("wrong_selected_count"),
    )
    everything = Window.partitionBy()
    total_rows = F.sum("selected_count").over(everything)
    total_wrong = F.sum("wrong_selected_count").over(everything)
    return per_option.select(
        "answer_value", "selected_count", "correct_answer_count", "wrong_selected_count",
        ratio(F.col("selected_count"), total_rows).alias("selected_share"),
        ratio(F.col("wrong_selected_count"), F.greatest(total_wrong, F.lit(1))).alias("wrong_selected_share"),
    ).orderBy("answer_value")


def option_confusion(responses: DataFrame) -> DataFrame:
    """Rows per observed (key, chosen option) pair."""
    return (
        responses.groupBy("correct_answer", "answer_value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("correct_answer", "answer_value")
    )


def top_distractor(responses: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each question's most chosen wrong option (ties to the lowest), with its share of wrong answers.

    The pick is a ``max`` over (count, -option) structs per question: a hash
    aggregate on the per-(question, option) counts, no window or sort.
    """
    stats = stats if stats is not None else question_stats(responses, ordered=False)
    per_option = (
        responses.filter(F.col("is_correct") == 0)
        .groupBy("question_id", "answer_value")
        .agg(F.count(F.lit(1)).alias("wrong_count"))
    )
    best = per_option.groupBy("question_id").agg(
        F.max(F.struct(F.col("wrong_count"), (-F.col("answer_value")).alias("neg_option"))).alias("top")
    )
    picked = best.select(
        "question_id", (-F.col("top.neg_option")).alias("answer_value"), F.col("top.wrong_count").alias("wrong_count")
    )
    return picked.join(stats.select("question_id", "wrong", "attempts", "accuracy"), "question_id", "left").select(
        "question_id", "answer_value", "wrong_count", "wrong", "attempts", "accuracy",
        ratio(F.col("wrong_count"), F.col("wrong")).alias("top_wrong_share_of_wrong"),
    )


def _bin_table(spark: SparkSession, labels) -> DataFrame:
    """The fixed table of bin labels and their 1-based order."""
    return spark.createDataFrame([(label, i + 1) for i, label in enumerate(labels)], "bin string, bin_order int")


def _right_closed_bin(value, edges):
    """1-based bin of right-closed intervals (e0, e1], (e1, e2], ...; the first also takes e0; beyond the last edge is the last bin + 1."""
    expr = None
    for i, upper in enumerate(edges[1:], start=1):
        cond = value <= F.lit(upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def student_attempt_bins(spark: SparkSession, responses: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Students per attempt band (1-10, 11-25, ..., 1000+); empty bands kept with 0."""
    stats = stats if stats is not None else student_stats(responses, ordered=False)
    counted = stats.select(_right_closed_bin(F.col("attempts"), STUDENT_BIN_EDGES).alias("bin_order")).groupBy(
        "bin_order").agg(F.count(F.lit(1)).alias("students"))
    bins = _bin_table(spark, STUDENT_BIN_LABELS)
    return bins.join(counted, "bin_order", "left").select(
        "bin", "bin_order", F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students")
    ).orderBy("bin_order")


def question_accuracy_bins(spark: SparkSession, responses: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Questions per accuracy band of 10 points, right-closed (0.3 falls in 20-30%); empty bands kept."""
    stats = stats if stats is not None else question_stats(responses, ordered=False)
    counted = stats.select(_right_closed_bin(F.col("accuracy"), ACCURACY_BIN_EDGES).alias("bin_order")).groupBy(
        "bin_order").agg(F.count(F.lit(1)).alias("questions"))
    bins = _bin_table(spark, ACCURACY_BIN_LABELS)
    return bins.join(counted, "bin_order", "left").select(
        "bin", "bin_order", F.coalesce(F.col("questions"), F.lit(0)).cast("bigint").alias("questions")
    ).orderBy("bin_order")


QUARTILES = (0.25, 0.5, 0.75)


def _summary_inputs(responses: DataFrame | None, student_totals: DataFrame | None = None,
                    question_totals: DataFrame | None = None) -> DataFrame:
    """Per-student and per-question totals stacked in one frame tagged by ``kind`` ('s' or 'q')."""
    st = student_totals if student_totals is not None else _counts(responses, "user_id")
    qt = question_totals if question_totals is not None else _counts(responses, "question_id")
    students = st.select(F.lit("s").alias("kind"), "attempts", "correct")
    questions = qt.select(F.lit("q").alias("kind"), "attempts", "correct")
    return students.unionByName(questions).withColumn("accuracy", ratio(F.col("correct"), F.col("attempts")))


def _summarised() -> dict[str, Column]:
    """What the quartiles are taken of, over the stacked totals."""
    is_s, is_q = F.col("kind") == "s", F.col("kind") == "q"
    return {"student_attempt": F.when(is_s, F.col("attempts").cast("double")), "question_attempt": F.when(is_q, F.col("attempts").cast("double")),
            "question_accuracy": F.when(is_q, F.col("accuracy"))}


def _summary_row(stacked: DataFrame, quartiles: dict[str, Column]) -> DataFrame:
    is_s = F.col("kind") == "s"
    is_q = F.col("kind") == "q"
    n_q = F.count_if(is_q)
    row = stacked.agg(
        F.sum(F.when(is_s, F.col("attempts"))).cast("bigint").alias("n_rows"),
        F.count_if(is_s).cast("bigint").alias("n_students"),
        n_q.cast("bigint").alias("n_questions"),
        F.sum(F.when(is_s, F.col("correct"))).cast("bigint").alias("n_correct"),
        *[value.alias(name) for name, value in quartiles.items()],
        ratio(F.count_if(is_q & (F.col("accuracy") < F.lit(0.30))), n_q).alias("questions_below_30_accuracy_share"),
        ratio(F.count_if(is_q & (F.col("accuracy") > F.lit(0.70))), n_q).alias("questions_above_70_accuracy_share"),
    )
    names = ("q1", "median", "q3")
    cols = [F.col("n_rows"), F.col("n_students"), F.col("n_questions"), F.col("n_correct"),
            ratio(F.col("n_correct"), F.col("n_rows")).alias("overall_accuracy")]
    for prefix in quartiles:
        cols += [F.col(prefix)[i].cast("double").alias(f"{prefix}_{n}") for i, n in enumerate(names)]
    cols += [F.col("questions_below_30_accuracy_share"), F.col("questions_above_70_accuracy_share")]
    return row.select(*cols)


def dataset_summary(responses: DataFrame | None, student_totals: DataFrame | None = None,
                    question_totals: DataFrame | None = None) -> DataFrame:
    """Sixteen headline figures; quartiles are exact with linear interpolation between order statistics.

    Per-student and per-question totals may be passed in when already computed.
    """
    stacked = _summary_inputs(responses, student_totals, question_totals)
    found = {r["feature"]: r["quantiles"] or [None] * 3 for r in exact_quantiles(stacked, _summarised(), QUARTILES).collect()}
    return _summary_row(stacked, {name: F.array(*[F.lit(q).cast("double") for q in found[name]]) for name in _summarised()})


def dataset_summary_approx(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same figures with quartiles from Spark's streaming quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition instead of every
    distinct value, with rank error at most ``1 / accuracy`` of the count
    (0.01% by default, well inside a 1% bound). Counts and shares stay exact.
    """
    quartiles = {name: F.percentile_approx(value, list(QUARTILES), accuracy) for name, value in _summarised().items()}
    return _summary_row(_summary_inputs(responses), quartiles)


def hardest_questions(responses: DataFrame, min_attempts: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` least accurate questions with at least ``min_attempts`` attempts (a top-k, not a full sort)."""
    stats = question_stats(responses, ordered=False).filter(F.col("attempts") >= F.lit(min_attempts))
    top = stats.orderBy("accuracy", F.desc("attempts"), "question_id").limit(k)
    w = Window.orderBy("accuracy", F.desc("attempts"), "question_id")
    return top.select(F.row_number().over(w).alias("rank"), "question_id", "attempts", "correct", "accuracy")


def top_wrong_patterns(responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` questions whose top distractor draws the most wrong answers."""
    order = [F.desc("wrong_count"), F.desc("top_wrong_share_of_wrong"), F.asc("question_id")]
    top = top_distractor(responses).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "question_id", "answer_value",
                      "wrong_count", "top_wrong_share_of_wrong")


# Reference SQL (DuckDB) over the raw ``responses`` view.
STUDENT_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS attempts, sum(is_correct)::BIGINT AS correct,
       sum(is_correct)::DOUBLE / count(*) AS accuracy
FROM responses GROUP BY user_id ORDER BY attempts DESC, accuracy DESC, user_id
"""

QUESTION_STATS_SQL = """
SELECT question_id, count(*)::BIGINT AS attempts, sum(is_correct)::BIGINT AS correct,
       (count(*) - sum(is_correct))::BIGINT AS wrong, sum(is_correct)::DOUBLE / count(*) AS accuracy,
       1.0::DOUBLE - sum(is_correct)::DOUBLE / count(*) AS difficulty
FROM responses GROUP BY question_id ORDER BY difficulty DESC, attempts DESC, question_id
"""

ANSWER_OPTION_SUMMARY_SQL = """
WITH opts AS (SELECT answer_value AS v FROM responses UNION SELECT correct_answer FROM responses),
sel AS (SELECT answer_value AS v, count(*) AS n, sum(CASE WHEN is_correct = 0 THEN 1 ELSE 0 END) AS w
        FROM responses GROUP BY 1),
ky AS (SELECT correct_answer AS v, count(*) AS n FROM responses GROUP BY 1),
tot AS (SELECT count(*) AS rows_all, sum(CASE WHEN is_correct = 0 THEN 1 ELSE 0 END) AS rows_wrong FROM responses)
SELECT opts.v AS answer_value, coalesce(sel.n, 0)::BIGINT AS selected_count, coalesce(ky.n, 0)::BIGINT AS correct_answer_count,
       coalesce(sel.w, 0)::BIGINT AS wrong_selected_count,
       coalesce(sel.n, 0)::DOUBLE / tot.rows_all AS selected_share,
       coalesce(sel.w, 0)::DOUBLE / greatest(tot.rows_wrong, 1) AS wrong_selected_share
FROM opts LEFT JOIN sel USING (v) LEFT JOIN ky USING (v), tot
ORDER BY answer_value
"""

OPTION_CONFUSION_SQL = """
SELECT correct_answer, answer_value, count(*)::BIGINT AS count FROM responses GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_DISTRACTOR_SQL = """
WITH w AS (SELECT question_id, answer_value, count(*) AS wrong_count FROM responses WHERE is_correct = 0 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY wrong_count DESC, answer_value) AS rn FROM w),
q AS (SELECT question_id, count(*) AS attempts, count(*) - sum(is_correct) AS wrong,
             sum(is_correct)::DOUBLE / count(*) AS accuracy FROM responses GROUP BY 1)
SELECT r.question_id, r.answer_value, r.wrong_count::BIGINT AS wrong_count, q.wrong::BIGINT AS wrong,
       q.attempts::BIGINT AS attempts, q.accuracy, r.wrong_count::DOUBLE / q.wrong AS top_wrong_share_of_wrong
FROM r JOIN q USING (question_id) WHERE rn = 1
"""

STUDENT_ATTEMPT_BINS_SQL = """
WITH s AS (SELECT user_id, count(*) AS attempts FROM responses GROUP BY 1),
b AS (SELECT CASE WHEN attempts <= 10 THEN 1 WHEN attempts <= 25 THEN 2 WHEN attempts <= 50 THEN 3
                  WHEN attempts <= 100 THEN 4 WHEN attempts <= 200 THEN 5 WHEN attempts <= 500 THEN 6
                  WHEN attempts <= 1000 THEN 7 ELSE 8 END AS bin_order FROM s),
labels AS (SELECT * FROM (VALUES ('1-10', 1), ('11-25', 2), ('26-50', 3), ('51-100', 4), ('101-200', 5),
                                 ('201-500', 6), ('501-1000', 7), ('1000+', 8)) t(bin, bin_order))
SELECT bin, bin_order::INTEGER AS bin_order, count(b.bin_order)::BIGINT AS students
FROM labels LEFT JOIN b USING (bin_order) GROUP BY bin, labels.bin_order ORDER BY labels.bin_order
"""

QUESTION_ACCURACY_BINS_SQL = """
WITH s AS (SELECT question_id, sum(is_correct)::DOUBLE / count(*) AS acc FROM responses GROUP BY 1),
b AS (SELECT CASE WHEN acc <= 0.1::DOUBLE THEN 1 WHEN acc <= 0.2::DOUBLE THEN 2 WHEN acc <= 0.3::DOUBLE THEN 3
                  WHEN acc <= 0.4::DOUBLE THEN 4 WHEN acc <= 0.5::DOUBLE THEN 5 WHEN acc <= 0.6::DOUBLE THEN 6
                  WHEN acc <= 0.7::DOUBLE THEN 7 WHEN acc <= 0.8::DOUBLE THEN 8 WHEN acc <= 0.9::DOUBLE THEN 9
                  WHEN acc <= 1.0::DOUBLE THEN 10 ELSE 11 END AS bin_order FROM s),
labels AS (SELECT * FROM (VALUES ('0-10%', 1), ('10-20%', 2), ('20-30%', 3), ('30-40%', 4), ('40-50%', 5),
                                 ('50-60%', 6), ('60-70%', 7), ('70-80%', 8), ('80-90%', 9), ('90-100%', 10)) t(bin, bin_order))
SELECT bin, bin_order::INTEGER AS bin_order, count(b.bin_order)::BIGINT AS questions
FROM labels LEFT JOIN b USING (bin_order) GROUP BY bin, labels.bin_order ORDER BY labels.bin_order
"""

DATASET_SUMMARY_SQL = """
WITH s AS (SELECT user_id, count(*) AS attempts FROM responses GROUP BY 1),
q AS (SELECT question_id, count(*) AS attempts, sum(is_correct)::DOUBLE / count(*) AS acc FROM responses GROUP BY 1),
base AS (SELECT count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_students,
                count(DISTINCT question_id)::BIGINT AS n_questions, sum(is_correct)::BIGINT AS n_correct FROM responses)
SELECT n_rows, n_students, n_questions, n_correct, n_correct::DOUBLE / n_rows AS overall_accuracy,
       (SELECT quantile_cont(attempts, 0.25) FROM s)::DOUBLE AS student_attempt_q1,
       (SELECT quantile_cont(attempts, 0.5) FROM s)::DOUBLE AS student_attempt_median,
       (SELECT quantile_cont(attempts, 0.75) FROM s)::DOUBLE AS student_attempt_q3,
       (SELECT quantile_cont(attempts, 0.25) FROM q)::DOUBLE AS question_attempt_q1,
       (SELECT quantile_cont(attempts, 0.5) FROM q)::DOUBLE AS question_attempt_median,
       (SELECT quantile_cont(attempts, 0.75) FROM q)::DOUBLE AS question_attempt_q3,
       (SELECT quantile_cont(acc, 0.25) FROM q)::DOUBLE AS question_accuracy_q1,
       (SELECT quantile_cont(acc, 0.5) FROM q)::DOUBLE AS question_accuracy_median,
       (SELECT quantile_cont(acc, 0.75) FROM q)::DOUBLE AS question_accuracy_q3,
       (SELECT avg(CASE WHEN acc < 0.30::DOUBLE THEN 1.0 ELSE 0.0 END) FROM q)::DOUBLE AS questions_below_30_accuracy_share,
       (SELECT avg(CASE WHEN acc > 0.70::DOUBLE THEN 1.0 ELSE 0.0 END) FROM q)::DOUBLE AS questions_above_70_accuracy_share
FROM base
"""

HARDEST_QUESTIONS_SQL = """
WITH q AS (SELECT question_id, count(*)::BIGINT AS attempts, sum(is_correct)::BIGINT AS correct,
                  sum(is_correct)::DOUBLE / count(*) AS accuracy FROM responses GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY accuracy, attempts DESC, question_id) AS INTEGER) AS rank,
       question_id, attempts, correct, accuracy
FROM q WHERE attempts >= 100 ORDER BY rank LIMIT 10
"""

TOP_WRONG_PATTERNS_SQL = """
WITH t AS (""" + TOP_DISTRACTOR_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY wrong_count DESC, top_wrong_share_of_wrong DESC, question_id) AS INTEGER) AS rank,
       question_id, answer_value, wrong_count, top_wrong_share_of_wrong
FROM t ORDER BY rank LIMIT 10
"""


def question_discrimination(responses: DataFrame, band: float = 0.27, min_attempts: int = 1) -> DataFrame:
    """Item discrimination: per question, accuracy of strong minus weak students.

    Students are banded by overall accuracy: 'lower' at or below the ``band``
    quantile, 'upper' at or above the ``1 - band`` quantile (exact, linearly
    interpolated). A question that separates the two groups well has a large
    positive gap; a negative gap flags a suspicious key or wording. Student
    totals are aggregated and banded first, then joined to the answers, so the
    join meets one row per student.
    """
    students = student_stats(responses, ordered=False)
    cut = exact_quantiles(students, {"accuracy": F.col("accuracy")}, [band, 1.0 - band]).first()["quantiles"]
    low, high = map(F.lit, cut or [None, None])
    bands = students.select(
        "user_id",
        F.when(F.col("accuracy") <= low, F.lit("lower")).when(F.col("accuracy") >= high, F.lit("upper")).alias("band"),
    )
    tagged = responses.select("question_id", "user_id", "is_correct").join(bands, "user_id", "left")
    is_up, is_low = F.col("band") == "upper", F.col("band") == "lower"
    per_q = tagged.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_up).alias("upper_attempts"), F.count_if(is_low).alias("lower_attempts"),
        F.sum(F.when(is_up, F.col("is_correct"))).alias("_uc"), F.sum(F.when(is_low, F.col("is_correct"))).alias("_lc"),
    ).filter(F.col("attempts") >= F.lit(min_attempts))
    return per_q.select(
        "question_id", "attempts", "upper_attempts", "lower_attempts",
        ratio(F.col("_uc"), F.col("upper_attempts")).alias("upper_accuracy"),
        ratio(F.col("_lc"), F.col("lower_attempts")).alias("lower_accuracy"),
    ).withColumn("discrimination", F.col("upper_accuracy") - F.col("lower_accuracy")).orderBy(
        F.asc_nulls_last("discrimination"), "question_id")


QUESTION_DISCRIMINATION_SQL = """
WITH s AS (SELECT user_id, sum(is_correct)::DOUBLE / count(*) AS acc FROM responses GROUP BY 1),
c AS (SELECT quantile_cont(acc, 0.27) AS lo, quantile_cont(acc, 0.73) AS hi FROM s),
b AS (SELECT user_id, CASE WHEN acc <= lo THEN 'lower' WHEN acc >= hi THEN 'upper' END AS band FROM s, c),
q AS (SELECT r.question_id, count(*) AS attempts,
             count(*) FILTER (WHERE band = 'upper') AS ua, count(*) FILTER (WHERE band = 'lower') AS la,
             sum(CASE WHEN band = 'upper' THEN is_correct END) AS uc, sum(CASE WHEN band = 'lower' THEN is_correct END) AS lc
      FROM responses r LEFT JOIN b USING (user_id) GROUP BY 1)
SELECT question_id, attempts::BIGINT AS attempts, ua::BIGINT AS upper_attempts, la::BIGINT AS lower_attempts,
       uc::DOUBLE / nullif(ua, 0) AS upper_accuracy, lc::DOUBLE / nullif(la, 0) AS lower_accuracy,
       uc::DOUBLE / nullif(ua, 0) - lc::DOUBLE / nullif(la, 0) AS discrimination
FROM q ORDER BY discrimination NULLS LAST, question_id
"""
