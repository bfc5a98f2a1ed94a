"""Model evaluation on a scores table: (model, label, prediction, score, probability).

Everything is an aggregate grouped by model. The exact ROC-AUC is a rank
sum: scores are first counted per distinct value, and the running count of
lower-scored negatives is accumulated in two levels (coarse score buckets,
then within a bucket), so even one model with billions of distinct scores
never lands in a single window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio

LOG_LOSS_EPS = 2.220446049250313e-16
_AUC_BUCKETS = 1 << 16


def scores_from_columns(rows: DataFrame, models: dict[str, str], label: str = "is_correct", threshold: float = 0.5) -> DataFrame:
    """Stand-in scores: each named column is a model whose score and probability are the column value.

    Every row is read once and gives one score for each model.
    """
    scores = [
        F.struct(
            F.lit(name).alias("model"), F.col(label).cast("int").alias("label"),
            (F.col(col) > F.lit(threshold)).cast("int").alias("prediction"),
            F.col(col).cast("double").alias("score"), F.col(col).cast("double").alias("probability"),
        )
        for name, col in models.items()
    ]
    return rows.select(F.inline(F.array(*scores)))


def _confusion(scores: DataFrame) -> DataFrame:
    y, p = F.col("label") == 1, F.col("prediction") == 1
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
    )


def _safe(num, den):
    return F.coalesce(ratio(num, den), F.lit(0.0))


def _prf(tp, fp, fn):
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    f1 = _safe(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Per model: rows, accuracy and class-1 precision, recall and F1 (zero divisions give 0)."""
    c = _confusion(scores)
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return c.select(
        "model", F.col("rows").cast("bigint"), _safe(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    ).orderBy("model")


def _ranked(scores: DataFrame) -> DataFrame:
    """(model, roc_auc, accuracy), both from the same counts per score."""
    per_score = scores.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"),
        F.count_if((F.col("label") == 1) == (F.col("prediction") == 1)).alias("hits"),
    )
    bucket = F.floor((F.atan(F.col("score")) / F.lit(math.pi) + F.lit(0.5)) * F.lit(float(_AUC_BUCKETS))).cast("int")
    per_score = per_score.withColumn("_b", bucket)
    before = Window.unboundedPreceding, -1
    coarse = per_score.groupBy("model", "_b").agg(F.sum("neg").alias("_bn"))
    coarse = coarse.withColumn("_off", F.coalesce(F.sum("_bn").over(Window.partitionBy("model").orderBy("_b").rowsBetween(*before)), F.lit(0)))
    inside = Window.partitionBy("model", "_b").orderBy("score").rowsBetween(*before)
    ranked = per_score.withColumn("_in", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(
        coarse.select("model", "_b", "_off"), ["model", "_b"], "inner")
    lower = F.col("_off") + F.col("_in")
    agg = ranked.groupBy("model").agg(
        F.sum(F.col("pos").cast("double") * (lower.cast("double") + F.lit(0.5) * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum("hits").alias("_h"),
    )
    return agg.select(
        "model",
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p").cast("double") * F.col("_n"))).alias("roc_auc"),
        ratio(F.col("_h"), F.col("_p") + F.col("_n")).alias("accuracy"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Per model: exact area under the ROC curve, ties counting one half; null when one label is absent."""
    return _ranked(scores).select("model", "roc_auc").orderBy("model")


def probability_metrics(scores: DataFrame) -> DataFrame:
    """Per model: log loss (probabilities clipped to [eps, 1 - eps]) and Brier score; null without probabilities."""
    # greatest and least skip nulls, so a missing probability must stay null explicitly.
    prob = F.col("probability")
    p = F.when(prob.isNotNull(), F.least(F.greatest(prob, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS)))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scores.groupBy("model").agg(
        F.avg(loss).alias("log_loss"), F.avg(F.pow(F.col("probability") - y, 2)).alias("brier")
    ).orderBy("model")


def class_report(scores: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support for labels '0' and '1', accuracy, and macro and weighted means."""
    c = _confusion(scores)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1, s0 = (tp + fn).cast("double"), (tn + fp).cast("double")
    acc = _safe(tp + tn, n)
    nd = n.cast("double")

    def line(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.alias("support"))

    lines = F.array(
        line("0", p0, r0, f0, s0), line("1", p1, r1, f1, s1), line("accuracy", acc, acc, acc, nd),
        line("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, nd),
        line("weighted avg", _safe(p0 * s0 + p1 * s1, nd), _safe(r0 * s0 + r1 * s1, nd), _safe(f0 * s0 + f1 * s1, nd), nd),
    )
    return c.select("model", F.explode(lines).alias("l")).select("model", "l.*")


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """Models ranked by ROC-AUC, then accuracy (both descending), then name; the first is marked best."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), F.desc("accuracy"), F.asc("model")))
    return _ranked(scores).withColumn("rank", rank.cast("int")).withColumn("is_best", F.col("rank") == 1).select(
        "model", "roc_auc", "accuracy", "rank", "is_best").orderBy("rank")


# Reference SQL (DuckDB): stand-in scores from the held-out priors, then the metrics.
def _standin_scores_sql() -> str:
    from edumetry.operators.features import HOLDOUT_PRIORS_SQL

    return "hp AS (" + HOLDOUT_PRIORS_SQL + """),
scores AS (
  SELECT 'student_prior' AS model, is_correct AS label, CAST(student_accuracy_prior > 0.5 AS INTEGER) AS prediction,
         student_accuracy_prior AS score FROM hp
  UNION ALL SELECT 'question_prior', is_correct, CAST(question_accuracy_prior > 0.5 AS INTEGER), question_accuracy_prior FROM hp
  UNION ALL SELECT 'subject_prior', is_correct, CAST(subject_accuracy_prior > 0.5 AS INTEGER), subject_accuracy_prior FROM hp
),
cm AS (SELECT model, count(*) AS n, sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
              sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
              sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS fn,
              sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn FROM scores GROUP BY model),
auc AS (
  SELECT a.model, CASE WHEN sum(a.label) > 0 AND sum(1 - a.label) > 0 THEN
         (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END)
          FROM scores p JOIN scores q ON p.model = q.model AND p.label = 1 AND q.label = 0 WHERE p.model = a.model)
         / (sum(a.label)::DOUBLE * sum(1 - a.label)) END AS roc_auc
  FROM scores a GROUP BY a.model
)"""


def _div(a, b):
    return f"coalesce(({a})::DOUBLE / nullif({b}, 0), 0.0)"


CLASSIFICATION_METRICS_SQL = "WITH " + _standin_scores_sql() + f"""
SELECT model, n::BIGINT AS rows, {_div('tp + tn', 'n')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
       {_div('tp', 'tp + fn')} AS recall,
       {_div(f"2 * {_div('tp', 'tp + fp')} * {_div('tp', 'tp + fn')}", f"{_div('tp', 'tp + fp')} + {_div('tp', 'tp + fn')}")} AS f1
FROM cm ORDER BY model
"""

ROC_AUC_SQL = "WITH " + _standin_scores_sql() + """
SELECT model, roc_auc FROM auc ORDER BY model
"""

PROBABILITY_METRICS_SQL = "WITH " + _standin_scores_sql() + f"""
SELECT model,
       avg(-(label * ln(least(greatest(score, {LOG_LOSS_EPS!r}), {1.0 - LOG_LOSS_EPS!r}))
            + (1 - label) * ln(1 - least(greatest(score, {LOG_LOSS_EPS!r}), {1.0 - LOG_LOSS_EPS!r})))) AS log_loss,
       avg((score - label) * (score - label)) AS brier
FROM scores GROUP BY model ORDER BY model
"""

_P1, _R1 = _div("tp", "tp + fp"), _div("tp", "tp + fn")
_P0, _R0 = _div("tn", "tn + fn"), _div("tn", "tn + fp")
_F1 = _div(f"2 * {_P1} * {_R1}", f"{_P1} + {_R1}")
_F0 = _div(f"2 * {_P0} * {_R0}", f"{_P0} + {_R0}")

CLASS_REPORT_SQL = "WITH " + _standin_scores_sql() + f"""
SELECT model, '0' AS label, {_P0} AS precision, {_R0} AS recall, {_F0} AS f1, (tn + fp)::DOUBLE AS support FROM cm
UNION ALL SELECT model, '1', {_P1}, {_R1}, {_F1}, (tp + fn)::DOUBLE FROM cm
UNION ALL SELECT model, 'accuracy', {_div('tp + tn', 'n')}, {_div('tp + tn', 'n')}, {_div('tp + tn', 'n')}, n::DOUBLE FROM cm
UNION ALL SELECT model, 'macro avg', ({_P0} + {_P1}) / 2, ({_R0} + {_R1}) / 2, ({_F0} + {_F1}) / 2, n::DOUBLE FROM cm
UNION ALL SELECT model, 'weighted avg', {_div(f"{_P0} * (tn + fp) + {_P1} * (tp + fn)", 'n')},
       {_div(f"{_R0} * (tn + fp) + {_R1} * (tp + fn)", 'n')}, {_div(f"{_F0} * (tn + fp) + {_F1} * (tp + fn)", 'n')}, n::DOUBLE FROM cm
"""

MODEL_LEADERBOARD_SQL = "WITH " + _standin_scores_sql() + f""",
b AS (SELECT auc.model, auc.roc_auc, {_div('tp + tn', 'n')} AS accuracy FROM auc JOIN cm USING (model))
SELECT model, roc_auc, accuracy,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, accuracy DESC, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, accuracy DESC, model) = 1 AS is_best
FROM b ORDER BY rank
"""
