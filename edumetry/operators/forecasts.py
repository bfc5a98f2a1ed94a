"""Forecasts from the answer log: which option a student will choose, and how well earlier months predict the next."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.operators import evaluation
from edumetry.operators.answers import ANSWER_COLUMNS, distinct_answers
from edumetry.operators.features import infer_answer_key
from edumetry.operators.sampling import stratified_split
from edumetry.session import checkpoint_root
from edumetry.sources.scans import scan_answer_meta

OPTIONS = (1, 2, 3, 4)


def _log_odds(hits: Column, answers: Column) -> Column:
    """ln(hits / misses) with one more of each, so 0 without answers."""
    hits, answers = F.coalesce(hits, F.lit(0)), F.coalesce(answers, F.lit(0))
    return F.ln((hits + 1) / (answers - hits + 1))


def _classifier(features: list[str], label: str) -> Pipeline:
    model = LogisticRegression(featuresCol="features", labelCol=label, family="binomial", regParam=1e-6, maxIter=30)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), model])


def option_forecast(responses: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """The chances of options 1 to 4 for held-out answers, learned from all others.

    ``ceil(test_share * answers)`` distinct answers are held out. A logistic model gives the
    chance of the question's key from how often the question and the student met the key in
    other training answers. The wrong options share the rest as in the question's training
    answers. A question without any gives each option one quarter.

    Returns ``answer_id``, ``user_id``, ``question_id``, ``answer_value``, ``p1`` to ``p4`` and
    ``predicted``, the likeliest option (the lowest of equal ones).
    """
    checkpoint_root(responses.sparkSession)
    answers = distinct_answers(responses).drop("is_correct")
    tagged = stratified_split(answers, label="answer_value", test_share=test_share, seed=seed, stratify=False).checkpoint()
    train = tagged.where("split = 'train'")
    keys = infer_answer_key(train).withColumnRenamed("correct_answer", "key")
    chosen = [F.count_if(F.col("answer_value") == option).alias(f"chosen_{option}") for option in OPTIONS]
    questions = train.groupBy("question_id").agg(F.count("*").alias("question_n"), *chosen).join(keys, "question_id")
    hit = (F.col("answer_value") == F.col("key")).cast("long")
    students = train.join(keys, "question_id").groupBy("user_id").agg(F.count("*").alias("student_n"), F.sum(hit).alias("student_hits"))

    own = (F.col("split") == "train").cast("long")  # a training answer leaves itself out
    question_hits = F.element_at(F.array(*[f"chosen_{option}" for option in OPTIONS]), F.col("key"))
    known = tagged.drop("correct_answer").join(questions, "question_id", "left").join(students, "user_id", "left").withColumns({
        "hit": F.when(F.col("split") == "train", hit),
        "question": _log_odds(question_hits - own * hit, F.col("question_n") - own),
        "student": _log_odds(F.col("student_hits") - own * hit, F.col("student_n") - own),
    }).checkpoint()
    training = known.where("hit is not null")
    if training.isEmpty():
        chance = known.where("split = 'test'").withColumn("right", F.lit(0.25))
    else:
        model = _classifier(["question", "student"], "hit").fit(training)
        chance = model.transform(known.where("split = 'test'")).withColumn("right", vector_to_array("probability")[1])
    misses = F.col("question_n") - question_hits

    def share(option: int) -> Column:
        wrong = (1 - F.col("right")) * (F.col(f"chosen_{option}") + 1) / (misses + len(OPTIONS) - 1)
        return F.when(F.col("key").isNull(), 1 / len(OPTIONS)).when(F.col("key") == option, F.col("right")).otherwise(wrong).alias(f"p{option}")

    shares = chance.select("answer_id", "user_id", "question_id", "answer_value", *[share(option) for option in OPTIONS])
    columns = [f"p{option}" for option in OPTIONS]
    return shares.withColumn("predicted", F.array_position(F.array(*columns), F.greatest(*columns)).cast("int"))


def _earlier(answers: DataFrame, key: str) -> DataFrame:
    """Answers and correct ones of each ``key`` in the months before each of its months."""
    months = answers.groupBy(key, "month").agg(F.count("*").alias("n"), F.sum("is_correct").alias("hits"))
    before = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.select(key, "month", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{key}_{c}") for c in ("n", "hits")])


def _dated_answers(responses: DataFrame, answer_meta: DataFrame) -> DataFrame:
    """Distinct answers with the month of their earliest date, counted from year 0; undated ones are left out.

    Both tables are dealt out and sorted by ``answer_id`` once, together. As in ``distinct_answers``,
    the smallest row stays should the rows of an answer differ.
    """
    answers = responses.select("answer_id", F.struct(*ANSWER_COLUMNS).alias("r"))
    dates = scan_answer_meta(answer_meta).select("answer_id", F.col("date_answered").alias("date")).dropna()
    both = answers.unionByName(dates, allowMissingColumns=True).where("answer_id IS NOT NULL").repartition("answer_id")
    return both.groupBy("answer_id").agg(F.min("r").alias("r"), F.min("date").alias("date")).where("r IS NOT NULL AND date IS NOT NULL").select(
        "answer_id", "r.user_id", "r.question_id", F.col("r.is_correct").cast("int").alias("is_correct"), (12 * F.year("date") + F.month("date") - 1).alias("month"))


def _monthly_models(history: DataFrame, months: list[int], tolerance: float = 1e-7, max_passes: int = 50) -> dict[int, list[float]]:
    """Intercept and weights of ``student`` and ``question`` in a logistic model of all answers before each month but the first.

    Newton's method improves all models in the same pass over the answers, so the number of passes
    does not grow with the months. A model stays as it is once it has converged, whatever the others do.
    """
    models = np.zeros((len(months) - 1, 3))
    penalty, open_models = None, np.ones(len(models), bool)
    pairs = np.triu_indices(3)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gradient, second derivatives, answers and correct answers by model."""
        total = np.zeros((len(models), 11))
        for batch in batches:
            month, student, question, correct = (batch[c].to_numpy() for c in ("month", "student", "question", "is_correct"))
            place = np.searchsorted(months, month)
            for k in np.unique(place):
                here = place == k
                later = np.flatnonzero(open_models[k:]) + k
                x, y = np.stack([np.ones(here.sum()), student[here], question[here]]), correct[here]
                chance = 1 / (1 + np.exp(-np.clip(models[later] @ x, -700, 700)))
                total[later, :3] += (y - chance) @ x.T
                total[later, 3:9] += (chance * (1 - chance)) @ (x[pairs[0]] * x[pairs[1]]).T
                total[later, 9:] += len(y), y.sum()
        yield pa.RecordBatch.from_pydict({"model": np.arange(len(models)), "sums": list(total)})

    columns = history.select("month", "student", "question", "is_correct").where(F.col("month") < months[-1])
    for _ in range(max_passes if len(models) else 0):
        parts = columns.mapInArrow(sums, "model long, sums array<double>").groupBy("model").agg(*[F.sum(F.col("sums")[k]) for k in range(11)])
        total = np.array(sorted(parts.collect()))[:, 1:]
        if penalty is None:  # at first all chances are one half, so the second derivatives are a quarter of the moments
            n, right = total[:, 9], total[:, 10]
            moments = 4 * total[:, 3:9] / n[:, None]
            penalty = np.stack([np.zeros(len(n)), moments[:, 3] - moments[:, 1] ** 2, moments[:, 5] - moments[:, 2] ** 2], axis=1) * 1e-6 * n[:, None]
            alike = (right == 0) | (right == n)
            models[alike, 0] = np.where(right[alike] == 0, -np.inf, np.inf)
            open_models &= ~alike
        for k in np.flatnonzero(open_models):
            bend = np.zeros((3, 3))
            bend[pairs] = bend.T[pairs] = total[k, 3:9]
            step = np.linalg.lstsq(bend + np.diag(penalty[k]), total[k, :3] - penalty[k] * models[k], rcond=1e-12)[0]
            models[k] += step * min(1, 2 / max(np.abs(step).max(), 1e-300))
            open_models[k] = np.abs(step).max() > tolerance
        if not open_models.any():
            break
    return dict(zip(months[1:], models.round(9).tolist(), strict=True))


def monthly_backtest(responses: DataFrame, answer_meta: DataFrame, output_dir: str) -> DataFrame:
    """How well a model fitted on all earlier months predicts each month's answers.

    An answer's month is that of its earliest date; undated ones are left out. The model sees how
    the student and the question fared in the months before the answer's own, in training as
    well, so later data changes no earlier row. The scored answers are written to
    ``output_dir/scores``, one folder a month.

    Returns for each month but the first: ``month``, ``train_answers``, ``answers``,
    ``new_student_share``, ``share_correct``, ``accuracy``, ``roc_auc`` and ``log_loss``.
    """
    spark = responses.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{output_dir}/{name}")

    answers = stored(_dated_answers(responses, answer_meta), "answers")
    history = answers
    for key in ("user_id", "question_id"):
        history = history.join(_earlier(answers, key), [key, "month"])
    history = stored(history.select(
        "month", "answer_id", "user_id", "question_id", "is_correct", (F.col("user_id_n") == 0).alias("new_student"),
        _log_odds(F.col("user_id_hits"), F.col("user_id_n")).alias("student"), _log_odds(F.col("question_id_hits"), F.col("question_id_n")).alias("question"),
    ).sortWithinPartitions("month"), "history")

    sizes = history.groupBy("month").count().orderBy("month").collect()
    names = {month: f"{month // 12:04d}-{month % 12 + 1:02d}" for month, _ in sizes}
    trained = [(names[month], seen) for (month, _), seen in zip(sizes[1:], accumulate(size for _, size in sizes), strict=False)]
    scored_columns = "answer_id long, user_id long, question_id long, is_correct int, new_student boolean, probability double, month string"
    if trained:
        models = [(month, names[month], *model) for month, model in _monthly_models(history, list(names)).items()]
        models = spark.createDataFrame(models, "month int, name string, base double, by_student double, by_question double")
        chance = F.expr("1 / (1 + exp(-(base + by_student * student + by_question * question)))")
        scored = history.join(F.broadcast(models), "month").select(
            "answer_id", "user_id", "question_id", "is_correct", "new_student", chance.alias("probability"), F.col("name").alias("month"))
        scored.write.partitionBy("month").parquet(f"{output_dir}/scores")
    scores = spark.read.schema(scored_columns).parquet(f"{output_dir}/scores") if trained else spark.createDataFrame([], scored_columns)
    totals = scores.groupBy("month").agg(
        F.count("*").alias("answers"), F.avg(F.col("new_student").cast("double")).alias("new_student_share"), F.avg("is_correct").alias("share_correct"))
    table = scores.select(
        F.col("month").alias("model"), F.col("is_correct").alias("label"), (F.col("probability") > 0.5).cast("int").alias("prediction"),
        F.col("probability").alias("score"), "probability")
    report = spark.createDataFrame(trained, "month string, train_answers long").join(totals, "month")
    for metric in (evaluation.classification_metrics(table).select("model", "accuracy"), evaluation.roc_auc(table), evaluation.probability_metrics(table).drop("brier")):
        report = report.join(metric.withColumnRenamed("model", "month"), "month")
    return report.select("month", "train_answers", "answers", "new_student_share", "share_correct", "accuracy", "roc_auc", "log_loss").orderBy("month")
