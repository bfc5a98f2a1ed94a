"""End-to-end model experiments: train the eight correctness models, evaluate, pick and keep the best.

Only fitted parameters, timings and metric rows reach the driver. Each
model's test scores are written to the run folder as they are produced (that
pass is the timed prediction), and the metrics for all models are then one
grouped aggregate over the written scores.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumetry.operators import evaluation, features, history, models, sampling
from edumetry.operators.encoding import fit_recipe
from edumetry.plans.model_jobs import official_modeling_rows
from edumetry.session import checkpoint_root, run_folder
from edumetry.sources import sinks
from edumetry.sources.scans import scan_interactions
from edumetry.sources.tables import load

METRIC_COLUMNS = ("model", "split", "rows", "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss", "brier")


def _scores_for_metrics(scored: DataFrame, name: str) -> DataFrame:
    return scored.select(
        F.lit(name).alias("model"), F.col("is_correct").cast("int").alias("label"), "prediction", "score",
        F.when(F.col("has_probability"), F.col("score")).alias("probability"),
    )


def fit_and_evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, split: str, out_dir: str,
                     model_names=models.MODEL_NAMES, model_params: dict | None = None):
    """Fit each model, write its test scores, and return (metrics frame, fitted models by name).

    Each feature recipe is fitted once and shared by the models that use it;
    a model's reported fit time still includes its recipe's fitting time.
    """
    model_params = model_params or {}
    fitted, timings, recipes = {}, [], {}
    labelled = train.withColumn("label", F.col("is_correct").cast("double"))
    for name in model_names:
        kind = models.RECIPE_OF[name]
        if kind is not None and kind not in recipes:
            start = time.perf_counter()
            recipes[kind] = (fit_recipe(spark, labelled, kind), time.perf_counter() - start)
        recipe, recipe_seconds = recipes.get(kind, (None, 0.0))
        model = models.fit_model(spark, name, train, recipe=recipe, recipe_seconds=recipe_seconds,
                                 **model_params.get(name, {}))
        start = time.perf_counter()
        models.score(model, test).write.mode("overwrite").parquet(f"{out_dir}/scores/{name}")
        timings.append((name, float(model.fit_seconds), time.perf_counter() - start))
        fitted[name] = model
    scored = None
    for name in model_names:
        part = _scores_for_metrics(spark.read.parquet(f"{out_dir}/scores/{name}"), name)
        scored = part if scored is None else scored.unionByName(part)
    cls = evaluation.classification_metrics(scored)
    auc = evaluation.roc_auc(scored)
    prob = evaluation.probability_metrics(scored)
    times = spark.createDataFrame(timings, "model string, fit_seconds double, predict_seconds double")
    metrics = cls.join(auc, "model").join(prob, "model").join(times, "model").withColumn("split", F.lit(split))
    order = [F.desc_nulls_last("roc_auc"), F.desc("accuracy"), F.asc("model")]
    metrics = metrics.withColumn("is_best", F.row_number().over(Window.orderBy(*order)) == 1)
    return metrics, fitted


def _keep_best(spark, metrics: DataFrame, fitted: dict, out_dir: str) -> str:
    """Keep the model that ``metrics`` marks as best, its importances, and its scores as the predictions."""
    best = metrics.filter("is_best").select("model").first()["model"]
    model = fitted[best]
    sinks.write_parquet(spark.read.parquet(f"{out_dir}/scores/{best}"), f"{out_dir}/predictions")
    rows = models.feature_importance(model)
    importance = spark.createDataFrame(rows, "feature string, importance double, model string")
    sinks.write_csv(importance, f"{out_dir}/feature_importance")
    model.pipeline.write().overwrite().save(f"{out_dir}/best_model")
    return best


def official_split_experiment(spark: SparkSession, source_dir: str, sample_size: int = 300_000, seed: int = 42,
                              output_dir: str | None = None, model_params: dict | None = None) -> DataFrame:
    """Train on (a sample of) the training log, evaluate on the given held-out answers, keep the best model.

    Priors come from the whole training log; held-out answer keys are inferred.
    Writes coverage, metrics, the best model's predictions and importances, and the model.
    """
    out = output_dir or run_folder(spark, "official-split")
    table = official_modeling_rows(spark, source_dir, sample_size=sample_size, seed=seed)
    train, test = table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")
    coverage = features.split_coverage(load(spark, source_dir, "test_responses"), load(spark, source_dir, "responses"),
                                       load(spark, source_dir, "question_meta"))
    sinks.write_csv(coverage, f"{out}/coverage")
    metrics, fitted = fit_and_evaluate(spark, train, test, "public_test", out, model_params=model_params)
    metrics = metrics.select(*METRIC_COLUMNS, "fit_seconds", "predict_seconds", "is_best")
    sinks.write_csv(metrics, f"{out}/metrics")
    metrics = sinks.read_csv(spark, f"{out}/metrics", metrics.schema)
    _keep_best(spark, metrics, fitted, out)
    return metrics


def random_split_experiment(spark: SparkSession, source_dir: str, sample_size: int = 300_000, seed: int = 42,
                            output_dir: str | None = None, model_params: dict | None = None) -> DataFrame:
    """Sample the log, split it 75/25 by label, count priors on the sampled training part only, train and rank."""
    out = output_dir or run_folder(spark, "random-split")
    responses = load(spark, source_dir, "responses")
    checkpoint_root(spark)
    sample = sampling.sample_rows(responses, n=sample_size, seed=seed).checkpoint(eager=True)
    tagged = sampling.stratified_split(sample, seed=seed)
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    train_rows = tagged.filter(F.col("split") == "train").drop("split")
    test_rows = tagged.filter(F.col("split") == "test").drop("split")
    table = features.modeling_table(train_rows, test_rows, train_rows, load(spark, source_dir, "question_meta"),
                                    load(spark, source_dir, "student_meta")).checkpoint(eager=True)
    train, test = table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")
    metrics, fitted = fit_and_evaluate(spark, train, test, "test", out, model_params=model_params)
    metrics = metrics.select(*METRIC_COLUMNS, "fit_seconds", "is_best")
    sinks.write_csv(metrics, f"{out}/metrics")
    metrics = sinks.read_csv(spark, f"{out}/metrics", metrics.schema)
    _keep_best(spark, metrics, fitted, out)
    return metrics


HISTORY_NUMERIC = ("prior_attempts", "student_prior_accuracy", "skill_prior_accuracy", "question_prior_accuracy", "hint_used_prev")


def history_model_training(spark: SparkSession, source_dir: str, output_path: str | None = None,
                           order: str = "student", seed: int = 42, test_share: float = 0.25) -> DataFrame:
    """Logistic model of practice correctness from earlier history and the skill; class report and AUC on the test part.

    Numeric history features are standardised with training mean and
    population deviation; the skill is one-hot with unseen skills all zero.
    Saves the fitted pipeline when ``output_path`` is given.
    """
    feats = history.history_features(scan_interactions(load(spark, source_dir, "interactions")), order=order)
    checkpoint_root(spark)
    feats = feats.select("seq", "skill_id", "correct", *HISTORY_NUMERIC).checkpoint(eager=True)
    tagged = sampling.stratified_split(feats, label="correct", test_share=test_share, seed=seed, stratify=None)
    tagged = tagged.withColumn("label", F.col("correct").cast("double")).checkpoint(eager=True)
    train, test = tagged.filter(F.col("split") == "train"), tagged.filter(F.col("split") == "test")
    aggs = []
    for c in HISTORY_NUMERIC:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s")]
    st = train.agg(*aggs, F.count(F.lit(1)).alias("__n")).first()
    scaled = []
    for c in HISTORY_NUMERIC:
        m, s = st[f"{c}__m"] or 0.0, st[f"{c}__s"] or 0.0
        scaled.append(f"(CAST(`{c}` AS DOUBLE) - {m!r}) / {s!r} AS `{c}__z`" if s else f"0.0 AS `{c}__z`")
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
        StringIndexer(inputCol="skill_id", outputCol="skill__idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="skill__idx", outputCol="skill__vec", dropLast=True),
        VectorAssembler(inputCols=[f"{c}__z" for c in HISTORY_NUMERIC] + ["skill__vec"], outputCol="features"),
        LogisticRegression(maxIter=1000, regParam=1.0 / max(st["__n"], 1), standardization=False),
    ])
    model = pipeline.fit(train)
    if output_path:
        model.write().overwrite().save(output_path)
    scored = model.transform(test).select(
        F.lit("history_logistic").alias("model"), F.col("correct").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability")[1].alias("score"),
        vector_to_array("probability")[1].alias("probability"),
    )
    report = evaluation.class_report(scored)
    auc = evaluation.roc_auc(scored)
    return report.join(auc, "model", "left").select("label", "precision", "recall", "f1", "support", "roc_auc")


def history_model_training_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the practice-history model and save it in a fresh run folder."""
    return history_model_training(spark, source_dir, output_path=run_folder(spark, "history-model") + "/model")


def official_split_experiment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return official_split_experiment(spark, source_dir)


def random_split_experiment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return random_split_experiment(spark, source_dir)


def batch_predict(model: models.FittedModel | PipelineModel, rows: DataFrame, output_path: str | None = None) -> DataFrame:
    """Score rows with a fitted model; with ``output_path`` the predictions table is written and read back."""
    scored = models.score(model, rows)
    if output_path is None:
        return scored
    sinks.write_parquet(scored, output_path)
    return rows.sparkSession.read.parquet(output_path)


def batch_predict_job(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Write predictions for every held-out answer, by the model saved at ``model_path``.

    Without one, all eight models are trained on a sample of 300,000 training answers
    first, and the best makes the predictions.
    """
    out = run_folder(spark, "batch-predict")
    if model_path is None:
        official_split_experiment(spark, source_dir, output_dir=out)
        return spark.read.parquet(f"{out}/predictions")
    table = official_modeling_rows(spark, source_dir, sample_size=None, checkpoint=False)
    return batch_predict(PipelineModel.load(model_path), table.filter(F.col("split") == "test"), f"{out}/predictions")


def feature_importance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importances of a decision tree fitted on the training answers."""
    table = official_modeling_rows(spark, source_dir)
    fitted = models.fit_model(spark, "model_decision_tree", table.filter(F.col("split") == "train"))
    return spark.createDataFrame(models.feature_importance(fitted), "feature string, importance double, model string")


def persist_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, save and reload the logistic model; score held-out answers with both and flag agreement."""
    table = official_modeling_rows(spark, source_dir)
    train, test = table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")
    fitted = models.fit_model(spark, "model_logistic", train)
    path = run_folder(spark, "persist-model") + "/model"
    fitted.pipeline.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = models.score(fitted, test).select("answer_id", F.col("prediction").alias("p0"), F.col("score").alias("s0"))
    b = models.score(reloaded, test)
    return b.join(a, "answer_id", "inner").select(
        "answer_id", "is_correct", "prediction", "score",
        ((F.col("prediction") == F.col("p0")) & (F.abs(F.col("score") - F.col("s0")) <= 1e-12)).alias("matches_fitted"),
    )
