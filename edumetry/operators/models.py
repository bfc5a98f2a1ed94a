"""Correctness classifiers on the feature recipes, trained with distributed MLlib.

Each model is a recipe (see ``encoding``) plus a classifier, kept together
as one ``PipelineModel`` so it can be saved, loaded and applied to any
modeling rows. Scores are the class-1 probability, or the signed margin for
the linear SVM, which has no probabilities.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.operators.encoding import fit_recipe
from edumetry.session import spread

MODEL_NAMES = (
    "model_majority", "model_logistic", "model_linear_svm", "model_decision_tree",
    "model_random_forest", "model_gradient_boosting", "model_mlp", "model_gaussian_nb",
)
RECIPE_OF = {
    "model_majority": None, "model_logistic": "onehot", "model_linear_svm": "onehot",
    "model_decision_tree": "ordinal", "model_random_forest": "ordinal", "model_gradient_boosting": "numeric",
    "model_mlp": "scaled", "model_gaussian_nb": "ordinal",
}
TREE_MODELS = {"model_decision_tree", "model_random_forest", "model_gradient_boosting"}


def default_params(name: str) -> dict:
    """The training settings of each model (depths, rounds, penalties)."""
    return {
        "model_logistic": {"maxIter": 500, "elasticNetParam": 0.0, "standardization": False},
        "model_linear_svm": {"maxIter": 1000, "regParam": 1e-4, "tol": 1e-3, "standardization": False},
        "model_decision_tree": {"maxDepth": 8, "minInstancesPerNode": 200, "maxBins": 64, "seed": 42},
        "model_random_forest": {"numTrees": 80, "maxDepth": 14, "minInstancesPerNode": 50,
                                "featureSubsetStrategy": "sqrt", "maxBins": 32, "seed": 42,
                                "cacheNodeIds": True},
        "model_gradient_boosting": {"maxIter": 120, "stepSize": 0.05, "maxDepth": 3, "subsamplingRate": 0.8,
                                    "lossType": "logistic", "maxBins": 32, "seed": 42},
        "model_mlp": {"maxIter": 50, "stepSize": 1e-3, "solver": "l-bfgs", "seed": 42},
        "model_gaussian_nb": {"modelType": "gaussian"},
    }.get(name, {})


@dataclass
class FittedModel:
    """A trained model: its name, the fitted pipeline, feature slot names and fit time."""

    name: str
    pipeline: PipelineModel
    feature_names: list[str]
    fit_seconds: float


def _classifier(name: str, n_features: int, params: dict):
    p = dict(default_params(name), **params)
    common = {"featuresCol": "features", "labelCol": "label"}
    if name == "model_logistic":
        return LogisticRegression(**common, **p)
    if name == "model_linear_svm":
        return LinearSVC(**common, **p)
    if name == "model_decision_tree":
        return DecisionTreeClassifier(**common, **p)
    if name == "model_random_forest":
        return RandomForestClassifier(**common, **p)
    if name == "model_gradient_boosting":
        return GBTClassifier(**common, **p)
    if name == "model_mlp":
        layers = p.pop("layers", [n_features, 32, 16, 2])
        return MultilayerPerceptronClassifier(**common, layers=layers, **p)
    if name == "model_gaussian_nb":
        return NaiveBayes(**common, **p)
    raise ValueError(f"unknown model {name}")


def fit_model(spark: SparkSession, name: str, train: DataFrame, recipe=None, recipe_seconds: float = 0.0,
              **params) -> FittedModel:
    """Fit ``name`` on modeling rows (``is_correct`` is the label). Only parameters reach the driver.

    ``recipe`` may be a feature recipe already fitted on the same rows (see
    ``fit_recipe``); its fitting time ``recipe_seconds`` is still counted in
    the model's fit time.
    """
    start = time.perf_counter() - recipe_seconds
    labelled = train.withColumn("label", F.col("is_correct").cast("double"))
    if name == "model_majority":
        counts = {r["is_correct"]: r["n"] for r in labelled.groupBy("is_correct").agg(F.count(F.lit(1)).alias("n")).collect()}
        top = 1 if counts.get(1, 0) >= counts.get(0, 0) else 0
        stage = SQLTransformer(statement=f"SELECT *, {float(top)} AS prediction, {float(top)} AS __score FROM __THIS__")
        return FittedModel(name, PipelineModel(stages=[stage]), [], time.perf_counter() - start)
    recipe = recipe if recipe is not None else fit_recipe(spark, labelled, RECIPE_OF[name])
    # Iterative learners pass over the vectors many times; keep them instead of replaying the recipe,
    # spread over the cluster's cores (at least ~20,000 rows a partition) so every pass runs in parallel.
    n_rows = labelled.count()
    prepared = spread(recipe.model().transform(labelled).select("features", "label"), rows=n_rows)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    n_features = len(prepared.first()["features"]) if name == "model_mlp" else 0
    if name == "model_logistic" and "regParam" not in params:
        # An L2 weight of 1 on the summed loss (inverse strength C = 1) is 1 / n on MLlib's mean-loss scale.
        params = dict(params, regParam=1.0 / max(n_rows, 1))
    try:
        classifier = _classifier(name, n_features, params).fit(prepared)
    finally:
        prepared.unpersist()
    pipeline = PipelineModel(stages=list(recipe.stages) + [classifier])
    return FittedModel(name, pipeline, recipe.feature_names, time.perf_counter() - start)


def score(model: FittedModel | PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted or loaded model: ids, label, prediction (0/1) and score, with ``has_probability``.

    The score is the class-1 probability, or the margin of a model that gives no probability.
    ``rows`` may be a stream.
    """
    out = (model.pipeline if isinstance(model, FittedModel) else model).transform(rows)
    margin = not {"__score", "probability"} & set(out.columns)
    s = F.col("__score") if "__score" in out.columns else vector_to_array(F.col("rawPrediction" if margin else "probability"))[1]
    return out.select(
        "answer_id", "user_id", "question_id", "is_correct", F.col("prediction").cast("int").alias("prediction"),
        s.cast("double").alias("score"), F.lit(not margin).alias("has_probability"),
    )


def feature_importance(model: FittedModel) -> list[tuple[str, float, str]]:
    """(feature, importance, model) rows for tree models, descending; empty for other models."""
    if model.name not in TREE_MODELS:
        return []
    importances = model.pipeline.stages[-1].featureImportances.toArray()
    rows = sorted(zip(model.feature_names, (float(v) for v in importances)), key=lambda r: (-r[1], r[0]))
    return [(f, v, model.name) for f, v in rows]
