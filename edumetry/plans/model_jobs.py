"""Jobs that fit feature recipes and correctness models on the answer log and score the held-out answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.operators import encoding, features, models, sampling
from edumetry.session import checkpoint_root, spread
from edumetry.sources.tables import load


def official_modeling_rows(spark: SparkSession, source_dir: str, sample_size: int | None = 300_000, seed: int = 42,
                           checkpoint: bool = True) -> DataFrame:
    """Training answers (``sample_size`` of them, or all if it is None; priors from the whole log) and every held-out answer, with the fifteen features.

    The table is checkpointed to the shared checkpoint folder so the many
    model fits that follow read it back instead of replaying the joins.
    """
    responses = load(spark, source_dir, "responses")
    train = responses if sample_size is None else sampling.sample_rows(responses, n=sample_size, seed=seed)
    table = features.modeling_table(train, load(spark, source_dir, "test_responses"), responses,
                                    load(spark, source_dir, "question_meta"), load(spark, source_dir, "student_meta"))
    if checkpoint:
        checkpoint_root(spark)
        table = table.checkpoint(eager=True)
        spread_out = spread(table)
        if spread_out is not table:
            table = spread_out.checkpoint(eager=True)
    return table


def _split(table: DataFrame):
    return table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = _split(official_modeling_rows(spark, source_dir, sample_size=None, checkpoint=False))
    return encoding.median_table(train)


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and deviation of each numeric feature; the rows are stored, as medians come first."""
    train, _ = _split(official_modeling_rows(spark, source_dir, sample_size=None))
    medians = {r["feature"]: r["median"] for r in encoding.median_table(train).collect()}
    return encoding.scaling_table(train, medians)


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = _split(official_modeling_rows(spark, source_dir, sample_size=None, checkpoint=False))
    return encoding.one_hot_levels(train)


def ordinal_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    train, test = _split(official_modeling_rows(spark, source_dir, sample_size=None, checkpoint=False))
    return encoding.ordinal_codes(train, test)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four recipes applied to every modeling row: ids, split, recipe name and its feature vector."""
    table = official_modeling_rows(spark, source_dir, sample_size=None)
    train, _ = _split(table)
    parts = []
    for recipe in encoding.RECIPES:
        fitted = encoding.fit_recipe(spark, train, recipe)
        parts.append(fitted.model().transform(table).select(
            "answer_id", "split", F.lit(recipe).alias("recipe"), "features"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _model_job(name: str, sample_size: int | None = 300_000):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        table = official_modeling_rows(spark, source_dir, sample_size, checkpoint=sample_size is not None)
        train, test = _split(table)
        fitted = models.fit_model(spark, name, train)
        return models.score(fitted, test).select("answer_id", "is_correct", "prediction", "score")

    job.__name__ = name
    job.__doc__ = f"Fit {name} on the training answers and score every held-out answer."
    return job


model_majority = _model_job("model_majority", sample_size=None)  # one count, so every training answer is read
model_logistic = _model_job("model_logistic")
model_linear_svm = _model_job("model_linear_svm")
model_decision_tree = _model_job("model_decision_tree")
model_random_forest = _model_job("model_random_forest")
model_gradient_boosting = _model_job("model_gradient_boosting")
model_mlp = _model_job("model_mlp")
model_gaussian_nb = _model_job("model_gaussian_nb")


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.sample_rows(load(spark, source_dir, "responses"))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.stratified_split(load(spark, source_dir, "responses"))
