import pytest
from pyspark.sql import functions as F

from edumetry.operators import encoding, evaluation, models, sampling
from edumetry.plans import experiments, model_jobs
from edumetry.sources.tables import load


def test_sample_rows_exact_size_and_repeatable(spark, sf_dir):
    responses = load(spark, sf_dir, "responses")
    a = sampling.sample_rows(responses, n=1000, seed=7)
    b = sampling.sample_rows(responses, n=1000, seed=7)
    assert a.count() == 1000
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sampling.sample_rows(responses, n=10 ** 9).count() == responses.count()
    # without replacement: no row appears more often than in the input
    over = a.groupBy(*responses.columns).count().join(
        responses.groupBy(*responses.columns).count().withColumnRenamed("count", "have"), responses.columns)
    assert over.filter(F.col("count") > F.col("have")).count() == 0


def test_stratified_split_quotas(spark, sf_dir):
    responses = load(spark, sf_dir, "responses")
    tagged = sampling.stratified_split(responses)
    n = responses.count()
    test = tagged.filter(F.col("split") == "test")
    assert tagged.count() == n
    assert test.count() == -(-n // 4)
    for label, rows in responses.groupBy("is_correct").count().collect():
        got = test.filter(F.col("is_correct") == label).count()
        assert abs(got - 0.25 * rows) < 1


def test_encoders_follow_rules(spark):
    train = spark.createDataFrame([("2",), ("10",), ("b",)], "gender string")
    test = spark.createDataFrame([("zz",)], "gender string")
    codes = {r.level: r.code for r in encoding.ordinal_codes(train, test, features=("gender",)).collect()}
    assert codes == {"10": 0, "2": 1, "b": 2, "zz": -1}
    nums = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert encoding.median_table(nums, features=("x",)).collect()[0].median == 2.5


@pytest.fixture(scope="module")
def small_table(spark, small_dir):
    table = model_jobs.official_modeling_rows(spark, small_dir)
    return table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")


def _auc(scored, name):
    s = scored.select(F.lit(name).alias("model"), F.col("is_correct").alias("label"), "prediction", "score",
                      F.col("score").alias("probability"))
    return evaluation.roc_auc(s).collect()[0].roc_auc


@pytest.mark.parametrize("name", ["model_logistic", "model_decision_tree", "model_gaussian_nb", "model_linear_svm", "model_mlp"])
def test_learners_beat_majority(spark, small_table, name):
    train, test = small_table
    fitted = models.fit_model(spark, name, train)
    scored = models.score(fitted, test)
    assert scored.count() == test.count()
    assert _auc(scored, name) > 0.6


def test_majority_is_exact(spark, small_table):
    train, test = small_table
    scored = models.score(models.fit_model(spark, "model_majority", train), test)
    assert _auc(scored, "m") == 0.5
    assert scored.select("prediction").distinct().count() == 1


def test_reloaded_model_predicts_the_same(spark, small_table, tmp_path):
    from pyspark.ml import PipelineModel
    train, test = small_table
    fitted = models.fit_model(spark, "model_logistic", train)
    fitted.pipeline.write().overwrite().save(str(tmp_path / "m"))
    again = models.score(PipelineModel.load(str(tmp_path / "m")), test)
    a = {r.answer_id: r.score for r in models.score(fitted, test).collect()}
    b = {r.answer_id: r.score for r in again.collect()}
    assert a == b


def test_tree_importance_sums_to_one(spark, small_table):
    train, _ = small_table
    rows = models.feature_importance(models.fit_model(spark, "model_decision_tree", train))
    assert rows and abs(sum(r[1] for r in rows) - 1.0) < 1e-9
    assert models.feature_importance(models.fit_model(spark, "model_gaussian_nb", train)) == []


def test_history_model_report(spark, small_dir):
    rows = {r.label: r for r in experiments.history_model_training(spark, small_dir).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    n = load(spark, small_dir, "interactions").count()
    assert rows["0"].support + rows["1"].support == -(-n // 4)


def test_sampling_cuts_through_a_run_of_copies(spark):
    schema = "question_id long, user_id long, answer_id long, is_correct int, correct_answer int, answer_value int"
    rows = [(1, 1, 1, 1, 2, 2)] * 3000 + [(2, 2, 2, 0, 1, 3)] * 5 + [(3, i, 100 + i, i % 2, 1, 1) for i in range(20)]
    df = spark.createDataFrame(rows, schema)
    for n in (1, 17, 1234, 3010):
        got = sampling.sample_rows(df, n=n, seed=3)
        assert got.count() == n
        assert got.filter(F.col("answer_id") == 1).count() <= 3000
    tagged = sampling.stratified_split(df, seed=5)
    assert tagged.count() == len(rows)
    assert tagged.filter(F.col("split") == "test").count() == -(-len(rows) // 4)
    for label in (0, 1):
        have = sum(1 for r in rows if r[3] == label)
        got = tagged.filter((F.col("split") == "test") & (F.col("is_correct") == label)).count()
        assert abs(got - 0.25 * have) < 1


def test_majority_counts_every_training_answer(spark, small_dir, monkeypatch):
    """A sample that holds the rarer label only must not matter."""
    counts = dict(load(spark, small_dir, "responses").groupBy("is_correct").count().collect())
    rarer = min(counts, key=counts.get)
    monkeypatch.setattr(sampling, "sample_rows", lambda rows, **_: rows.filter(F.col("is_correct") == rarer))
    predictions = model_jobs.model_majority(spark, small_dir).select("prediction").distinct().collect()
    assert [r.prediction for r in predictions] == [1 - rarer]


#: Short training, as these tests look at what experiments do and not at how good the models get.
QUICK = {
    "model_logistic": {"maxIter": 5}, "model_linear_svm": {"maxIter": 5}, "model_decision_tree": {"maxDepth": 4},
    "model_random_forest": {"numTrees": 5, "maxDepth": 4}, "model_gradient_boosting": {"maxIter": 5}, "model_mlp": {"maxIter": 20},
}


def test_official_split_experiment(spark, small_dir, tmp_path):
    """All models are ranked, the best one is kept, and scoring with it gives the kept predictions."""
    out = str(tmp_path)
    rows = {r.model: r for r in experiments.official_split_experiment(spark, small_dir, output_dir=out, model_params=QUICK).collect()}
    assert set(rows) == set(models.MODEL_NAMES)
    assert {r.rows for r in rows.values()} == {load(spark, small_dir, "test_responses").count()}
    assert rows["model_majority"].roc_auc == 0.5 and rows["model_linear_svm"].log_loss is None
    assert min(rows[name].roc_auc for name in ("model_random_forest", "model_gradient_boosting")) > 0.6
    best = [r for r in rows.values() if r.is_best]
    assert len(best) == 1 and best[0].roc_auc == max(r.roc_auc for r in rows.values())
    kept = {r.answer_id: r for r in spark.read.parquet(f"{out}/predictions").collect()}
    again = experiments.batch_predict_job(spark, small_dir, model_path=f"{out}/best_model").collect()
    assert len(again) == len(kept) == best[0].rows
    assert all(kept[r.answer_id].prediction == r.prediction and abs(kept[r.answer_id].score - r.score) < 1e-9 for r in again)


def test_random_split_experiment(spark, small_dir, tmp_path):
    rows = experiments.random_split_experiment(spark, small_dir, sample_size=2000, output_dir=str(tmp_path), model_params=QUICK).collect()
    assert {r.model for r in rows} == set(models.MODEL_NAMES) and {r.rows for r in rows} == {500}
    assert sum(r.is_best for r in rows) == 1


def test_unseen_levels_are_all_zero(spark, small_table):
    """Made-up test levels that no training row has."""
    train, test = small_table
    recipe = encoding.fit_recipe(spark, train, "onehot")
    row = test.limit(1)
    unseen = row.withColumns({c: F.lit("never seen") for c in encoding.CATEGORICAL_FEATURES})
    numeric = len(encoding.NUMERIC_FEATURES)
    known, other = (recipe.model().transform(rows).first()["features"].toArray() for rows in (row, unseen))
    assert len(known) == len(recipe.feature_names) and known[numeric:].sum() == len(encoding.CATEGORICAL_FEATURES)
    assert other[numeric:].sum() == 0 and (other[:numeric] == known[:numeric]).all()


def test_every_recipe_covers_every_row(spark, small_dir):
    found = model_jobs.assemble_features(spark, small_dir).groupBy("recipe").agg(
        F.count("*").alias("n"), F.countDistinct("split").alias("splits")).collect()
    rows = load(spark, small_dir, "responses").count() + load(spark, small_dir, "test_responses").count()
    assert {(r.recipe, r.n, r.splits) for r in found} == {(recipe, rows, 2) for recipe in encoding.RECIPES}
