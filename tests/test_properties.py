"""Results must not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from edumetry.operators import history, practice, sampling
from edumetry.sources.scans import scan_interactions
from edumetry.sources.tables import load


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_practice_results_ignore_partitioning(spark, sf_dir):
    log = scan_interactions(load(spark, sf_dir, "interactions"))
    shuffled = log.repartition(37, F.col("seq"))
    _same(practice.skill_mastery(log), practice.skill_mastery(shuffled))
    _same(history.history_features(log), history.history_features(shuffled))
    acts = load(spark, sf_dir, "actions")
    _same(history.hint_levels(acts), history.hint_levels(acts.repartition(11)))


def test_seeded_sample_and_split_ignore_partitioning(spark, sf_dir):
    responses = load(spark, sf_dir, "responses")
    shuffled = responses.repartition(23)
    _same(sampling.sample_rows(responses, n=5000, seed=11), sampling.sample_rows(shuffled, n=5000, seed=11))
    _same(sampling.stratified_split(responses, seed=11), sampling.stratified_split(shuffled, seed=11))
