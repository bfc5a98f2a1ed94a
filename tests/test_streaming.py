import os

import pytest
from pyspark.sql import functions as F

from edumetry.operators import models, practice, tutoring
from edumetry.plans import experiments, sessions
from edumetry.plans.model_jobs import official_modeling_rows
from edumetry.sources.scans import scan_interactions, scan_questions
from edumetry.sources.tables import load
from edumetry.streaming import grading, mastery, scoring

from conftest import assert_frames_match


def _land(df, folder, name, parts, start=0, stop=None, key="seq"):
    """Write rows of ``df`` as separate arrival files, in a scrambled order."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(parts)))
    for i in list(range(parts))[start:stop]:
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        for f in os.listdir(f"{folder}/_tmp{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/_tmp{i}/{f}", f"{folder}/{name}-{i:03d}.parquet")


@pytest.mark.parametrize("snapshot_every", [2, 3, 50])
def test_mastery_stream_equals_batch_across_restart(spark, sf_dir, tmp_path, monkeypatch, snapshot_every):
    monkeypatch.setattr(mastery, "SNAPSHOT_EVERY", snapshot_every)
    raw = load(spark, sf_dir, "interactions")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(raw, landing, "interactions", 6, 0, 3)
    glob = f"{landing}/interactions-*.parquet"
    mastery.run_mastery(spark, glob, out, schema=raw.schema, max_files_per_trigger=1)
    _land(raw, landing, "interactions", 6, 3, 6)
    streamed = mastery.run_mastery(spark, glob, out, schema=raw.schema, max_files_per_trigger=1)
    batch = practice.skill_mastery(scan_interactions(raw)).toPandas()
    keys = ["student_id", "skill_id"]
    assert_frames_match(streamed.toPandas(), batch, keys=keys)
    # The last batch is written once more, as after a crash.
    mastery.write_states(spark.read.schema(raw.schema).parquet(f"{landing}/interactions-005.parquet"), 5, out)
    assert_frames_match(mastery.current_mastery(spark, out).toPandas(), batch, keys=keys)


def test_grading_stream_equals_batch_across_restart(spark, sf_dir, tmp_path):
    subs, bank = load(spark, sf_dir, "submissions"), load(spark, sf_dir, "questions")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(subs, landing, "submissions", 5, 0, 2)
    glob = f"{landing}/submissions-*.parquet"
    grading.run_grading(spark, glob, bank, out, schema=subs.schema, max_files_per_trigger=1)
    _land(subs, landing, "submissions", 5, 2, 5)
    turns = grading.run_grading(spark, glob, bank, out, schema=subs.schema, max_files_per_trigger=1)
    expected = tutoring.tutor_turns(subs, scan_questions(bank))
    assert_frames_match(turns.toPandas(), expected.select(*turns.columns).toPandas(), keys=["seq"])
    logged = spark.read.parquet(f"{out}/practice_log")
    assert logged.count() == tutoring.log_submissions(subs, scan_questions(bank)).count()
    assert logged.select("seq").distinct().count() == logged.count()


@pytest.mark.parametrize("name", ["model_decision_tree", "model_linear_svm"])
def test_scoring_stream_equals_batch_across_restart(spark, small_dir, tmp_path, name):
    table = official_modeling_rows(spark, small_dir)
    fitted = models.fit_model(spark, name, table.filter("split = 'train'"))
    model, knowledge, landing, out = (str(tmp_path / part) for part in ("model", "knowledge", "landing", "out"))
    fitted.pipeline.write().save(model)
    scoring.save_knowledge(*[load(spark, small_dir, t) for t in ("responses", "question_meta", "student_meta")], knowledge)
    answers, glob = load(spark, small_dir, "test_responses"), f"{landing}/answers-*.parquet"
    # Made-up newcomers: a student and questions that training has never seen.
    answers = answers.unionByName(spark.createDataFrame([(-1, -1, -1, 1), (-2, -1, -2, 0)], answers.schema))
    _land(answers, landing, "answers", 4, 0, 2, key="answer_id")
    early = scoring.run_scoring(spark, glob, model, knowledge, out, max_files_per_trigger=1).count()
    _land(answers, landing, "answers", 4, 2, 4, key="answer_id")
    scored = scoring.run_scoring(spark, glob, model, knowledge, out, max_files_per_trigger=1)
    assert 0 < early < scored.count() == answers.count()
    known = scored.filter("answer_id >= 0").toPandas()
    assert_frames_match(known, models.score(fitted, table.filter("split = 'test'")).toPandas(), keys=["answer_id"])
    assert set(known.has_probability) == {name != "model_linear_svm"}


def test_jobs_score_with_a_saved_model(spark, small_dir, tmp_path):
    streamed = sessions.stream_scoring(spark, small_dir, output_dir=str(tmp_path)).toPandas()
    batch = experiments.batch_predict_job(spark, small_dir, model_path=str(tmp_path / "model")).toPandas()
    assert_frames_match(streamed, batch, keys=["answer_id"])
    assert len(streamed) == load(spark, small_dir, "test_responses").count()
