"""Ratings against a dense Newton solver, and their balance over the whole log."""

import numpy as np
import pytest

from edumetry.operators.ratings import ability_difficulty
from edumetry.plans import assessment_jobs
from edumetry.sources.tables import load

SCHEMA = "user_id long, question_id long, is_correct int"


def dense_ratings(rows):
    """All ln(rating) at once, from the full matrix of second derivatives."""
    students, questions = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(students) + len(questions)))
    for k, (student, question, _) in enumerate(rows):
        design[k, students.index(student)] = 1
        design[k, len(students) + questions.index(question)] = -1
    right, logs = np.array([r[2] for r in rows]), np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ logs))
        curvature = design.T @ (design * (chance * (1 - chance))[:, None]) + np.eye(len(logs))
        logs += np.linalg.solve(curvature, design.T @ (right - chance) - logs)
    names = [("student", s) for s in students] + [("question", q) for q in questions]
    return dict(zip(names, np.exp(logs), strict=True))


def test_ratings_equal_a_dense_solution(spark):
    """Made-up answers: repeats, a student who is always right, two who share no question with others, and missing values."""
    rng = np.random.default_rng(4)
    rows = [(int(s), int(q), int(rng.random() < 1 / (1 + np.exp(q - s / 3)))) for s in range(12) for q in rng.choice(6, 4)]
    rows += [(50, q, 1) for q in range(6)] * 20 + [(60, 60, 0), (61, 60, 0), (61, 60, 1)] + [(3, 2, 1)] * 300
    odd = [(None, 1, 1), (1, None, 0), (1, 1, None)]
    found = ability_difficulty(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    expected = dense_ratings(rows)
    assert {(r.kind, r.id) for r in found} == set(expected)
    for r in found:
        assert r.rating == pytest.approx(expected[r.kind, r.id], rel=0.01)
        own = [row for row in rows if row[r.kind == "question"] == r.id]
        assert (r.answers, r.correct) == (len(own), sum(row[2] for row in own))


def test_no_answers(spark):
    assert ability_difficulty(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_log_is_in_balance(spark, small_dir):
    ratings = assessment_jobs.ability_difficulty(spark, small_dir).toPandas()
    answers = load(spark, small_dir, "responses").toPandas()
    logs = ratings.assign(log=np.log(ratings.rating)).set_index(["kind", "id"]).log
    gap = answers.is_correct - 1 / (1 + np.exp(logs["question"].loc[answers.question_id].values - logs["student"].loc[answers.user_id].values))
    assert (gap.groupby(answers.user_id).sum() - logs["student"]).abs().max() < 0.01
    assert (gap.groupby(answers.question_id).sum() + logs["question"]).abs().max() < 0.01
