"""Knowledge tracing against a plain step-by-step calculation and a search over a grid of chances."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from edumetry.operators.tracing import CHANCES, knowledge_tracing
from edumetry.plans import practice_jobs

SCHEMA = "student_id string, skill_id string, correct int, timestamp timestamp, seq long"


def step_by_step(results, start, learn, guess, slip):
    """ln(likelihood) of the results in order, and the chance that the skill is known after them."""
    known, total = start, 0.0
    for right in results:
        seen = known * (1 - slip if right else slip)
        chance = seen + (1 - known) * (guess if right else 1 - guess)
        total, known = total + np.log(chance), seen / chance
        known = known + (1 - known) * learn
    return total, known


def made_up_log():
    """Invented attempts at two skills, in mixed order: times may be equal or missing."""
    random.seed(3)
    rows, seq = [], itertools.count()
    for skill, (start, learn, guess, slip) in {"slow": (0.2, 0.1, 0.25, 0.1), "fast": (0.5, 0.4, 0.1, 0.05)}.items():
        for student in range(150):
            known = random.random() < start
            for attempt in range(random.randint(1, 12)):
                right = random.random() < (1 - slip if known else guess)
                time = None if attempt > 8 else f"2026-01-{attempt // 2 + 1:02d} 10:00:00"
                rows.append((f"s{student}", skill, int(right), time, next(seq)))
                known = known or random.random() < learn
    rows += [("always", "slow", 1, None, next(seq)) for _ in range(2000)] + [("never", "slow", 0, None, next(seq)) for _ in range(2000)]
    return rows


def test_chances_and_states(spark):
    rows = made_up_log()
    shuffled = random.sample(rows, len(rows)) + [("s0", "slow", None, None, 10**6)]
    log = spark.createDataFrame(shuffled, SCHEMA.replace("timestamp timestamp", "timestamp string")).withColumn("timestamp", F.to_timestamp("timestamp"))
    found = knowledge_tracing(log).collect()
    attempts = {}
    for student, skill, right, _, _ in rows:
        attempts.setdefault((student, skill), []).append(right)
    assert {(r.student_id, r.skill_id): r.attempts for r in found} == {key: len(results) for key, results in attempts.items()}
    for r in found:
        chances = [r[name] for name in CHANCES]
        known = step_by_step(attempts[r.student_id, r.skill_id], *chances)[1]
        assert r.p_known == pytest.approx(known, abs=1e-6)
        assert r.p_correct == pytest.approx(known * (1 - r.slip) + (1 - known) * r.guess, abs=1e-6)
        assert r.guess <= 0.5 and r.slip <= 0.5
    grid = np.array(list(itertools.product((0.01, 0.1, 0.3, 0.5, 0.7, 0.9), (0.001, 0.05, 0.1, 0.2, 0.4, 0.6), (0.001, 0.1, 0.2, 0.3, 0.5), (0.001, 0.05, 0.1, 0.2, 0.5)))).T
    for skill in ("slow", "fast"):
        sequences = [results for (_, s), results in attempts.items() if s == skill]
        own = next([r[name] for name in CHANCES] for r in found if r.skill_id == skill)
        reached = sum(step_by_step(results, *own)[0] for results in sequences)
        best = sum(step_by_step(results, *grid)[0] for results in sequences).max()
        assert reached > best - 0.001 * sum(map(len, sequences))


def test_no_attempts(spark):
    assert knowledge_tracing(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_practice_log(spark, small_dir):
    found = practice_jobs.knowledge_tracing(spark, small_dir).toPandas()
    mastery = practice_jobs.skill_mastery(spark, small_dir).toPandas()
    assert found.attempts.sum() == mastery.attempts.sum() and len(found) == len(mastery)
    assert found[["p_known", "p_correct"]].stack().between(0, 1).all()
