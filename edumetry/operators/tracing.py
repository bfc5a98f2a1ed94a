"""Knowledge tracing: has a student learned a skill, judged by the order of right and wrong attempts?

Each skill has four chances. ``start``: it is known before the first attempt. ``learn``: an
attempt makes an unknown skill known. ``guess``: an attempt is right though the skill is
unknown. ``slip``: it is wrong though the skill is known. Known skills stay known, so all that
is hidden in a sequence of attempts is the attempt that taught the skill, if any. The chance
of each possibility follows from the right and wrong attempts up to it, without a recursion.

Expectation-maximisation finds the chances that fit all students best, from several first
guesses. Students with the same results in the same order count as one pattern.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.functions.running import NULL_TIME_BLOCK, hour_block
from edumetry.session import checkpoint_root

CHANCES = ("start", "learn", "guess", "slip")
#: First guesses: skills that are mostly new or mostly known, learned slowly or fast, with clear or noisy results.
GUESSES = np.array([[0.2, 0.05, 0.2, 0.1], [0.7, 0.05, 0.3, 0.2], [0.3, 0.3, 0.1, 0.05], [0.5, 0.02, 0.45, 0.05], [0.4, 0.15, 0.4, 0.4]])
#: Keeps logarithms finite.
LEAST = 1e-7
#: Attempts that a task looks at together.
TOGETHER = 500_000


class Sequences:
    """Right and wrong attempts of many sequences, given as texts of 1 and 0, none of them empty."""

    def __init__(self, results: list[str]):
        right = np.frombuffer("".join(results).encode(), np.uint8) == ord("1")
        lengths = np.array([len(r) for r in results])
        self.starts = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(results)), lengths)
        total = np.cumsum(right)
        self.rights = total - (total - right)[self.starts][self.owner]
        self.attempts = np.arange(len(right)) - self.starts[self.owner] + 1
        last = self.starts + lengths - 1
        self.all, self.all_right = lengths, self.rights[last]

    def explain(self, chances: np.ndarray) -> dict[str, np.ndarray]:
        """What each sequence says under its row of ``chances``.

        ``likelihood`` is ln(chance of the results); ``known`` and ``never`` are the chances that the
        skill was known from the start or is still unknown; ``learned`` is that of the rest.
        ``unknown_right`` and ``unknown_wrong`` are expected attempts made without knowing it.
        """
        start, learn, guess, slip = np.clip(chances, LEAST, 1 - LEAST).T
        right, wrong = np.log(guess / (1 - slip)), np.log((1 - guess) / slip)

        def unknown(attempts, rights, at):
            return np.log1p(-start)[at] + attempts * np.log1p(-learn)[at] + rights * right[at] + (attempts - rights) * wrong[at]

        taught = unknown(self.attempts, self.rights, self.owner) + (np.log(learn) - np.log1p(-learn))[self.owner]
        never, known = unknown(self.all, self.all_right, slice(None)), np.log(start)
        most = np.maximum(np.maximum.reduceat(taught, self.starts), np.maximum(never, known))
        taught, never, known = np.exp(taught - most[self.owner]), np.exp(never - most), np.exp(known - most)
        learned = np.add.reduceat(taught, self.starts)
        total = learned + never + known
        all_wrong = self.all - self.all_right
        return {
            "likelihood": most + np.log(total) + self.all_right * np.log1p(-slip) + all_wrong * np.log(slip),
            "known": known / total,
            "learned": learned / total,
            "never": never / total,
            "unknown_right": (np.add.reduceat(taught * self.rights, self.starts) + never * self.all_right) / total,
            "unknown_wrong": (np.add.reduceat(taught * (self.attempts - self.rights), self.starts) + never * all_wrong) / total,
        }


def _in_parts(batches):
    """The rows of ``batches`` in parts of about ``TOGETHER`` attempts."""
    for batch in batches:
        part = batch["results"].str.len().cumsum() // TOGETHER
        yield from (rows for _, rows in batch.groupby(part.to_numpy()))


def results_in_order(log: DataFrame) -> DataFrame:
    """Each student's results in each skill as a text of 1 and 0, by time (missing ones last), then ``seq``.

    Attempts are put in order by the hour first, and the hours after that.
    """

    def joined(order: list[Column], text: Column) -> Column:
        steps = F.array_sort(F.collect_list(F.struct(*order, text.alias("text"))))
        return F.array_join(F.transform(steps, lambda step: step["text"]), "").alias("results")

    keys = ["student_id", "skill_id"]
    time = F.coalesce(F.unix_micros("timestamp"), F.lit(NULL_TIME_BLOCK)).alias("time")
    hours = log.where("correct is not null").groupBy(*keys, hour_block(F.col("timestamp")).alias("hour")).agg(joined([time, F.col("seq")], F.col("correct").cast("string")))
    return hours.groupBy(*keys).agg(joined([F.col("hour")], F.col("results")))


def fit_chances(patterns: DataFrame, tolerance: float = 1e-5, most_passes: int = 500) -> dict[str | None, np.ndarray]:
    """The four chances of every skill from ``skill_id``, ``results`` and ``students`` (how many have them).

    Each pass over the patterns improves all first guesses that still gain more than
    ``tolerance`` in ln(likelihood) an attempt. The driver sees one row for each skill and guess.
    """
    sums = ["likelihood", "known", "learned", "unknown_right", "unknown_wrong", "students", "rights", "attempts"]
    skills = [row[0] for row in patterns.select("skill_id").distinct().collect()]
    active = {(skill, guess): GUESSES[guess] for skill in skills for guess in range(len(GUESSES))}
    reached, best = {}, {}
    for _ in range(most_passes):
        if not active:
            break

        def expect(batches, active=active):
            for rows in _in_parts(batches):
                sequences, skill = Sequences(rows["results"].tolist()), rows["skill_id"].tolist()
                students = rows["students"].to_numpy()
                for guess in range(len(GUESSES)):
                    there = np.array([(s, guess) in active for s in skill])
                    if there.any():
                        found = sequences.explain(np.array([active.get((s, guess), GUESSES[guess]) for s in skill]))
                        found |= {"students": np.ones(len(rows)), "rights": sequences.all_right, "attempts": sequences.all}
                        frame = pd.DataFrame({name: found[name] * students for name in sums}).assign(skill_id=skill)[there]
                        yield frame.groupby("skill_id", dropna=False, as_index=False).sum().assign(guess=guess)[["skill_id", "guess", *sums]]

        schema = "skill_id string, guess int, " + ", ".join(f"{name} double" for name in sums)
        totals = patterns.mapInPandas(expect, schema).groupBy("skill_id", "guess").agg(*[F.sum(name).alias(name) for name in sums]).collect()
        following = {}
        for t in totals:
            key, value = (t.skill_id, t.guess), t.likelihood / t.attempts
            if t.skill_id not in best or value > best[t.skill_id][0]:
                best[t.skill_id] = value, active[key]
            if value - reached.get(key, -np.inf) > tolerance:
                unknown = t.unknown_right + t.unknown_wrong
                slips = t.attempts - t.rights - t.unknown_wrong
                guess, slip = t.unknown_right / max(unknown, LEAST), slips / max(t.attempts - unknown, LEAST)
                following[key] = np.array([t.known / t.students, t.learned / max(unknown, LEAST), min(guess, 0.5), min(slip, 0.5)]).clip(LEAST, 1 - LEAST)
            reached[key] = value
        active = following
    return {skill: chances for skill, (_, chances) in best.items()}


def knowledge_tracing(log: DataFrame) -> DataFrame:
    """Whether each student knows each practised skill by now, and how likely the next attempt is right.

    Returns ``student_id``, ``skill_id``, ``attempts``, the skill's four chances, ``p_known`` (after
    learning from the last attempt) and ``p_correct``. Repeated rows count; rows without a
    result do not. A student's attempts at one skill meet in one task, as one byte each.
    """
    checkpoint_root(log.sparkSession)
    sequences = results_in_order(log).checkpoint()
    fitted = fit_chances(sequences.groupBy("skill_id", "results").agg(F.count("*").alias("students")).checkpoint())

    def judge(batches):
        for rows in _in_parts(batches):
            chances = np.array([fitted[skill] for skill in rows["skill_id"]])
            found = Sequences(rows["results"].tolist())
            known, (_, _, guess, slip) = 1 - found.explain(chances)["never"], chances.T
            out = rows[["student_id", "skill_id"]].assign(attempts=found.all, **dict(zip(CHANCES, chances.T, strict=True)))
            yield out.assign(p_known=known, p_correct=known * (1 - slip) + (1 - known) * guess)

    numbers = ", ".join(f"{name} double" for name in (*CHANCES, "p_known", "p_correct"))
    return sequences.mapInPandas(judge, f"student_id string, skill_id string, attempts long, {numbers}")
