"""Joint ratings of student ability and question difficulty from an answer log.

A student of ability a answers a question of difficulty d correctly with chance
a / (a + d). The ratings minimise the log loss of all answers plus half the square of
every ln(rating), so they exist and stay finite also where every answer is right.

In ln(rating) this is a convex problem with one unknown for each student and question.
Students and questions take damped Newton steps in turn, each a single grouped sum over
the counted answers. Adding one number to all ln(rating) changes no chance, only the
squares, and the best such number is known at once; without it, that direction would
take hundreds of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("student", "question")
#: No ln(rating) moves further in one step, which keeps steps from overshooting where chances are near 0 or 1.
LONGEST_STEP = 1.5


def _chance(ability: Column, difficulty: Column) -> Column:
    return 1 / (1 + F.exp(difficulty - ability))


def _totals(answers: DataFrame, side: str) -> DataFrame:
    """Answers of each student or question, and the logit of its smoothed accuracy as a first guess."""
    sign = 1 if side == "student" else -1
    totals = answers.groupBy(F.col(side).alias("id")).agg(F.sum("answers").alias("answers"), F.sum("correct").alias("correct"))
    start = sign * F.ln((F.col("correct") + 1) / (F.col("answers") - F.col("correct") + 1))
    return totals.withColumn("log_rating", start if side == "student" else F.lit(0.0))


def _stepped(answers: DataFrame, ratings: dict[str, DataFrame], side: str, shift: float) -> DataFrame:
    """The ratings of one side after a Newton step, and how far each was from balance before it.

    In balance, the expected number of correct answers and ln(rating), added for a student
    and subtracted for a question, make up the recorded number.
    """
    sign = 1 if side == "student" else -1
    sides = {s: ratings[s].select(F.col("id").alias(s), F.col("log_rating").alias(f"{s}_log")) for s in SIDES}
    chance = _chance(F.col("student_log"), F.col("question_log"))
    rows = answers.join(sides["question"], "question").join(sides["student"], "student")
    expected = rows.groupBy(F.col(side).alias("id")).agg(
        F.sum(F.col("answers") * chance).alias("expected"), F.sum(F.col("answers") * chance * (1 - chance)).alias("slope")
    )
    gap = sign * (F.col("correct") - F.col("expected")) - F.col("log_rating") - shift
    step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), gap / (F.col("slope") + 1)))
    return ratings[side].drop("gap").join(expected, "id").select("id", "answers", "correct", (F.col("log_rating") + step).alias("log_rating"), F.abs(gap).alias("gap"))


def ability_difficulty(responses: DataFrame, tolerance: float = 0.005, most_passes: int = 400) -> DataFrame:
    """Rates all students and questions together: ``kind``, ``id``, ``answers``, ``correct``, ``rating``.

    Every row counts, repeats included; rows without a student, question or result are left
    out. Passes go on until no student or question is further than ``tolerance`` from
    balance. No ln(rating) is then further than that from its best value, as each one's own
    square outweighs what the others pass on. Raises ``RuntimeError`` if ``most_passes`` do
    not suffice.
    """
    known = responses.select(F.col("user_id").alias("student"), F.col("question_id").alias("question"), "is_correct").dropna()
    answers = known.groupBy("student", "question").agg(F.count("*").alias("answers"), F.sum(F.col("is_correct").cast("long")).alias("correct")).checkpoint()
    ratings = {side: _totals(answers, side).checkpoint() for side in SIDES}
    sums = {side: ratings[side].agg(F.coalesce(F.sum("log_rating"), F.lit(0.0)), F.count("*")).first() for side in SIDES}
    balanced, shift = 0, 0.0
    for turn in range(most_passes):
        if balanced == 2 or not sums["student"][1]:
            break
        side = SIDES[(turn + 1) % 2]
        stepped = _stepped(answers, ratings, side, shift).checkpoint()
        total, count, gap = stepped.agg(F.sum("log_rating"), F.count("*"), F.max("gap")).first()
        if gap <= tolerance:  # left as it is, so that the other side is judged by the same ratings
            balanced += 1
            continue
        balanced, ratings[side], sums[side] = 0, stepped, (total, count)
        shift = -sum(total for total, _ in sums.values()) / sum(count for _, count in sums.values())
    else:
        raise RuntimeError(f"ratings are not in balance after {most_passes} passes")
    return ratings["student"].select(F.lit("student").alias("kind"), "id", "answers", "correct", F.exp(F.col("log_rating") + shift).alias("rating")).unionByName(
        ratings["question"].select(F.lit("question").alias("kind"), "id", "answers", "correct", F.exp(F.col("log_rating") + shift).alias("rating"))
    )
