"""Text quality: weak labels from heuristics, reconciled by EM, that teach a hashed linear scorer."""

from __future__ import annotations

import operator
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.llm.words import parts, texts_of

BAD, GOOD, ABSTAIN = 0, 1, 2
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
#: For each labeller: the name, the least words for a vote, the range of good texts, the range outside which texts are bad.
LABELLERS = (
    ("symbols a character", 1, (0, 0.01), (0, 0.03)),
    ("capitals a letter", 5, (0, 0.15), (0, 0.4)),
    ("characters a word", 5, (3, 10), (2, 15)),
    ("distinct words a word, in runs of a hundred", 40, (0.55, 1), (0.4, 1)),
    ("words equal to the one before", 10, (0, 0.04), (0, 0.12)),
    ("sentence ends a word", 20, (0.01, 0.25), (0.002, 0.4)),
)
#: What closes a sentence: full stops, exclamation and question marks, also of Indic, Arabic, East Asian and other scripts.
SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", "\u0964", "\u0965", "\u061f", "\u06d4", "\u3002", "\uff01", "\uff1f", "\u0589", "\u1362", "\u104b", "\u2026"))
#: The most that a labeller objects to good texts.
FALSE_ALARMS = 0.002
#: Buckets of the scorer's features.
BUCKETS = 1 << 18


def distinct_share(words: list[bytes], run: int = 100) -> float:
    """Share of distinct words in a run of ``run`` words, on average over all such runs of the text.

    A text with fewer words is one run. A word counts in the runs that hold it
    but not its last occurrence before.
    """
    if not words:
        return 0.0
    run, last, before = min(run, len(words)), {}, []
    for at, word in enumerate(words):
        before.append(last.get(word, -1))
        last[word] = at
    at = np.arange(len(words))
    first, final = np.maximum(np.array(before) + 1, at - run + 1), np.minimum(at, len(words) - run)
    return float(np.maximum(final - first + 1, 0).sum() / (run * (len(words) - run + 1)))


def measures(text: bytes) -> tuple[int, list[float]]:
    """Number of words, and what each labeller looks at."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, letters = counts[65:91].sum(), counts[65:91].sum() + counts[97:123].sum()
    ends = sum(word.endswith(SENTENCE_ENDS) for word in words)
    characters, n = len(text) - counts[128:192].sum(), max(1, len(words))  # bytes 128 to 191 continue a character
    return len(words), [
        counts[list(SYMBOLS)].sum() / max(1, characters),
        capitals / max(1, letters),
        (characters - len(words)) / n,
        distinct_share(words),
        sum(map(operator.eq, words, words[1:])) / n,
        ends / n,
    ]


def votes(text: bytes) -> bytes:
    """One vote of each labeller: BAD, GOOD or ABSTAIN."""
    words, values = measures(text)
    return bytes(
        ABSTAIN if words < least else GOOD if good[0] <= value <= good[1] else ABSTAIN if fair[0] <= value <= fair[1] else BAD
        for value, (_, least, good, fair) in zip(values, LABELLERS, strict=True)
    )


def reconcile(patterns: dict[bytes, int], rounds: int = 200) -> dict[bytes, float]:
    """Chance that texts with each pattern of votes are good.

    Expectation-maximisation finds how common good texts are and how often each
    labeller objects to bad ones, as if labellers erred independently. Labellers only
    object far outside the usual range, so an objection to a good text counts as
    rare from the start and stays so. Abstentions, as on short texts, tell nothing.
    """
    if not patterns:
        return {}
    cast = np.array([list(p) for p in patterns])
    counts = np.array(list(patterns.values()), float)
    chosen = np.stack([cast == vote for vote in (BAD, GOOD)], axis=2).astype(float)
    prior, habits = 0.8, np.tile([[0.4, 0.6], [FALSE_ALARMS, 1 - FALSE_ALARMS]], (cast.shape[1], 1, 1))
    for _ in range(rounds):
        logs = np.einsum("plv,lcv->pc", chosen, np.log(habits)) + np.log([1 - prior, prior])
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        weights = np.column_stack([1 - good, good]) * counts[:, None]
        prior = np.clip(weights[:, 1].sum() / counts.sum(), 0.01, 0.99)
        habits = np.einsum("pc,plv->lcv", weights, chosen) + [[1, 1], [FALSE_ALARMS, 1]]
        habits /= habits.sum(axis=2, keepdims=True)
        habits[:, 1, BAD] = np.minimum(habits[:, 1, BAD], FALSE_ALARMS)
        habits[:, 1, GOOD] = 1 - habits[:, 1, BAD]
    return dict(zip(patterns, good.tolist(), strict=True))


class _Features(dict):
    """Buckets of a word and of its shape (letters, digits and marks, runs as one), in one number."""

    shape = bytes.maketrans(bytes(range(128, 256)), b"a" * 128)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        plain = next((word[: -len(end)] + b"." for end in SENTENCE_ENDS[3:] if word.endswith(end)), word)
        shape = re.sub(rb"[a-z]+", b"a", plain.translate(self.shape))
        shape = re.sub(rb"(.)\1+", rb"\1", re.sub(rb"[0-9]+", b"9", re.sub(rb"[A-Z]+", b"A", shape)))
        value = self[word] = xxhash.xxh32_intdigest(word.lower()) % BUCKETS << 32 | xxhash.xxh32_intdigest(shape, 1) % BUCKETS
        return value


FEATURES = _Features()


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text; words and shapes have length 1 each as vectors."""
    words = text.split()
    both = np.fromiter(map(FEATURES.__getitem__, words), np.int64, len(words))
    found = [np.unique(half, return_counts=True) for half in (both >> 32, both & 0xFFFFFFFF)]
    return np.concatenate([b for b, _ in found]), np.concatenate([c / np.sqrt((c.astype(float) ** 2).sum()) if len(c) else c.astype(float) for _, c in found])


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Logistic regression on soft labels by adaptive gradient steps; the last weight is the constant."""
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    buckets, values = np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows])
    owner = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    squares = np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        scores = np.bincount(owner, weights=weights[buckets] * values, minlength=len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-scores)) - labels) / len(rows)
        slope = np.append(np.bincount(buckets, weights=error[owner] * values, minlength=BUCKETS), error.sum()) + 1e-6 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 10_000) -> DataFrame:
    """A quality score from 0 to 1 for each text, and whether it reaches one half.

    Heuristic labellers vote on every text, and the counts of their vote patterns
    show how far each is to be trusted. The resulting labels train a linear scorer
    over hashed words and word shapes, on at most ``sample_rows`` rows chosen by a hash
    of id and text; it then scores every whole text. Needs no labelled data.

    Returns the id, ``quality`` and ``kept``. Null texts and texts without a word
    score 0.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def vote(batches):
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([votes(text) for text in texts_of(batch.column(0))], pa.binary())], names=["votes"])

    patterns = {bytes(row[0]): row[1] for row in source.select("text").mapInArrow(vote, "votes binary").groupBy("votes").count().collect()}
    chances = reconcile(patterns)

    def label(batches):
        for batch in parts(batches):
            rows = [(*features(text), chances[votes(text)]) for text in texts_of(batch.column(1))]
            columns = ([b.astype(np.int32).tobytes() for b, _, _ in rows], [v.astype(np.float32).tobytes() for _, v, _ in rows], [c for _, _, c in rows])
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["hash", "buckets", "values", "label"])

    share = min(1.0, sample_rows / max(1, sum(patterns.values())))
    hashed = source.select(F.xxhash64(F.lit(1), "id", "text").alias("hash"), "text")
    chosen = hashed.where(F.pmod("hash", F.lit(1_000_000)) < round(share * 1_000_000))
    labelled = chosen.mapInArrow(label, "hash long, buckets binary, values binary, label double")
    sample = labelled.orderBy("hash").limit(sample_rows).toArrow()
    rows = [(np.frombuffer(b.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32)) for b, v in zip(sample["buckets"], sample["values"], strict=True)]
    weights = fit_scorer(rows, sample["label"].to_numpy()).astype(np.float32)

    def score(batches):
        for batch in parts(batches):
            found = []
            for text in texts_of(batch.column(1)):
                buckets, values = features(text)
                found.append(1 / (1 + np.exp(-float(weights[buckets] @ values + weights[-1]))) if len(buckets) else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["id", "quality"])

    scored = source.mapInArrow(score, "id long, quality double")
    return scored.select(F.col("id").alias(id_col), "quality", (F.col("quality") >= 0.5).alias("kept"))
