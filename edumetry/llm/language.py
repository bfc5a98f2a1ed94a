"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumetry.llm.words import parts, texts_of

UNKNOWN = "und"
#: N-grams of a profile, and of a document, in order of frequency.
PROFILE, TOP = 1000, 300
SPACE, BITS = 32, np.int64(21)


@cache
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngrams(text: bytes) -> np.ndarray:
    """Runs of one to three letters, word ends included as a space, as packed code points."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = np.concatenate(([SPACE], _letters()[codes], [SPACE]))
    letters = letters[np.append(True, (letters[1:] != SPACE) | (letters[:-1] != SPACE))]
    pairs = letters[:-1] << BITS | letters[1:]
    triples = pairs[:-1] << BITS | letters[2:]
    return np.concatenate((letters[letters != SPACE], pairs, triples[letters[1:-1] != SPACE]))


def most_frequent(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` most frequent values in order; equally frequent ones by value."""
    values, counts = np.unique(found, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:top]]


def _count(batches):
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
            found.setdefault(language, []).append(ngrams(text))
            if len(found[language]) >= 200:
                yield _counted(language, found.pop(language))
        for language, rows in found.items():
            yield _counted(language, rows)


def _counted(language: str, rows: list[np.ndarray]) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(rows), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values), pa.array(counts, pa.int64())], names=["language", "ngram", "count"])


def language_profiles(docs: DataFrame, language_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """The most frequent n-grams of each language over all its rows, most frequent first.

    Rows without a language are left out. The result has PROFILE numbers for each
    language at most.
    """
    labelled = docs.where(F.col(language_col).isNotNull()).select(language_col, F.col(text_col).cast("binary"))
    counts = labelled.mapInArrow(_count, "language string, ngram long, count long").groupBy("language", "ngram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "ngram"))
    profiles: dict[str, list[int]] = {}
    for language, ngram, _ in counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).select("language", "ngram", "rank").orderBy("language", "rank").collect():
        profiles.setdefault(language, []).append(ngram)
    return profiles


def _predict(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.zeros(1, np.int64)]))
    ranks = np.full((len(names), len(known) + 1), PROFILE, np.int64)
    for row, name in zip(ranks, names, strict=True):
        row[np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def of(batches):
        for batch in parts(batches):
            languages, scores = [], []
            for text in texts_of(batch.column(1)):
                top = most_frequent(ngrams(text), TOP)
                if not len(top) or not names:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                place = np.searchsorted(known, top)
                place[(place == len(known)) | (known[np.minimum(place, len(known) - 1)] != top)] = len(known)
                theirs = ranks[:, place]
                distances = np.where(theirs < PROFILE, np.abs(theirs - np.arange(len(top))), PROFILE).mean(axis=1)
                best = int(distances.argmin())
                languages.append(names[best])
                scores.append(1 - float(distances[best]) / PROFILE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["id", "language", "score"])

    return of


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language whose profile orders its n-grams most like each text's most frequent ones.

    A text's distance from a profile is how far its n-grams are out of place there,
    or PROFILE if they are missing, on average. Returns the id, ``lang_pred`` and
    ``score`` (1 for the same order, 0 if nothing is shared). A null text, or one
    without a letter, is ``und`` with score 0, as is every text if there are no
    profiles. Of equally near languages the first by name wins.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = source.mapInArrow(_predict(profiles), "id long, language string, score double")
    return found.select(F.col("id").alias(id_col), F.col("language").alias("lang_pred"), "score")
