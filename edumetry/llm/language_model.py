"""A bigram language model with deleted interpolation, fitted on and applied to whole corpora."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.llm.slices import pack, pack_sorted, slice_runs, unpack, unpack_sorted
from edumetry.llm.storage import saved
from edumetry.llm.words import HASHES, mixed, parts, texts_of

START, END = np.uint64(0x535441525400), np.uint64(0x454E4400)
#: Tokens of one block, and about the distinct n-grams that one task adds up.
BLOCK_TOKENS, SLICE_TOKENS = 1_500_000, 2_000_000
#: Buckets of context counts are powers of two; ratios are kept to a sixteenth of a doubling.
BUCKETS, STEP, RANGE = 40, 16, 1024
COUNTS = "order int, slice int, counts binary"


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of 48 bits; empty low bytes make them shorter to send."""
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words) & ~np.uint64(0xFFFF)


def _blocks(batches):
    """Gathers documents into rows of word numbers, with the block's own dictionary of word hashes."""

    def row(ids, learns, lengths, tokens):
        words, numbers, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        values = ([ids], [learns], [lengths], [pack(words[order])], [pack(rank[numbers])])
        kinds = (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=["ids", "learns", "lengths", "words", "tokens"])

    ids, learns, lengths, tokens, size = [], [], [], [], 0
    for batch in parts(batches):
        for id_, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2)), strict=True):
            tokens.append(np.append(HASHES.of(text.lower().split()) & ~np.uint64(0xFF), END))
            ids.append(id_)
            learns.append(bool(learn))
            lengths.append(len(tokens[-1]))
            size += len(tokens[-1])
            if size >= BLOCK_TOKENS:
                yield row(ids, learns, lengths, tokens)
                ids, learns, lengths, tokens, size = [], [], [], [], 0
    if ids:
        yield row(ids, learns, lengths, tokens)


class _Block:
    """Tokens of one block, and its distinct words and word pairs in hash order."""

    def __init__(self, learns, lengths, words: bytes, tokens: bytes):
        self.lengths = np.array(lengths, np.int64)
        self.document = np.repeat(np.arange(len(lengths)), self.lengths)
        self.learns = np.array(learns, bool)[self.document]
        words = unpack(words, np.uint64)
        order = np.argsort(words)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        hashes = words[numbers := unpack(tokens, np.uint32)]
        self.first = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        before = np.concatenate(([START], hashes[:-1]))
        before[self.first] = START
        pairs, pair = np.unique(_pairs(before, hashes), return_inverse=True)
        self.keys, self.of_token = (words[order], pairs), (place[numbers], pair)

    def learned(self, order: int) -> np.ndarray:
        return np.bincount(self.of_token[order][self.learns], minlength=len(self.keys[order])).astype(np.uint32)

    def own(self, order: int) -> np.ndarray:
        """How often each token's word (or pair) stands in the token's own document."""
        keys = self.document * len(self.keys[order]) + self.of_token[order]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[which]

    def contexts(self, counts: np.ndarray, starts: int) -> np.ndarray:
        return _before(counts, self.first, starts)


def _before(counts: np.ndarray, first: np.ndarray, starts: int) -> np.ndarray:
    """The value of the token before each one; ``starts`` where a document begins."""
    out = np.concatenate(([0], counts[:-1]))
    out[first] = starts
    return out


def _ask(slices: int):
    def of(batches):
        for batch in batches:
            for block, *content in zip(*[c for c in batch.columns], strict=True):
                own = _Block(*[c.as_py() for c in content])
                for order in (0, 1):
                    keys, counts = own.keys[order], own.learned(order)
                    rows = [(block.as_py(), order, k, pack_sorted(keys[a:b]), pack(counts[a:b])) for k, a, b in slice_runs(keys, slices)]
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["block", "order", "slice", "keys", "counts"])

    return of


def _add_up(asked: pa.Table) -> pa.Table:
    """Corpus counts for each block's keys, and on the first row how many keys the corpus has."""
    keys = [unpack_sorted(x) for x in asked["keys"].to_pylist()]
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpack(x, np.uint32) for x in asked["counts"].to_pylist()])
    totals = np.bincount(which, weights=counts, minlength=len(found)).astype(np.int64)
    answers = np.split(totals[which], np.cumsum([len(k) for k in keys])[:-1])
    distinct = [int((totals > 0).sum())] + [0] * (len(keys) - 1)
    return pa.table({"block": asked["block"], "order": asked["order"], "slice": asked["slice"], "counts": pa.array(map(pack, answers), pa.binary()), "known": pa.array(distinct, pa.int64())})


def _counts(own: _Block, answers) -> list[np.ndarray]:
    """Corpus counts of each token's word and pair."""
    found = [[], []]
    for answer in sorted(answers, key=lambda a: (a["order"], a["slice"])):
        found[answer["order"]].append(unpack(answer["counts"], np.int64))
    return [np.concatenate(found[order])[own.of_token[order]] for order in (0, 1)]


@dataclass(frozen=True)
class Interpolation:
    """What the model holds besides its counts."""

    tokens: int
    vocabulary: int
    documents: int
    unseen: float
    weights: np.ndarray


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(contexts, 1)).astype(np.int64), BUCKETS - 1)


def _count_tokens(tokens: int, documents: int):
    """Corpus counts of each token's word and pair, with a histogram for fitting the weights.

    The histogram has the pair estimate over the word estimate, with each training
    document's own counts deleted, by bucket of the context's count. Entry 0 is for
    pairs, and the last for words, that no other document has.
    """

    def of(batches):
        for batch in batches:
            for ids, known, *content, answers in zip(*batch.columns, strict=True):
                own = _Block(*[c.as_py() for c in content])
                word, pair = _counts(own, answers.as_py())
                others, together = word - own.own(0), pair - own.own(1)
                context = own.contexts(others, documents - 1)
                rest = np.maximum(1, tokens - own.lengths[own.document])
                with np.errstate(divide="ignore", invalid="ignore"):
                    ratio = np.log2(together / context) - np.log2(others / rest)
                place = np.clip(np.nan_to_num(ratio * STEP, nan=0, posinf=0, neginf=0) + RANGE, 1, 2 * RANGE).astype(np.int64)
                place[together <= 0] = 0
                place[others <= 0] = 2 * RANGE + 1
                use = own.learns & ((context > 0) | (others <= 0))
                places, counts = np.unique((_bucket(context) * (2 * RANGE + 2) + place)[use], return_counts=True)
                values = (ids.as_py(), own.lengths, known.as_py(), pack(word), pack(pair), places, counts)
                kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=["ids", "lengths", "known", "words", "pairs", "places", "held_out"])

    return of


def fit_weights(table: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of unseen words, and each bucket's weight of the pair estimate, by expectation-maximisation."""
    total = table.sum()
    unseen = min(0.5, max(table[:, -1].sum(), 1) / max(total, 2))
    ratios = np.concatenate(([0.0], 2.0 ** ((np.arange(1, 2 * RANGE + 1) - RANGE + 0.5) / STEP))) / (1 - unseen)
    counts = np.column_stack([table[:, 0], table[:, 1:-1]])
    seen = np.maximum(counts.sum(axis=1), 1)
    weights = np.full(len(table), 0.5)
    for _ in range(rounds):
        share = weights[:, None] * ratios
        weights = (counts * share / (share + 1 - weights[:, None])).sum(axis=1) / seen
        weights = np.clip(weights, 1e-6, 1 - 1e-6)
    return float(unseen), np.where(counts.sum(axis=1) > 0, weights, 0.5)


def _score(model: Interpolation):
    def of(batches):
        for batch in batches:
            for ids, lengths, words, pairs in zip(*batch.columns, strict=True):
                lengths = np.array(lengths.as_py(), np.int64)
                document, first = np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths) - lengths
                word, pair = (unpack(counts.as_py(), np.int64) for counts in (words, pairs))
                context = _before(word, first, model.documents)
                simple = np.where(word > 0, (1 - model.unseen) * word / max(1, model.tokens), model.unseen)
                weight = np.where(context > 0, model.weights[_bucket(context)], 0)
                chance = weight * pair / np.maximum(context, 1) + (1 - weight) * simple
                base = np.log10((word + 1) / (model.tokens + model.vocabulary + 1))
                known, base, score = (np.bincount(document, weights=x, minlength=len(lengths)) for x in (word > 0, base, np.log10(chance)))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.cast(pa.int64()), pa.array(lengths), pa.array(known.astype(np.int64)), pa.array(np.full(len(lengths), model.tokens)), pa.array(base), pa.array(score)],
                    names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return of


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a bigram model learned from the rows where ``learns`` holds.

    Words have A-Z in lower case, and each text closes with an end token. The
    maximum-likelihood estimate of a pair is mixed with that of the word, with one
    weight for each bucket of the context's count. Expectation-maximisation finds the
    weights on every training document with its own counts deleted. The share of
    words that no other document has becomes the chance of an unseen word.

    Counts stay distributed: blocks of documents send their distinct words and pairs
    to slices of the hash space and get back corpus counts. Only the histogram of
    ratios and the totals reach the driver.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram estimate) and ``score``. Null
    texts are empty and have the end token only; a null in ``learns`` is false.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text_col).cast("binary").alias("text"))
    content = "ids array<long>, learns array<boolean>, lengths array<long>, words binary, tokens binary"
    blocks = saved(source.mapInArrow(_blocks, content).withColumn("block", F.monotonically_increasing_id()), "token-blocks")
    lengths = F.arrays_zip("lengths", "learns")
    sizes = blocks.select(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x).alias("all"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda s, x: s + F.when(x["learns"], x["lengths"]).otherwise(0)).alias("tokens"),
        F.size(F.filter("learns", lambda x: x)).alias("documents"),
    )
    everything, tokens, documents = [x or 0 for x in sizes.agg(F.sum("all"), F.sum("tokens"), F.sum("documents")).first()]

    slices = max(1, math.ceil(everything / SLICE_TOKENS))
    asked = blocks.select("block", "learns", "lengths", "words", "tokens").mapInArrow(_ask(slices), "block long, order int, slice int, keys binary, counts binary")
    answers = asked.groupBy("order", "slice").applyInArrow(_add_up, f"block long, {COUNTS}, known long")
    answers = answers.groupBy("block").agg(
        F.collect_list(F.struct("order", "slice", "counts")).alias("answers"), F.sum(F.when(F.col("order") == 0, F.col("known"))).alias("known")
    )
    joined = blocks.join(answers, "block").select("ids", "known", "learns", "lengths", "words", "tokens", "answers")
    kept = "ids array<long>, lengths array<long>, known long, words binary, pairs binary, places array<long>, held_out array<long>"
    counted = saved(joined.mapInArrow(_count_tokens(tokens, documents), kept), "counted-tokens")
    vocabulary = counted.agg(F.sum("known")).first()[0] or 0
    found = counted.select(F.explode(F.arrays_zip("places", "held_out")).alias("x")).groupBy("x.places").agg(F.sum("x.held_out"))
    table = np.zeros(BUCKETS * (2 * RANGE + 2))
    for place, count in found.collect():
        table[place] = count
    unseen, weights = fit_weights(table.reshape(BUCKETS, -1))
    model = Interpolation(tokens, vocabulary, documents, unseen, weights)
    scored = counted.select("ids", "lengths", "words", "pairs").mapInArrow(
        _score(model), "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)
