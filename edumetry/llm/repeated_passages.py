"""Removal of passages that already occur earlier in the corpus."""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.llm.slices import pack, pack_sorted, slice_runs, unpack, unpack_sorted
from edumetry.llm.storage import saved
from edumetry.llm.words import HASHES, parts, texts_of, windows

#: Rows of the count-min sketch, cells that one task merges at once, and the largest width of a row.
DEPTH, SLICE_CELLS, MOST_CELLS = 2, 1 << 22, 1 << 28
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Texts of one block, in bytes, and about the windows that one task compares.
BLOCK_BYTES, SLICE_WINDOWS = 1_000_000, 2_000_000


def _blocks(batches):
    """Gathers documents, ordered by id, into rows of bounded size."""

    def row(ids, texts, words):
        order = sorted(range(len(ids)), key=lambda k: (ids[k] is not None, ids[k] or 0))
        return pa.RecordBatch.from_arrays(
            [pa.array([[ids[k] for k in order]], pa.list_(pa.int64())), pa.array([[texts[k] for k in order]], pa.list_(pa.binary())), pa.array([words], pa.int64())],
            names=["ids", "texts", "words"],
        )

    ids, texts, size, words = [], [], 0, 0
    for batch in parts(batches, 500):
        for id_, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
            ids.append(id_)
            texts.append(text)
            size += len(text) + 64
            words += len(text.split())
            if size >= BLOCK_BYTES:
                yield row(ids, texts, words)
                ids, texts, size, words = [], [], 0, 0
    if ids:
        yield row(ids, texts, words)


def _sliding(choose, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``size`` values from a start on, within the array."""
    out = values.copy()
    for k in range(1, size):
        choose(out[:-k], values[k:], out=out[:-k])
    return out


class _Block:
    """Words and windows of the documents of one block."""

    def __init__(self, texts: list[bytes], length: int):
        self.words = [text.split() for text in texts]
        self.ends = np.cumsum([len(w) for w in self.words])
        hashes = np.concatenate([HASHES.of(w) for w in self.words] + [np.zeros(length, np.uint64)])
        last = np.repeat(self.ends, [len(w) for w in self.words]) - length
        self.starts = np.flatnonzero(np.arange(len(last)) <= last)
        self.part = length // 2
        parts = windows(hashes, self.part)
        least = _sliding(np.minimum, parts, length - self.part + 1)
        self.anchors = least[self.starts]
        self._parts, self._least, self._span, self._hashes, self._length = parts, least, length - self.part + 1, hashes, length

    def anchor_places(self) -> np.ndarray:
        """Hashes of the half-length runs that are the least of some window, one for each place."""
        covering = np.zeros_like(self._parts)
        covering[self.starts] = self.anchors
        most = _sliding(np.maximum, covering[::-1], self._span)[::-1]
        return self._parts[(most == self._parts) & (most > 0)]

    def repeated(self, sketch: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that the sketch takes for repeated."""
        bits = np.ones(len(self.starts), bool)
        for factor, row in zip(FACTORS, sketch, strict=True):
            cells = _cells(self.anchors, factor, len(row) * 8)
            bits &= (row[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
        starts = self.starts[bits]
        total = np.zeros(len(starts), np.uint64)
        for k in range(self._length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self._hashes[starts + k]
        return starts, windows(total, 1)


def _cells(keys: np.ndarray, factor: np.uint64, width: int) -> np.ndarray:
    return (keys * factor) >> np.uint64(64 - int(math.log2(width)))


def _partition_sketches(length: int, width: int):
    """For each row and slice of the sketch, the cells that a block touches; the lowest bit tells a repeat."""

    def of(batches):
        for batch in batches:
            for texts in batch.column(0):
                places, rows = _Block(texts.as_py(), length).anchor_places(), []
                for depth, factor in enumerate(FACTORS):
                    cells, counts = np.unique(_cells(places, factor, width), return_counts=True)
                    cuts = np.searchsorted(cells, np.arange(0, width + SLICE_CELLS, SLICE_CELLS, dtype=np.uint64))
                    marked = ((cells % np.uint64(SLICE_CELLS)) << np.uint64(1) | (counts > 1)).astype(np.uint32)
                    rows += [(depth, k, pack(marked[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                depths, slices, cells = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(depths, pa.int32()), pa.array(slices, pa.int32()), pa.array(cells, pa.binary())], names=["depth", "slice", "cells"])

    return of


def _merge_sketches(batches):
    """Adds up the sketches of all blocks; keeps one bit for each cell, set if it counts two or more."""
    counts: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for depth, part, cells in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            marked = unpack(cells, np.uint32)
            table = counts.setdefault((depth, part), np.zeros(SLICE_CELLS, np.uint8))
            cell = marked >> np.uint32(1)
            table[cell] = np.minimum(table[cell] + 1 + (marked & np.uint32(1)).astype(np.uint8), 2)
    for (depth, part), table in counts.items():
        bits = np.packbits(table > 1, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([depth], pa.int32()), pa.array([part], pa.int32()), pa.array([bits], pa.binary())], names=["depth", "slice", "cells"])


def _ask(length: int, slices: int, sketch):
    """For each slice, the hash and place of the first of each block's windows that may be repeated."""

    def of(batches):
        for batch in batches:
            for block, ids, texts in zip(*[batch.column(k) for k in range(3)], strict=True):
                own = _Block(texts.as_py(), length)
                starts, hashes = own.repeated(sketch.value)
                keys, first = np.unique(hashes, return_index=True)
                document = np.searchsorted(own.ends, starts[first], side="right")
                places = starts[first] - np.concatenate(([0], own.ends))[document]
                known = np.array([-1 if i is None else i for i in ids.as_py()], np.int64)[document]
                rows = [(k, block.as_py(), pack_sorted(keys[a:b]), pack(known[a:b]), pack(places[a:b].astype(np.uint32))) for k, a, b in slice_runs(keys, slices)]
                columns = zip(*rows, strict=True) if rows else ((),) * 5
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["slice", "block", "keys", "ids", "places"])

    return of


def _answer(asked: pa.Table) -> pa.Table:
    """Which of the blocks' windows start earlier in another block."""
    blocks = asked["block"].to_pylist()
    keys = [unpack_sorted(x) for x in asked["keys"].to_pylist()]
    ids, places = ([unpack(x, kind) for x in asked[name].to_pylist()] for name, kind in (("ids", np.int64), ("places", np.uint32)))
    sizes = [len(k) for k in keys]
    owner = np.repeat(np.argsort(np.argsort(blocks)), sizes)
    keys = np.concatenate(keys)
    order = np.lexsort((owner, np.concatenate(places), np.concatenate(ids), keys))
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    bits = [np.packbits(part).tobytes() for part in np.split(later, np.cumsum(sizes)[:-1])]
    return pa.table({"block": pa.array(blocks, pa.int64()), "slice": asked["slice"], "later": pa.array(bits, pa.binary())})


def _remove(length: int, slices: int, sketch, spacing: bool):
    def of(batches):
        for batch in batches:
            for ids, texts, answers in zip(*batch.columns, strict=True):
                texts = texts.as_py()
                own = _Block(texts, length)
                starts, hashes = own.repeated(sketch.value)
                keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                later, cuts = np.zeros(len(keys), bool), {k: (a, b) for k, a, b in slice_runs(keys, slices)}
                for answer in answers.as_py() or []:
                    a, b = cuts[answer["slice"]]
                    later[a:b] = np.unpackbits(np.frombuffer(answer["later"], np.uint8), count=b - a)
                again = later[which] | (first[which] != np.arange(len(which)))
                change = np.zeros(own.ends[-1] + length + 1, np.int32)
                change[starts[again]] += 1
                change[starts[again] + length] -= 1
                kept = np.cumsum(change)[: own.ends[-1]] == 0
                rows = []
                for text, words, keep in zip(texts, own.words, np.split(kept, own.ends[:-1]), strict=True):
                    whole = bool(keep.all())
                    rows.append((len(words), len(words) - int(keep.sum()), text if whole and spacing else b" ".join(words if whole else compress(words, keep.tolist()))))
                for k in range(0, len(rows), 500):
                    counts, removed, left = zip(*rows[k : k + 500], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [ids.values[k : k + 500].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary())], names=["id", "n_words", "n_removed", "text"]
                    )

    return of


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20, spacing: bool = True) -> DataFrame:
    """Texts without the words of any passage of ``length`` words that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one.
    All windows are judged on the texts as they come. Rows without an id come
    first; of rows that share an id, any one counts as the earlier.

    The first pass builds count-min sketches and merges them. They count the least
    half-length run inside each window: equal windows share it at different places,
    so the estimate is never below the window's own count, at a sixth of the
    entries. The merged sketch is a bitmap of at most 64 MB. The second pass
    compares exactly the windows that it takes for repeated, by their 64-bit hashes.
    Where the sketch is too small for a corpus, more windows are compared.

    Returns for each row the id, ``n_words``, ``n_removed`` and ``text``: the words
    left, joined by single spaces. With ``spacing``, a text that loses nothing keeps
    its white space. Null texts come back empty.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = saved(
        source.mapInArrow(_blocks, "ids array<long>, texts array<binary>, words long").select(F.monotonically_increasing_id().alias("block"), "ids", "texts", "words"),
        "text-blocks",
    )
    total = blocks.agg(F.sum("words")).first()[0] or 0
    width = min(MOST_CELLS, max(SLICE_CELLS, 1 << math.ceil(math.log2(total / 2 + 1))))
    sketches = blocks.select("texts").mapInArrow(_partition_sketches(length, width), "depth int, slice int, cells binary")
    merged = sketches.repartition(DEPTH * width // SLICE_CELLS, "depth", "slice").mapInArrow(_merge_sketches, "depth int, slice int, cells binary")
    rows = np.zeros((DEPTH, width // 8), np.uint8)
    for depth, part, cells in merged.toLocalIterator():
        rows[depth, part * SLICE_CELLS // 8 : (part + 1) * SLICE_CELLS // 8] = np.frombuffer(cells, np.uint8)
    sketch = spark.sparkContext.broadcast(list(rows))

    slices = max(1, math.ceil(total / SLICE_WINDOWS))
    asked = blocks.select("block", "ids", "texts").mapInArrow(_ask(length, slices, sketch), "slice int, block long, keys binary, ids binary, places binary")
    answers = asked.groupBy("slice").applyInArrow(_answer, "block long, slice int, later binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("slice", "later")).alias("answers"))
    left = blocks.join(answers, "block", "left").select("ids", "texts", "answers")
    return left.mapInArrow(_remove(length, slices, sketch, spacing), "id long, n_words long, n_removed long, text binary").select(
        F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias("text")
    )
