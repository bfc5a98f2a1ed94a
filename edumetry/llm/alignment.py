"""How the tokens of two vocabularies overlap in the same texts.

Both vocabularies attach a space to the word behind it, so a text is cut before its
spaces and each distinct piece is encoded and aligned once for a block of documents.
Which token covers which byte is a sparse matrix in compressed rows. The product of
one vocabulary's matrix with the other's transpose links the tokens that overlap.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.llm.storage import saved
from edumetry.llm.tokens import BYTE_LEVEL_WORDS, SPACE, byte_letters
from edumetry.llm.words import parts

#: A space that follows a word; no token of either vocabulary crosses its start.
NEXT_PIECE = re.compile(f" (?<=[^{SPACE}] )")
#: A block of documents ends beyond this many characters.
BLOCK_CHARACTERS = 3_000_000
BLOCKS = "block long, pairs array<long>, links array<long>, documents binary, pieces binary"


class Vocabulary:
    """``encode`` maps a text to ids; ``tokens`` has the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(token) for token in tokens], np.int64)


@cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary of the tokenizers library; special tokens in a text are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    pairs = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token

    def encode(text: str) -> list[int]:
        try:
            return pairs.encode_ordinary(text)
        except ValueError:  # hundreds of thousands of spaces in a row
            return library.encode(text, add_special_tokens=False).ids

    return Vocabulary(encode, tokens)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece vocabulary with byte fallback, for texts whose leading space is left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    space = [model.piece_to_id("▁")]
    return Vocabulary(lambda text: model.encode(text) if text else space, tokens)


class Rows(NamedTuple):
    """A matrix of zeros and ones in compressed rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(_starts(np.bincount(self.columns, minlength=width)), rows[order])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The product with a vector."""
        return np.diff(np.concatenate(([0], np.cumsum(values[self.columns])))[self.starts])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def product(left: Rows, right: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left`` times ``right``, row by row: each row adds up the rows of ``right`` that its ones name.

    Returns row, column and value of each entry that is not zero, in order.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = right.columns[np.repeat(right.starts[left.columns], sizes) + inside]
    entries, values = np.unique(rows * width + columns, return_counts=True)
    return entries // max(width, 1), entries % max(width, 1), values


class Aligned(NamedTuple):
    """Tokens of two vocabularies, a and b, over the same bytes, piece after piece."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray  # first byte of each token, and the end
    b_starts: np.ndarray
    a_counts: np.ndarray  # tokens of each piece
    b_counts: np.ndarray
    a_groups: np.ndarray  # the group of each token: groups end where tokens of both end
    b_groups: np.ndarray
    group_pieces: np.ndarray

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the tokens a and b that share bytes, and how many bytes."""
        every = np.arange(self.a_starts[-1])
        return product(Rows(self.a_starts, every), Rows(self.b_starts, every).transposed(len(every)), len(self.b))

    def group_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the tokens a and b that are in one group. Long groups have very many."""
        a, b = (Rows(np.arange(len(groups) + 1), groups) for groups in (self.a_groups, self.b_groups))
        return product(a, b.transposed(len(self.group_pieces)), len(self.b))

    def group_link_counts(self) -> np.ndarray:
        """How many links ``group_links`` has for each piece, from the column sums of its two factors."""
        count = len(self.group_pieces)
        links = np.bincount(self.a_groups, minlength=count) * np.bincount(self.b_groups, minlength=count)
        return np.bincount(self.group_pieces, links, len(self.a_counts)).astype(np.int64)

    def texts(self) -> list[str]:
        """The groups of each piece as text: ``a1,a2|b1;a3|b2,b3``."""
        sides = np.concatenate([2 * self.a_groups, 2 * self.b_groups + 1])
        order = np.argsort(sides, kind="stable")
        sides, ids = sides[order], np.concatenate([self.a, self.b])[order]
        ends = np.flatnonzero(np.diff(sides, append=-1))
        marks = np.full(len(ids), ",")
        marks[ends] = np.where(sides[ends] % 2, ";", "|")
        marks[ends[1::2][np.flatnonzero(np.diff(self.group_pieces, append=-1))]] = "\n"
        return "".join([f"{i}{mark}" for i, mark in zip(ids.tolist(), marks.tolist(), strict=True)]).split("\n")[:-1]




def align(a_ids: list[list[int]], b_ids: list[list[int]], a: Vocabulary, b: Vocabulary) -> Aligned:
    """Aligns pieces by the ids that both vocabularies give them; their tokens must spell the same bytes."""
    a_counts, b_counts = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
    a_all, b_all = (np.array([i for ids in side for i in ids], np.int64) for side in (a_ids, b_ids))
    a_starts, b_starts = _starts(a.sizes[a_all]), _starts(b.sizes[b_all])
    common = np.intersect1d(a_starts[1:], b_starts[1:], assume_unique=True)
    groups = [np.searchsorted(common, starts[1:]) for starts in (a_starts, b_starts)]
    piece_ends = a_starts[np.cumsum(a_counts)]
    return Aligned(a_all, b_all, a_starts, b_starts, a_counts, b_counts, *groups, np.searchsorted(piece_ends, common))


def _packed(columns: dict) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _lists(rows: Rows) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(rows.starts, pa.int64()), pa.array(rows.columns, pa.uint32()))


def _rows(column: pa.ChunkedArray) -> Rows:
    lists = column.combine_chunks()
    return Rows(lists.offsets.to_numpy(), lists.values.to_numpy().astype(np.int64))


def _spells(vocabulary: Vocabulary, ids: list[int], text: bytes) -> bool:
    return b"".join(map(vocabulary.tokens.__getitem__, ids)) == text


def _aligned_block(known: dict[str, int], ids: list, texts: list[np.ndarray], a: Vocabulary, b: Vocabulary, derive: Callable) -> dict:
    """One row with all that a block of documents needs: its documents, pieces and linked pairs of ids."""
    a_ids, b_ids = [a.encode(f" {piece}") for piece in known], [b.encode(piece) for piece in known]
    good = np.array([_spells(a, x, text) and _spells(b, y, text) for x, y, text in zip(a_ids, b_ids, [f" {piece}".encode() for piece in known], strict=True)], bool)
    found = align([x for x, k in zip(a_ids, good, strict=True) if k], [y for y, k in zip(b_ids, good, strict=True) if k], a, b)

    docs = Rows(_starts([len(text) for text in texts]), np.concatenate([np.zeros(0, np.int64), *texts]))
    whole = docs.sums((~good).astype(np.int64)) == 0  # a text with a piece that is spelled otherwise has no tokens
    kept = np.repeat(whole, np.diff(docs.starts))
    place = np.cumsum(good) - 1
    docs = Rows(_starts(np.diff(docs.starts) * whole), place[docs.columns[kept]])

    left, right, _ = found.overlaps()
    pairs, of_link = np.unique(found.a[left] * len(b.tokens) + found.b[right], return_inverse=True)
    piece_of = np.repeat(np.arange(len(found.a_counts)), found.a_counts)[left]
    times = np.bincount(docs.columns, minlength=len(found.a_counts))
    links = np.bincount(of_link, times[piece_of], len(pairs)).astype(np.int64)
    pieces = Rows(_starts(np.bincount(piece_of, minlength=len(found.a_counts))), of_link)

    names = found.texts()
    counts = {
        "n_a": found.a_counts, "n_b": found.b_counts, "n_groups": np.bincount(found.group_pieces, minlength=len(found.a_counts)),
        "n_links": np.diff(pieces.starts), "n_group_links": found.group_link_counts(),
    }
    values = [derive(";".join([names[k] for k in docs.columns[low:high].tolist()])) for low, high in zip(docs.starts, docs.starts[1:], strict=False)]
    documents = {"id": pa.array(ids, pa.int64()), **{name: docs.sums(count) for name, count in counts.items()}, "value": values, "docs": _lists(docs)}
    return {"pairs": pairs, "links": links, "documents": _packed(documents), "pieces": _packed({"pairs": _lists(pieces)})}


def _blocks(load_a: Callable, load_b: Callable, derive: Callable, characters: int):
    def of(batches):
        a, b, number = load_a(), load_b(), TaskContext.get().partitionId() << 32
        known, ids, texts, size = {}, [], [], 0

        def row():
            block = _aligned_block(known, ids, texts, a, b, derive)
            return pa.RecordBatch.from_pylist([{"block": number, **block}], schema=pa.schema([
                ("block", pa.int64()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())), ("documents", pa.binary()), ("pieces", pa.binary())]))

        for batch in parts(batches, 100):
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(id_)
                texts.append(np.array([known.setdefault(piece, len(known)) for piece in NEXT_PIECE.split(text)] if text else [], np.int64))
                size += len(text or "")
                if size > characters:
                    yield row()
                    known, ids, texts, size, number = {}, [], [], 0, number + 1
        if ids:
            yield row()

    return of


def _finish(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Adds up, for each document of a block, what the corpus says about its links."""
    documents = _unpacked(block["documents"][0].as_py())
    docs, pieces = _rows(documents["docs"]), _rows(_unpacked(block["pieces"][0].as_py())["pairs"])
    answers = answers.sort_by("place")
    found = {"n_best": answers["best"].to_numpy().astype(np.int64), "count_sum": answers["total"].to_numpy()}
    documents = documents.drop_columns(["docs"])
    for name, values in found.items():
        documents = documents.append_column(name, pa.array(docs.sums(pieces.sums(values)), pa.int64()))
    return documents


def align_vocabularies(
    docs: DataFrame, load_a: Callable[[], Vocabulary], load_b: Callable[[], Vocabulary], derive: Callable[[str], str] = str,
    id_col: str = "doc_id", text_col: str = "text", block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Links the tokens that two vocabularies give each text, and rates the links by the whole corpus.

    A link joins a token of the first vocabulary and one of the second that share bytes.
    Groups are the shortest runs of tokens that end together. ``load_a`` and ``load_b``
    run on the executors. Returns one row for each input row:

    * ``id``; ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``n_links``;
    * ``n_group_links``, the pairs of tokens that share a group;
    * ``value``, what ``derive`` makes of the groups as text: ``a1,a2|b1;a3|b2,b3``;
    * ``n_best``, the links whose two ids are linked as often in the corpus as any first
      id is with this second one, and ``count_sum``, how often the links' ids are linked.

    Texts that are null, empty or not spelled alike by both vocabularies have no tokens:
    zeros and the value of an empty text. They do not count in the corpus either.
    Missing and shared ids and repeated rows count row by row, an empty table gives an
    empty result, and other columns are ignored. A text is held whole by one task.
    """
    blocks = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_blocks(load_a, load_b, derive, block_characters), BLOCKS)
    blocks = saved(blocks, "aligned-blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "links")).alias("place", "found")).select("block", "place", "found.pairs", "found.links")
    width = len(load_b().tokens)
    totals = saved(asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("total")), "linked-ids")
    second = F.col("pair") % width
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))
    rated = totals.join(most, second == F.col("second")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = asked.join(rated, F.col("pairs") == F.col("pair")).select(F.col("block").alias("for_block"), "place", "total", "best")
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, value string, n_best long, count_sum long"
    return blocks.select("block", "documents", "pieces").groupBy("block").cogroup(answers.groupBy("for_block")).applyInArrow(_finish, schema)
