"""Token ids of documents in bit-packed binary files.

A file holds blocks of ``BLOCK`` ids, each id in the vocabulary's minimum number
of bits, most significant bit first, the last block padded to whole bytes. A
footer follows: for each document its id and the place of its first token (plus
one closing place), as 64-bit integers, and the byte offset of each block. The
file ends with the number of documents, of blocks and of bits for each id, and
``MAGIC``. A reader finds any run of tokens from the footer and unpacks the
blocks around it with numpy.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edumetry.llm.storage import saved
from edumetry.llm.words import parts
from edumetry.session import run_folder

MAGIC = b"PACKIDS1"
TAIL = "<QQQ8s"
BLOCK = 65_536
#: Stands for a null document id.
NO_ID = -(1 << 63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide).view(">u4").astype(np.uint32)


def _open(path: str):
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.source = system.open_input_file(name)
        end = self.source.size() - struct.calcsize(TAIL)
        documents, blocks, self.bits, magic = struct.unpack(TAIL, self.source.read_at(struct.calcsize(TAIL), end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of packed token ids")
        footer = np.frombuffer(self.source.read_at((2 * documents + 1 + blocks) * 8, end - (2 * documents + 1 + blocks) * 8), "<i8")
        self.ids, self.places, self.offsets = np.split(footer, [documents, 2 * documents + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Token ids from place ``start`` up to ``stop``."""
        out = [np.zeros(0, np.uint32)]
        for block in range(start // BLOCK, -(-stop // BLOCK) if stop > start else 0):
            count = min(BLOCK, int(self.places[-1]) - block * BLOCK)
            found = unpack_ids(self.source.read_at(-(-count * self.bits // 8), int(self.offsets[block])), self.bits, count)
            out.append(found[max(0, start - block * BLOCK) : stop - block * BLOCK])
        return np.concatenate(out)


def _write(folder: str, load_encoder: Callable, bits: int, end_id: int):
    def of(batches):
        encode, part = load_encoder(), TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        system, name = _open(path)
        ids, places, offsets, waiting, at = [], [0], [], np.zeros(0, np.uint32), 0
        end = np.array([end_id], np.uint32)
        with system.open_output_stream(name) as out:

            def write(block):
                nonlocal at
                offsets.append(at)
                data = pack_ids(block, bits)
                out.write(data)
                at += len(data)

            for batch in parts(batches):
                found = encode([text or "" for text in batch.column(1).to_pylist()])
                ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
                rows = []
                for row in found:
                    rows += [np.frombuffer(row, np.uint32), end]
                    places.append(places[-1] + len(row) // 4 + 1)
                waiting = np.concatenate([waiting, *rows])
                whole = len(waiting) // BLOCK * BLOCK
                for start in range(0, whole, BLOCK):
                    write(waiting[start : start + BLOCK])
                waiting = waiting[whole:]
            if len(waiting):
                write(waiting)
            out.write(np.array([*ids, *places, *offsets], "<i8").tobytes())
            out.write(struct.pack(TAIL, len(ids), len(offsets), bits, MAGIC))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([path]), pa.array([places[-1]], pa.int64())], names=["part", "path", "tokens"])

    return of


def write_token_files(docs: DataFrame, load_encoder: Callable, vocabulary: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all texts' ids to packed files, in ascending order of the document ids.

    ``load_encoder`` runs on the executors and returns a function from texts to ids
    as unsigned 32-bit bytes; ``vocabulary`` is the number of ids. ``end_id`` closes
    each document. Null texts are empty, and rows without an id come first.

    Returns the files that make up the result: ``part`` (their order), ``path``,
    ``tokens`` and ``start`` (tokens in earlier files). A task that is run again
    writes a new file, and only the finished one is listed.
    """
    folder = run_folder(docs.sparkSession, "token-files")
    bits = max(1, (vocabulary - 1).bit_length())
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    files = saved(ordered.mapInArrow(_write(folder, load_encoder, bits, end_id), "part long, path string, tokens long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, derive: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """One row for each document in the listed files: id, ``start``, ``n_tokens`` and ``value``.

    ``start`` counts the tokens of all documents before it. ``value`` is what
    ``derive`` makes of the document's ids, of Spark type ``kind``.
    """
    schema = f"id long, start long, n_tokens long, value {kind}"

    def of(batches):
        import pandas as pd

        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                file = TokenFile(path)
                lengths = np.diff(file.places)
                for low in range(0, len(lengths), 1000):
                    high = min(low + 1000, len(lengths))
                    tokens = file.tokens(int(file.places[low]), int(file.places[high]))
                    values = [derive(row) for row in np.split(tokens, file.places[low + 1 : high] - file.places[low])]
                    ids = pd.array(file.ids[low:high], "Int64")
                    ids[file.ids[low:high] == NO_ID] = pd.NA
                    yield pd.DataFrame({"id": ids, "start": start + file.places[low:high], "n_tokens": lengths[low:high], "value": values})

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a stated number keeps the short list spread
    return files.select("path", "start").repartition(tasks, "path").mapInPandas(of, schema)
