"""Near duplicates: b-bit MinHash candidates, links confirmed on full shingle sets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumetry.llm.graph import connected_components, in_blocks, reachable
from edumetry.llm.storage import saved
from edumetry.llm.words import HASHES, mixed, parts, texts_of, windows

#: Low bits kept of each minimum.
BITS = 2
#: Chance to miss one pair at exactly the wanted similarity, for the bands and for the estimate.
MISS = 1e-7
#: Rows of one bucket, and shingles of one candidate group, that a single task compares.
BUCKET_ROWS, GROUP_SHINGLES = 2048, 500_000


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words if there are fewer."""
    hashes = HASHES.of(text.lower().split())
    return np.unique(windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def banding(percent: int, band_rows: int = 5) -> tuple[int, int]:
    """Number of bands and rows in each, so that a wanted pair shares no band with probability MISS at most."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** band_rows))), band_rows


def _signer(bands: int, band_rows: int):
    """Function from a shingle set to its minima under ``bands * band_rows`` hash functions."""
    random = np.random.default_rng(20)
    factors, offsets = random.integers(0, 1 << 32, (2, bands * band_rows, 1), dtype=np.uint64).astype(np.uint32)
    factors |= np.uint32(1)

    def minima(members: np.ndarray) -> np.ndarray:
        low, high = members.astype(np.uint32), (members >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(members), 4096):
            values = factors * low[start : start + 4096]
            values += offsets
            values ^= high[start : start + 4096]
            np.minimum(least, values.min(axis=1), out=least)
        return least

    return minima


def _features(words: int, bands: int, band_rows: int):
    minima = _signer(bands, band_rows)

    def of(batches):
        for batch in parts(batches):
            ids, rows = batch.column(0).to_pylist(), []
            for text in texts_of(batch.column(1)):
                members = shingles(text, words)
                least = minima(members)
                keys = np.arange(1, bands + 1, dtype=np.uint64)
                for column in least.reshape(bands, band_rows).T:
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                low = (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                packed = np.packbits((low[:, None] >> np.arange(BITS, dtype=np.uint32)) & np.uint32(1))
                rows.append((len(members), xxhash.xxh3_128_digest(members.tobytes()), keys.astype(np.int64), packed.tobytes()))
            sizes, classes, keys, packed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                names=["id", "size", "class", "bands", "signature"],
            )

    return of


def _alike(percent: int, functions: int):
    """Links inside a bucket between signatures whose estimated similarity may reach the wanted one."""
    chance = 0.5**BITS
    equal = percent / 100 + (1 - percent / 100) * chance
    most = math.ceil(functions * (1 - equal) + 5.5 * math.sqrt(functions * equal * (1 - equal)))
    odd_bits = np.uint64(0x5555555555555555)

    def linked(sizes: np.ndarray, signatures: list[bytes]) -> np.ndarray:
        width = -(-len(signatures[0]) // 8) * 8
        rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in signatures), np.uint64).reshape(len(sizes), -1)
        close = np.minimum.outer(sizes, sizes) * 100 >= np.maximum.outer(sizes, sizes) * percent
        for start in range(0, len(rows), 256):
            block = rows[start : start + 256]
            unequal = np.zeros((len(block), len(rows)), np.uint16)
            for k in range(rows.shape[1]):
                bits = block[:, k, None] ^ rows[None, :, k]
                unequal += np.bitwise_count((bits | (bits >> np.uint64(1))) & odd_bits)
            close[start : start + 256] &= unequal <= most
        return close

    def of(batches):
        for batch in batches:
            found = []
            for members in batch.column(0).to_pylist():
                ids = [m["id"] for m in members]
                first = reachable(linked(np.array([m["size"] for m in members]), [m["signature"] for m in members]))
                found += [(ids[k], ids[f]) for k, f in enumerate(first) if k != f]
            yield _links(found)

    return of


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def common_members(sets: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all pairwise intersections, counted over the members that several sets have."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, rows = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = rows[member] > 1
    member, owners = np.unique(member[shared], return_inverse=True)[1], owners[shared]
    order = np.argsort(member, kind="stable")
    member, owners = member[order], owners[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    columns = max(64, 4_000_000 // len(sets))
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, columns):
        low, high = np.searchsorted(member, (start, start + columns))
        table = np.zeros((len(sets), columns), np.float32)
        table[owners[low:high], member[low:high] - start] = 1
        common += table @ table.T
    return common


def _confirmed(words: int, percent: int):
    """Links inside a candidate group between sets that reach the wanted similarity."""

    def of(batches):
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                members = batch.column(0)[k].as_py()
                ids, sets = [m["id"] for m in members], [shingles(m["text"] or b"", words) for m in members]
                sizes, common = np.array([len(s) for s in sets]), common_members(sets)
                first = reachable(100 * common >= percent * (np.add.outer(sizes, sizes) - common))
                found += [(ids[k], ids[f]) for k, f in enumerate(first) if k != f]
            yield _links(found)

    return of


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that are linked by a word-shingle similarity of ``percent`` or more.

    A text's set holds its distinct runs of ``words`` words, A-Z in lower case;
    with fewer words, all of them as one run. Two texts are linked if their sets'
    intersection has at least ``percent`` hundredths of the union's members.

    Texts with equal sets form one class, and only one text of a class goes on.
    Texts that share a band of MinHash minima meet in a bucket, where the packed
    low bits of their minima give an estimate, corrected for chance collisions.
    Texts whose estimates chain together form a candidate group, and inside it
    full sets are compared. Buckets and groups emit a spanning set of links
    instead of pairs, and large ones are divided into blocks.

    Returns one row for each input row: the id, ``n_shingles``, ``component_id``
    (the smallest id that links reach, or the row's own) and ``kept`` (whether
    these two are equal). Texts that are null or have no word have an empty set
    and no link. Rows that share an id count as linked. A row without an id
    stays, with a null ``component_id``, and links nothing.
    """
    bands, band_rows = banding(percent)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    features = saved(
        source.mapInArrow(_features(words, bands, band_rows), "id long, size long, class binary, bands array<long>, signature binary"),
        "shingle-signatures",
    )
    with_words = features.where("size > 0 AND id IS NOT NULL")
    classes = with_words.groupBy("class").agg(F.min("id").alias("node"))

    members = with_words.join(classes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    members = members.select("id", "size", "signature", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    met = in_blocks(members.join(buckets, "bucket"), ["bucket"], "id", F.ceil(F.col("rows") / BUCKET_ROWS))
    met = met.groupBy("bucket", "block").agg(F.collect_list(F.struct("id", "size", "signature")).alias("members")).select("members")
    alike = connected_components(met.mapInArrow(_alike(percent, bands * band_rows), "a long, b long"))

    grouped = alike.join(features.groupBy(F.col("id").alias("node")).agg(F.sum("size").alias("size")), "node")
    totals = grouped.groupBy("component").agg(F.sum("size").alias("shingles"))
    dealt = in_blocks(grouped.join(totals, "component"), ["component"], "node", F.ceil(F.col("shingles") / GROUP_SHINGLES))
    texts = dealt.select(F.col("node").alias("id"), "component", "block").join(source, "id")
    texts = texts.groupBy("component", "block").agg(F.collect_list(F.struct("id", "text")).alias("members")).select("members")
    linked = connected_components(texts.mapInArrow(_confirmed(words, percent), "a long, b long"))

    nodes = classes.join(linked, "node", "left").select("class", F.coalesce("component", "node").alias("component"))
    result = features.join(nodes, "class", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
