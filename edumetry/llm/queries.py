"""Jobs over ``documents`` and ``embeddings``: each reads its whole table and reports digests of the full result."""

from __future__ import annotations

import hashlib
import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.llm.alignment import align_vocabularies, byte_level_vocabulary, piece_vocabulary
from edumetry.llm.byte_pairs import byte_pairs
from edumetry.llm.exact_duplicates import exact_duplicates, without_white_space
from edumetry.llm.language import identify_languages, language_profiles
from edumetry.llm.language_model import score_texts
from edumetry.llm.manifest import dataset_manifest, leaf_digest, proofs
from edumetry.llm.near_duplicates import near_duplicates
from edumetry.llm.nearest import top_inner_products
from edumetry.llm.packing import pack_pieces
from edumetry.llm.quality import score_quality
from edumetry.llm.quality_rules import apply_quality_rules
from edumetry.llm.repeated_passages import remove_repeated_passages
from edumetry.llm.storage import saved
from edumetry.llm.token_files import read_token_files, write_token_files
from edumetry.llm.tokens import byte_level_encoder, word_encoder
from edumetry.llm.words import parts

WHITE_SPACE_RUNS = r"[\x20\x09-\x0D]+"
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def remainder(divisor: int):
    """A stable split of the documents: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all texts as packed token files, and checks them: start, length and checksum as read back."""
    load = partial(word_encoder, tokenizer_file("word_bpe_49k.json"))
    files = write_token_files(documents(spark, source_dir), load, vocabulary=49_408, end_id=2)
    rows = read_token_files(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return rows.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("value").alias("ids_crc32"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs, held_out = documents(spark, source_dir), remainder(4) == 2
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes every text to byte-pair ids and decodes them; digests of both."""
    path = tokenizer_file("byte_bpe_50k.json")

    def digests(batches):
        encode, pairs = byte_pairs(path)
        for batch in parts(batches):
            found = encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(ids) // 4 for ids in found], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in found]),
                    pa.array([hashlib.sha256(pairs.decode(ids).encode()).hexdigest() for ids in found]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents(spark, source_dir).select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document, learned from heuristics alone."""
    return score_quality(documents(spark, source_dir))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85 % or more of their three-word shingles."""
    return near_duplicates(documents(spark, source_dir), words=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that are equal but for white space, with a digest of each text."""
    digest = F.sha2(without_white_space(F.col("text")), 256)
    return exact_duplicates(documents(spark, source_dir), carry={"text_sha256": digest})


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of each document under a model learned from six sevenths of them."""
    held_out = remainder(7) == 2
    scores = score_texts(documents(spark, source_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token ids with a closing ``end_id``, cut only where they exceed ``capacity``.

    Of a longer document the first piece is the shorter one. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """

    def cut(batches):
        encode, end = byte_level_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in parts(batches):
            rows = []
            for id_, ids in zip(batch.column(0).to_pylist(), encode([text or "" for text in batch.column(1).to_pylist()]), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(id_, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    return pack_documents(documents(spark, source_dir))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` tokens."""
    pieces = saved(document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, capacity), "pieces")
    return pack_pieces(pieces, capacity, ["doc_id", "piece"])


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removes 20-word passages that occur earlier; digests of the words left."""
    left = remove_repeated_passages(documents(spark, source_dir), length=20, spacing=False)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, over all vectors."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, top=20)


def rule_based_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each document, and whether it passes rules that follow its language and source."""
    return apply_quality_rules(documents(spark, source_dir))


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proves every document against the root of all, and a seventh of them with a changed length.

    The changed ones show that a proof fails if a single number of a row differs.
    """

    def digest(n_chars):
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.when((remainder(7) == 0) & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1))
    return proofs(*dataset_manifest(documents(spark, source_dir), digest(F.col("n_chars")), changed)).withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document, with a digest of the groups."""
    load_a = partial(byte_level_vocabulary, tokenizer_file("byte_bpe_50k.json"))
    load_b = partial(piece_vocabulary, tokenizer_file("piece_bpe_32k.model"))
    rows = align_vocabularies(documents(spark, source_dir), load_a, load_b, lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest())
    return rows.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("value").alias("groups_sha256"), "n_group_links")
