"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the
stages before it kept, and returns a DataFrame. ``run`` writes each result to the
shared checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.llm.exact_duplicates import exact_duplicates
from edumetry.llm.language import UNKNOWN, identify_languages, language_profiles
from edumetry.llm.near_duplicates import near_duplicates
from edumetry.llm.queries import documents, pack_documents
from edumetry.llm.repeated_passages import remove_repeated_passages
from edumetry.llm.storage import saved

#: Below this score a text is in none of the known languages; prose scores above 0.7, even with some junk in it.
LEAST_LANGUAGE_SCORE = 0.35


#: Column with a number of its own for each row, in the order of ``doc_id``. No stage returns it.
ROW = "_document_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as ``doc``, beside ``ROW``, so that rows without an id, or with a shared one, count one by one.

    The id itself is the number if every row has its own. Otherwise a sorted copy is
    stored, so that the numbers stay as they are. Whatever the columns are called, they
    meet no name that a stage uses.
    """
    whole = F.struct("*").alias("doc")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.select(F.col("doc_id").alias(ROW), whole)
    ordered = docs.select(whole).orderBy("doc.doc_id", F.monotonically_increasing_id())
    return saved(ordered.select(F.monotonically_increasing_id().alias(ROW), "doc"), "numbered-documents")


def _content(docs: DataFrame) -> DataFrame:
    return docs.select(ROW, "doc.text")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose number is in ``kept``, as they came."""
    return docs.join(kept.select(ROW), ROW, "left_semi").select("doc.*")


def in_a_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without letters, null ones included, and texts unlike every language of the corpus.

    The language found replaces a missing ``lang``. If no document has a ``lang``, there
    is nothing to compare with, and every text with a letter stays as it is.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs = _numbered(docs)
    found = identify_languages(_content(docs), profiles, id_col=ROW)
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(ROW, "lang_pred")
    lang = F.coalesce("doc.lang", "lang_pred")
    return docs.join(found, ROW).select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the longest document of each group that differs in white space only; null texts count as empty."""
    docs = _numbered(docs)
    return _only(docs, exact_duplicates(_content(docs), id_col=ROW).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group linked by 80 % of their five-word shingles; texts without words all stay."""
    docs = _numbered(docs)
    return _only(docs, near_duplicates(_content(docs), id_col=ROW).where("kept"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of 50 words that an earlier document has; texts left without a word go, null ones included."""
    docs = _numbered(docs)
    left = remove_repeated_passages(_content(docs), id_col=ROW, length=50).where("n_words > n_removed").select(ROW, F.col("text").alias("left"))
    others = docs.select(ROW, F.col("doc").withField("text", F.lit(None).cast("string")).alias("doc"))
    text, length = F.col("left"), F.length("left").cast("long")
    return others.join(left, ROW).select(F.col("doc").withField("text", text).withField("n_chars", length).alias("doc")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes ``documents`` through all stages."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
