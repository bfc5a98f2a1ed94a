"""Exact duplicates by progressive refinement: length, prefix hash, full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edumetry.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bits of the filter that marks surviving (length, prefix) groups: 2 MB, whatever the input's size.
FILTER_BITS = 1 << 24


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line ends; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has, with their number of rows."""
    return rows.groupBy(*keys).agg(F.sum("rows").alias("rows")).where("rows > 1")


def _group_bit(normal: Column, prefix: int) -> Column:
    return F.pmod(F.xxhash64(F.length(normal), F.left(normal, F.lit(prefix))), F.lit(FILTER_BITS)) + 1


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 64, carry: dict[str, Column] | None = None
) -> DataFrame:
    """Which row stays of each group of equal texts.

    Texts are equal if they are identical once white space is deleted; null
    counts as empty. The row with the most characters stays, then the one with
    the smallest id; of repeated rows with one id any single row. The first read
    groups rows by length and then by a hash of the first ``prefix`` characters.
    Only texts of groups with several rows are hashed in full, and only their
    hashes are shuffled, never texts. A fixed-size bitmap tells the second read
    which groups those are: where two groups share a bit, a few texts more are
    hashed, and the result stays the same.

    Returns one row for each input row: the id, ``keep_id``, ``group_size``,
    ``kept`` and the expressions of ``carry``, evaluated in the second read.
    An empty table gives an empty result. Other columns are ignored.
    """
    normal = without_white_space(F.col(text_col))
    groups = docs.select(F.length(normal).alias("length"), _group_bit(normal, prefix).alias("bit")).groupBy("length", "bit")
    groups = saved(groups.agg(F.count("*").alias("rows")), "length-groups")
    lengths = _repeated(groups, "length").select("length")
    survivors = _repeated(groups.join(lengths, "length", "left_semi"), "length", "bit")
    bitmap = survivors.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )

    carried = carry or {}
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("_size"),
        normal.alias("_normal"),
        *[value.alias(name) for name, value in carried.items()],
    ).withColumn("_bit", _group_bit(F.col("_normal"), prefix))
    position = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    survives = F.coalesce(F.call_function("getbit", byte, (position % 8).cast("int")) == 1, F.lit(False))
    hashed = saved(
        rows.join(F.broadcast(bitmap), F.bitmap_bucket_number("_bit") == F.col("bucket"), "left").select(
            F.monotonically_increasing_id().alias("_row"), "_id", "_size", F.when(survives, F.sha2("_normal", 256)).alias("_hash"), *carried
        ),
        "exact-duplicates",
    )

    best = F.max(F.struct("_size", F.negative("_id").alias("least_id"), F.negative("_row").alias("least_row"), "_id", "_row"))
    kept = hashed.where("_hash IS NOT NULL").groupBy("_hash").agg(best.alias("best"), F.count("*").alias("group_size"))
    # Stored apart, so that the join can divide the rows of a text that very many documents share.
    kept = saved(kept.select("_hash", F.col("best._id").alias("keep_id"), F.col("best._row").alias("keep_row"), "group_size"), "equal-texts")
    grouped = hashed.join(kept, "_hash").select(
        F.col("_id").alias(id_col), "keep_id", "group_size", (F.col("_row") == F.col("keep_row")).alias("kept"), *carried
    )
    alone = hashed.where("_hash IS NULL").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *carried
    )
    return grouped.unionByName(alone)
