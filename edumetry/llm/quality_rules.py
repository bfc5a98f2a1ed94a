"""Quality rules whose limits follow the documents of each language and source.

Every document gets a few measures, such as symbols for each word. A quantile
sketch of each measure is kept for every language and source: the number of
documents in buckets of logarithmic width. Sketches merge by adding counts, so
small sources take the limits of their language, and the result does not depend on
the order in which rows arrive. A document fails if a measure lies far outside the
middle half of its group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumetry.llm.exact_duplicates import without_white_space
from edumetry.llm.storage import saved

WHITE_SPACE_RUNS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Width of a bucket: quantiles are right to within half of it, relative to their value.
BUCKET = 0.02
#: Each measure, and the least distance between its quartiles that counts. It keeps
#: limits apart from the middle where nearly all documents agree.
MEASURES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.05),
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.1),
}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeated_windows(words: Column, size: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``size`` words that the array holds twice or more.

    Windows are compared by 64-bit hashes, inside one array only.
    """

    def window(at: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, at + k) for k in range(size)]).alias("hash"), at.alias("at"))

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: (w["hash"] == F.get(ordered, k - 1)["hash"]) | (w["hash"] == F.get(ordered, k + 1)["hash"]))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - at, F.lit(size))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - size), window)
    return F.when(F.size(words) < size, 0).otherwise(once(once(F.sort_array(windows), repeated), covered))


def text_counts(text: Column) -> dict[str, Column]:
    """Whole-text counts; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WHITE_SPACE_RUNS), "")
    return {
        "lines": once(lines, lambda found: F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("again"))),
        "words": once(words, lambda found: F.struct(F.size(found).alias("n"), words_in_repeated_windows(found).alias("again"))),
        "word_chars": F.length(without_white_space(text)).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }


def _limits(measured: DataFrame, groups: list[str], reach: float, least_documents: int) -> DataFrame:
    """``low`` and ``high`` of each measure for each group, from merged sketches."""
    sketch = measured.groupBy(*groups, "measure", "bucket").agg(F.sum("documents").alias("documents"))
    whole = Window.partitionBy(*groups, "measure")
    up_to = F.sum("documents").over(whole.orderBy("bucket")) / F.sum("documents").over(whole)
    ranked = sketch.withColumn("share", up_to).withColumn("value", F.when(F.col("bucket").isNull(), 0.0).otherwise(F.exp(F.col("bucket") * BUCKET)))
    quartiles = ranked.groupBy(*groups, "measure").agg(
        F.sum("documents").alias("documents"),
        *[F.min(F.when(F.col("share") >= at, F.col("value"))).alias(name) for name, at in (("q1", 0.25), ("q3", 0.75))],
    )
    least = F.create_map(*[F.lit(x) for name, (_, spread) in MEASURES.items() for x in (name, spread)])
    far = reach * F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")])
    limit = F.struct((F.col("q1") - far).alias("low"), (F.col("q3") + far).alias("high"))
    enough = quartiles.where(F.col("documents") >= least_documents)
    return enough.groupBy(*groups).agg(*[F.max(F.when(F.col("measure") == name, limit)).alias(name) for name in MEASURES])


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, str] = ("lang", "source"),
    reach: float = 3.0,
    least_documents: int = 200,
    least_words: int = 50,
) -> DataFrame:
    """Counts of every text, and whether it passes the rules.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more than
    half of their words in repeated runs of three. Of the others those are ``kept``
    whose measures all lie within ``reach`` times the distance between the quartiles
    of their group, counted from the quartiles. A group is a language and source, or
    the language, or all documents: the first with ``least_documents`` documents that
    did not fail. With fewer in all, only the base rules apply.

    Returns one row for each input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``failed_rule``, the first measure out of bounds. Null texts are empty, null
    languages and sources are groups of their own, repeated rows count one by one, and
    an empty table gives an empty result. Other columns are ignored. A text needs
    about 150 bytes of memory for each word while its windows are compared.
    """
    language, source = group_cols
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(language).alias("_language"), F.col(source).alias("_source"),
        *[value.alias(name) for name, value in text_counts(F.col(text_col)).items()],
    )
    rows = rows.select(
        "_id", "_language", "_source", "word_chars", "n_symbols", "n_capitals",
        *[F.col(c).cast("long").alias(name) for c, name in (("words.n", "n_words"), ("words.again", "n_repeat_words"), ("lines.n", "n_lines"), ("lines.again", "n_dup_lines"))],
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", failed), "text-counts")

    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(value).alias("value")) for name, (value, _) in MEASURES.items()])
    values = rows.where("NOT base_failed").select("_language", "_source", F.inline(measures))
    bucket = F.when(F.col("value") > 0, F.round(F.ln("value") / BUCKET).cast("int")).alias("bucket")
    sketches = saved(values.groupBy("_language", "_source", "measure", bucket).agg(F.count("*").alias("documents")), "quantile-sketches")

    groups = sketches.select("_language", "_source").distinct()
    for label, keys in (("_own", ["_language", "_source"]), ("_wide", ["_language"])):
        limits = _limits(sketches, keys, reach, least_documents).select(*[F.col(k).alias(f"{label}{k}") for k in keys], F.struct(*MEASURES).alias(label))
        groups = groups.join(limits, [F.col(k).eqNullSafe(F.col(f"{label}{k}")) for k in keys], "left")
    overall = _limits(sketches, [], reach, least_documents).first()
    otherwise = F.struct(*[F.struct(*[F.lit(overall[name][end] if overall[name] else None).cast("double").alias(end) for end in ("low", "high")]).alias(name) for name in MEASURES])
    groups = groups.select(F.col("_language").alias("_l"), F.col("_source").alias("_s"), F.coalesce("_own", "_wide", otherwise).alias("limits"))

    outside = [F.when(~F.expr(value).between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high")), name) for name, (value, _) in MEASURES.items()]
    judged = rows.join(groups, F.col("_language").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s")), "left")
    judged = judged.withColumn("failed_rule", F.when(~F.col("base_failed"), F.coalesce(*outside)))
    return judged.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )
