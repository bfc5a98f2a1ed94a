"""Keep every student's per-skill mastery current while practice attempts stream in, late ones included.

Each micro-batch is reduced to one partial state for each student and skill: three
counters and the five latest attempts by (time, seq), missing times counting as latest.
The partial states are written under the batch's number, so a batch that is replayed
after a crash replaces what it wrote. Adding them up does not depend on the order of
arrival, so late rows need no watermark and nothing is discarded.

Every ``SNAPSHOT_EVERY`` batches all states so far are added up and written, so a reader
meets one such snapshot and a bounded number of later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumetry.functions.columns import ratio
from edumetry.functions.running import NULL_TIME_BLOCK
from edumetry.operators.practice import mastery_measures
from edumetry.sources.scans import scan_interactions

KEYS = ["student_id", "skill_id"]
RECENT = 5
SNAPSHOT_EVERY = 50
STATE = (
    "student_id string, skill_id string, attempts long, correct long, hints long, "
    "recent array<struct<time: long, seq: long, correct: long>>"
)


def partial_states(attempts: DataFrame) -> DataFrame:
    """One mergeable state for each student and skill in ``attempts``."""
    rows = scan_interactions(attempts).select(
        *KEYS, F.col("correct").cast("long"), F.col("hint_used").cast("long").alias("hints"),
        F.struct(F.coalesce(F.unix_micros("timestamp"), F.lit(NULL_TIME_BLOCK)).alias("time"), "seq", F.col("correct").cast("long").alias("correct")).alias("last"),
    )
    totals = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("attempts"), F.sum("correct").alias("correct"), F.sum("hints").alias("hints"))
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("last")))
    latest = rows.select(*KEYS, "last", place.alias("place")).filter(F.col("place") <= RECENT)
    return totals.join(latest.groupBy(*KEYS).agg(F.collect_list("last").alias("recent")), KEYS)


def merged_states(states: DataFrame) -> DataFrame:
    """The states of each student and skill added up."""
    latest = F.slice(F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, RECENT)
    return states.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("attempts", "correct", "hints")], latest.alias("recent"))


def _states_through(spark: SparkSession, output_dir: str, batch_id: int, snapshot: int) -> DataFrame:
    """The snapshot taken after batch ``snapshot`` (-1: none) and the states of later batches, up to ``batch_id``."""
    later = spark.read.schema(f"{STATE}, batch_id long").parquet(f"{output_dir}/states")
    states = later.filter(F.col("batch_id").between(snapshot + 1, batch_id)).drop("batch_id")
    return states if snapshot < 0 else states.unionByName(spark.read.schema(STATE).parquet(f"{output_dir}/snapshots/through={snapshot}"))


def write_states(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write the partial states of one micro-batch, and a snapshot if it is due."""
    partial_states(batch).write.mode("overwrite").parquet(f"{output_dir}/states/batch_id={batch_id}")
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        states = merged_states(_states_through(batch.sparkSession, output_dir, batch_id, batch_id - SNAPSHOT_EVERY))
        states.write.mode("overwrite").parquet(f"{output_dir}/snapshots/through={batch_id}")


def start_mastery(spark: SparkSession, interactions_glob: str, output_dir: str, schema=None,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the mastery stream; it resumes from the checkpoint in ``output_dir``."""
    reader = spark.readStream.schema(schema or spark.read.parquet(interactions_glob).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(interactions_glob).writeStream.foreachBatch(
        lambda batch, batch_id: write_states(batch, batch_id, output_dir)
    ).option("checkpointLocation", f"{output_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_mastery(spark: SparkSession, output_dir: str) -> DataFrame:
    """Mastery of every student and skill after the latest written batch.

    A snapshot counts once a later batch exists, as only then it is surely complete.
    """
    last = spark.read.schema(f"{STATE}, batch_id long").parquet(f"{output_dir}/states").agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    states = merged_states(_states_through(spark, output_dir, last, last // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1))
    recent = F.aggregate("recent", F.lit(0).cast("long"), lambda total, attempt: total + attempt["correct"])
    raw = states.select(
        *KEYS, "attempts", ratio(F.col("correct"), F.col("attempts")).alias("accuracy_raw"),
        ratio(recent, F.size("recent")).alias("recent_raw"), ratio(F.col("hints"), F.col("attempts")).alias("hint_raw"))
    return raw.select(*KEYS, "attempts", *mastery_measures())


def run_mastery(spark: SparkSession, interactions_glob: str, output_dir: str, **kw) -> DataFrame:
    start_mastery(spark, interactions_glob, output_dir, **kw).awaitTermination()
    return current_mastery(spark, output_dir)
