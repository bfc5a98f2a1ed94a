"""Grade submissions as they arrive and append the graded rows to the practice log.

A stream-static join to the question bank feeds two checkpointed file sinks
(tutor turns and practice-log rows). File sinks commit each micro-batch once,
so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edumetry.operators.tutoring import log_submissions, tutor_turns
from edumetry.sources.scans import scan_questions
from edumetry.streaming.timefmt import iso_utc_text


def start_grading(spark: SparkSession, submissions_glob: str, questions: DataFrame, output_dir: str,
                  schema=None, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the two grading queries; returns them (call ``awaitTermination`` or ``stop``).

    ``output_dir`` holds ``turns/``, ``practice_log/`` and their checkpoints;
    pointing a new run at the same folder resumes where the last one stopped.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(submissions_glob).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(submissions_glob)
    bank = scan_questions(questions)
    turns = tutor_turns(stream, bank)
    rows = log_submissions(stream, bank)
    rows = rows.withColumn("timestamp", iso_utc_text(rows["timestamp"], spark))
    started = []
    for name, frame in (("turns", turns), ("practice_log", rows)):
        writer = (frame.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
                  .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        started.append(writer.start())
    return started


def run_grading(spark: SparkSession, submissions_glob: str, questions: DataFrame, output_dir: str, **kw) -> DataFrame:
    """Process everything that has arrived, then return the graded turns written so far."""
    for q in start_grading(spark, submissions_glob, questions, output_dir, **kw):
        q.awaitTermination()
    return spark.read.parquet(f"{output_dir}/turns")
