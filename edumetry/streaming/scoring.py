"""Score answers as they arrive with a model that an earlier run has saved.

What training answers say about questions and students is stored once, so the stream
joins two small tables and other arriving answers never change a score. The file sink
commits each micro-batch once: a stop and restart neither loses nor repeats answers.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.operators import features, models
from edumetry.sources.sinks import try_read_parquet, write_parquet


def save_knowledge(responses: DataFrame, question_meta: DataFrame, student_meta: DataFrame, folder: str) -> None:
    """Store what the features of new answers need from training answers and metadata, unless it is there already."""
    spark = responses.sparkSession
    if try_read_parquet(spark, f"{folder}/overall") is not None:
        return
    write_parquet(features.question_knowledge(responses, question_meta), f"{folder}/questions")
    write_parquet(features.student_knowledge(responses, student_meta), f"{folder}/students")
    overall = features.overall_knowledge(responses, spark.read.parquet(f"{folder}/questions"))
    values = [(name, float(value.first()[0] or 0)) for name, value in overall.items()]
    write_parquet(spark.createDataFrame(values, "name string, value double").coalesce(1), f"{folder}/overall")


def start_scoring(spark: SparkSession, answers_glob: str, model_path: str, knowledge_dir: str, output_dir: str,
                  schema=None, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start scoring the answer files that match ``answers_glob``; returns the streaming query.

    The model is loaded from ``model_path`` and nothing is fitted. ``output_dir`` holds
    ``predictions/`` and the checkpoint; a new run on the same folder resumes where the
    last one stopped.
    """
    overall = {r["name"]: F.lit(r["value"]) for r in spark.read.parquet(f"{knowledge_dir}/overall").collect()}
    reader = spark.readStream.schema(schema or spark.read.parquet(answers_glob).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    answers = reader.parquet(answers_glob).select(
        "answer_id", "user_id", "question_id", "is_correct", F.lit(None).cast("int").alias("correct_answer"), F.lit("test").alias("split"))
    rows = features.with_model_features(
        answers, spark.read.parquet(f"{knowledge_dir}/questions"), spark.read.parquet(f"{knowledge_dir}/students"), overall)
    scored = models.score(PipelineModel.load(model_path), rows)
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", f"{output_dir}/predictions").option(
        "checkpointLocation", f"{output_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_scoring(spark: SparkSession, answers_glob: str, model_path: str, knowledge_dir: str, output_dir: str, **options) -> DataFrame:
    """Score everything that has arrived, then return all predictions written so far."""
    start_scoring(spark, answers_glob, model_path, knowledge_dir, output_dir, **options).awaitTermination()
    return spark.read.parquet(f"{output_dir}/predictions")
