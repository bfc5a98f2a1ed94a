"""Erase students who ask for it from every table that holds data about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumetry.sources.tables import load, table_path

#: The column that names the student in each table.
NAMED_BY = {
    "responses": "user_id", "test_responses": "user_id", "student_meta": "user_id",
    "interactions": "student_id", "submissions": "student_id", "actions": "student_id",
}


def erase_students(spark: SparkSession, source_dir: str, users: DataFrame, students: DataFrame, output_dir: str) -> DataFrame:
    """Write all tables to ``output_dir`` without the listed ``users`` (``user_id``) and ``students`` (``student_id``).

    The metadata of their answers go too. Ids are compared exactly, and all other rows
    stay as stored, repeated ones and those without an id included. The tables in
    ``source_dir`` are only read. Returns ``table_name``, ``rows_before``,
    ``rows_removed`` and ``rows_kept`` of each table.
    """
    listed = {"user_id": users.select("user_id").distinct(), "student_id": students.select("student_id").distinct()}
    for name, column in NAMED_BY.items():
        load(spark, source_dir, name).join(listed[column], column, "left_anti").select(load(spark, source_dir, name).columns).write.parquet(table_path(output_dir, name))
    removed = [load(spark, source_dir, name).join(listed["user_id"], "user_id", "left_semi").select("answer_id") for name in ("responses", "test_responses")]
    metadata = load(spark, source_dir, "answer_meta")
    metadata.join(removed[0].union(removed[1]).distinct(), "answer_id", "left_anti").select(metadata.columns).write.parquet(table_path(output_dir, "answer_meta"))

    def rows(folder: str, name: str) -> DataFrame:
        return load(spark, folder, name).agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(folder == output_dir).alias("kept"), "n")

    counts = reduce(DataFrame.union, [rows(folder, name) for folder in (source_dir, output_dir) for name in (*NAMED_BY, "answer_meta")])
    return counts.groupBy("table_name").agg(
        F.sum(F.when(~F.col("kept"), F.col("n"))).alias("rows_before"), F.sum(F.when(F.col("kept"), F.col("n"))).alias("rows_kept"),
    ).select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"), "rows_kept")
