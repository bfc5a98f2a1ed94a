"""Import raw CSV files as typed Parquet tables, and report what was loaded.

Columns are found by their header, in any order and in either spelling, such as
``question_id`` or ``QuestionId``. Files may start with a byte-order mark. An empty field
is null, a quoted empty field is an empty text, and quotes inside a text are doubled.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from edumetry.sources.scans import MissingColumnsError
from edumetry.sources.tables import table_path

#: Columns and types of each table.
TABLES = {
    "responses": "question_id long, user_id long, answer_id long, is_correct int, correct_answer int, answer_value int",
    "test_responses": "question_id long, user_id long, answer_id long, is_correct int",
    "question_meta": "question_id long, subject_ids string",
    "subject_meta": "subject_id int, name string, parent_id string, level int",
    "student_meta": "user_id long, gender int, date_of_birth string, premium_pupil int",
    "answer_meta": "answer_id long, date_answered string, confidence double, group_id long, quiz_id long, scheme_of_work_id long",
    "questions": "question_id string, skill_id string, question_text string, answer string, answer_type string, difficulty int, "
                 "misconception_rules string, seq long",
    "interactions": "student_id string, question_id string, skill_id string, student_answer string, correct int, hint_used int, "
                    "timestamp string, seq long",
}
#: Headers that differ from the column's name in more than spelling.
OTHER_HEADERS = {"subject_ids": "SubjectId"}


def _spellings(column: str) -> set[str]:
    joined = "".join(word.capitalize() for word in column.split("_"))
    return {column, OTHER_HEADERS.get(column, joined)}


def _typed(text: Column, kind: str, label: str) -> Column:
    """``text`` as a number; text that is none fails the job with the column's name."""
    number = text.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"{label} holds text that is not a number ({kind}): "), text)).cast(kind)
    return F.when(text.isNotNull() & number.isNull(), wrong).otherwise(number)


def read_csv_table(spark: SparkSession, path: str, table: str, schema: str | StructType) -> DataFrame:
    """The CSV file or folder at ``path`` with the columns and types of ``schema``.

    Raises ``MissingColumnsError`` with every missing column. Text in a number column, a row
    of the wrong length, or files with different headers fail the job once rows are read.
    Other columns are left out. Tables of numbers only are read in many parts for each file,
    others in one, as their texts may hold line breaks.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    has_text = any(isinstance(field.dataType, StringType) for field in fields)
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=has_text, mode="FAILFAST", enforceSchema=False,
        nullValue=uuid.uuid4().hex, emptyValue="",  # a name that no field holds stands for null, so that empty texts stay
    )
    found = {field.name: [header for header in raw.columns if header in _spellings(field.name)] for field in fields}
    missing = [name for name, headers in found.items() if not headers]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    columns = []
    for field in fields:
        text, kind = F.col(f"`{found[field.name][0]}`"), field.dataType.simpleString()
        columns.append((text if kind == "string" else _typed(text, kind, f"{table}.{field.name}")).alias(field.name))
    return raw.select(*columns)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and different values of each column of a table.

    Values are counted one column at a time and added up, so a column with very many
    different values is spread over all tasks.
    """
    names = ", ".join(f"'{c}'" for c in table.columns)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in table.columns)
    values = table.selectExpr(f"stack({len(table.columns)}, {pairs}) AS (column_name, value)")
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"), F.count("value").alias("distinct_values"))
    columns = table.sparkSession.range(1).select(F.explode(F.expr(f"array({names})")).alias("column_name"))
    return columns.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("rows", "missing", "distinct_values")])


def import_csv_tables(spark: SparkSession, csv_dir: str, output_dir: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Import ``<csv_dir>/<table>.csv`` for each table to ``<output_dir>/<table>.parquet``.

    Returns one row for each table and column: ``table_name``, ``column_name``, ``rows``,
    ``missing`` and ``distinct_values`` (case and white space matter), counted in what was
    written. All headers are checked before anything is written.
    """
    tables = tables or TABLES
    typed = {name: read_csv_table(spark, f"{csv_dir}/{name}.csv", name, schema) for name, schema in tables.items()}
    for name, table in typed.items():
        table.write.parquet(table_path(output_dir, name))
    return reduce(DataFrame.unionByName, [column_report(spark.read.parquet(table_path(output_dir, name)), name) for name in tables])
