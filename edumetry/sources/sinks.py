"""Writers: result tables with a header row, one-document JSON summaries, and the appendable practice log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result table as CSV files with a header row (overwriting the folder)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def append_rows(spark: SparkSession, rows: DataFrame, log_path: str) -> DataFrame:
    """Append ``rows`` to the Parquet log at ``log_path`` by column name, creating the log when absent.

    Columns present on only one side read back as null on the other. Nothing
    is deduplicated. Returns the log as read back after the append.
    """
    existing = try_read_parquet(spark, log_path)
    if existing is None:
        rows.write.mode("append").parquet(log_path)
    else:
        aligned = rows.unionByName(existing.limit(0), allowMissingColumns=True)
        aligned = aligned.select(*[aligned[c].cast(existing.schema[c].dataType) if c in existing.columns else aligned[c]
                                   for c in aligned.columns])
        aligned.write.mode("append").parquet(log_path)
    return spark.read.option("mergeSchema", True).parquet(log_path)
