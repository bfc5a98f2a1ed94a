"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edumetry.session import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its running tasks only, and ids or random values that were
    computed on the way stay as they are.
    """
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
