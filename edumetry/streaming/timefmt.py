"""Timestamp text in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def iso_utc_text(ts: Column, spark: SparkSession) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds, e.g. ``2026-03-02T00:39:14.794483+00:00``."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.to_utc_timestamp(ts, zone)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
