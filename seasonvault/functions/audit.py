"""The load-time audit column of the cleaned layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.sources.landing import read_landed

LOADED_AT = "silver_loaded_at"


def loaded_at_value(at: datetime | None = None) -> Column:
    """One timestamp for the whole query: the query's start time, or ``at`` if given.

    ``current_timestamp()`` is folded to a single literal when the query is
    planned, so every row of one write carries the same value.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def stamp_loaded_at(df: DataFrame, name: str = LOADED_AT, *, at: datetime | None = None) -> DataFrame:
    """Add the load-time column, replacing a column of the same name."""
    return df.withColumn(name, loaded_at_value(at))


def schedules_stamped(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed schedules, every row kept, stamped with one load time for the query."""
    return stamp_loaded_at(read_landed(spark, landing_dir, "schedules"))
