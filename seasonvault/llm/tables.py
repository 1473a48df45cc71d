"""Reading corpus tables, settling intermediate results and numbering rows at scale."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonvault.sources.workspace import settled

__all__ = ["broadcast_if_small", "corpus_table", "numbered", "settled"]

# Rows that one task numbers; a larger group is numbered by several tasks.
ROWS_PER_TASK = 100_000
# Rows of an id and a hash, about 50 bytes each, that may be sent to every executor.
MOST_BROADCAST = 1_000_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; a larger one is left to a shuffle join.

    ``df`` is counted first, so it should read a stored table.
    """
    return F.broadcast(df) if df.count() <= most else df


def numbered(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], into: str, rows: int
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``into``.

    A group's rows are dealt to as many slices as ``rows`` (the table's row count) asks for.
    Each slice is numbered by itself and then moved up by the size of the slices before it,
    so no task ever holds a whole large group. ``order`` must tell the rows of a group
    apart; the group columns may not be null.
    """
    slices = max(1, math.ceil(rows / ROWS_PER_TASK))
    keys = [*groups, "_slice"]
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
    starts = starts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        dealt.withColumn("_own", own)
        .join(starts, keys)
        .withColumn(into, F.col("_start") + F.col("_own"))
        .drop("_slice", "_own", "_start")
    )
