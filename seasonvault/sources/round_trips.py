"""Reads and layer writes over the landed play and schedule tables.

Each function reads a landed table, and those that write put it in a fresh
layer folder under the session's shared folder and return what reading it back
gives, columns in the order the rows had before the write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seasonvault import feeds
from seasonvault.functions.audit import LOADED_AT
from seasonvault.operators.columns import ensure_partition_column, strict_cast
from seasonvault.sources.landing import landed_path, read_landed, scan_source_seasons
from seasonvault.sources.layers import (
    Lake,
    in_column_order,
    read_table,
    scan_partition,
    sink_bronze,
    sink_silver,
)
from seasonvault.sources.workspace import fresh_lake


def _typed(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    return read_landed(spark, landing_dir, dataset).withColumn(feeds.SEASON, strict_cast(feeds.SEASON))


def landed_pbp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed plays exactly as stored."""
    return read_landed(spark, landing_dir, "pbp")


def pbp_of_seasons(
    spark: SparkSession, landing_dir: str, seasons: int | Iterable[int] = (2023, 2024)
) -> DataFrame:
    """The landed plays of one season or a list of seasons, values unchanged."""
    return scan_source_seasons(spark, landed_path(landing_dir, "pbp"), seasons)


def pbp_partition_round_trip(
    spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None
) -> DataFrame:
    """Write every play season to a raw-layer table, then read one season partition.

    The partition comes back with its season column; a season never written
    raises ``FileNotFoundError``.
    """
    lake = lake or fresh_lake(spark)
    plays = _typed(spark, landing_dir, "pbp")
    path = sink_bronze(plays, lake.bronze("pbp"))
    return in_column_order(scan_partition(spark, path, season), plays.columns)


def pbp_bronze_round_trip(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every play with season as int, written to the raw layer and read back whole."""
    lake = lake or fresh_lake(spark)
    plays = _typed(spark, landing_dir, "pbp")
    path = sink_bronze(plays, lake.bronze("pbp"))
    return in_column_order(read_table(spark, path), plays.columns)


def schedules_silver_round_trip(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every schedule row with season as int, written stamped to the cleaned layer and read back.

    Rows without a season land in the null-season partition and read back with
    a null season.
    """
    lake = lake or fresh_lake(spark)
    games = _typed(spark, landing_dir, "schedules")
    path = sink_silver(games, lake.silver("schedules"))
    return in_column_order(read_table(spark, path), [*games.columns, LOADED_AT])


def pbp_season_overwrite(
    spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None
) -> DataFrame:
    """Write every play season, then overwrite with the re-delivery as ``season``.

    Only the re-delivered season's partition is replaced; the others keep their
    rows. The table is read back with both writes' columns merged.
    """
    lake = lake or fresh_lake(spark)
    plays = _typed(spark, landing_dir, "pbp")
    path = sink_bronze(plays, lake.bronze("pbp"))
    resend = ensure_partition_column(read_landed(spark, landing_dir, "pbp_resend"), season)
    sink_bronze(resend, path)
    return in_column_order(read_table(spark, path, merge_schema=True), plays.columns)


# Reference SQL (DuckDB, landed tables as views) for the functions above.
LANDED_PBP_SQL = "SELECT * FROM pbp"

PBP_OF_SEASONS_SQL = "SELECT * FROM pbp WHERE season IN (2023, 2024)"

PBP_PARTITION_ROUND_TRIP_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM pbp WHERE season = 2024
"""

PBP_BRONZE_ROUND_TRIP_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM pbp
"""

PBP_SEASON_OVERWRITE_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season), CAST(NULL AS DOUBLE) AS xpass
FROM pbp WHERE season <> 2024
UNION ALL BY NAME
SELECT *, CAST(2024 AS INTEGER) AS season FROM pbp_resend
"""
