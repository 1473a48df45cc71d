"""Ready-made runs over a landing folder, one per job a data team schedules.

Each takes ``(spark, landing_dir)`` and, optionally, the season and the lake to
write. Without a lake the layers go to a fresh folder under the session's
shared checkpoint folder. Each returns what the run leaves behind: the landed
or cleaned partition read back, or a report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seasonvault import feeds
from seasonvault.plans.audits import (
    GATE_MIN_ROWS_SQL,
    GATE_NON_EMPTY_SQL,
    GATE_NON_NULL_KEYS_SQL,
    GATE_NULL_RATE_SQL,
    GATE_REQUIRED_COLUMNS_SQL,
)
from seasonvault.plans.clean import clean_silver
from seasonvault.plans.datasets import PBP, ROSTERS, SCHEDULES, DatasetSpec
from seasonvault.plans.ingest import ingest_bronze
from seasonvault.plans.jobs import (
    bronze_to_silver,
    clean_season,
    ingest_season,
    refresh_season,
    replace_season,
    season_backfill,
)
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import Lake, in_column_order, scan_partitions
from seasonvault.sources.workspace import fresh_lake


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else fresh_lake(spark)


def ingest_schedules(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land one season of schedules (game_id required) and read the raw partition back."""
    return ingest_season(spark, SCHEDULES, landing_dir, season, _lake(spark, lake)).read(spark)


def ingest_pbp(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land one season of plays (game_id and play_id required) and read the raw partition back."""
    return ingest_season(spark, PBP, landing_dir, season, _lake(spark, lake)).read(spark)


def ingest_rosters(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land one season of rosters (gsis_id required) and read the raw partition back."""
    return ingest_season(spark, ROSTERS, landing_dir, season, _lake(spark, lake)).read(spark)


def ingest_pbp_resend(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land the season-less play re-delivery as ``season`` through the generic ingest."""
    lake = _lake(spark, lake)
    landed = ingest_bronze(
        dataset="pbp",
        seasons=[season],
        source=read_landed(spark, landing_dir, "pbp_resend"),
        required_keys=PBP.required_keys,
        bronze_path=lake.bronze("pbp"),
    )
    return landed.read(spark)


def _clean_one(spark: SparkSession, spec: DatasetSpec, landing_dir: str, season: int, lake: Lake | None) -> DataFrame:
    raw_schema = None
    if lake is None:
        lake = fresh_lake(spark)
        landed = ingest_season(spark, spec, landing_dir, season, lake)
        order = spec.cleaned_columns(list(landed.columns))
        raw_schema = landed.schema
    else:
        order = spec.cleaned_columns(read_landed(spark, landing_dir, spec.name).columns)
    return clean_season(spark, spec, lake, season, column_order=order, raw_schema=raw_schema).read(spark)


def clean_schedules(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Clean one raw season of schedules and read the cleaned partition back.

    Without a ``lake`` the season is first landed in a fresh one.
    """
    return _clean_one(spark, SCHEDULES, landing_dir, season, lake)


def clean_pbp(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Clean one raw season of plays and read the cleaned partition back."""
    return _clean_one(spark, PBP, landing_dir, season, lake)


def clean_rosters(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Clean one raw season of rosters and read the cleaned partition back."""
    return _clean_one(spark, ROSTERS, landing_dir, season, lake)


def clean_schedules_as_landed(
    spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None
) -> DataFrame:
    """The generic cleaning stage with an identity transform over raw schedules.

    Rows pass unchanged (season typed by landing), gated on the team-code null
    rates, and get the load time.
    """
    lake = _lake(spark, lake)
    landed = ingest_season(spark, SCHEDULES, landing_dir, season, lake)
    result = clean_silver(
        spark,
        dataset="schedules",
        bronze_path=lake.bronze("schedules"),
        silver_path=lake.silver("schedules_as_landed"),
        seasons=[season],
        transform=lambda df: df,
        null_rate_checks=SCHEDULES.null_rate_rules,
        column_order=landed.columns,
        raw_schema=landed.schema,
    )
    return result.read(spark)


def _run_one(spark: SparkSession, spec: DatasetSpec, landing_dir: str, season: int, lake: Lake | None) -> DataFrame:
    return bronze_to_silver(spark, spec, landing_dir, season, _lake(spark, lake)).read(spark)


def schedules_bronze_to_silver(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land then clean one season of schedules; returns the cleaned partition."""
    return _run_one(spark, SCHEDULES, landing_dir, season, lake)


def pbp_bronze_to_silver(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land then clean one season of plays; returns the cleaned partition."""
    return _run_one(spark, PBP, landing_dir, season, lake)


def rosters_bronze_to_silver(spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None) -> DataFrame:
    """Land then clean one season of rosters; returns the cleaned partition."""
    return _run_one(spark, ROSTERS, landing_dir, season, lake)


def schedules_season_backfill(
    spark: SparkSession, landing_dir: str, seasons: Iterable[int] = feeds.ALL_SEASONS, lake: Lake | None = None
) -> DataFrame:
    """Backfill schedules for many seasons in one job; returns the cleaned rows written."""
    return season_backfill(spark, SCHEDULES, landing_dir, seasons, lake).read(spark)


def pbp_season_backfill(
    spark: SparkSession, landing_dir: str, seasons: Iterable[int] = feeds.ALL_SEASONS, lake: Lake | None = None
) -> DataFrame:
    """Backfill plays for many seasons in one job; returns the cleaned rows written."""
    return season_backfill(spark, PBP, landing_dir, seasons, lake).read(spark)


def rosters_season_backfill(
    spark: SparkSession, landing_dir: str, seasons: Iterable[int] = feeds.ALL_SEASONS, lake: Lake | None = None
) -> DataFrame:
    """Backfill rosters for many seasons in one job; returns the cleaned rows written."""
    return season_backfill(spark, ROSTERS, landing_dir, seasons, lake).read(spark)


def pbp_resend_replace_season(
    spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None
) -> DataFrame:
    """Rebuild every play season, then replace ``season`` with the full re-delivery.

    Returns the cleaned partition of ``season`` afterwards: only re-delivered
    plays, with the re-delivery's extra columns kept.
    """
    lake = _lake(spark, lake)
    season_backfill(spark, PBP, landing_dir, feeds.ALL_SEASONS, lake)
    resend = read_landed(spark, landing_dir, "pbp_resend")
    replaced = replace_season(spark, PBP, resend, season, lake)
    return in_column_order(
        scan_partitions(spark, lake.silver(PBP.name), [season]), replaced.columns
    )


def season_refresh_all_datasets(
    spark: SparkSession, landing_dir: str, season: int = 2024, lake: Lake | None = None
) -> DataFrame:
    """Refresh one season of all three feeds; one report row per feed."""
    return refresh_season(spark, landing_dir, season, _lake(spark, lake))


# Reference SQL (DuckDB, landed tables as views) for the landing jobs above.
INGEST_SCHEDULES_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM schedules WHERE season = 2024
"""

INGEST_PBP_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM pbp WHERE season = 2024
"""

INGEST_ROSTERS_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM rosters WHERE season = 2024
"""

INGEST_PBP_RESEND_SQL = """
SELECT *, CAST(2024 AS INTEGER) AS season FROM pbp_resend
"""

# Reference SQL (DuckDB) for season_refresh_all_datasets at its default season:
# the gate reports for 2024 decide each feed's first failed gate, in pipeline order.
SEASON_REFRESH_2024_SQL = f"""
WITH required AS (
  SELECT dataset, bool_and(passed) AS ok FROM ({GATE_REQUIRED_COLUMNS_SQL}) GROUP BY dataset),
keys AS (
  SELECT dataset, bool_and(passed) AS ok FROM ({GATE_NON_NULL_KEYS_SQL})
  WHERE season = 2024 GROUP BY dataset),
landed AS (
  SELECT dataset, rows, passed AS ok FROM ({GATE_MIN_ROWS_SQL})
  WHERE season = 2024 AND dataset IN ('schedules', 'pbp', 'rosters')),
kept AS (
  SELECT dataset, clean_rows, passed AS ok FROM ({GATE_NON_EMPTY_SQL}) WHERE season = 2024),
rates AS (
  SELECT dataset, bool_and(passed) AS ok FROM ({GATE_NULL_RATE_SQL})
  WHERE season = 2024 GROUP BY dataset),
judged AS (
  SELECT l.dataset, l.rows,
         CASE WHEN NOT coalesce(r.ok, TRUE) THEN 'required_columns'
              WHEN NOT coalesce(k.ok, TRUE) THEN 'non_null_keys'
              WHEN NOT l.ok THEN 'min_rows'
              WHEN NOT c.ok THEN 'non_empty'
              WHEN NOT coalesce(n.ok, TRUE) THEN 'null_rate' END AS failed_gate,
         c.clean_rows
  FROM landed l
  LEFT JOIN required r ON r.dataset = l.dataset
  LEFT JOIN keys k ON k.dataset = l.dataset
  LEFT JOIN kept c ON c.dataset = l.dataset
  LEFT JOIN rates n ON n.dataset = l.dataset)
SELECT dataset, CAST(2024 AS INTEGER) AS season, CAST(rows AS BIGINT) AS raw_rows,
       CAST(CASE WHEN failed_gate IS NULL THEN clean_rows END AS BIGINT) AS clean_rows,
       CASE WHEN failed_gate IS NULL THEN 'ok' ELSE 'failed' END AS status, failed_gate
FROM judged
"""
