"""The three feeds as declarative dataset specs over one pipeline.

A spec says which keys must be present at landing, how a raw season is cleaned,
what identifies a cleaned row and which columns are null-rate gated. Every
cleaning transform keys its deduplication on the season too, so cleaning many
seasons in one pass gives exactly what cleaning them one at a time gives.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.functions.scores import completeness
from seasonvault.functions.strings import normalize_trim, normalize_upper, normalize_upper_trim
from seasonvault.operators.columns import (
    cast_if_present,
    cast_required,
    filter_null_keys,
    rename_key,
)
from seasonvault.operators.dedup import (
    PBP_RESEND_SURVIVOR_ORDER_SQL,
    PBP_SURVIVOR_ORDER_SQL,
    ROSTERS_SURVIVOR_ORDER_SQL,
    SCHEDULES_SURVIVOR_ORDER_SQL,
    dedup_by_cast_key,
    dedup_by_key,
    dedup_most_complete,
)


def clean_schedules_rows(raw: DataFrame) -> DataFrame:
    """Drop null game ids, keep one row per season and game (latest delivery),
    type season and week, upper-case team codes keeping their padding."""
    df = filter_null_keys(raw, feeds.SCHEDULES_KEYS)
    df = dedup_by_key(df, (feeds.SEASON, *feeds.SCHEDULES_KEYS), prefer_latest=feeds.DELIVERED_AT)
    df = cast_required(df, (feeds.SEASON,))
    df = cast_if_present(df, feeds.SCHEDULES_COUNTERS)
    return normalize_upper(df, feeds.SCHEDULES_TEAM_CODES)


def clean_pbp_rows(raw: DataFrame) -> DataFrame:
    """Drop null keys, truncate play ids, keep one row per season, game and play
    (latest delivery), type the counters, upper-case the team codes."""
    df = filter_null_keys(raw, feeds.PBP_KEYS)
    df = dedup_by_cast_key(
        df, (feeds.SEASON, *feeds.PBP_KEYS), {"play_id": "int"}, prefer_latest=feeds.DELIVERED_AT
    )
    df = cast_required(df, (feeds.SEASON,))
    df = cast_if_present(df, feeds.PBP_COUNTERS)
    return normalize_upper(df, feeds.PBP_TEAM_CODES)


def clean_rosters_rows(raw: DataFrame) -> DataFrame:
    """Rename the player key, type season, trim and upper-case codes, trim names,
    drop null players, keep the most complete row per player and season."""
    df = rename_key(raw, feeds.ROSTERS_SOURCE_KEY, feeds.ROSTERS_PLAYER_KEY)
    df = cast_required(df, (feeds.SEASON,))
    df = normalize_upper_trim(df, feeds.ROSTERS_CODES)
    df = normalize_trim(df, feeds.ROSTERS_NAMES)
    df = filter_null_keys(df, (feeds.ROSTERS_PLAYER_KEY,))
    return dedup_most_complete(
        df, (feeds.ROSTERS_PLAYER_KEY, feeds.SEASON), feeds.ROSTERS_COMPLETENESS_FIELDS
    )


def latest_delivery(df: DataFrame) -> Column:
    """The delivery time of a row, or the same for all rows of a table without one."""
    return F.col(feeds.DELIVERED_AT) if feeds.DELIVERED_AT in df.columns else F.lit(0)


@dataclass(frozen=True)
class DatasetSpec:
    """One feed: landing keys, cleaning transform, cleaned-row key and gated columns.

    ``preference`` is what decides first between repeats of a key; the highest value wins.
    """

    name: str
    required_keys: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    clean_key: Callable[[DataFrame], list[Column]]
    null_rate_rules: tuple[tuple[str, float], ...]
    preference: Callable[[DataFrame], Column]
    renames: Mapping[str, str] = field(default_factory=dict)

    def cleaned_columns(self, landed_columns: list[str]) -> list[str]:
        """The order of cleaned columns for rows landed with ``landed_columns``."""
        return [self.renames.get(c, c) for c in landed_columns]


SCHEDULES = DatasetSpec(
    name="schedules",
    required_keys=feeds.SCHEDULES_KEYS,
    clean=clean_schedules_rows,
    clean_key=lambda df: [F.col("game_id")],
    null_rate_rules=feeds.SCHEDULES_NULL_RATE_RULES,
    preference=latest_delivery,
)

PBP = DatasetSpec(
    name="pbp",
    required_keys=feeds.PBP_KEYS,
    clean=clean_pbp_rows,
    clean_key=lambda df: [F.col("game_id"), F.col("play_id").cast("int")],
    null_rate_rules=feeds.PBP_NULL_RATE_RULES,
    preference=latest_delivery,
)

ROSTERS = DatasetSpec(
    name="rosters",
    required_keys=feeds.ROSTERS_KEYS,
    clean=clean_rosters_rows,
    clean_key=lambda df: [F.col(feeds.ROSTERS_SOURCE_KEY)],
    null_rate_rules=feeds.ROSTERS_NULL_RATE_RULES,
    preference=lambda df: completeness(df, feeds.ROSTERS_COMPLETENESS_FIELDS),
    renames={feeds.ROSTERS_SOURCE_KEY: feeds.ROSTERS_PLAYER_KEY},
)

SPECS = {spec.name: spec for spec in (SCHEDULES, PBP, ROSTERS)}


# Reference SQL (DuckDB, landed tables as views): the rows each cleaning emits,
# for every season at once, without the load time. Deduplication follows the
# survivor order of the dedup operators; casts truncate as Spark's do.
SCHEDULES_CLEANED_SQL = f"""
SELECT * REPLACE (CAST(trunc(week) AS INTEGER) AS week, upper(home_team) AS home_team,
                  upper(away_team) AS away_team)
FROM (
  SELECT * EXCLUDE (rn) REPLACE (CAST(season AS INTEGER) AS season) FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(season AS INTEGER), game_id
                                 ORDER BY {SCHEDULES_SURVIVOR_ORDER_SQL}) AS rn
    FROM schedules WHERE season IS NOT NULL AND game_id IS NOT NULL)
  WHERE rn = 1)
"""

PBP_CLEANED_SQL = f"""
SELECT * REPLACE (CAST(trunc(week) AS INTEGER) AS week, CAST(trunc(qtr) AS INTEGER) AS qtr,
                  CAST(trunc(down) AS INTEGER) AS down, CAST(trunc(ydstogo) AS INTEGER) AS ydstogo,
                  CAST(trunc(yardline_100) AS INTEGER) AS yardline_100,
                  upper(posteam) AS posteam, upper(defteam) AS defteam)
FROM (
  SELECT * EXCLUDE (rn) REPLACE (CAST(trunc(play_id) AS INTEGER) AS play_id,
                                 CAST(season AS INTEGER) AS season) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(season AS INTEGER), game_id, CAST(trunc(play_id) AS INTEGER)
        ORDER BY {PBP_SURVIVOR_ORDER_SQL}) AS rn
    FROM pbp WHERE season IS NOT NULL AND game_id IS NOT NULL AND play_id IS NOT NULL)
  WHERE rn = 1)
"""

PBP_RESEND_CLEANED_SQL = f"""
SELECT * REPLACE (CAST(trunc(week) AS INTEGER) AS week, CAST(trunc(qtr) AS INTEGER) AS qtr,
                  CAST(trunc(down) AS INTEGER) AS down, CAST(trunc(ydstogo) AS INTEGER) AS ydstogo,
                  CAST(trunc(yardline_100) AS INTEGER) AS yardline_100,
                  upper(posteam) AS posteam, upper(defteam) AS defteam)
FROM (
  SELECT * EXCLUDE (rn) REPLACE (CAST(trunc(play_id) AS INTEGER) AS play_id) FROM (
    SELECT *, CAST(2024 AS INTEGER) AS season, row_number() OVER (
        PARTITION BY game_id, CAST(trunc(play_id) AS INTEGER)
        ORDER BY {PBP_RESEND_SURVIVOR_ORDER_SQL}) AS rn
    FROM pbp_resend WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
  WHERE rn = 1)
"""

ROSTERS_CLEANED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, season
                               ORDER BY {ROSTERS_SURVIVOR_ORDER_SQL}) AS rn
  FROM (
    SELECT * REPLACE (CAST(season AS INTEGER) AS season, upper(trim(team, ' ')) AS team,
                      upper(trim(position, ' ')) AS position, trim(full_name, ' ') AS full_name,
                      trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
                      trim(player_name, ' ') AS player_name)
    RENAME (gsis_id AS player_id)
    FROM rosters WHERE season IS NOT NULL AND gsis_id IS NOT NULL))
WHERE rn = 1
"""
