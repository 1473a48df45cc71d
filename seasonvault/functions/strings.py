"""String normalisation of codes and names.

``trim`` removes leading and trailing U+0020 spaces only: tabs, non-breaking
spaces and inner (even doubled) spaces stay. Each operator changes only the
named columns the table has and never creates one; nulls stay null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.schema import present_columns
from seasonvault.sources.landing import read_landed


def normalize_upper(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Upper-case the named columns where present, keeping padding."""
    names = present_columns(df, columns)
    return df.withColumns({c: F.upper(F.col(c)) for c in names}) if names else df


def normalize_upper_trim(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces from both ends of the named columns where present, then upper-case."""
    names = present_columns(df, columns)
    return df.withColumns({c: F.upper(F.trim(F.col(c))) for c in names}) if names else df


def normalize_trim(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim spaces from both ends of the named columns where present, keeping case."""
    names = present_columns(df, columns)
    return df.withColumns({c: F.trim(F.col(c)) for c in names}) if names else df


def schedules_team_codes_upper(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed schedules with home and away team codes upper-cased, padding kept."""
    return normalize_upper(read_landed(spark, landing_dir, "schedules"), feeds.SCHEDULES_TEAM_CODES)


def rosters_codes_trimmed_upper(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rosters with team, position and team_abbr trimmed and upper-cased."""
    return normalize_upper_trim(read_landed(spark, landing_dir, "rosters"), feeds.ROSTERS_CODES)


def rosters_names_trimmed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rosters with the four name columns trimmed, case kept."""
    return normalize_trim(read_landed(spark, landing_dir, "rosters"), feeds.ROSTERS_NAMES)


# Reference SQL (DuckDB, landed tables as views) for the three functions above.
# trim(x, ' ') removes U+0020 only, as Spark's trim does.
SCHEDULES_TEAM_CODES_UPPER_SQL = """
SELECT * REPLACE (upper(away_team) AS away_team, upper(home_team) AS home_team)
FROM schedules
"""

ROSTERS_CODES_TRIMMED_UPPER_SQL = """
SELECT * REPLACE (upper(trim(team, ' ')) AS team, upper(trim(position, ' ')) AS position)
FROM rosters
"""

ROSTERS_NAMES_TRIMMED_SQL = """
SELECT * REPLACE (trim(full_name, ' ') AS full_name, trim(first_name, ' ') AS first_name,
                  trim(last_name, ' ') AS last_name, trim(player_name, ' ') AS player_name)
FROM rosters
"""
