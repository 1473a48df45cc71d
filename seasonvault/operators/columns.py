"""Projections and filters: the season column, key filters, integer casts, key rename.

Integer casts are strict whatever the session's ANSI setting: a fractional value
truncates toward zero and null stays null, while NaN, infinity, out-of-range
values and non-numeric strings fail the query instead of turning into null.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.schema import find_column, missing_columns, present_columns, quoted
from seasonvault.sources.landing import read_landed


class MissingColumnsError(ValueError):
    """A required column is absent; ``missing`` lists every one."""

    def __init__(self, what: str, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"{what}: missing required columns: {self.missing}")


def strict_cast(name: str, to: str = "int") -> Column:
    """Column ``name`` cast to ``to``; a non-null value that does not fit fails the query."""
    value = quoted(name)
    cast = value.try_cast(to)
    failure = F.raise_error(
        F.concat(F.lit(f"cannot cast {name} value "), value.cast("string"), F.lit(f" to {to}"))
    )
    return F.when(value.isNotNull() & cast.isNull(), failure.cast(to)).otherwise(cast)


def ensure_partition_column(df: DataFrame, season: int, column: str = feeds.SEASON) -> DataFrame:
    """Make sure ``column`` exists as an int.

    A table without it gets ``season`` on every row (appended last). A table that
    has it, under any letter case, keeps its values cast to int in place, under
    the canonical name; null stays null and no row is dropped.
    """
    stored = find_column(df, column, any_case=True)
    if stored is None:
        return df.withColumn(column, F.lit(int(season)).cast("int"))
    return df.select(
        *[strict_cast(c).alias(column) if c == stored else quoted(c) for c in df.columns]
    )


def filter_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows in which any key column is null; NaN and '' are values and stay."""
    conditions = [F.col(k).isNotNull() for k in keys]
    if not conditions:
        return df
    return df.where(reduce(lambda a, b: a & b, conditions))


def cast_required(df: DataFrame, columns: Iterable[str], to: str = "int") -> DataFrame:
    """Cast mandatory columns; raise ``MissingColumnsError`` naming every absent one."""
    columns = list(columns)
    missing = missing_columns(df, columns)
    if missing:
        raise MissingColumnsError("cast", missing)
    names = present_columns(df, columns)
    return df.withColumns({c: strict_cast(c, to) for c in names})


def cast_if_present(df: DataFrame, columns: Iterable[str], to: str = "int") -> DataFrame:
    """Cast the optional columns the table has; absent ones are skipped, never created."""
    names = present_columns(df, columns)
    return df.withColumns({c: strict_cast(c, to) for c in names}) if names else df


def rename_key(
    df: DataFrame,
    old: str = feeds.ROSTERS_SOURCE_KEY,
    new: str = feeds.ROSTERS_PLAYER_KEY,
) -> DataFrame:
    """Rename key ``old`` to ``new`` in place.

    Raises ``ValueError`` if ``old`` is absent or a column named ``new`` already
    exists, so the result never holds two columns of that name.
    """
    stored = find_column(df, old)
    if stored is None:
        raise ValueError(f"key column {old!r} is missing; columns are {df.columns}")
    clash = find_column(df, new)
    if clash is not None and clash != stored:
        raise ValueError(f"cannot rename {old!r} to {new!r}: a column {clash!r} already exists")
    return df.withColumnRenamed(stored, new)


def pbp_resend_with_season(spark: SparkSession, landing_dir: str, season: int = 2024) -> DataFrame:
    """The season-less play re-delivery with ``season`` added as an int column."""
    return ensure_partition_column(read_landed(spark, landing_dir, "pbp_resend"), season)


def pbp_with_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed plays whose game_id and play_id are both present."""
    return filter_null_keys(read_landed(spark, landing_dir, "pbp"), feeds.PBP_KEYS)


def pbp_with_int_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed plays with play_id and season cast to int (truncating)."""
    return cast_required(read_landed(spark, landing_dir, "pbp"), ("play_id", feeds.SEASON))


def pbp_resend_with_int_counters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The play re-delivery with its counter columns cast to int where present."""
    return cast_if_present(read_landed(spark, landing_dir, "pbp_resend"), feeds.PBP_COUNTERS)


def rosters_with_player_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rosters with gsis_id renamed player_id."""
    return rename_key(read_landed(spark, landing_dir, "rosters"))


# Reference SQL (DuckDB, landed tables as views) for the functions above.
# DuckDB rounds a double cast to int where Spark truncates, hence trunc().
PBP_RESEND_WITH_SEASON_SQL = """
SELECT *, CAST(2024 AS INTEGER) AS season FROM pbp_resend
"""

PBP_WITH_KEYS_SQL = """
SELECT * FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL
"""

PBP_WITH_INT_KEYS_SQL = """
SELECT * REPLACE (CAST(trunc(play_id) AS INTEGER) AS play_id, CAST(season AS INTEGER) AS season)
FROM pbp
"""

PBP_RESEND_WITH_INT_COUNTERS_SQL = """
SELECT * REPLACE (CAST(trunc(week) AS INTEGER) AS week, CAST(trunc(qtr) AS INTEGER) AS qtr,
                  CAST(trunc(down) AS INTEGER) AS down, CAST(trunc(ydstogo) AS INTEGER) AS ydstogo,
                  CAST(trunc(yardline_100) AS INTEGER) AS yardline_100)
FROM pbp_resend
"""

ROSTERS_WITH_PLAYER_KEY_SQL = """
SELECT * RENAME (gsis_id AS player_id) FROM rosters
"""
