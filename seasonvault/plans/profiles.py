"""Repeat profile of the play feed: what deduplication will have to resolve.

Per season, over plays with both keys: how many rows arrived, how many distinct
plays (game and int play id) they describe, how many rows are exact copies of
another, how many are sub-entries (fractional play ids), and how many plays
arrived in more than one version (corrections, or a play and its sub-entries).

Exact copies are removed by a distinct over whole rows, which Spark combines on
the map side before its shuffle, so a replayed game collapses early. Each of the
three aggregates is keyed by season or finer and yields a handful of rows per
season; the two per-season results are joined at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.operators.columns import filter_null_keys
from seasonvault.sources.landing import read_landed


def repeat_profile(plays: DataFrame) -> DataFrame:
    """Per season: rows, plays, distinct rows, exact copies, sub-entry rows, multi-version plays."""
    keyed = filter_null_keys(plays, feeds.PBP_KEYS).where(F.col(feeds.SEASON).isNotNull())
    season = F.col(feeds.SEASON).cast("int").alias("season")
    arrived = keyed.groupBy(season).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("play_id") != F.floor("play_id")).alias("sub_entry_rows"),
    )
    versions = (
        keyed.distinct()
        .groupBy(season, "game_id", F.col("play_id").cast("int").alias("play"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("versions").cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("versions") > 1).alias("multi_version_plays"),
        )
    )
    return arrived.join(versions, "season").select(
        "season",
        "rows",
        "plays",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        "sub_entry_rows",
        "multi_version_plays",
    )


def pbp_repeat_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The repeat profile of the landed plays, per season."""
    return repeat_profile(read_landed(spark, landing_dir, "pbp"))


# Reference SQL (DuckDB, landed tables as views) for pbp_repeat_profile.
PBP_REPEAT_PROFILE_SQL = """
WITH keyed AS (
  SELECT * FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IS NOT NULL),
arrived AS (
  SELECT CAST(season AS INTEGER) AS season, count(*) AS rows,
         CAST(count_if(play_id <> floor(play_id)) AS BIGINT) AS sub_entry_rows
  FROM keyed GROUP BY 1),
versions AS (
  SELECT CAST(season AS INTEGER) AS season, game_id, CAST(trunc(play_id) AS INTEGER) AS play,
         count(*) AS versions
  FROM (SELECT DISTINCT * FROM keyed) GROUP BY 1, 2, 3),
per_season AS (
  SELECT season, count(*) AS plays, CAST(sum(versions) AS BIGINT) AS distinct_rows,
         CAST(count_if(versions > 1) AS BIGINT) AS multi_version_plays
  FROM versions GROUP BY season)
SELECT a.season, a.rows, p.plays, p.distinct_rows, a.rows - p.distinct_rows AS exact_copies,
       a.sub_entry_rows, p.multi_version_plays
FROM arrived a JOIN per_season p ON p.season = a.season
"""
