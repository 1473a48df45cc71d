"""Link checks between the feeds.

Plays name their game (``game_id``, a schedules game) and their players
(``passer_player_id``, ``rusher_player_id``, ``receiver_player_id``, roster
``gsis_id`` values of the same season), but the feeds enforce neither link.
These audits count, per season, the references that find no partner, as a
quality gate between the cleaned tables.

Both sides are reduced to distinct keys per season before they meet, map-side
first, so the replayed hot game collapses to its few distinct ids before any
shuffle; the join itself is left to adaptive execution, which broadcasts a side
only once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.operators.columns import filter_null_keys
from seasonvault.sources.landing import read_landed

# Play columns that reference a roster player, with the role each stands for.
PLAYER_ROLES = (
    ("passer", "passer_player_id"),
    ("rusher", "rusher_player_id"),
    ("receiver", "receiver_player_id"),
)


def player_links(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per season and role: player references in plays and those missing from the roster.

    ``plays`` are keyed plays (non-null game and play ids); ``rosters`` hold
    ``gsis_id`` and ``season``. A reference is a non-null player id on a play.
    """
    roles = F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(column).alias("player_id"))
        for role, column in PLAYER_ROLES
    ]))
    refs = (
        plays.select(F.col(feeds.SEASON).cast("int").alias("season"), roles.alias("r"))
        .select("season", "r.role", "r.player_id")
        .where(F.col("player_id").isNotNull())
        .groupBy("season", "role", "player_id")
        .agg(F.count(F.lit(1)).alias("refs"))
    )
    known = (
        rosters.where(F.col(feeds.ROSTERS_SOURCE_KEY).isNotNull())
        .select(F.col(feeds.SEASON).cast("int").alias("season"),
                F.col(feeds.ROSTERS_SOURCE_KEY).alias("player_id"))
        .distinct()
        .withColumn("on_roster", F.lit(True))
    )
    missing = F.col("on_roster").isNull()
    return (
        refs.join(known, ["season", "player_id"], "left")
        .groupBy("season", "role")
        .agg(
            F.sum("refs").cast("bigint").alias("player_refs"),
            F.count(F.lit(1)).alias("players"),
            F.count_if(missing).alias("unmatched_players"),
            F.coalesce(F.sum(F.when(missing, F.col("refs"))), F.lit(0)).cast("bigint").alias("unmatched_refs"),
        )
    )


def game_links(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per season: plays, their distinct games, and those games missing from schedules."""
    games = (
        plays.groupBy(F.col(feeds.SEASON).cast("int").alias("season"), "game_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    scheduled = (
        schedules.where(F.col("game_id").isNotNull())
        .select("game_id").distinct().withColumn("scheduled", F.lit(True))
    )
    missing = F.col("scheduled").isNull()
    return (
        games.join(scheduled, "game_id", "left")
        .groupBy("season")
        .agg(
            F.sum("plays").cast("bigint").alias("plays"),
            F.count(F.lit(1)).alias("games"),
            F.count_if(missing).alias("unmatched_games"),
            F.coalesce(F.sum(F.when(missing, F.col("plays"))), F.lit(0)).cast("bigint").alias("unmatched_plays"),
        )
    )


def _keyed_plays(spark: SparkSession, landing_dir: str) -> DataFrame:
    plays = filter_null_keys(read_landed(spark, landing_dir, "pbp"), feeds.PBP_KEYS)
    return plays.where(F.col(feeds.SEASON).isNotNull())


def pbp_player_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and role, play player ids that match no roster player of that season."""
    return player_links(_keyed_plays(spark, landing_dir), read_landed(spark, landing_dir, "rosters"))


def pbp_game_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season, plays whose game is missing from the schedules."""
    return game_links(_keyed_plays(spark, landing_dir), read_landed(spark, landing_dir, "schedules"))


# Reference SQL (DuckDB, landed tables as views) for the two audits above.
PBP_PLAYER_LINKS_SQL = """
WITH plays AS (
  SELECT CAST(season AS INTEGER) AS season, passer_player_id, rusher_player_id, receiver_player_id
  FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IS NOT NULL),
refs AS (
  SELECT season, role, player_id, count(*) AS refs FROM (
    SELECT season, 'passer' AS role, passer_player_id AS player_id FROM plays
    UNION ALL SELECT season, 'rusher', rusher_player_id FROM plays
    UNION ALL SELECT season, 'receiver', receiver_player_id FROM plays)
  WHERE player_id IS NOT NULL GROUP BY ALL),
known AS (
  SELECT DISTINCT CAST(season AS INTEGER) AS season, gsis_id AS player_id
  FROM rosters WHERE gsis_id IS NOT NULL)
SELECT r.season, r.role, CAST(sum(r.refs) AS BIGINT) AS player_refs, count(*) AS players,
       CAST(count_if(k.player_id IS NULL) AS BIGINT) AS unmatched_players,
       CAST(coalesce(sum(CASE WHEN k.player_id IS NULL THEN r.refs END), 0) AS BIGINT) AS unmatched_refs
FROM refs r LEFT JOIN known k ON k.season = r.season AND k.player_id = r.player_id
GROUP BY r.season, r.role
"""

PBP_GAME_LINKS_SQL = """
WITH games AS (
  SELECT CAST(season AS INTEGER) AS season, game_id, count(*) AS plays
  FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IS NOT NULL
  GROUP BY ALL),
scheduled AS (SELECT DISTINCT game_id FROM schedules WHERE game_id IS NOT NULL)
SELECT g.season, CAST(sum(g.plays) AS BIGINT) AS plays, count(*) AS games,
       CAST(count_if(s.game_id IS NULL) AS BIGINT) AS unmatched_games,
       CAST(coalesce(sum(CASE WHEN s.game_id IS NULL THEN g.plays END), 0) AS BIGINT) AS unmatched_plays
FROM games g LEFT JOIN scheduled s ON s.game_id = g.game_id
GROUP BY g.season
"""
