"""Reporting tables over plays, games and rosters, written by season.

Each table first keeps one version of every game and play, over the few columns that it needs. That is the only
shuffle of the plays; what follows are sums by game or player.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.functions.strings import normalize_upper_trim
from seasonvault.operators.columns import filter_null_keys, strict_cast
from seasonvault.operators.dedup import keep_first
from seasonvault.plans.datasets import ROSTERS, ROSTERS_CLEANED_SQL
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import Lake, in_column_order, read_table, write_layer
from seasonvault.sources.workspace import fresh_lake

TEAM_GAME = [feeds.SEASON, "game_id", "team"]


def latest_versions(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys and ``columns`` of the latest delivery of each key; of several, the smallest by ``columns`` in turn.

    Rows with a null key are dropped. Season and play_id are compared as int.
    """
    rows = filter_null_keys(rows, keys).select(*keys, *columns, feeds.DELIVERED_AT)
    rows = rows.withColumns({k: strict_cast(k) for k in keys if k != "game_id"})
    order = [F.col(feeds.DELIVERED_AT).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in columns]]
    return keep_first(rows, [F.col(k) for k in keys], order).drop(feeds.DELIVERED_AT)


def number(value: str) -> Column:
    """The value, or null for NaN."""
    return F.when(~F.isnan(value), F.col(value))


def team_games(schedules: DataFrame) -> DataFrame:
    """Two rows for each game with two different teams and both scores: season, game_id, team, own and other score."""
    columns = ("home_team", "away_team", "home_score", "away_score")
    games = normalize_upper_trim(latest_versions(schedules, (feeds.SEASON, "game_id"), columns), columns[:2])
    games = games.withColumns({c: number(c) for c in columns[2:]})
    games = games.where("home_team <> away_team AND home_score IS NOT NULL AND away_score IS NOT NULL")
    sides = [F.struct(F.col(f"{a}_team").alias("team"), F.col(f"{a}_score").alias("own"), F.col(f"{b}_score").alias("other"))
             for a, b in (("home", "away"), ("away", "home"))]
    return games.select(feeds.SEASON, "game_id", F.inline(F.array(*sides)))


def team_plays(plays: DataFrame) -> DataFrame:
    """Plays and sums of epa by season, game and team, with the ball (``offense_``) and without (``defense_``)."""
    plays = latest_versions(plays, (feeds.SEASON, *feeds.PBP_KEYS), (*feeds.PBP_TEAM_CODES, "epa"))
    plays = normalize_upper_trim(plays, feeds.PBP_TEAM_CODES).withColumn("epa", number("epa"))
    roles = [F.struct(F.col(c).alias("team"), F.lit(i == 0).alias("offense")) for i, c in enumerate(feeds.PBP_TEAM_CODES)]
    sides = plays.select(feeds.SEASON, "game_id", "epa", F.inline(F.array(*roles))).where("team IS NOT NULL")
    sums = []
    for role, own in (("offense", F.col("offense")), ("defense", ~F.col("offense"))):
        epa = F.when(own, F.col("epa"))
        sums += [F.count_if(own).alias(f"{role}_plays"), F.count(epa).alias(f"{role}_rated"), F.sum(epa).alias(f"{role}_epa")]
    return sides.groupBy(*TEAM_GAME).agg(*sums)


def team_seasons(schedules: DataFrame, plays: DataFrame) -> DataFrame:
    """Results, points and efficiency of every team and season with a finished game."""
    def games(condition: str) -> Column:
        return F.count_if(F.expr(condition))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    def mean(role: str) -> Column:
        return F.try_divide(F.sum(f"{role}_epa"), F.sum(f"{role}_rated"))

    # A game has one row of sums per team, so the join is as small as the schedule.
    rows = team_games(schedules).join(team_plays(plays), TEAM_GAME, "left")
    return rows.groupBy(feeds.SEASON, "team").agg(
        F.count("*").alias("games"),
        games("own > other").alias("wins"),
        games("own < other").alias("losses"),
        games("own = other").alias("ties"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
        total("offense_plays").alias("offense_plays"),
        mean("offense").alias("offense_epa"),
        total("defense_plays").alias("defense_plays"),
        mean("defense").alias("defense_epa"),
    )


def player_weeks(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Weekly statistics of every player that a play names, with name and position of that season's roster."""
    roles = {
        "passer_player_id": ("passes", "passing_yards"),
        "rusher_player_id": ("rushes", "rushing_yards"),
        "receiver_player_id": ("catches", "receiving_yards"),
    }
    plays = latest_versions(plays, (feeds.SEASON, *feeds.PBP_KEYS), ("week", "yards_gained", "epa", *roles))
    plays = plays.withColumns({"week": strict_cast("week"), "yards_gained": number("yards_gained"), "epa": number("epa")})
    # A player in two roles of one play is one row of it.
    named = F.explode(F.array_distinct(F.array_compact(F.array(*roles)))).alias("player_id")
    sums = []
    for role, (count, yards) in roles.items():
        own = F.coalesce(F.col(role) == F.col("player_id"), F.lit(False))
        sums += [F.count_if(own).alias(count), F.coalesce(F.sum(F.when(own, F.col("yards_gained"))), F.lit(0.0)).alias(yards)]
    sums.append(F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa"))
    weeks = plays.select("*", named).groupBy(feeds.SEASON, "week", "player_id").agg(*sums)
    players = ROSTERS.clean(rosters).select(feeds.SEASON, "player_id", "full_name", "position")
    measures = [c for c in weeks.columns if c not in (feeds.SEASON, "week", "player_id")]
    return weeks.join(players, [feeds.SEASON, "player_id"], "left").select(
        feeds.SEASON, "week", "player_id", "full_name", "position", *measures
    )


def _written(spark: SparkSession, table: DataFrame, name: str, lake: Lake | None) -> DataFrame:
    path = write_layer(table, (lake or fresh_lake(spark)).gold(name), rebalance=True)
    return in_column_order(read_table(spark, path), table.columns)


def gold_team_seasons(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the season table of all teams from the landed schedules and plays, and read it back."""
    table = team_seasons(read_landed(spark, landing_dir, "schedules"), read_landed(spark, landing_dir, "pbp"))
    return _written(spark, table, "team_seasons", lake)


def gold_player_weeks(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the weekly player statistics from the landed plays and rosters, and read them back."""
    table = player_weeks(read_landed(spark, landing_dir, "pbp"), read_landed(spark, landing_dir, "rosters"))
    return _written(spark, table, "player_weeks", lake)


# Reference SQL (DuckDB, landed tables as views). Sums of floating-point numbers can differ in their last digits.
_PLAYS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT CAST(season AS INTEGER) AS season, game_id, CAST(trunc(week) AS INTEGER) AS week, {columns},
         row_number() OVER (PARTITION BY season, game_id, CAST(trunc(play_id) AS INTEGER)
                            ORDER BY delivered_at DESC NULLS LAST, {order}) AS rn
  FROM pbp WHERE season IS NOT NULL AND game_id IS NOT NULL AND play_id IS NOT NULL)
WHERE rn = 1
"""

GOLD_TEAM_SEASONS_SQL = f"""
WITH games AS (
  SELECT season, game_id, upper(trim(home_team, ' ')) AS home, upper(trim(away_team, ' ')) AS away, home_score, away_score
  FROM (SELECT *, row_number() OVER (PARTITION BY season, game_id ORDER BY delivered_at DESC NULLS LAST,
               home_team NULLS LAST, away_team NULLS LAST, home_score NULLS LAST, away_score NULLS LAST) AS rn
        FROM schedules WHERE season IS NOT NULL AND game_id IS NOT NULL)
  WHERE rn = 1),
counted AS (
  SELECT * FROM games WHERE home <> away AND NOT isnan(home_score) AND NOT isnan(away_score)),
sides AS (
  SELECT season, game_id, home AS team, home_score AS own, away_score AS other FROM counted
  UNION ALL SELECT season, game_id, away, away_score, home_score FROM counted),
plays AS ({_PLAYS_SQL.format(columns="posteam, defteam, epa", order="posteam NULLS LAST, defteam NULLS LAST, epa NULLS LAST")}),
roles AS (
  SELECT season, game_id, upper(trim(posteam, ' ')) AS team, TRUE AS offense, CASE WHEN NOT isnan(epa) THEN epa END AS epa FROM plays
  UNION ALL SELECT season, game_id, upper(trim(defteam, ' ')), FALSE, CASE WHEN NOT isnan(epa) THEN epa END FROM plays),
efficiency AS (
  SELECT season, team, count(*) FILTER (WHERE offense) AS offense_plays, avg(epa) FILTER (WHERE offense) AS offense_epa,
         count(*) FILTER (WHERE NOT offense) AS defense_plays, avg(epa) FILTER (WHERE NOT offense) AS defense_epa
  FROM roles SEMI JOIN sides USING (season, game_id, team) GROUP BY ALL)
SELECT CAST(season AS INTEGER) AS season, team, count(*) AS games, count(*) FILTER (WHERE own > other) AS wins,
       count(*) FILTER (WHERE own < other) AS losses, count(*) FILTER (WHERE own = other) AS ties, sum(own) AS points_for,
       sum(other) AS points_against, coalesce(any_value(offense_plays), 0) AS offense_plays,
       any_value(offense_epa) AS offense_epa, coalesce(any_value(defense_plays), 0) AS defense_plays,
       any_value(defense_epa) AS defense_epa
FROM sides LEFT JOIN efficiency USING (season, team) GROUP BY season, team
"""

_ROLES = ("passer_player_id", "rusher_player_id", "receiver_player_id")
_NAMED = ", ".join(_ROLES)

GOLD_PLAYER_WEEKS_SQL = f"""
WITH plays AS ({_PLAYS_SQL.format(
    columns=f"yards_gained, epa, {_NAMED}",
    order=", ".join(f"pbp.{c} NULLS LAST" for c in ("week", "yards_gained", "epa", *_ROLES)),
)}),
numbers AS (
  SELECT season, week, CASE WHEN NOT isnan(yards_gained) THEN yards_gained ELSE 0 END AS yards,
         CASE WHEN NOT isnan(epa) THEN epa ELSE 0 END AS epa, {_NAMED} FROM plays),
named AS (
  SELECT *, unnest(list_distinct([{_NAMED}])) AS player_id FROM numbers)
SELECT n.season, n.week, n.player_id, any_value(r.full_name) AS full_name, any_value(r.position) AS position,
       count(*) FILTER (WHERE passer_player_id = n.player_id) AS passes,
       coalesce(sum(yards) FILTER (WHERE passer_player_id = n.player_id), 0) AS passing_yards,
       count(*) FILTER (WHERE rusher_player_id = n.player_id) AS rushes,
       coalesce(sum(yards) FILTER (WHERE rusher_player_id = n.player_id), 0) AS rushing_yards,
       count(*) FILTER (WHERE receiver_player_id = n.player_id) AS catches,
       coalesce(sum(yards) FILTER (WHERE receiver_player_id = n.player_id), 0) AS receiving_yards, sum(epa) AS epa
FROM named n LEFT JOIN ({ROSTERS_CLEANED_SQL}) r ON r.season = n.season AND r.player_id = n.player_id
WHERE n.player_id IS NOT NULL GROUP BY n.season, n.week, n.player_id
"""
