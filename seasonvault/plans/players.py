"""Players across sources and seasons: one player behind many ids, and the teams each belonged to.

Every row that names a player by two ids or more links them, and ids connected through any chain of rows are the same
player. The links are a graph, and its connected components are the players.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonvault.operators.columns import filter_null_keys, strict_cast
from seasonvault.operators.components import connected_components
from seasonvault.schema import present_columns
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import Lake, write_layer
from seasonvault.sources.workspace import fresh_lake, settled

# Id types from the one that names a player best to the one that names it last.
ID_TYPES = ("gsis_id", "espn_id", "draft_id", "combine_id", "stats_id")


def linked_ids(rows: DataFrame) -> DataFrame:
    """Links (a, b) between the ids in each of ``rows``, which has any of the id columns; a single id links to itself.

    A node is the position of its id type followed by the id, so the smallest node of a player is also its best id.
    """
    nodes = [
        F.when(F.col(name) != "", F.concat(F.lit(str(ID_TYPES.index(name))), F.col(name)))
        for name in present_columns(rows, ID_TYPES)
    ]
    ids = rows.select(F.array_compact(F.array(*nodes)).alias("ids")).where(F.size("ids") > 0)
    return ids.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).distinct()


def player_ids_map(*sources: DataFrame) -> DataFrame:
    """Every id in ``sources`` with its player: id_type, id, player_key and gsis_ids.

    ``player_key`` is the player's smallest id of the first type it has. ``gsis_ids`` counts its distinct gsis_id;
    more than one means that the sources contradict each other. Null and empty ids link nothing.
    """
    links = settled(reduce(DataFrame.union, map(linked_ids, sources)), "id_links")
    players = connected_components(links)
    alone = links.select(F.col("b").alias("id")).distinct().join(players, "id", "left")
    nodes = settled(alone.select("id", F.coalesce("component", "id").alias("player")), "players")
    conflicts = nodes.groupBy("player").agg(F.count_if(F.col("id").startswith("0")).alias("gsis_ids"))
    kind = F.element_at(F.array(*map(F.lit, ID_TYPES)), F.substring("id", 1, 1).cast("int") + 1)
    return nodes.join(conflicts, "player").select(
        kind.alias("id_type"), F.expr("substring(id, 2)").alias("id"), F.expr("substring(player, 2)").alias("player_key"), "gsis_ids"
    )


def player_id_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The players behind all ids of the landed id links and rosters."""
    return player_ids_map(read_landed(spark, landing_dir, "player_ids"), read_landed(spark, landing_dir, "rosters"))


def player_stints(rosters: DataFrame) -> DataFrame:
    """From which season to which each player belonged to each team, and in which positions.

    A stint is a run of consecutive seasons in which any row names the team; another team in the same season does not
    end it. Codes lose outer spaces and tabs and become upper-case, and an empty one counts as null. Rows without
    player or team say nothing. ``positions`` holds the distinct positions of the stint in order.
    """
    code = {c: F.nullif(F.upper(F.trim(F.col(c), F.lit(" \t"))), F.lit("")) for c in ("team", "position")}
    codes = [value.alias(name) for name, value in code.items()]
    rows = rosters.select(F.col("gsis_id").alias("player_id"), strict_cast("season").alias("season"), *codes)
    rows = filter_null_keys(rows, ("player_id", "team", "season"))
    # One row per season first, so that repeats never meet in a window.
    seasons = rows.groupBy("player_id", "team", "season").agg(F.collect_set("position").alias("positions"))
    # Within a run of consecutive seasons, season and row number grow alike.
    number = F.row_number().over(Window.partitionBy("player_id", "team").orderBy("season"))
    stints = seasons.withColumn("run", F.col("season") - number).groupBy("player_id", "team", "run")
    return stints.agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("positions"),
    ).drop("run")


def gold_player_stints(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the history of all players' teams from the landed rosters, and read it back."""
    stints = player_stints(read_landed(spark, landing_dir, "rosters"))
    path = write_layer(stints, (lake or fresh_lake(spark)).gold("player_stints"), partition_by=())
    return spark.read.schema(stints.schema).parquet(path)


# Reference SQL (DuckDB, landed tables as views) for the stints.
GOLD_PLAYER_STINTS_SQL = """
WITH codes AS (
  SELECT gsis_id AS player_id, season, nullif(upper(trim(team, chr(32) || chr(9))), '') AS team,
         nullif(upper(trim(position, chr(32) || chr(9))), '') AS position
  FROM rosters),
runs AS (
  SELECT *, season - dense_rank() OVER (PARTITION BY player_id, team ORDER BY season) AS run
  FROM codes WHERE player_id IS NOT NULL AND team IS NOT NULL AND season IS NOT NULL)
SELECT player_id, team, CAST(min(season) AS INTEGER) AS first_season, CAST(max(season) AS INTEGER) AS last_season,
       coalesce(list_sort(list(DISTINCT position) FILTER (WHERE position IS NOT NULL)), []) AS positions
FROM runs GROUP BY player_id, team, run
"""
