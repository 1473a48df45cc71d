"""Keeping one whole row per key.

Every operator here keeps exactly one input row per key, whole and unmerged.
Which repeat survives is decided by a total order, so reruns, retried tasks and
re-partitioned inputs always keep the same row: first the caller's preference
(for the feeds, the latest delivery), then every remaining column ascending with
nulls last, in schema order. Rows that tie on all of that are identical in the
output, so the choice between them does not matter.

The plan is a top-1 per key by ``row_number``. Spark runs it as a partial
group limit before the shuffle and a final one after it, so a key repeated
millions of times (a replayed game, say) leaves each map task as a single row;
no task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonvault import feeds
from seasonvault.functions.scores import completeness
from seasonvault.operators.columns import filter_null_keys, rename_key, strict_cast
from seasonvault.schema import fresh_name
from seasonvault.sources.landing import read_landed


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _has_map(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.MapType):
        return True
    if isinstance(data_type, T.ArrayType):
        return _has_map(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return any(_has_map(f.dataType) for f in data_type.fields)
    return False


def survivor_order(
    df: DataFrame,
    leading: Sequence[Column] = (),
    exclude: Iterable[str] = (),
) -> list[Column]:
    """``leading`` orderings, then every other column ascending, nulls last.

    Columns named in ``exclude`` (the key, which is constant within a group, and
    columns already ordered in ``leading``) are skipped. Maps have no order, so a
    column holding one is compared by its JSON text.
    """
    skip = {name.lower() for name in exclude}
    order = list(leading)
    for field in df.schema.fields:
        if field.name.lower() in skip:
            continue
        column = _quoted(field.name)
        if _has_map(field.dataType):
            column = F.to_json(column)
        order.append(column.asc_nulls_last())
    return order


def _latest_first(df: DataFrame, prefer_latest: str | None) -> tuple[list[Column], list[str]]:
    if prefer_latest and prefer_latest in df.columns:
        return [_quoted(prefer_latest).desc_nulls_last()], [prefer_latest]
    return [], []


def keep_first(df: DataFrame, partition_by: Sequence[Column], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each group of ``partition_by`` under ``order_by``."""
    rank = fresh_name(df, "_survivor_rank")
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    *,
    prefer_latest: str | None = None,
) -> DataFrame:
    """One whole row per distinct value of ``keys``; all-null keys form one group.

    ``prefer_latest`` names a timestamp column whose latest value wins.
    """
    leading, ordered = _latest_first(df, prefer_latest)
    order = survivor_order(df, leading, exclude=[*keys, *ordered])
    return keep_first(df, [_quoted(k) for k in keys], order)


def dedup_by_cast_key(
    df: DataFrame,
    keys: Sequence[str],
    casts: Mapping[str, str],
    *,
    prefer_latest: str | None = None,
) -> DataFrame:
    """Cast the ``casts`` key columns first, then keep one whole row per key.

    With ``play_id`` cast to int, sub-entries such as 812.5 fall onto play 812
    and compete with it for the one surviving row.
    """
    leading, ordered = _latest_first(df, prefer_latest)
    order = survivor_order(df, leading, exclude=[*keys, *ordered])
    groups = [strict_cast(k, casts[k]) if k in casts else _quoted(k) for k in keys]
    kept = keep_first(df, groups, order)
    return kept.withColumns({k: strict_cast(k, t) for k, t in casts.items()})


def dedup_most_complete(
    df: DataFrame,
    keys: Sequence[str],
    candidates: Iterable[str] = feeds.ROSTERS_COMPLETENESS_FIELDS,
    *,
    prefer_latest: str | None = None,
) -> DataFrame:
    """Per key, the one row with the most filled candidate fields, whole.

    The score is not kept. Among rows of equal score the usual survivor order
    decides, so a player on two teams in one season keeps exactly one of them.
    """
    latest, ordered = _latest_first(df, prefer_latest)
    leading = [completeness(df, candidates).desc(), *latest]
    order = survivor_order(df, leading, exclude=[*keys, *ordered])
    return keep_first(df, [_quoted(k) for k in keys], order)


def schedules_one_per_game(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed schedules of all seasons, one row per game_id, latest delivery first."""
    schedules = read_landed(spark, landing_dir, "schedules")
    return dedup_by_key(schedules, feeds.SCHEDULES_KEYS, prefer_latest=feeds.DELIVERED_AT)


def pbp_one_per_play(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed plays with both keys, one row per game and int play id, latest delivery first."""
    plays = filter_null_keys(read_landed(spark, landing_dir, "pbp"), feeds.PBP_KEYS)
    return dedup_by_cast_key(
        plays, feeds.PBP_KEYS, {"play_id": "int"}, prefer_latest=feeds.DELIVERED_AT
    )


def rosters_most_complete(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rosters with a player key, the most complete row per player and season."""
    rosters = filter_null_keys(read_landed(spark, landing_dir, "rosters"), feeds.ROSTERS_KEYS)
    return dedup_most_complete(
        rename_key(rosters), (feeds.ROSTERS_PLAYER_KEY, feeds.SEASON)
    )


# Reference SQL (DuckDB, landed tables as views). Each ORDER BY spells out the
# survivor order above for one feed: the preference, then every non-key column
# in schema order, ascending with nulls last.
SCHEDULES_SURVIVOR_ORDER_SQL = """
delivered_at DESC NULLS LAST, season NULLS LAST, game_type NULLS LAST, week NULLS LAST,
gameday NULLS LAST, weekday NULLS LAST, gametime NULLS LAST, away_team NULLS LAST,
away_score NULLS LAST, home_team NULLS LAST, home_score NULLS LAST, location NULLS LAST,
overtime NULLS LAST, spread_line NULLS LAST, total_line NULLS LAST, roof NULLS LAST,
surface NULLS LAST, temp NULLS LAST, wind NULLS LAST, stadium NULLS LAST,
referee NULLS LAST, notes NULLS LAST
"""

PBP_SURVIVOR_ORDER_SQL = """
delivered_at DESC NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
season_type NULLS LAST, week NULLS LAST, posteam NULLS LAST, posteam_type NULLS LAST,
defteam NULLS LAST, side_of_field NULLS LAST, yardline_100 NULLS LAST, game_date NULLS LAST,
quarter_seconds_remaining NULLS LAST, game_seconds_remaining NULLS LAST, drive NULLS LAST,
qtr NULLS LAST, down NULLS LAST, goal_to_go NULLS LAST, "time" NULLS LAST,
ydstogo NULLS LAST, "desc" NULLS LAST, play_type NULLS LAST, yards_gained NULLS LAST,
shotgun NULLS LAST, pass_length NULLS LAST, pass_location NULLS LAST, air_yards NULLS LAST,
run_location NULLS LAST, posteam_score NULLS LAST, defteam_score NULLS LAST, ep NULLS LAST,
epa NULLS LAST, wp NULLS LAST, passer_player_id NULLS LAST, rusher_player_id NULLS LAST,
receiver_player_id NULLS LAST, season NULLS LAST
"""

# The re-delivery has xpass after wp and stands for one season (a key there).
PBP_RESEND_SURVIVOR_ORDER_SQL = """
delivered_at DESC NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
season_type NULLS LAST, week NULLS LAST, posteam NULLS LAST, posteam_type NULLS LAST,
defteam NULLS LAST, side_of_field NULLS LAST, yardline_100 NULLS LAST, game_date NULLS LAST,
quarter_seconds_remaining NULLS LAST, game_seconds_remaining NULLS LAST, drive NULLS LAST,
qtr NULLS LAST, down NULLS LAST, goal_to_go NULLS LAST, "time" NULLS LAST,
ydstogo NULLS LAST, "desc" NULLS LAST, play_type NULLS LAST, yards_gained NULLS LAST,
shotgun NULLS LAST, pass_length NULLS LAST, pass_location NULLS LAST, air_yards NULLS LAST,
run_location NULLS LAST, posteam_score NULLS LAST, defteam_score NULLS LAST, ep NULLS LAST,
epa NULLS LAST, wp NULLS LAST, xpass NULLS LAST, passer_player_id NULLS LAST,
rusher_player_id NULLS LAST, receiver_player_id NULLS LAST
"""

ROSTERS_COMPLETENESS_SQL_EXPR = """
(team IS NOT NULL)::INT + (position IS NOT NULL)::INT + (player_name IS NOT NULL)::INT
+ (full_name IS NOT NULL)::INT + (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT
+ (college IS NOT NULL)::INT + (height IS NOT NULL)::INT + (weight IS NOT NULL)::INT
+ (birth_date IS NOT NULL)::INT + (age IS NOT NULL)::INT
"""

ROSTERS_SURVIVOR_ORDER_SQL = f"""
{ROSTERS_COMPLETENESS_SQL_EXPR} DESC,
team NULLS LAST, position NULLS LAST, depth_chart_position NULLS LAST,
jersey_number NULLS LAST, status NULLS LAST, full_name NULLS LAST, first_name NULLS LAST,
last_name NULLS LAST, player_name NULLS LAST, birth_date NULLS LAST, height NULLS LAST,
weight NULLS LAST, college NULLS LAST, espn_id NULLS LAST, years_exp NULLS LAST,
headshot_url NULLS LAST, entry_year NULLS LAST, draft_number NULLS LAST, age NULLS LAST
"""

SCHEDULES_ONE_PER_GAME_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY {SCHEDULES_SURVIVOR_ORDER_SQL}) AS rn
  FROM schedules)
WHERE rn = 1
"""

PBP_ONE_PER_PLAY_SQL = f"""
SELECT * EXCLUDE (rn) REPLACE (CAST(trunc(play_id) AS INTEGER) AS play_id) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY game_id, CAST(trunc(play_id) AS INTEGER)
      ORDER BY {PBP_SURVIVOR_ORDER_SQL}) AS rn
  FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
WHERE rn = 1
"""

ROSTERS_MOST_COMPLETE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY player_id, season ORDER BY {ROSTERS_SURVIVOR_ORDER_SQL}) AS rn
  FROM (SELECT * RENAME (gsis_id AS player_id) FROM rosters WHERE gsis_id IS NOT NULL))
WHERE rn = 1
"""
