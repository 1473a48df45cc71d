"""Gate reports over a whole landing folder.

These answer, for every feed and season at once, what each gate of the layer
pipelines would decide, without writing anything: a data-quality audit of the
landed feeds. Each report is a single Spark plan; the per-feed parts are
independent aggregates joined only to small, bounded season lists.

``pbp_resend`` is a full re-delivery of one season without a season column, so
it is checked as standing for that season.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.operators.columns import filter_null_keys, strict_cast
from seasonvault.operators.dedup import (
    PBP_SURVIVOR_ORDER_SQL,
    ROSTERS_SURVIVOR_ORDER_SQL,
    SCHEDULES_SURVIVOR_ORDER_SQL,
)
from seasonvault.operators.gates import (
    cleaned_metrics,
    landing_metrics,
    min_rows_report,
    non_empty_report,
    non_null_keys_report,
    null_rate_report,
    required_columns_report,
)
from seasonvault.plans.datasets import PBP, ROSTERS, SCHEDULES, DatasetSpec
from seasonvault.sources.landing import read_landed
from seasonvault.sources.workspace import settled

# The season a re-delivery stands for.
RESEND_SEASON = 2024

# Landed tables checked at landing: (dataset, required keys, season it stands for).
LANDING_CHECKS = (
    ("schedules", feeds.SCHEDULES_KEYS, None),
    ("pbp", feeds.PBP_KEYS, None),
    ("rosters", feeds.ROSTERS_KEYS, None),
    ("pbp_resend", feeds.PBP_KEYS, RESEND_SEASON),
)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def gate_required_columns_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and required key: is the column present? Reads schemas only."""
    return _union(
        required_columns_report(spark, name, read_landed(spark, landing_dir, name), keys)
        for name, keys, _ in LANDING_CHECKS
    )


def gate_non_null_keys_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed, season present and required key: rows with the key null."""
    return _union(
        non_null_keys_report(
            landing_metrics(read_landed(spark, landing_dir, name), keys, season), name, keys
        )
        for name, keys, season in LANDING_CHECKS
    )


def gate_min_rows_report(
    spark: SparkSession,
    landing_dir: str,
    seasons: Iterable[int] = feeds.ALL_SEASONS,
    min_rows: int = 1,
) -> DataFrame:
    """Per feed and requested season (a re-delivery: its own season): enough rows?"""
    seasons = list(seasons)
    return _union(
        min_rows_report(
            spark,
            landing_metrics(read_landed(spark, landing_dir, name), keys, season),
            name,
            [season] if season is not None else seasons,
            min_rows,
        )
        for name, keys, season in LANDING_CHECKS
    )


def gate_non_empty_report(
    spark: SparkSession, landing_dir: str, seasons: Iterable[int] = feeds.ALL_SEASONS
) -> DataFrame:
    """Per feed and requested season: how many rows cleaning keeps (its distinct keys)."""
    seasons = list(seasons)
    reports = []
    for spec in (SCHEDULES, PBP, ROSTERS):
        landed = read_landed(spark, landing_dir, spec.name)
        keys = spec.clean_key(landed)
        counts = (
            landed.groupBy(F.col(feeds.SEASON).cast("int").alias("season"))
            .agg(F.count_distinct(*keys).alias("rows"))
        )
        reports.append(non_empty_report(spark, counts, spec.name, seasons))
    return _union(reports)


def null_flags_by_key(spec: DatasetSpec, typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each key that cleaning keeps: season, the key (``key_0``...), whether each of ``columns`` is null in the row
    that survives (``null_0``...), and ``open`` where that hangs on which of several equally preferred rows it is.

    Only the key, the preference and one flag per column are shuffled, one row per key and task.
    """
    first = spec.preference(typed)
    keys = [k.alias(f"key_{i}") for i, k in enumerate(spec.clean_key(typed))]
    nulls = [F.col(c).isNull() for c in columns]
    # The highest preference with a null and with a value: where both are at the top, the flag is open.
    flags = [F.max(F.struct("first", flag)).alias(flag) for i in range(len(columns)) for flag in (f"null_{i}", f"value_{i}")]
    rows = filter_null_keys(typed, spec.required_keys).select(
        feeds.SEASON, *keys, first.alias("first"),
        *[n.alias(f"null_{i}") for i, n in enumerate(nulls)], *[(~n).alias(f"value_{i}") for i, n in enumerate(nulls)],
    )
    names = [feeds.SEASON, *[f"key_{i}" for i in range(len(keys))]]
    found = rows.groupBy(*names).agg(*flags) if flags else rows.select(*names).distinct()
    both = [F.col(f"null_{i}.null_{i}") & F.col(f"value_{i}.value_{i}") for i in range(len(columns))]
    is_open = reduce(lambda a, b: a | b, both, F.lit(False)).alias("open")
    return found.select(*names, *[F.col(f"null_{i}.null_{i}").alias(f"null_{i}") for i in range(len(columns))], is_open)


def survivor_null_counts(spec: DatasetSpec, typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``cleaned_metrics`` of the rows that cleaning emits, cleaning only those keys whose flags are open."""
    found = settled(null_flags_by_key(spec, typed, columns), "null_flags")
    nulls = [F.count_if(f"null_{i}").alias(f"null_{i}") for i in range(len(columns))]
    metrics = found.where("NOT open").groupBy("season").agg(F.count("*").alias("rows"), *nulls)
    names = [c for c in found.columns if c.startswith("key_")]
    undecided = settled(found.where("open").select("season", *names), "undecided")
    if undecided.isEmpty():
        return metrics
    # Stored by itself, the list of keys has a known size, and a short one is sent to the plays instead of shuffling them.
    same = [typed[feeds.SEASON] == undecided["season"]]
    same += [key == undecided[name] for key, name in zip(spec.clean_key(typed), names)]
    rows = typed.join(undecided, reduce(lambda a, b: a & b, same), "left_semi")
    sums = [F.sum(c).alias(c) for c in metrics.columns if c != "season"]
    return metrics.unionByName(cleaned_metrics(spec.clean(rows), columns)).groupBy("season").agg(*sums)


def gate_null_rate_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed, season with landed rows and gated column: null share of the cleaned rows.

    The cleaned rows are what each season's cleaning emits, after deduplication. Which repeat of a key survives only
    matters where the best ones differ in what is null, so whole rows are compared for these keys alone.
    """
    reports = []
    for spec in (SCHEDULES, PBP, ROSTERS):
        landed = read_landed(spark, landing_dir, spec.name)
        typed = landed.withColumn(feeds.SEASON, strict_cast(feeds.SEASON)).where(
            F.col(feeds.SEASON).isNotNull()
        )
        present = [c for c, _ in spec.null_rate_rules if c in typed.columns]
        metrics = survivor_null_counts(spec, typed, present)
        with_rows = typed.select(feeds.SEASON).distinct()
        metrics = with_rows.join(metrics, "season", "left").select(
            "season",
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
            *[F.coalesce(F.col(f"null_{i}"), F.lit(0)).alias(f"null_{i}") for i in range(len(present))],
        )
        reports.append(null_rate_report(metrics, spec.name, spec.null_rate_rules, present))
    return _union(reports)


# Reference SQL (DuckDB, landed tables as views) for the reports above.
GATE_REQUIRED_COLUMNS_SQL = """
WITH required(dataset, "column") AS (
  VALUES ('schedules', 'game_id'), ('pbp', 'game_id'), ('pbp', 'play_id'),
         ('rosters', 'gsis_id'), ('pbp_resend', 'game_id'), ('pbp_resend', 'play_id'))
SELECT dataset, "column", present, present AS passed FROM (
  SELECT r.dataset, r."column",
         EXISTS (SELECT 1 FROM information_schema.columns c
                 WHERE c.table_name = r.dataset AND c.column_name = r."column") AS present
  FROM required r)
"""

GATE_NON_NULL_KEYS_SQL = """
WITH per_key AS (
  SELECT 'schedules' AS dataset, CAST(season AS INTEGER) AS season, 'game_id' AS "column",
         count_if(game_id IS NULL) AS n FROM schedules WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'pbp', CAST(season AS INTEGER), 'game_id', count_if(game_id IS NULL)
  FROM pbp WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'pbp', CAST(season AS INTEGER), 'play_id', count_if(play_id IS NULL)
  FROM pbp WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'rosters', CAST(season AS INTEGER), 'gsis_id', count_if(gsis_id IS NULL)
  FROM rosters WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'pbp_resend', 2024, 'game_id', count_if(game_id IS NULL) FROM pbp_resend
  UNION ALL
  SELECT 'pbp_resend', 2024, 'play_id', count_if(play_id IS NULL) FROM pbp_resend)
SELECT dataset, CAST(season AS INTEGER) AS season, "column", CAST(n AS BIGINT) AS null_rows,
       n = 0 AS passed
FROM per_key
"""

GATE_MIN_ROWS_SQL = """
WITH seasons AS (SELECT CAST(range AS INTEGER) AS season FROM range(2001, 2027)),
counts AS (
  SELECT 'schedules' AS dataset, CAST(season AS INTEGER) AS season, count(*) AS n
  FROM schedules WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'pbp', CAST(season AS INTEGER), count(*) FROM pbp WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'rosters', CAST(season AS INTEGER), count(*) FROM rosters WHERE season IS NOT NULL GROUP BY 2),
per_season AS (
  SELECT 'schedules' AS dataset, s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'schedules' AND c.season = s.season
  UNION ALL
  SELECT 'pbp', s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'pbp' AND c.season = s.season
  UNION ALL
  SELECT 'rosters', s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'rosters' AND c.season = s.season
  UNION ALL
  SELECT 'pbp_resend', 2024, count(*) FROM pbp_resend)
SELECT dataset, CAST(season AS INTEGER) AS season, CAST(coalesce(n, 0) AS BIGINT) AS rows,
       CAST(1 AS BIGINT) AS min_rows, coalesce(n, 0) >= 1 AS passed
FROM per_season
"""

GATE_NON_EMPTY_SQL = """
WITH seasons AS (SELECT CAST(range AS INTEGER) AS season FROM range(2001, 2027)),
counts AS (
  SELECT 'schedules' AS dataset, season, count(*) AS n FROM (
    SELECT DISTINCT CAST(season AS INTEGER) AS season, game_id FROM schedules
    WHERE season IS NOT NULL AND game_id IS NOT NULL) GROUP BY season
  UNION ALL
  SELECT 'pbp', season, count(*) FROM (
    SELECT DISTINCT CAST(season AS INTEGER) AS season, game_id, CAST(trunc(play_id) AS INTEGER)
    FROM pbp WHERE season IS NOT NULL AND game_id IS NOT NULL AND play_id IS NOT NULL)
  GROUP BY season
  UNION ALL
  SELECT 'rosters', season, count(*) FROM (
    SELECT DISTINCT CAST(season AS INTEGER) AS season, gsis_id FROM rosters
    WHERE season IS NOT NULL AND gsis_id IS NOT NULL) GROUP BY season),
per_season AS (
  SELECT 'schedules' AS dataset, s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'schedules' AND c.season = s.season
  UNION ALL
  SELECT 'pbp', s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'pbp' AND c.season = s.season
  UNION ALL
  SELECT 'rosters', s.season, c.n FROM seasons s
  LEFT JOIN counts c ON c.dataset = 'rosters' AND c.season = s.season)
SELECT dataset, CAST(season AS INTEGER) AS season, CAST(coalesce(n, 0) AS BIGINT) AS clean_rows,
       coalesce(n, 0) >= 1 AS passed
FROM per_season
"""

GATE_NULL_RATE_SQL = f"""
WITH sched AS (
  SELECT CAST(season AS INTEGER) AS season, home_team, away_team FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(season AS INTEGER), game_id
                                 ORDER BY {SCHEDULES_SURVIVOR_ORDER_SQL}) AS rn
    FROM schedules WHERE season IS NOT NULL AND game_id IS NOT NULL)
  WHERE rn = 1),
plays AS (
  SELECT CAST(season AS INTEGER) AS season, posteam, defteam FROM (
    SELECT *, row_number() OVER (
        PARTITION BY CAST(season AS INTEGER), game_id, CAST(trunc(play_id) AS INTEGER)
        ORDER BY {PBP_SURVIVOR_ORDER_SQL}) AS rn
    FROM pbp WHERE season IS NOT NULL AND game_id IS NOT NULL AND play_id IS NOT NULL)
  WHERE rn = 1),
roster_rows AS (
  SELECT * REPLACE (upper(trim(team, ' ')) AS team, upper(trim(position, ' ')) AS position,
                    trim(full_name, ' ') AS full_name, trim(first_name, ' ') AS first_name,
                    trim(last_name, ' ') AS last_name, trim(player_name, ' ') AS player_name,
                    CAST(season AS INTEGER) AS season)
  RENAME (gsis_id AS player_id)
  FROM rosters WHERE season IS NOT NULL AND gsis_id IS NOT NULL),
roster AS (
  SELECT season, position, team FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season
                                 ORDER BY {ROSTERS_SURVIVOR_ORDER_SQL}) AS rn
    FROM roster_rows)
  WHERE rn = 1),
measured AS (
  SELECT 'schedules' AS dataset, season, 'home_team' AS "column", count(*) AS n,
         count_if(home_team IS NULL) AS nulls FROM sched GROUP BY season
  UNION ALL
  SELECT 'schedules', season, 'away_team', count(*), count_if(away_team IS NULL)
  FROM sched GROUP BY season
  UNION ALL
  SELECT 'pbp', season, 'posteam', count(*), count_if(posteam IS NULL) FROM plays GROUP BY season
  UNION ALL
  SELECT 'pbp', season, 'defteam', count(*), count_if(defteam IS NULL) FROM plays GROUP BY season
  UNION ALL
  SELECT 'rosters', season, 'position', count(*), count_if(position IS NULL)
  FROM roster GROUP BY season
  UNION ALL
  SELECT 'rosters', season, 'team', count(*), count_if(team IS NULL) FROM roster GROUP BY season)
SELECT dataset, season, "column", CAST(n AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS null_rows,
       CAST(nulls AS DOUBLE) / n AS null_rate, CAST(0.1 AS DOUBLE) AS max_rate,
       CAST(nulls AS DOUBLE) / n <= 0.1 AS passed
FROM measured
"""
