"""The first load of the raw layer: each feed's whole history, which carries its own seasons, as one load.

Rows without a required key are set aside in a table of rejected rows. The rest is one load: it lands whole, each
row in the partition of its own season, or fails whole. Loading the same history again replaces the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.operators.columns import ensure_partition_column, filter_null_keys
from seasonvault.plans.datasets import PBP, ROSTERS, SCHEDULES, DatasetSpec
from seasonvault.plans.ingest import LandingResult, ingest_bronze
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import Lake, write_layer
from seasonvault.sources.workspace import fresh_lake


def load_history(spark: SparkSession, spec: DatasetSpec, source: DataFrame, lake: Lake, min_rows: int = 1) -> tuple[LandingResult, str]:
    """Land all of ``source`` in the raw layer; returns the landing and where the rejected rows are."""
    load = ingest_bronze(
        dataset=spec.name,
        seasons=feeds.ALL_SEASONS,
        source=filter_null_keys(source, spec.required_keys),
        required_keys=spec.required_keys,
        bronze_path=lake.bronze(spec.name),
        min_rows=min_rows,
    )
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.required_keys])
    rejected = ensure_partition_column(source, feeds.ALL_SEASONS[0]).where(~whole)
    return load, write_layer(rejected, f"{lake.bronze(spec.name)}_rejected", partition_by=())


def history_load(spark: SparkSession, landing_dir: str, min_rows: int = 1, lake: Lake | None = None) -> DataFrame:
    """Load the history of all three feeds; per feed and season, what the written layer and the rejected rows hold."""
    lake = lake or fresh_lake(spark)
    reports = []
    for spec in (SCHEDULES, PBP, ROSTERS):
        load, rejected = load_history(spark, spec, read_landed(spark, landing_dir, spec.name), lake, min_rows)
        # One row per distinct key first, so that no key's repeats meet in one task.
        landed = load.read(spark).groupBy(feeds.SEASON, *spec.required_keys).agg(F.count("*").alias("landed_rows"))
        landed = landed.select(feeds.SEASON, "landed_rows", F.lit(1).alias("landed_keys"), F.lit(0).alias("rejected_rows"))
        aside = spark.read.parquet(rejected).select(feeds.SEASON, F.lit(0), F.lit(0), F.lit(1))
        sums = [F.sum(c).cast("bigint").alias(c) for c in ("landed_rows", "landed_keys", "rejected_rows")]
        counts = landed.union(aside).groupBy(feeds.SEASON).agg(*sums)
        reports.append(counts.select(F.lit(spec.name).alias("dataset"), "*"))
    return reduce(DataFrame.union, reports)


# Reference SQL (DuckDB, landed tables as views): what a load of all three feeds leaves in the raw layer.
HISTORY_LOAD_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dataset, CAST(season AS INTEGER) AS season,
       count(*) FILTER (WHERE {whole}) AS landed_rows,
       count(DISTINCT {key}) FILTER (WHERE {whole}) AS landed_keys,
       count(*) FILTER (WHERE NOT ({whole})) AS rejected_rows
FROM {name} GROUP BY season
"""
    for name, key, whole in (
        ("schedules", "game_id", "game_id IS NOT NULL"),
        ("pbp", "(game_id, play_id)", "game_id IS NOT NULL AND play_id IS NOT NULL"),
        ("rosters", "gsis_id", "gsis_id IS NOT NULL"),
    )
)
