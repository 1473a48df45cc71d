"""Merging deliveries of new and corrected plays into play tables partitioned by season and week.

A delivery carries its own seasons and can touch any of them, but most of its plays fall into few weeks. Only these
partitions are rewritten. What changes is found first, on keys and delivery times alone:

* the raw layer gets the rows it does not hold yet, as often as the delivery holds them;
* a cleaned play is replaced if the delivery has a later version, also where that lies in another week.

Both rules compare with what is there, so the same delivery changes nothing when it is loaded again, and a load that
was stopped anywhere is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.functions.audit import LOADED_AT, stamp_loaded_at
from seasonvault.functions.hashes import row_hash
from seasonvault.operators.columns import cast_required, ensure_partition_column
from seasonvault.plans.datasets import PBP
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import (
    NO_VALUE,
    Lake,
    in_column_order,
    in_seasons,
    layer_schema,
    partition_path,
    read_if_written,
    write_layer,
)
from seasonvault.sources.workspace import fresh_lake, settled

WEEK = "week"
PARTITIONS = (feeds.SEASON, WEEK)
PLAY = (feeds.SEASON, *feeds.PBP_KEYS)


def partitions_of(df: DataFrame) -> list[Row]:
    """The seasons and weeks that ``df`` has rows of; a league has some 22 weeks a season."""
    return df.select(*PARTITIONS).distinct().collect()


def in_partitions(partitions: Iterable[Row]) -> Column:
    """Whether a row lies in one of ``partitions``, in a form that prunes the folders to read."""
    weeks: dict[int | None, list[int | None]] = {}
    for season, week in partitions:
        weeks.setdefault(season, []).append(week)

    def any_of(name: str, values: Iterable[int | None]) -> Column:
        values = list(values)
        named = F.col(name).isin([v for v in values if v is not None])
        return named | F.col(name).isNull() if None in values else named

    return reduce(lambda a, b: a | b, [any_of(feeds.SEASON, [s]) & any_of(WEEK, w) for s, w in weeks.items()], F.lit(False))


def append_unseen(rows: DataFrame, path: str) -> int:
    """Append those of ``rows`` that the table at ``path`` does not hold as often yet; returns how many.

    Copies are counted, never numbered, so a row repeated a million times is one row of every shuffle.
    """
    touched = partitions_of(rows)
    if not touched:
        return 0
    schema = layer_schema(rows.schema, PARTITIONS)
    stored = read_if_written(rows.sparkSession, path, schema).where(in_partitions(touched))
    if stored.isEmpty():
        # Nothing to compare with, as in a first load: whole rows are shuffled only to be written.
        write_layer(rows, path, mode="append", partition_by=PARTITIONS, rebalance=True)
        return rows.count()
    same = [*PARTITIONS, *feeds.PBP_KEYS, feeds.DELIVERED_AT, "_hash"]
    hashed = row_hash(rows.columns)
    stored = stored.withColumn("_hash", hashed).groupBy(*same).agg(F.count("*").alias("_stored"))
    sent = rows.groupBy(*rows.columns).agg(F.count("*").alias("_sent")).withColumn("_hash", hashed)
    stored = stored.withColumnsRenamed({c: f"_{c}" for c in same})
    match = reduce(lambda a, b: a & b, [sent[c].eqNullSafe(stored[f"_{c}"]) for c in same])
    missing = F.col("_sent") - F.coalesce("_stored", F.lit(0))
    unseen = sent.join(stored, match, "left").withColumn("_missing", missing).where("_missing > 0")
    unseen = settled(unseen.select(*rows.columns, "_missing"), "unseen")
    count = unseen.agg(F.sum("_missing")).first()[0] or 0
    if count:
        copies = unseen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_missing"))).select(rows.columns)
        write_layer(copies, path, mode="append", partition_by=PARTITIONS, rebalance=True)
    return count


def merge_cleaned(cleaned: DataFrame, path: str, loaded_at: datetime | None = None) -> list[Row]:
    """Merge cleaned plays, one row per play, into the table at ``path``; returns the partitions rewritten.

    The later delivery of a play wins, and what is stored wins a tie.
    """
    spark = cleaned.sparkSession
    fresh = settled(stamp_loaded_at(cleaned, at=loaded_at), "fresh")
    seasons = [r[0] for r in fresh.select(feeds.SEASON).distinct().collect()]
    stored = read_if_written(spark, path, layer_schema(fresh.schema, PARTITIONS))
    stored = stored.where(in_seasons(seasons))
    if stored.isEmpty():
        touched = partitions_of(fresh)
        if touched:
            write_layer(fresh, path, partition_by=PARTITIONS, rebalance=True)
        return touched

    new, old = F.col(f"new.{feeds.DELIVERED_AT}"), F.col(f"old.{feeds.DELIVERED_AT}")
    later = F.coalesce(new > old, new.isNotNull() & old.isNull())
    same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in PLAY])
    versions = fresh.select(*PLAY, feeds.DELIVERED_AT).alias("new")
    added = fresh.alias("new").join(stored.select(*PLAY, feeds.DELIVERED_AT).alias("old"), same & ~later, "left_anti")
    added = settled(added, "added")
    outdated = stored.select(*PLAY, WEEK, feeds.DELIVERED_AT).alias("old").join(versions, same & later, "left_semi")
    touched = partitions_of(added.select(*PARTITIONS).union(outdated.select(*PARTITIONS)))
    if not touched:
        return []

    kept = stored.where(in_partitions(touched)).alias("old").join(versions, same & later, "left_anti")
    merged = settled(kept.unionByName(added), "merged")
    write_layer(merged, path, partition_by=PARTITIONS, rebalance=True)
    # A week that lost its last play has no rows to replace it with.
    for season, week in set(touched) - set(partitions_of(merged)):
        empty = merged.drop(*PARTITIONS).limit(0)
        folder = f"{partition_path(path, season)}/{WEEK}={NO_VALUE if week is None else week}"
        write_layer(empty, folder, partition_by=())
    return touched


def apply_play_delivery(delivery: DataFrame, lake: Lake, loaded_at: datetime | None = None) -> list[Row]:
    """Load a delivery of plays into both layers; returns the cleaned partitions that were rewritten.

    Season and week are typed as int. Rows without a key go to a table of rejected rows and stay out of the layers.
    """
    typed = cast_required(ensure_partition_column(delivery, 0), (WEEK,))
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in feeds.PBP_KEYS])
    append_unseen(typed.where(~keyed), f"{lake.bronze(PBP.name)}_rejected")
    append_unseen(typed.where(keyed), lake.bronze(PBP.name))
    return merge_cleaned(PBP.clean(typed), lake.silver(PBP.name), loaded_at)


def pbp_apply_corrections(
    spark: SparkSession, landing_dir: str, since: datetime = datetime(2025, 1, 1), lake: Lake | None = None
) -> DataFrame:
    """Load the plays delivered before ``since``, then all later ones; returns the cleaned layer after both."""
    lake = lake or fresh_lake(spark)
    plays = read_landed(spark, landing_dir, PBP.name)
    first = F.coalesce(F.col(feeds.DELIVERED_AT) < F.lit(since), F.lit(False))
    for part in (plays.where(first), plays.where(~first)):
        apply_play_delivery(part, lake)
    schema = layer_schema(stamp_loaded_at(PBP.clean(ensure_partition_column(plays, 0))).schema, PARTITIONS)
    return in_column_order(read_if_written(spark, lake.silver(PBP.name), schema), [*plays.columns, LOADED_AT])
