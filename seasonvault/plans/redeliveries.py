"""Applying a queue of full season re-deliveries by their manifest.

The manifest lists the files of each delivery, how many rows the sender put into them, and the season that the
delivery replaces whole. A delivery that arrived short is set aside, and so is one that a newer complete delivery of
the same season supersedes. What is left has one delivery per season, so all seasons of a feed are replaced in one
run, each judged alone: a season that fails any gate keeps both its partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.plans.datasets import PBP, ROSTERS, DatasetSpec
from seasonvault.plans.jobs import land_and_clean, season_backfill
from seasonvault.sources.landing import read_landed
from seasonvault.sources.layers import Lake
from seasonvault.sources.workspace import fresh_lake, settled


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with the delivery_no and season of their file; rows of files that are not listed are left out."""
    listed = files.select("file_id", "delivery_no", F.col("season").cast("int"))
    return rows.join(listed, "file_id").drop("file_id")


def rows_of_one_delivery(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows``, which came without file ids, as the whole content of each delivery that ``files`` lists."""
    deliveries = files.select("delivery_no", F.col("season").cast("int")).distinct().collect()  # one, as a rule
    numbered = [rows.withColumns({"delivery_no": F.lit(d), feeds.SEASON: F.lit(s)}) for d, s in deliveries]
    columns = {"delivery_no": F.lit(0).cast("bigint"), feeds.SEASON: F.lit(0)}
    return reduce(DataFrame.union, numbered, rows.limit(0).withColumns(columns))


def judged_deliveries(files: DataFrame, received: DataFrame) -> DataFrame:
    """One row per delivery: its rows as sent and received, and whether it is incomplete, superseded or ready.

    ``files`` is the manifest, and ``received`` has received_rows by dataset and delivery_no.
    """
    deliveries = files.groupBy("delivery_no", "dataset", F.col("season").cast("int").alias("season"))
    deliveries = deliveries.agg(F.sum("row_count").alias("expected_rows"))
    deliveries = deliveries.join(received, ["delivery_no", "dataset"], "left").fillna(0, ["received_rows"])
    complete = F.col("expected_rows") == F.col("received_rows")
    newest = F.max(F.when(complete, F.col("delivery_no"))).over(Window.partitionBy("dataset", "season"))
    status = F.when(~complete, "incomplete").when(F.col("delivery_no") < newest, "superseded").otherwise("ready")
    return deliveries.withColumn("status", status)


def apply_redeliveries(
    spark: SparkSession, lake: Lake, files: DataFrame, sources: list[tuple[DatasetSpec, DataFrame]]
) -> DataFrame:
    """Replace every season that has a complete re-delivery; returns a report with one row per delivery.

    Each source has the re-delivered rows of one feed with their delivery_no and season. Completeness is judged
    before anything is written.
    """
    count = F.count("*").alias("received_rows")
    received = [r.groupBy("delivery_no").agg(count).withColumn("dataset", F.lit(spec.name)) for spec, r in sources]
    judged = settled(judged_deliveries(files, reduce(DataFrame.union, received)), "deliveries")
    results = []
    for spec, rows in sources:
        ready = judged.where((F.col("dataset") == spec.name) & (F.col("status") == "ready"))
        seasons = [r["season"] for r in ready.select("season").collect()]  # one delivery per season
        if seasons:
            source = rows.join(ready.select("delivery_no"), "delivery_no", "left_semi").drop("delivery_no")
            run = land_and_clean(spark, spec, source, seasons, lake, both_or_neither=True)
            for season in seasons:
                applied = season in run.written
                rows_left = run.cleaning[season].rows if applied else None
                results.append((spec.name, season, "ready", "applied" if applied else "failed", rows_left))
    results = spark.createDataFrame(results, "dataset string, season int, status string, result string, clean_rows bigint")
    return judged.join(results, ["dataset", "season", "status"], "left").select(
        "delivery_no", "dataset", "season", "expected_rows", "received_rows",
        F.coalesce("result", "status").alias("status"), "clean_rows",
    )


def apply_season_redeliveries(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Backfill plays and rosters, then apply the landed queue of re-deliveries; returns its report."""
    lake = lake or fresh_lake(spark)
    for spec in (PBP, ROSTERS):
        season_backfill(spark, spec, landing_dir, lake=lake)
    files = read_landed(spark, landing_dir, "deliveries")
    plays = rows_of_one_delivery(read_landed(spark, landing_dir, "pbp_resend"), files.where(F.col("dataset") == PBP.name))
    rosters = rows_of_files(read_landed(spark, landing_dir, "rosters_resend"), files.where(F.col("dataset") == ROSTERS.name))
    return apply_redeliveries(spark, lake, files, [(PBP, plays), (ROSTERS, rosters)])
