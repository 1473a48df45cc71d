"""Continuous landing and cleaning of arriving play-by-play files.

Both streams read Parquet files as they arrive in a folder, with the schema the
stored files carry, and write through Spark's file sink. That sink commits each
micro-batch to a log next to the data, so readers only ever see whole batches.
Together with the checkpointed source offsets, a stream stopped at any point
restarts from its saved progress without losing or repeating a row.

* ``land_play_stream``: rows with both keys are appended to the raw layer, by
  season; rows missing a key go to a rejected-rows folder instead. The two
  outputs are two queries over the same source, each with its own checkpoint,
  so each is exactly-once on its own.
* ``raw_layer_stream``: the raw layer written by a landing stream, read back
  as a stream of committed batches, to chain landing and cleaning.
* ``clean_play_stream``: the cleaning of ``clean_pbp`` for every season at
  once, with the deduplication kept as streaming state keyed by season, game
  and int play. The first copy of a key to arrive is written; later copies,
  however late, are dropped. The state grows with the number of distinct plays;
  at scale run it on the RocksDB state store provider
  (``spark.sql.streaming.stateStore.providerClass``), or bound it with
  ``forget_after`` where repeats are known to stop arriving.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seasonvault import feeds
from seasonvault.functions.audit import LOADED_AT, stamp_loaded_at
from seasonvault.functions.strings import normalize_upper
from seasonvault.operators.columns import cast_if_present, filter_null_keys, strict_cast
from seasonvault.schema import fresh_name
from seasonvault.sources.landing import landed_path
from seasonvault.sources.layers import Lake, in_column_order, read_table
from seasonvault.sources.workspace import fresh_lake

# Run every batch that is available now, then stop; the default for catch-up runs.
AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}

# By default a stream never reads files dated a week before the newest it has seen. Late files are
# part of the feed, so they are read at any age; the stream then remembers every file name it has read.
ANY_AGE = "36500d"


def arriving_files(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``path``.

    Without ``schema`` the schema is read from the files already there, so a
    stream never declares its own columns. A table stored as one file is
    streamed from its folder, filtered to that file name. With a schema, the
    folder may still be empty.
    """
    existing = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    schema = existing.schema if schema is None else schema
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    sample = existing.select(F.input_file_name().alias("file")).limit(1).collect()
    folder, name = _stream_folder(path, sample[0]["file"] if sample else None)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def _stream_folder(path: str, some_file: str | None) -> tuple[str, str | None]:
    """The folder to stream from, and a file-name filter when ``path`` is one file.

    ``some_file`` is the file behind one row of the table: the path itself when
    the table is a single file, a file inside it when the table is a folder.
    """
    stripped = path.rstrip("/")
    name = stripped.rsplit("/", 1)[-1]
    if some_file is not None and some_file.rstrip("/").endswith("/" + name):
        return stripped.rsplit("/", 1)[0] or "/", name
    return stripped, None


def raw_layer_stream(
    spark: SparkSession, raw_path: str, *, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows that a landing stream commits to the raw layer.

    Spark reads a file-sink folder through the sink's commit log, so only whole,
    committed batches are seen, with ``season`` from the partition folders. This
    chains landing and cleaning: each stream keeps its own checkpoint and
    restarts on its own. With ``schema``, the landing stream need not have started yet.
    """
    if schema is None:
        schema = spark.read.parquet(raw_path).schema
    else:
        # A stream needs its folder. Without rows this only creates it, and changes nothing if it exists.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(feeds.SEASON).parquet(raw_path)
    reader = spark.readStream.schema(schema).format("parquet")
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(raw_path)


@dataclass(frozen=True)
class PlayStreamLanding:
    """The two running queries of a landing stream and where they write."""

    landed: StreamingQuery
    rejected: StreamingQuery
    raw_path: str
    rejected_path: str

    def await_termination(self) -> None:
        self.landed.awaitTermination()
        self.rejected.awaitTermination()

    def stop(self) -> None:
        self.landed.stop()
        self.rejected.stop()


def land_play_stream(
    arriving: DataFrame,
    raw_path: str,
    rejected_path: str,
    checkpoint_root: str,
    *,
    keys: Sequence[str] = feeds.PBP_KEYS,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
) -> PlayStreamLanding:
    """Append arriving rows with every key to the raw layer by season; reject the rest.

    Rows keep every column, with season cast to int; there is no deduplication.
    """
    typed = arriving.withColumn(feeds.SEASON, strict_cast(feeds.SEASON))
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])

    landed = (
        typed.where(has_keys)
        .writeStream.format("parquet")
        .option("compression", "snappy")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/landed")
        .partitionBy(feeds.SEASON)
        .outputMode("append")
        .trigger(**trigger)
        .start(raw_path)
    )
    rejected = (
        typed.where(~has_keys)
        .writeStream.format("parquet")
        .option("compression", "snappy")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/rejected")
        .outputMode("append")
        .trigger(**trigger)
        .start(rejected_path)
    )
    return PlayStreamLanding(landed, rejected, raw_path, rejected_path)


def cleaned_play_rows(arriving: DataFrame, *, forget_after: str | None = None) -> DataFrame:
    """The streaming form of play cleaning, without null-rate gates.

    Drops rows missing a key, truncates play_id and season to int before the
    deduplication on (season, game_id, play_id), types the counters and
    upper-cases the team codes, padding kept.

    By default every key is remembered for ever, so a repeat is dropped however
    late it comes. ``forget_after`` (an interval such as ``"180 days"``) bounds
    the state instead: a key is forgotten once deliveries that much newer have
    arrived, so a repeat delivered later than that would be written again.
    """
    rows = filter_null_keys(arriving, feeds.PBP_KEYS)
    rows = rows.withColumns({"play_id": strict_cast("play_id"), feeds.SEASON: strict_cast(feeds.SEASON)})
    keys = [feeds.SEASON, *feeds.PBP_KEYS]
    if forget_after:
        # Watermarks need a zoned timestamp; the delivery time is stored without a zone.
        event_time = fresh_name(rows, "_delivered_event_time")
        rows = (
            rows.withColumn(event_time, F.col(feeds.DELIVERED_AT).cast("timestamp"))
            .withWatermark(event_time, forget_after)
            .dropDuplicatesWithinWatermark(keys)
            .drop(event_time)
        )
    else:
        rows = rows.dropDuplicates(keys)
    rows = cast_if_present(rows, feeds.PBP_COUNTERS)
    return normalize_upper(rows, feeds.PBP_TEAM_CODES)


def clean_play_stream(
    arriving: DataFrame,
    silver_path: str,
    checkpoint: str,
    *,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Continuously write cleaned plays, one row per key, stamped when written.

    ``forget_after`` bounds the deduplication state (see ``cleaned_play_rows``).
    """
    return (
        stamp_loaded_at(cleaned_play_rows(arriving, forget_after=forget_after))
        .writeStream.format("parquet")
        .option("compression", "snappy")
        .option("checkpointLocation", checkpoint)
        .partitionBy(feeds.SEASON)
        .outputMode("append")
        .trigger(**trigger)
        .start(silver_path)
    )


def pbp_stream_bronze(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the play files of a landing folder as a stream; returns the raw layer read back."""
    lake = lake or fresh_lake(spark)
    source = landed_path(landing_dir, "pbp")
    arriving = arriving_files(spark, source)
    run = land_play_stream(
        arriving, lake.bronze("pbp"), lake.bronze("pbp_rejected"), lake.checkpoints("pbp_stream_bronze")
    )
    run.await_termination()
    return in_column_order(read_table(spark, run.raw_path), arriving.columns)


def pbp_stream_silver(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean the play files of a landing folder as a stream; returns the cleaned layer read back."""
    lake = lake or fresh_lake(spark)
    arriving = arriving_files(spark, landed_path(landing_dir, "pbp"))
    query = clean_play_stream(arriving, lake.silver("pbp"), lake.checkpoints("pbp_stream_silver"))
    query.awaitTermination()
    return in_column_order(read_table(spark, lake.silver("pbp")), [*arriving.columns, LOADED_AT])


# Reference SQL (DuckDB, landed tables as views) for pbp_stream_bronze's result.
PBP_STREAM_BRONZE_SQL = """
SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM pbp
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
"""
