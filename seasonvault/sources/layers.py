"""The two storage layers: the raw layer (Bronze) and the cleaned layer (Silver).

Each table of a layer is a folder of Snappy-compressed Parquet partitioned by
season (``season=N/`` sub-folders). Writes replace only the season partitions
present in the written rows (dynamic partition overwrite, set on each write, so
the session's own setting is never changed): a rerun does not duplicate rows and
other seasons survive. An empty write changes nothing.

Paths are URIs handed to Spark, so a layer can live on any file system the
cluster can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonvault.functions.audit import LOADED_AT, stamp_loaded_at
from seasonvault.schema import quoted
from seasonvault.sources.landing import season_list


@dataclass(frozen=True)
class Lake:
    """Locations of the layers under one root folder."""

    root: str

    def bronze(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/bronze/{dataset}"

    def silver(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{dataset}"

    def gold(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{table}"

    def checkpoints(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


# How Spark names the partition of rows whose partition column is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_path(table_path: str, season: int | None) -> str:
    """The folder of one season; rows without a season have a folder of their own."""
    return f"{table_path.rstrip('/')}/season={NO_VALUE if season is None else int(season)}"


def write_layer(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("season",),
    rebalance: bool = False,
) -> str:
    """Write ``df`` as Snappy Parquet under ``path`` and return ``path``.

    With ``mode="overwrite"`` and partition columns, only the partitions present in
    ``df`` are replaced. An empty ``partition_by`` writes unpartitioned, and an
    unpartitioned overwrite replaces the whole table. ``rebalance`` asks adaptive
    execution to spread each partition value over evenly sized tasks before the
    write, which keeps file counts and sizes sane when the rows arrive unclustered.
    Without adaptive execution a rebalance would put each partition value in one
    task, so it is then skipped.
    """
    if _landed_by_stream(df.sparkSession, path):
        raise ValueError(f"{path} is written by a stream; readers follow its log and would not see a batch write")
    cols = list(partition_by or ())
    if rebalance and cols and _adaptive(df):
        df = df.hint("rebalance", *cols)
    replace_only = {"partitionOverwriteMode": "dynamic"} if cols else {}
    df.write.options(**replace_only).parquet(path, mode=mode, partitionBy=cols or None, compression="snappy")
    return path


def _landed_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream wrote the table at ``path``: its log then decides which files belong to it."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_spark_metadata")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def _adaptive(df: DataFrame) -> bool:
    """Whether the session re-plans at run time, which is what splits a big
    partition value over several tasks when rebalancing."""
    return str(df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"


def sink_bronze(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("season",),
    rebalance: bool = True,
) -> str:
    """Write a table to the raw layer and return its location.

    Landed feeds arrive in no useful order, so by default each season is
    rebalanced into evenly sized write tasks instead of every input split writing
    a small file into every season.
    """
    return write_layer(df, path, mode=mode, partition_by=partition_by, rebalance=rebalance)


def sink_silver(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("season",),
    add_loaded_at: bool = True,
    loaded_at_col: str = LOADED_AT,
    loaded_at: datetime | None = None,
) -> str:
    """Write a table to the cleaned layer, first stamping one load time on all rows.

    The stamp replaces a column of the same name; ``add_loaded_at=False`` or an
    empty column name turns it off. ``loaded_at`` injects a fixed time.
    """
    if add_loaded_at and loaded_at_col:
        df = stamp_loaded_at(df, loaded_at_col, at=loaded_at)
    return write_layer(df, path, mode=mode, partition_by=partition_by)


def scan_partition(
    spark: SparkSession,
    table_path: str,
    season: int,
    *,
    merge_schema: bool = False,
) -> DataFrame:
    """Read one season partition of a layer table, keeping the season column.

    The partition is read with the table folder as its base path, so ``season``
    comes back as an int column equal to ``season``. A season that was never
    written raises ``FileNotFoundError`` naming the missing path, never an empty
    result.
    """
    return scan_partitions(spark, table_path, [season], merge_schema=merge_schema)


def scan_partitions(
    spark: SparkSession,
    table_path: str,
    seasons: Iterable[int | None],
    *,
    merge_schema: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read several season partitions of a layer table, keeping the season column.

    None stands for the rows without a season.

    Only the named partition folders are listed, so their schema is taken from
    their own files even when other seasons were written with other columns.
    A writer that knows what it wrote passes ``schema`` (season included) and
    spares the footer reads.
    """
    wanted = [seasons] if isinstance(seasons, int) else list(seasons)
    if not wanted:
        raise ValueError("at least one season is required")
    paths = sorted({partition_path(table_path, s) for s in wanted})
    reader = spark.read.option("basePath", table_path)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    try:
        return reader.parquet(*paths)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or (
            "PATH_NOT_FOUND" in str(err)
        ):
            raise FileNotFoundError(f"partition not found: {err}") from err
        raise


def read_written(
    spark: SparkSession, table_path: str, seasons: Iterable[int | None], schema: StructType | None, partition_by: Sequence[str]
) -> DataFrame:
    """The rows of ``seasons`` in a table written with ``partition_by``, whatever columns those are."""
    if tuple(partition_by) == ("season",):
        return scan_partitions(spark, table_path, seasons, schema=schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path).where(in_seasons(seasons))


def in_seasons(seasons: Iterable[int | None]) -> Column:
    """Whether the row is of one of ``seasons``; None stands for rows without a season."""
    seasons = list(seasons)
    named = F.col("season").isin([int(s) for s in seasons if s is not None])
    return named | F.col("season").isNull() if None in seasons else named


def read_table(spark: SparkSession, table_path: str, *, merge_schema: bool = False) -> DataFrame:
    """Read a whole layer table; ``merge_schema`` reads partitions of differing schemas together."""
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(table_path)


def read_if_written(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """A whole layer table read with ``schema``, without rows if it was never written."""
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def layer_schema(schema: StructType, partition_by: Sequence[str] = ("season",)) -> StructType:
    """The schema a layer read gives back for rows written with ``schema``: data
    columns in order, then the partition columns."""
    parts = [f for f in schema.fields if f.name in partition_by]
    data = [f for f in schema.fields if f.name not in partition_by]
    return StructType(data + parts)


# Rows per cleaned-layer file: about 100 MB of Parquet for a play row.
ROWS_PER_FILE = 1_000_000


def sized_for_write(
    df: DataFrame,
    season_rows: Mapping[int, int],
    rows_per_file: int = ROWS_PER_FILE,
    partition_by: Sequence[str] = ("season",),
) -> DataFrame:
    """``df`` arranged so its partitioned write makes files of about ``rows_per_file`` rows.

    ``season_rows`` holds the row count of each season written, as a gate
    aggregate already measured it, so sizing costs nothing. A persisted plan
    keeps the shuffle's partition count, which on a cluster would scatter a
    small season over hundreds of tiny files.

    * One season: partitions are merged, without a shuffle, into
      ``rows / rows_per_file`` write tasks.
    * Several seasons that each fit one file: hash-partitioned by season, so
      each season is written once, in parallel, by a task holding at most a
      few files' worth of rows.
    * Otherwise: range-partitioned by season and a row hash into
      ``rows / rows_per_file`` tasks, so each task writes about one file of one
      season instead of a small file of every season. The rows are already
      deduplicated here, one per key, so this shuffle meets no hot key.
    """
    rows = sum(int(n) for n in season_rows.values())
    tasks = max(1, -(-rows // int(rows_per_file)))
    if len(season_rows) > 1 and partition_by:
        if max(season_rows.values()) <= rows_per_file:
            return df.repartition(len(season_rows), *partition_by)
        hashable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
        spread = F.xxhash64(*[F.col(f"`{c}`") for c in hashable])
        return df.repartitionByRange(tasks, *[F.col(c) for c in partition_by], spread)
    return df.coalesce(tasks)


def in_column_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` first, in that order, then any others.

    A partitioned read moves the season column to the end; this restores the
    order the rows had before they were written.
    """
    lowered = {c.lower(): c for c in df.columns}
    head = [lowered[c.lower()] for c in columns if c.lower() in lowered]
    rest = [c for c in df.columns if c not in head]
    return df.select(*map(quoted, head + rest))
