"""Reading the landed feed tables.

A landing folder holds one Parquet table per dataset, named ``<dataset>.parquet``
(a single file or a folder of part files), with every season together and every
column exactly as the feed sent it. Reads take the schema stored in the files;
nothing is declared, cast or dropped here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonvault.schema import find_column


def landed_path(landing_dir: str, dataset: str) -> str:
    """Location of one landed table inside a landing folder."""
    return f"{landing_dir.rstrip('/')}/{dataset}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its files.

    Every stored row comes back once per occurrence, columns in stored order and
    with stored types; values are untouched.
    """
    return spark.read.parquet(path)


def read_landed(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    """Read one landed table of a landing folder as stored."""
    return scan_parquet(spark, landed_path(landing_dir, dataset))


def season_list(seasons: int | Iterable[int]) -> list[int]:
    """A season or an iterable of seasons as a sorted list of distinct ints."""
    if isinstance(seasons, int):
        return [int(seasons)]
    out = sorted({int(s) for s in seasons})
    if not out:
        raise ValueError("at least one season is required")
    return out


def season_filter(df: DataFrame, seasons: int | Iterable[int]) -> DataFrame:
    """Rows whose season, as an integer, is one of ``seasons``.

    Integral season columns are compared directly so the predicate reaches the
    Parquet scan as a pushed ``In`` filter; other types are compared after an int
    cast. Rows with a null season match no season.
    """
    wanted = season_list(seasons)
    name = find_column(df, "season")
    if name is None:
        raise ValueError("table has no season column")
    column = F.col(name)
    if not isinstance(df.schema[name].dataType, T.IntegralType):
        column = column.cast("int")
    return df.where(column.isin(wanted))


def scan_source_seasons(
    spark: SparkSession, path: str, seasons: int | Iterable[int]
) -> DataFrame:
    """The landed rows of one season or a list of seasons.

    Rows keep every column and value (the season column keeps its stored type).
    A season absent from the data contributes no rows. A source without a season
    column is read whole and stands for the single season named; asking such a
    source for several seasons is an error.
    """
    wanted = season_list(seasons)
    df = scan_parquet(spark, path)
    if find_column(df, "season") is None:
        if len(wanted) != 1:
            raise ValueError(
                f"{path} has no season column, so it can stand for one season only, "
                f"not {wanted}"
            )
        return df
    return season_filter(df, wanted)
