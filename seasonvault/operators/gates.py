"""Data-quality gates.

Each gate has two forms. The report form is a lazy ``DataFrame`` with one row per
checked item and a ``passed`` flag, for audits over whole tables. The enforcing
form, used by the layer pipelines, raises ``GateFailure`` before anything is
written, so a failed run leaves the target unchanged.

All row-level gates of one stage are answered by a single aggregate grouped by
season (``landing_metrics`` before a raw-layer write, ``cleaned_metrics`` before
a cleaned-layer write). The aggregate output has one small row per season, which
is all the pipeline brings back to the Spark driver; several seasons checked in
one job are judged one by one, exactly as separate runs would judge them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seasonvault import feeds
from seasonvault.schema import find_column

# The gates in the order a pipeline runs them; a season reports the first it fails.
GATE_ORDER = ("required_columns", "non_null_keys", "min_rows", "non_empty", "null_rate")


class GateFailure(ValueError):
    """A gate stopped a stage before its write."""

    def __init__(self, dataset: str, gate: str, message: str, season: int | None = None):
        self.dataset = dataset
        self.gate = gate
        self.season = season
        super().__init__(message)


@dataclass(frozen=True)
class SeasonVerdict:
    """The outcome of one stage's gates for one season, or for the rows without one."""

    dataset: str
    season: int | None
    rows: int
    failed_gate: str | None = None
    message: str | None = None

    @property
    def passed(self) -> bool:
        return self.failed_gate is None

    def raise_if_failed(self) -> None:
        if self.failed_gate is not None:
            raise GateFailure(self.dataset, self.failed_gate, self.message or "", self.season)


def _season_int(df: DataFrame, season: int | None) -> Column:
    name = find_column(df, feeds.SEASON)
    if name is None:
        if season is None:
            raise ValueError("the table has no season column and no season was named")
        return F.lit(int(season)).cast("int")
    return F.col(name).cast("int")


# ---------------------------------------------------------------- required columns


def required_columns_report(
    spark: SparkSession, dataset: str, df: DataFrame, required: Sequence[str]
) -> DataFrame:
    """One row per required column: is a column of exactly that name present?

    Reads only the schema, so it never scans rows.
    """
    rows = [(dataset, c, c in df.columns, c in df.columns) for c in required]
    return spark.createDataFrame(
        rows, "dataset string, column string, present boolean, passed boolean"
    )


def check_required_columns(df: DataFrame, dataset: str, required: Sequence[str]) -> None:
    """Raise naming every missing required column, not only the first."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise GateFailure(dataset, "required_columns", f"{dataset} lacks columns that it must have: {', '.join(missing)}")


# ---------------------------------------------------------------- landing gates


def landing_metrics(df: DataFrame, keys: Sequence[str], season: int | None = None) -> DataFrame:
    """Per season as int: row count and null count of each key (``null_0``, ``null_1``...).

    A table without a season column stands for ``season``. Rows with a null
    season form their own group, so a caller can see rows that belong to no
    season. The scan reads only the season and key columns.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(k).isNull()).alias(f"null_{i}") for i, k in enumerate(keys)]
    return df.groupBy(_season_int(df, season).alias("season")).agg(*aggs)


def non_null_keys_report(metrics: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """One row per season present and key: how many rows have the key null."""
    per_key = [
        F.struct(F.lit(k).alias("column"), F.col(f"null_{i}").alias("null_rows"))
        for i, k in enumerate(keys)
    ]
    return (
        metrics.where(F.col("season").isNotNull())
        .select("season", F.explode(F.array(*per_key)).alias("k"))
        .select(
            F.lit(dataset).alias("dataset"),
            "season",
            F.col("k.column").alias("column"),
            F.col("k.null_rows").cast("bigint").alias("null_rows"),
            (F.col("k.null_rows") == 0).alias("passed"),
        )
    )


def requested_seasons(spark: SparkSession, seasons: Iterable[int]) -> DataFrame:
    """The requested seasons as a one-column frame, for reporting seasons with no rows."""
    return spark.createDataFrame([(int(s),) for s in seasons], "season int")


def min_rows_report(
    spark: SparkSession,
    metrics: DataFrame,
    dataset: str,
    seasons: Iterable[int],
    min_rows: int = 1,
) -> DataFrame:
    """One row per requested season, including seasons with no rows: rows >= min_rows?

    Both sides of the join have one row per season.
    """
    counts = metrics.where(F.col("season").isNotNull()).select("season", "rows")
    wanted = requested_seasons(spark, seasons)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return wanted.join(counts, "season", "left").select(
        F.lit(dataset).alias("dataset"),
        "season",
        rows.alias("rows"),
        F.lit(int(min_rows)).cast("bigint").alias("min_rows"),
        (rows >= int(min_rows)).alias("passed"),
    )


def load_verdicts(metrics: Iterable[Row], dataset: str, keys: Sequence[str], min_rows: int = 1) -> dict[int | None, SeasonVerdict]:
    """Judge collected landing metrics as one load, whatever seasons its rows carry.

    Raises ``GateFailure`` on the first key, in list order, that has nulls anywhere in the load, else on fewer
    than ``min_rows`` rows in total (equality passes). Otherwise every season present passes, also rows without one.
    """
    metrics = list(metrics)
    rows = sum(r["rows"] for r in metrics)
    for i, key in enumerate(keys):
        nulls = sum(r[f"null_{i}"] for r in metrics)
        if nulls:
            raise GateFailure(dataset, "non_null_keys", f"{dataset}: key {key} is null in {nulls} of {rows} rows")
    if rows < min_rows:
        raise GateFailure(dataset, "min_rows", f"{dataset}: {rows} rows arrived; {min_rows} or more are needed")
    return {r["season"]: SeasonVerdict(dataset, r["season"], r["rows"]) for r in metrics}


def landing_verdicts(
    metrics: Iterable[Row],
    dataset: str,
    keys: Sequence[str],
    seasons: Iterable[int],
    min_rows: int = 1,
) -> dict[int, SeasonVerdict]:
    """Judge collected landing metrics, season by season.

    A season fails on the first key, in list order, that has nulls (the message
    gives the key and the count), else on having fewer than ``min_rows`` rows
    (equality passes). Rows of an unrequested or null season fail every season:
    they would land in partitions the run was not asked to replace.
    """
    by_season = {r["season"]: r for r in metrics}
    wanted = [int(s) for s in seasons]
    stray = {s: r["rows"] for s, r in by_season.items() if s not in wanted}
    verdicts = {}
    for season in wanted:
        row = by_season.get(season)
        rows = int(row["rows"]) if row is not None else 0
        verdict = SeasonVerdict(dataset, season, rows)
        if stray:
            verdict = SeasonVerdict(
                dataset, season, rows, "season_scope",
                f"{dataset}: rows of seasons {sorted(stray, key=str)} outside the requested {wanted}",
            )
        elif row is not None and any(row[f"null_{i}"] for i in range(len(keys))):
            i = next(i for i in range(len(keys)) if row[f"null_{i}"])
            verdict = SeasonVerdict(
                dataset, season, rows, "non_null_keys",
                f"{dataset} {season}: key {keys[i]} is null in {row[f'null_{i}']} of {rows} rows",
            )
        elif rows < min_rows:
            verdict = SeasonVerdict(
                dataset, season, rows, "min_rows",
                f"{dataset} {season}: {rows} rows arrived; {min_rows} or more are needed",
            )
        verdicts[season] = verdict
    return verdicts


# ---------------------------------------------------------------- cleaning gates


def cleaned_metrics(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per season of the cleaned rows: row count and null count of each column (``null_0``...)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(columns)]
    return cleaned.groupBy(F.col(feeds.SEASON).cast("int").alias("season")).agg(*aggs)


def non_empty_report(
    spark: SparkSession,
    clean_counts: DataFrame,
    dataset: str,
    seasons: Iterable[int],
) -> DataFrame:
    """One row per requested season: does cleaning keep at least one row?

    ``clean_counts`` has ``season`` and ``rows`` columns.
    """
    wanted = requested_seasons(spark, seasons)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return wanted.join(clean_counts.select("season", "rows"), "season", "left").select(
        F.lit(dataset).alias("dataset"),
        "season",
        rows.alias("clean_rows"),
        (rows >= 1).alias("passed"),
    )


def null_rate_report(
    metrics: DataFrame,
    dataset: str,
    rules: Sequence[tuple[str, float]],
    present: Iterable[str] | None = None,
) -> DataFrame:
    """One row per season and rule: null share of the cleaned rows against its limit.

    The limit passes at equality. ``metrics`` comes from ``cleaned_metrics`` over
    the columns in ``present``; a rule on an absent column, or a season without
    cleaned rows, passes with no rate.
    """
    present = list(present if present is not None else [c for c, _ in rules])
    per_rule = []
    for column, limit in rules:
        if column in present:
            i = present.index(column)
            nulls = F.col(f"null_{i}").cast("bigint")
        else:
            nulls = F.lit(None).cast("bigint")
        per_rule.append(
            F.struct(
                F.lit(column).alias("column"),
                nulls.alias("null_rows"),
                F.lit(float(limit)).alias("max_rate"),
            )
        )
    rate = F.when(F.col("rows") > 0, F.col("r.null_rows") / F.col("rows"))
    return (
        metrics.where(F.col("season").isNotNull())
        .select("season", "rows", F.explode(F.array(*per_rule)).alias("r"))
        .select(
            F.lit(dataset).alias("dataset"),
            "season",
            F.col("r.column").alias("column"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("r.null_rows").alias("null_rows"),
            rate.cast("double").alias("null_rate"),
            F.col("r.max_rate").alias("max_rate"),
            F.coalesce(rate <= F.col("r.max_rate"), F.lit(True)).alias("passed"),
        )
    )


def cleaned_verdicts(
    metrics: Iterable[Row],
    dataset: str,
    rules: Sequence[tuple[str, float]],
    present: Sequence[str],
    seasons: Iterable[int],
) -> dict[int, SeasonVerdict]:
    """Judge collected cleaning metrics, season by season.

    A season fails if cleaning left no row, else on the first rule, in list
    order, whose column is present and null in strictly more than its share of
    the cleaned rows.
    """
    by_season: Mapping[int, Row] = {r["season"]: r for r in metrics}
    verdicts = {}
    for season in [int(s) for s in seasons]:
        row = by_season.get(season)
        rows = int(row["rows"]) if row is not None else 0
        verdict = SeasonVerdict(dataset, season, rows)
        if rows == 0:
            verdict = SeasonVerdict(
                dataset, season, 0, "non_empty",
                f"{dataset} {season}: no row is left after cleaning",
            )
        else:
            for column, limit in rules:
                if column not in present:
                    continue
                nulls = int(row[f"null_{present.index(column)}"])
                rate = nulls / rows
                if rate > limit:
                    verdict = SeasonVerdict(
                        dataset, season, rows, "null_rate",
                        f"{dataset} {season}: {column} is null in {nulls}/{rows} rows, "
                        f"{rate:.1%} where {limit:.1%} is allowed",
                    )
                    break
        verdicts[season] = verdict
    return verdicts
