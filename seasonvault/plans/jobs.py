"""Jobs that move feeds through both layers.

* ``bronze_to_silver``: one season of one feed: land it (gates, raw write), then,
  only if that succeeded, clean it from the raw layer (gates, cleaned write).
* ``land_and_clean``: many seasons of one feed in one pass, each judged as if it
  ran alone: a season that passes landing is landed, and one that also passes
  cleaning is cleaned. Four Spark actions cover any number of seasons: landing
  gates, cleaning gates, raw write, cleaned write.
* ``season_backfill``: ``land_and_clean`` over landed seasons.
* ``replace_season``: ``land_and_clean`` of a full re-delivery of one season.
* ``refresh_season``: one season of every feed, each isolated from the others'
  failures, with a per-feed report.

A failed or interrupted run never leaves a partial season behind once it is
run again: every write replaces whole season partitions, so a rerun on the
same input converges to the result of one clean run. Ready-made runs of these
jobs over a landing folder are in ``seasonvault.plans.runs``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonvault import feeds
from seasonvault.functions.audit import LOADED_AT, stamp_loaded_at
from seasonvault.operators.columns import ensure_partition_column
from seasonvault.operators.gates import (
    GateFailure,
    SeasonVerdict,
    check_required_columns,
    cleaned_metrics,
    cleaned_verdicts,
    landing_metrics,
    landing_verdicts,
)
from seasonvault.plans.clean import CleanResult, clean_silver
from seasonvault.plans.datasets import PBP, ROSTERS, SCHEDULES, DatasetSpec
from seasonvault.plans.ingest import LandingResult, ingest_bronze
from seasonvault.schema import find_column
from seasonvault.sources.landing import landed_path, scan_source_seasons, season_list
from seasonvault.sources.layers import (
    ROWS_PER_FILE,
    Lake,
    in_column_order,
    layer_schema,
    scan_partitions,
    sink_bronze,
    sink_silver,
    sized_for_write,
)
from seasonvault.sources.workspace import fresh_lake


def _lake(spark: SparkSession, lake: Lake | str | None) -> Lake:
    if lake is None:
        return fresh_lake(spark)
    return lake if isinstance(lake, Lake) else Lake(str(lake))


# ---------------------------------------------------------------- stages of one feed


def ingest_season(
    spark: SparkSession,
    spec: DatasetSpec,
    landing_dir: str,
    seasons: int | Iterable[int],
    lake: Lake,
    *,
    strict: bool = True,
    min_rows: int = 1,
) -> LandingResult:
    """Land the landed rows of ``seasons`` of one feed in the raw layer, gated."""
    wanted = season_list(seasons)
    source = scan_source_seasons(spark, landed_path(landing_dir, spec.name), wanted)
    return ingest_bronze(
        dataset=spec.name,
        seasons=wanted,
        source=source,
        required_keys=spec.required_keys,
        bronze_path=lake.bronze(spec.name),
        min_rows=min_rows,
        strict=strict,
    )


def clean_season(
    spark: SparkSession,
    spec: DatasetSpec,
    lake: Lake,
    seasons: int | Iterable[int],
    *,
    strict: bool = True,
    loaded_at: datetime | None = None,
    column_order: Iterable[str] | None = None,
    raw_schema: StructType | None = None,
) -> CleanResult:
    """Clean raw partitions of one feed into the cleaned layer, gated."""
    return clean_silver(
        spark,
        dataset=spec.name,
        bronze_path=lake.bronze(spec.name),
        silver_path=lake.silver(spec.name),
        seasons=seasons,
        transform=spec.clean,
        null_rate_checks=spec.null_rate_rules,
        strict=strict,
        loaded_at=loaded_at,
        column_order=list(column_order) if column_order is not None else None,
        raw_schema=raw_schema,
    )


def bronze_to_silver(
    spark: SparkSession,
    spec: DatasetSpec,
    landing_dir: str,
    season: int,
    lake: Lake,
    *,
    loaded_at: datetime | None = None,
) -> CleanResult:
    """Land one season, then clean it; any failed gate raises ``GateFailure``.

    A failed landing gate leaves both layers unchanged and runs no cleaning; a
    failed cleaning gate leaves the cleaned layer unchanged.
    """
    landed = ingest_season(spark, spec, landing_dir, season, lake, strict=True)
    return clean_season(
        spark, spec, lake, season,
        strict=True, loaded_at=loaded_at, column_order=spec.cleaned_columns(list(landed.columns)),
        raw_schema=landed.schema,
    )


# ---------------------------------------------------------------- many seasons at once


@dataclass(frozen=True)
class SeasonsRun:
    """Outcome of ``land_and_clean``: per-season verdicts of both stages."""

    dataset: str
    lake: Lake
    landing: dict[int, SeasonVerdict]
    cleaning: dict[int, SeasonVerdict]
    columns: tuple[str, ...]
    schema: StructType

    @property
    def written(self) -> list[int]:
        return [s for s, v in self.cleaning.items() if v.passed]

    def failed_gate(self, season: int) -> SeasonVerdict | None:
        """The first failed gate of a season, landing before cleaning, or None."""
        landing = self.landing.get(season)
        if landing is not None and not landing.passed:
            return landing
        cleaning = self.cleaning.get(season)
        if cleaning is not None and not cleaning.passed:
            return cleaning
        return None

    def read(self, spark: SparkSession) -> DataFrame:
        """The cleaned rows of every season written, read back together."""
        path = self.lake.silver(self.dataset)
        if not self.written:
            return spark.createDataFrame([], schema=self.schema)
        back = scan_partitions(spark, path, self.written, schema=layer_schema(self.schema))
        return in_column_order(back, self.columns)

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per requested season: rows landed, rows cleaned, status, failed gate."""
        rows = []
        for season, landing in sorted(self.landing.items()):
            failure = self.failed_gate(season)
            cleaning = self.cleaning.get(season)
            rows.append((
                self.dataset, season, landing.rows,
                cleaning.rows if failure is None and cleaning is not None else None,
                "ok" if failure is None else "failed",
                failure.failed_gate if failure else None,
                failure.message if failure else None,
            ))
        return spark.createDataFrame(rows, _REPORT_SCHEMA + ", message string")


LOG = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "dataset string, season int, raw_rows bigint, clean_rows bigint, status string, failed_gate string"
)


def _log_failures(run: SeasonsRun) -> None:
    for season in run.landing:
        failure = run.failed_gate(season)
        if failure is not None:
            LOG.warning("%s season %s failed, gate %s: %s", run.dataset, season, failure.failed_gate, failure.message)


def land_and_clean(
    spark: SparkSession,
    spec: DatasetSpec,
    source: DataFrame,
    seasons: int | Iterable[int],
    lake: Lake,
    *,
    strict: bool = False,
    loaded_at: datetime | None = None,
    min_rows: int = 1,
    rows_per_file: int = ROWS_PER_FILE,
    both_or_neither: bool = False,
) -> SeasonsRun:
    """Land and clean ``seasons`` of ``source`` with every gate judged before any write.

    Each season is judged on its own (null keys, at least ``min_rows`` rows,
    non-empty cleaning, null rates within the season), and deduplication never
    mixes seasons, so the result equals separate per-season runs. A season that
    fails at landing, or has no rows, keeps its old partitions in both layers. One
    that fails only in cleaning has its raw partition replaced and keeps its old
    cleaned one; with ``both_or_neither`` it keeps both. With ``strict`` the first
    failure raises instead, and nothing is written. The cleaned rows
    are computed once from the typed source rows (exactly what the raw layer
    receives) and persisted across the gate aggregate and both writes;
    ``rows_per_file`` sizes the cleaned files.
    """
    wanted = season_list(seasons)
    if find_column(source, feeds.SEASON) is None and len(wanted) != 1:
        raise ValueError(f"{spec.name}: a source without a season column can land one season only")
    typed = ensure_partition_column(source, wanted[0])
    check_required_columns(typed, spec.name, spec.required_keys)
    landed_columns = tuple(typed.columns)
    columns = tuple(spec.cleaned_columns(list(landed_columns)))

    landing = landing_verdicts(
        landing_metrics(typed, spec.required_keys).collect(),
        spec.name, spec.required_keys, wanted, min_rows,
    )
    if strict:
        for verdict in landing.values():
            verdict.raise_if_failed()
    landable = [s for s, v in landing.items() if v.passed]
    kept = typed.where(F.col(feeds.SEASON).isin(landable))
    cleaned = in_column_order(spec.clean(kept), columns)
    schema = stamp_loaded_at(cleaned).schema
    if not landable:
        run = SeasonsRun(spec.name, lake, landing, {}, columns + (LOADED_AT,), schema)
        _log_failures(run)
        return run

    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = [c for c, _ in spec.null_rate_rules if find_column(cleaned, c) is not None]
        cleaning = cleaned_verdicts(
            cleaned_metrics(cleaned, present).collect(),
            spec.name, spec.null_rate_rules, present, landable,
        )
        if strict:
            for verdict in cleaning.values():
                verdict.raise_if_failed()
        passing = [s for s, v in cleaning.items() if v.passed]
        landed = passing if both_or_neither else landable
        if landed:
            sink_bronze(kept.where(F.col(feeds.SEASON).isin(landed)), lake.bronze(spec.name))
        if passing:
            season_in = F.col(feeds.SEASON).isin(passing)
            season_rows = {s: cleaning[s].rows for s in passing}
            sink_silver(
                sized_for_write(cleaned.where(season_in), season_rows, rows_per_file),
                lake.silver(spec.name), loaded_at=loaded_at,
            )
    finally:
        cleaned.unpersist()
    run = SeasonsRun(spec.name, lake, landing, cleaning, columns + (LOADED_AT,), schema)
    _log_failures(run)
    return run


def season_backfill(
    spark: SparkSession,
    spec: DatasetSpec,
    landing_dir: str,
    seasons: int | Iterable[int] = feeds.ALL_SEASONS,
    lake: Lake | None = None,
    *,
    loaded_at: datetime | None = None,
) -> SeasonsRun:
    """Backfill or rebuild many seasons of one feed in one job."""
    wanted = season_list(seasons)
    source = scan_source_seasons(spark, landed_path(landing_dir, spec.name), wanted)
    return land_and_clean(spark, spec, source, wanted, _lake(spark, lake), loaded_at=loaded_at)


def replace_season(
    spark: SparkSession,
    spec: DatasetSpec,
    source: DataFrame,
    season: int,
    lake: Lake,
    *,
    loaded_at: datetime | None = None,
) -> SeasonsRun:
    """Replace one season in both layers with a full re-delivery, all gates first.

    A re-delivery without a season column gets ``season``. A failed gate raises
    ``GateFailure`` and leaves both layers as they were; other seasons are never
    touched.
    """
    return land_and_clean(spark, spec, source, [season], lake, strict=True, loaded_at=loaded_at)


# ---------------------------------------------------------------- all feeds for one season


def refresh_season(
    spark: SparkSession,
    landing_dir: str,
    season: int,
    lake: Lake,
    *,
    specs: Iterable[DatasetSpec] = (SCHEDULES, PBP, ROSTERS),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run ``bronze_to_silver`` for every feed; a failing feed does not stop the others.

    The feeds are independent, so they run concurrently as separate Spark jobs
    that share the cluster. Returns one row per feed: rows landed for the season,
    rows cleaned (null if the feed failed), status ``ok`` or ``failed`` and the
    first failed gate. A feed that fails for another reason, such as a missing
    table or a play id that is no number, is logged and has no failed gate.
    """
    specs = list(specs)

    def run(spec: DatasetSpec) -> tuple:
        raw_rows = None
        try:
            landed = ingest_season(spark, spec, landing_dir, season, lake, strict=False)
            verdict = landed.verdicts[season]
            raw_rows = verdict.rows
            verdict.raise_if_failed()
            cleaned = clean_season(
                spark, spec, lake, season, strict=True, loaded_at=loaded_at,
                column_order=spec.cleaned_columns(list(landed.columns)), raw_schema=landed.schema,
            )
            return (spec.name, season, raw_rows, cleaned.verdicts[season].rows, "ok", None)
        except GateFailure as failure:
            if raw_rows is None:
                raw_rows = scan_source_seasons(
                    spark, landed_path(landing_dir, spec.name), season
                ).count()
            return (spec.name, season, raw_rows, None, "failed", failure.gate)
        except Exception:
            LOG.exception("refreshing season %s of %s failed", season, spec.name)
            return (spec.name, season, raw_rows, None, "failed", None)

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        rows = list(pool.map(run, specs))
    return spark.createDataFrame(rows, _REPORT_SCHEMA)
