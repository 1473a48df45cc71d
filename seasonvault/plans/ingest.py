"""Landing source rows in the raw layer (Bronze).

One ingest is two Spark actions whatever the number of seasons: a gate
aggregate that reads only the season and key columns, and one partitioned write
that replaces exactly the seasons that passed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonvault import feeds
from seasonvault.operators.columns import ensure_partition_column
from seasonvault.operators.gates import (
    GateFailure,
    SeasonVerdict,
    check_required_columns,
    landing_metrics,
    landing_verdicts,
    load_verdicts,
)
from seasonvault.schema import find_column, quoted
from seasonvault.sources.landing import season_list
from seasonvault.sources.layers import in_column_order, in_seasons, layer_schema, read_written, sink_bronze

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """What an ingest did: the table, each season's verdict and the landed column order."""

    dataset: str
    path: str
    verdicts: dict[int, SeasonVerdict]
    columns: tuple[str, ...]
    schema: StructType | None = None
    partition_by: tuple[str, ...] = (feeds.SEASON,)

    @property
    def written(self) -> list[int]:
        return [s for s, v in self.verdicts.items() if v.passed]

    @property
    def failed(self) -> dict[int, SeasonVerdict]:
        return {s: v for s, v in self.verdicts.items() if not v.passed}

    def read(self, spark: SparkSession) -> DataFrame:
        """The written season partitions read back, in the landed column order."""
        if not self.written:
            if not self.failed and self.schema is not None:
                return spark.createDataFrame([], self.schema).select(*map(quoted, self.columns))
            raise GateFailure(self.dataset, "min_rows", f"{self.dataset}: no season was written")
        back = read_written(spark, self.path, self.written, self.schema, self.partition_by)
        return in_column_order(back, self.columns)


def ingest_bronze(
    *,
    dataset: str,
    seasons: int | Iterable[int],
    source: DataFrame | Callable[[list[int]], DataFrame],
    required_keys: Sequence[str],
    bronze_path: str,
    min_rows: int = 1,
    partition_by: Sequence[str] = (feeds.SEASON,),
    strict: bool = True,
) -> LandingResult:
    """Land the rows of ``seasons`` from ``source`` in the raw layer.

    ``source`` is a DataFrame or a loader called with the season list. A source
    without a season column stands for the single season named and gets it as
    an int. An existing season column is cast to int and kept: each row lands in the
    partition of its own season, and rows without one in a partition of their own.

    With ``strict`` the source is one load. Before anything is written it fails,
    raising ``GateFailure``, if a required column is absent (naming every missing
    one), if a key is null (naming the first such key and its count), or if it has
    fewer than ``min_rows`` rows in all (equality passes), however few a season has.
    Without it, the seasons named are judged one by one; those that pass are written,
    and the verdicts say which failed and why. Writes replace only the partitions written.
    """
    wanted = season_list(seasons)
    df = source(wanted) if callable(source) and not isinstance(source, DataFrame) else source
    if find_column(df, feeds.SEASON) is None and len(wanted) != 1:
        raise ValueError(f"{dataset}: a source without a season column can land one season only")
    typed = ensure_partition_column(df, wanted[0])
    check_required_columns(typed, dataset, required_keys)

    metrics = landing_metrics(typed, required_keys).collect()
    if strict:
        verdicts = load_verdicts(metrics, dataset, required_keys, min_rows)
    else:
        wanted += sorted({r["season"] for r in metrics} - {None, *wanted})
        verdicts = landing_verdicts(metrics, dataset, required_keys, wanted, min_rows)

    passing = [s for s, v in verdicts.items() if v.passed]
    if passing:
        rows = typed if len(passing) == len(verdicts) else typed.where(in_seasons(passing))
        sink_bronze(rows, bronze_path, partition_by=partition_by)
    for season in passing:
        log.info("landed %s season=%s rows=%s in %s", dataset, season, verdicts[season].rows, bronze_path)
    return LandingResult(
        dataset, bronze_path, verdicts, tuple(typed.columns), layer_schema(typed.schema, partition_by), tuple(partition_by or ())
    )
