"""Command-line entry point for the layer jobs, for ``spark-submit``.

    spark-submit --py-files seasonvault.zip seasonvault/cli.py run --dataset pbp --season 2024 \\
        --landing s3a://bucket/landing --lake s3a://bucket/lake
    python -m seasonvault.cli backfill --dataset rosters --seasons 2001-2026 --landing ... --lake ...
    python -m seasonvault.cli refresh --season 2024 --landing ... --lake ...
    python -m seasonvault.cli audit --report null_rate --landing ...

The session comes from ``SparkSession.builder.getOrCreate()``, so it carries
whatever the submitter configured; nothing here changes its settings. Reports
are printed as a table on the Spark driver; they hold one row per dataset,
season or column. A failed gate exits with status 2.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seasonvault.operators.gates import GateFailure
from seasonvault.plans import audits, links, profiles
from seasonvault.plans.datasets import SPECS
from seasonvault.plans.jobs import bronze_to_silver, refresh_season, season_backfill
from seasonvault.sources.layers import Lake

REPORTS = {
    "required_columns": audits.gate_required_columns_report,
    "non_null_keys": audits.gate_non_null_keys_report,
    "min_rows": audits.gate_min_rows_report,
    "non_empty": audits.gate_non_empty_report,
    "null_rate": audits.gate_null_rate_report,
    "player_links": links.pbp_player_links,
    "game_links": links.pbp_game_links,
    "repeat_profile": profiles.pbp_repeat_profile,
}


def parse_seasons(text: str) -> list[int]:
    """``2001-2026``, ``2023,2024`` or a mix of both, as a list of seasons."""
    seasons: list[int] = []
    for part in text.split(","):
        part = part.strip()
        if "-" in part:
            first, last = (int(x) for x in part.split("-", 1))
            seasons.extend(range(first, last + 1))
        elif part:
            seasons.append(int(part))
    return sorted(set(seasons))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seasonvault", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", help="land then clean one season of one feed")
    run.add_argument("--dataset", required=True, choices=sorted(SPECS))
    run.add_argument("--season", required=True, type=int)

    backfill = commands.add_parser("backfill", help="land and clean many seasons of one feed")
    backfill.add_argument("--dataset", required=True, choices=sorted(SPECS))
    backfill.add_argument("--seasons", default="2001-2026", type=parse_seasons)

    refresh = commands.add_parser("refresh", help="one season of every feed")
    refresh.add_argument("--season", required=True, type=int)

    audit = commands.add_parser("audit", help="a gate or link report over the landing folder")
    audit.add_argument("--report", required=True, choices=sorted(REPORTS))

    for sub in (run, backfill, refresh, audit):
        sub.add_argument("--landing", required=True, help="folder holding <dataset>.parquet tables")
    for sub in (run, backfill, refresh):
        sub.add_argument("--lake", required=True, help="root folder of the two layers")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"seasonvault-{args.command}").getOrCreate()
    try:
        if args.command == "run":
            result = bronze_to_silver(spark, SPECS[args.dataset], args.landing, args.season, Lake(args.lake))
            print(f"{args.dataset} season {args.season}: {result.verdicts[args.season].rows} rows cleaned")
        elif args.command == "backfill":
            run = season_backfill(spark, SPECS[args.dataset], args.landing, args.seasons, Lake(args.lake))
            run.report(spark).orderBy("season").show(len(args.seasons), truncate=False)
        elif args.command == "refresh":
            refresh_season(spark, args.landing, args.season, Lake(args.lake)).show(truncate=False)
        else:
            report = REPORTS[args.report](spark, args.landing)
            rows = report.collect()  # a few rows per season
            spark.createDataFrame(rows, report.schema).show(len(rows), truncate=False)
    except GateFailure as failure:
        print(f"gate {failure.gate} failed: {failure}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
