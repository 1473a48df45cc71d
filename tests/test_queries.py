"""Every landing-folder query against its reference SQL, on the regular and odd tables."""

from datetime import datetime, timezone

import pytest

from helpers import assert_same_rows, sql_rows
from seasonvault.operators.gates import GateFailure
from seasonvault.functions import audit
from seasonvault.operators import columns
from seasonvault.plans import audits, datasets, runs
from seasonvault.sources import round_trips


GATED = {
    runs.ingest_schedules: "schedules",
    runs.ingest_pbp: "pbp",
    runs.ingest_rosters: "rosters",
    runs.ingest_pbp_resend: "pbp_resend",
    runs.clean_schedules: "schedules",
    runs.clean_pbp: "pbp",
    runs.clean_rosters: "rosters",
    runs.schedules_bronze_to_silver: "schedules",
    runs.pbp_bronze_to_silver: "pbp",
    runs.rosters_bronze_to_silver: "rosters",
    runs.pbp_resend_replace_season: "pbp_resend",
    runs.clean_schedules_as_landed: "schedules",
}

GATE_SQL = {
    "non_null_keys": audits.GATE_NON_NULL_KEYS_SQL,
    "min_rows": audits.GATE_MIN_ROWS_SQL,
    "null_rate": audits.GATE_NULL_RATE_SQL,
}


def _expect_failure(landing, dataset, failure, query):
    """A gate failure is right only if the gate reports say the season fails it."""
    if query is runs.clean_schedules_as_landed and failure.gate == "null_rate":
        sql = """SELECT count_if(home_team IS NULL) > 0.1 * count(*) OR count_if(away_team IS NULL) > 0.1 * count(*)
                 FROM schedules WHERE season = 2024"""
    else:
        sql = (f"SELECT count(*) > 0 FROM ({GATE_SQL[failure.gate]}) "
               f"WHERE dataset = '{dataset}' AND season = 2024 AND NOT passed")
    assert sql_rows(landing, sql)[1][0][0], f"unexpected {failure.gate} failure: {failure}"


def run_or_expected_failure(spark, landing, query):
    try:
        return query(spark, landing)
    except GateFailure as failure:
        assert query in GATED
        _expect_failure(landing, GATED[query], failure, query)
        return None


def _in_2024(sql):
    return f"SELECT * FROM ({sql}) WHERE season = 2024"


STAMPED = [
    (runs.clean_schedules, _in_2024(datasets.SCHEDULES_CLEANED_SQL)),
    (runs.clean_pbp, _in_2024(datasets.PBP_CLEANED_SQL)),
    (runs.clean_rosters, _in_2024(datasets.ROSTERS_CLEANED_SQL)),
    (runs.schedules_bronze_to_silver, _in_2024(datasets.SCHEDULES_CLEANED_SQL)),
    (runs.pbp_bronze_to_silver, _in_2024(datasets.PBP_CLEANED_SQL)),
    (runs.rosters_bronze_to_silver, _in_2024(datasets.ROSTERS_CLEANED_SQL)),
    (runs.pbp_resend_replace_season, datasets.PBP_RESEND_CLEANED_SQL),
    (runs.clean_schedules_as_landed, runs.INGEST_SCHEDULES_SQL),
    (round_trips.schedules_silver_round_trip,
     "SELECT * REPLACE (CAST(season AS INTEGER) AS season) FROM schedules"),
    (audit.schedules_stamped, "SELECT * FROM schedules"),
]


@pytest.mark.parametrize("query, sql", STAMPED, ids=[q.__name__ for q, _ in STAMPED])
def test_stamped_query_matches_reference_sql(spark, landing, query, sql):
    start = datetime.now(timezone.utc)
    df = run_or_expected_failure(spark, landing, query)
    if df is None:
        return
    rows = df.select("silver_loaded_at").distinct().collect()
    end = datetime.now(timezone.utc)
    assert df.columns[-1] == "silver_loaded_at"
    assert len(rows) == 1
    stamp = rows[0][0].replace(tzinfo=timezone.utc) if rows[0][0].tzinfo is None else rows[0][0]
    assert start.timestamp() - 1 <= stamp.timestamp() <= end.timestamp() + 1
    assert_same_rows(df, landing, sql, drop=("silver_loaded_at",))


@pytest.mark.parametrize(
    "query, sql, failing",
    [
        (runs.schedules_season_backfill, datasets.SCHEDULES_CLEANED_SQL, {2002, 2004}),
        (runs.pbp_season_backfill, datasets.PBP_CLEANED_SQL, {2001, 2003}),
        (runs.rosters_season_backfill, datasets.ROSTERS_CLEANED_SQL, {2003, 2009}),
    ],
    ids=["schedules", "pbp", "rosters"],
)
def test_backfill_rows(spark, landing, query, sql, failing):
    df = query(spark, landing)
    seasons = {r.season for r in df.select("season").distinct().collect()}
    assert not seasons & failing
    listed = ", ".join(str(s) for s in sorted(seasons))
    assert_same_rows(df, landing, f"SELECT * FROM ({sql}) WHERE season IN ({listed})", drop=("silver_loaded_at",))


def test_refresh_matches_reference_sql(spark, landing):
    assert_same_rows(runs.season_refresh_all_datasets(spark, landing, 2024), landing, runs.SEASON_REFRESH_2024_SQL)


def test_refresh_report(spark, landing):
    report = {r.dataset: r for r in runs.season_refresh_all_datasets(spark, landing, 2024).collect()}
    assert set(report) == {"schedules", "pbp", "rosters"}
    for dataset, row in report.items():
        if row.status == "failed":
            _expect_failure(landing, dataset, GateFailure(dataset, row.failed_gate, ""), None)
            assert row.clean_rows is None
    if report["pbp"].status == "ok":
        _, rows = sql_rows(landing, _in_2024(datasets.PBP_CLEANED_SQL))
        assert report["pbp"].clean_rows == len(rows)
    _, raw = sql_rows(landing, "SELECT count(*) FROM pbp WHERE season = 2024")
    assert report["pbp"].raw_rows == raw[0][0]
