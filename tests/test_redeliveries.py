"""The queue of re-deliveries: known answers on small tables, and the landed queue."""

from helpers import duck
from seasonvault.plans.datasets import ROSTERS
from seasonvault.plans.jobs import land_and_clean
from seasonvault.plans.redeliveries import apply_redeliveries, apply_season_redeliveries, rows_of_files
from seasonvault.sources.layers import read_table, scan_partition

PLAYER = "gsis_id string, team string, position string, weight double"
FILE = "file_id long, delivery_no long, dataset string, season long, row_count long"


def players(spark, lake, layer):
    key = "gsis_id" if layer == "bronze" else "player_id"
    return sorted(map(tuple, read_table(spark, getattr(lake, layer)("rosters")).select("season", key, "weight").collect()))


def test_newest_complete_delivery_replaces_its_season(spark, lake):
    old = [(s, f"p{i}", "AAA", "QB", 1.0) for s in (2001, 2002, 2003, 2004, 2005) for i in (1, 2)]
    land_and_clean(spark, ROSTERS, spark.createDataFrame(old, f"season long, {PLAYER}"), [2001, 2002, 2003, 2004, 2005], lake)
    files = [
        (1, 1, "rosters", 2001, 2), (2, 1, "rosters", 2001, 1), (3, 2, "rosters", 2001, 1),  # both complete
        (4, 3, "rosters", 2002, 1), (5, 4, "rosters", 2002, 2),  # the newer one arrived short
        (6, 5, "rosters", 2003, 2),  # no position at all
        (7, 6, "rosters", 2004, 3), (8, 7, "rosters", 2001, 1),  # nothing arrived of the last one
    ]
    row = lambda file, player, weight, position="K": (file, player, "BBB", position, weight)
    resent = [
        row(1, "p1", 2.0), row(1, "p1", 2.0), row(2, "p3", 2.0), row(3, "p4", 3.0), row(4, "p5", 4.0), row(5, "p6", 5.0),
        row(6, "p1", 6.0, None), row(6, "p2", 6.0, None), row(7, "p1", 7.0), row(99, "p9", 9.0), row(None, "p9", 9.0),
    ]
    files = spark.createDataFrame(files, FILE)
    rows = rows_of_files(spark.createDataFrame(resent, f"file_id long, {PLAYER}"), files)
    report = apply_redeliveries(spark, lake, files, [(ROSTERS, rows)])
    assert sorted(map(tuple, report.collect())) == [
        (1, "rosters", 2001, 3, 3, "superseded", None), (2, "rosters", 2001, 1, 1, "applied", 1),
        (3, "rosters", 2002, 1, 1, "applied", 1), (4, "rosters", 2002, 2, 1, "incomplete", None),
        (5, "rosters", 2003, 2, 2, "failed", None), (6, "rosters", 2004, 3, 1, "incomplete", None),
        (7, "rosters", 2001, 1, 0, "incomplete", None),
    ]
    kept = [(s, f"p{i}", 1.0) for s in (2003, 2004, 2005) for i in (1, 2)]
    want = sorted([(2001, "p4", 3.0), (2002, "p5", 4.0), *kept])
    assert players(spark, lake, "silver") == players(spark, lake, "bronze") == want


def test_landed_queue(spark, landing, lake):
    report = {tuple(r[:3]): r for r in apply_season_redeliveries(spark, landing, lake).collect()}
    con = duck(landing)
    for table in ("deliveries", "rosters_resend"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{landing}/{table}.parquet'")
    want = con.execute("""
        WITH came AS (
          SELECT file_id, count(*) AS n FROM rosters_resend GROUP BY ALL
          UNION ALL SELECT min(file_id), (SELECT count(*) FROM pbp_resend) FROM deliveries WHERE dataset = 'pbp')
        SELECT delivery_no, dataset, season::INT, sum(row_count)::BIGINT, coalesce(sum(n), 0)::BIGINT
        FROM deliveries LEFT JOIN came USING (file_id) GROUP BY ALL""").fetchall()
    assert {k: tuple(r[3:5]) for k, r in report.items()} == {tuple(w[:3]): tuple(w[3:]) for w in want}
    complete = {k for k, r in report.items() if r.expected_rows == r.received_rows}
    for (number, dataset, season), r in report.items():
        newer = any((d, s) == (dataset, season) and n > number for n, d, s in complete)
        want = ("superseded",) if newer else ("applied", "failed")
        assert r.status in (want if (number, dataset, season) in complete else ("incomplete",))
        if r.status == "applied":
            assert scan_partition(spark, lake.silver(dataset), season).count() == r.clean_rows
            assert scan_partition(spark, lake.bronze(dataset), season).count() == r.received_rows
