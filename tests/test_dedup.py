import random
from datetime import datetime, timedelta

from seasonvault.operators.dedup import dedup_by_cast_key, dedup_by_key, dedup_most_complete

PLAYS = "game_id string, play_id double, epa double, note string, delivered_at timestamp_ntz"


def _sort_key(row, columns):
    """Ascending, nulls last, for the tie-break columns."""
    return tuple((v is None, v if v is not None else 0) for v in (row[c] for c in columns))


def brute_force_latest(rows, key_of, tie_columns):
    """Per key, the latest delivery, ties broken by the remaining columns ascending."""
    best = {}
    for row in rows:
        key = key_of(row)
        rank = (-(row["delivered_at"].timestamp()), _sort_key(row, tie_columns))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    return [r for _, r in best.values()]


def test_cast_key_collapses_sub_entries(spark):
    t = datetime(2024, 9, 8)
    df = spark.createDataFrame(
        [("G1", 1.0, 0.1, "play", t), ("G1", 1.75, 0.2, "sub", t), ("G1", 2.0, 0.3, "next", t)], PLAYS
    )
    out = dedup_by_cast_key(df, ["game_id", "play_id"], {"play_id": "int"}, prefer_latest="delivered_at")
    rows = sorted(out.collect(), key=lambda r: r.play_id)
    assert [r.play_id for r in rows] == [1, 2]
    assert dict(out.dtypes)["play_id"] == "int"
    assert rows[0].note == "play"


def test_latest_delivery_wins_and_rows_stay_whole(spark):
    t = datetime(2024, 9, 8)
    df = spark.createDataFrame(
        [("G1", 5.0, None, "pre", t), ("G1", 5.0, 1.5, "final", t + timedelta(days=30))], PLAYS
    )
    row = dedup_by_key(df, ["game_id", "play_id"], prefer_latest="delivered_at").collect()
    assert [(r.epa, r.note) for r in row] == [(1.5, "final")]


def test_null_keys_form_one_group(spark):
    t = datetime(2024, 9, 8)
    df = spark.createDataFrame([(None, 1.0, 0.0, "a", t), (None, 2.0, 0.0, "b", t)], PLAYS)
    assert dedup_by_key(df, ["game_id"]).count() == 1


def test_matches_brute_force_on_random_repeats(spark):
    rng = random.Random(7)
    base = datetime(2024, 1, 1)
    rows = []
    for _ in range(3000):
        game = rng.choice(["HOT"] * 6 + ["G1", "G2", "G3", " g1 "])
        rows.append((
            game,
            rng.choice([1.0, 1.25, 1.5, 2.0, 3.0, 3.75]),
            rng.choice([None, 0.5, -0.25, 1.0]),
            rng.choice([None, "a", "b", "B", "é"]),
            base + timedelta(days=rng.choice([0, 1, 2])),
        ))
    df = spark.createDataFrame(rows, PLAYS)
    got = dedup_by_cast_key(
        df.repartition(7), ["game_id", "play_id"], {"play_id": "int"}, prefer_latest="delivered_at"
    ).collect()
    dicts = [dict(zip(["game_id", "play_id", "epa", "note", "delivered_at"], r)) for r in rows]
    want = brute_force_latest(dicts, lambda r: (r["game_id"], int(r["play_id"])), ["epa", "note"])
    as_tuple = lambda r: (r["game_id"], int(r["play_id"]), r["epa"], r["note"], r["delivered_at"])
    assert sorted(map(str, (as_tuple(r.asDict()) for r in got))) == sorted(map(str, map(as_tuple, want)))


def test_survivor_independent_of_partitioning(spark):
    t = datetime(2024, 9, 8)
    rows = [("G", 1.0, float(i % 3), f"n{i % 5}", t) for i in range(200)]
    df = spark.createDataFrame(rows, PLAYS)
    results = {
        tuple(dedup_by_key(d, ["game_id"], prefer_latest="delivered_at").collect())
        for d in (df, df.repartition(5), df.orderBy("note").coalesce(1), df.repartition(3, "epa"))
    }
    assert len(results) == 1


ROSTER = "player_id string, season int, team string, college string, weight double, payload int"


def test_most_complete_row_kept_whole(spark):
    df = spark.createDataFrame(
        [("P1", 2024, "KC", None, None, 1), ("P1", 2024, "KC", "State", 200.0, 2),
         ("P1", 2023, None, None, None, 3)],
        ROSTER,
    )
    out = dedup_most_complete(df, ["player_id", "season"], ["team", "college", "weight"])
    rows = sorted(out.collect(), key=lambda r: r.season)
    assert [r.payload for r in rows] == [3, 2]


def test_most_complete_ties_keep_one_team(spark):
    df = spark.createDataFrame(
        [("P1", 2024, "KC", "A", 1.0, 1), ("P1", 2024, "LV", "A", 1.0, 2)], ROSTER
    )
    out = dedup_most_complete(df, ["player_id", "season"], ["team", "college", "weight"]).collect()
    assert len(out) == 1 and out[0].team == "KC"


def test_most_complete_without_candidates_still_one_row(spark):
    df = spark.createDataFrame([("P1", 2024, None, None, None, 1), ("P1", 2024, None, None, None, 2)], ROSTER)
    assert dedup_most_complete(df, ["player_id", "season"], ["absent"]).count() == 1
