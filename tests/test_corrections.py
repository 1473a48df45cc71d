"""Merging play deliveries: known answers on small tables, and both layers on the landed plays."""

import os
from datetime import datetime

import pytest

from helpers import duck
from seasonvault.plans.corrections import apply_play_delivery, pbp_apply_corrections
from seasonvault.sources.layers import read_table
from seasonvault.sources.workspace import settled

COLUMNS = "season long, week double, game_id string, play_id double, posteam string, epa double, delivered_at timestamp_ntz"


def at(day):
    return datetime(2024, 9, day)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def cleaned(spark, lake):
    rows = read_table(spark, lake.silver("pbp")).select("season", "week", "game_id", "play_id", "posteam", "epa")
    return sorted(map(tuple, rows.collect()))


def test_later_versions_win_and_only_their_weeks_change(spark, lake):
    first = [
        (2023, 1.0, "a", 1.0, "xyz", 0.5, at(1)), (2023, 1.0, "a", 1.5, "xyz", 0.1, at(2)), (2023, 2.0, "b", 1.0, "xyz", 0.2, at(1)),
        (2023, 3.0, "c", 1.0, "xyz", 0.3, at(1)), (2024, 1.0, "d", 1.0, "xyz", 0.4, at(1)), (2024, 1.0, "d", 1.0, "xyz", 0.4, at(1)),
        (2024, 1.0, None, 1.0, "xyz", 0.4, at(1)),
    ]
    apply_play_delivery(spark.createDataFrame(first, COLUMNS), lake)
    before = files(lake.silver("pbp"))
    second = [
        (2023, 4.0, "c", 1.0, "xyz", 0.9, at(3)),  # moves to another week, and was the only play of its own
        (2023, 1.0, "a", 1.0, "xyz", 0.7, at(1)),  # an older version
        (2024, 1.0, "d", 2.0, "xyz", None, at(3)), (2024, 1.0, "d", 2.0, "xyz", None, at(3)),
        (2025, 1.0, "e", 1.0, "xyz", 0.6, at(3)), (2025, None, "e", None, "xyz", 0.6, at(3)),
    ]
    touched = apply_play_delivery(spark.createDataFrame(second, COLUMNS), lake)
    assert sorted(map(tuple, touched)) == [(2023, 3), (2023, 4), (2024, 1), (2025, 1)]
    want = [
        (2023, 1, "a", 1, "XYZ", 0.1), (2023, 2, "b", 1, "XYZ", 0.2), (2023, 4, "c", 1, "XYZ", 0.9),
        (2024, 1, "d", 1, "XYZ", 0.4), (2024, 1, "d", 2, "XYZ", None), (2025, 1, "e", 1, "XYZ", 0.6),
    ]
    assert sorted(cleaned(spark, lake), key=str) == sorted(want, key=str)
    same = {f for f in before if "season=2023/week=1/" in f or "season=2023/week=2/" in f}
    assert same and same <= files(lake.silver("pbp"))
    assert read_table(spark, lake.bronze("pbp")).count() == 11
    assert read_table(spark, lake.bronze("pbp") + "_rejected").count() == 2

    # The same delivery again, and one of its parts alone, change no file of either layer.
    stored = files(lake.root)
    assert apply_play_delivery(spark.createDataFrame(second, COLUMNS), lake) == []
    assert apply_play_delivery(spark.createDataFrame(second[:3], COLUMNS), lake) == []
    assert files(lake.root) == stored


def test_a_first_load_stores_whole_rows_only_once_on_the_way(spark, lake, monkeypatch):
    """Rows that meet no stored ones are not compared, so they need no intermediate tables but the cleaned one."""
    from seasonvault.plans import corrections

    steps = []
    monkeypatch.setattr(corrections, "settled", lambda df, name: steps.append(name) or settled(df, name))
    plays = [(2023, 1.0, "a", 1.0, "xyz", 0.5, at(1)), (2023, 1.0, "a", 1.0, "xyz", 0.5, at(1)), (2024, None, "a", 2.0, "xyz", 0.1, at(2))]
    touched = apply_play_delivery(spark.createDataFrame(plays, COLUMNS), lake)
    assert sorted(map(tuple, touched), key=str) == [(2023, 1), (2024, None)]
    assert steps == ["fresh"]
    assert cleaned(spark, lake) == [(2023, 1, "a", 1, "XYZ", 0.5), (2024, None, "a", 2, "XYZ", 0.1)]
    assert read_table(spark, lake.bronze("pbp")).count() == 3


def test_a_load_stopped_between_its_partitions_is_completed(spark, lake):
    """Made up: the new week of a moved play was written, its old week not yet."""
    from seasonvault.plans.corrections import PARTITIONS
    from seasonvault.sources.layers import write_layer

    apply_play_delivery(spark.createDataFrame([(2023, 3.0, "c", 1.0, "X", 0.3, at(1)), (2023, 3.0, "c", 2.0, "X", 0.4, at(1))], COLUMNS), lake)
    moved = spark.createDataFrame([(2023, 4.0, "c", 1.0, "X", 0.9, at(3))], COLUMNS)
    row = read_table(spark, lake.silver("pbp")).where("play_id = 1").selectExpr(
        "* EXCEPT (week, epa, delivered_at)", "4 AS week", "0.9D AS epa", "timestamp_ntz'2024-09-03' AS delivered_at")
    write_layer(row, lake.silver("pbp"), partition_by=PARTITIONS)
    assert len(cleaned(spark, lake)) == 3
    apply_play_delivery(moved, lake)
    assert cleaned(spark, lake) == [(2023, 3, "c", 2, "X", 0.4), (2023, 4, "c", 1, "X", 0.9)]


@pytest.mark.parametrize("since", [datetime(2025, 1, 1), datetime(2010, 6, 1)])
def test_landed_plays_in_two_loads(spark, landing, lake, since):
    found = pbp_apply_corrections(spark, landing, since, lake)
    rows = sorted(map(tuple, found.select("season", "game_id", "play_id", "delivered_at").collect()))
    con = duck(landing)
    keyed = "FROM pbp WHERE game_id IS NOT NULL AND play_id IS NOT NULL"
    want = f"SELECT season, game_id, trunc(play_id)::INT, max(delivered_at) {keyed} GROUP BY ALL"
    assert rows == sorted(con.execute(want).fetchall())
    versions = f"SELECT DISTINCT season, game_id, trunc(play_id)::INT, delivered_at, week::INT, upper(posteam), \"desc\" {keyed}"
    whole = set(map(tuple, found.select("season", "game_id", "play_id", "delivered_at", "week", "posteam", "desc").collect()))
    assert whole <= set(con.execute(versions).fetchall())
    raw = read_table(spark, lake.bronze("pbp"))
    counted = "season, week, game_id, play_id, delivered_at, epa IS NULL, \"desc\", count(*)"
    want = con.execute(f"SELECT {counted} {keyed} GROUP BY ALL").fetchall()
    raw.createOrReplaceTempView("raw_plays")
    got = spark.sql(f"SELECT {counted.replace(chr(34), chr(96))} FROM raw_plays GROUP BY ALL").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(r[0], int(r[1]), *r[2:]) for r in want], key=str)
