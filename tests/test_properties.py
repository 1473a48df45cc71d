"""Properties of deduplication on generated rows, checked against a plain Python model."""

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seasonvault.operators.dedup import dedup_by_cast_key, dedup_most_complete
from seasonvault.operators.gates import (
    cleaned_metrics,
    cleaned_verdicts,
    landing_metrics,
    landing_verdicts,
)

ROSTER = "player_id string, season int, team string, college string, weight double, n int"

roster_rows = st.lists(
    st.tuples(
        st.sampled_from(["P1", "P2", "P3"]),
        st.sampled_from([2023, 2024]),
        st.sampled_from([None, "", "KC", "LV"]),
        st.sampled_from([None, "State", ""]),
        st.sampled_from([None, 200.0, float("nan"), 181.5]),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _score(row):
    return sum(v is not None for v in (row[2], row[3], row[4]))


def _same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))


@SETTINGS
@given(rows=roster_rows)
def test_most_complete_survivor_is_a_top_scoring_input_row(spark, rows):
    df = spark.createDataFrame(rows, ROSTER)
    out = dedup_most_complete(df, ["player_id", "season"], ["team", "college", "weight"]).collect()
    keys = [(r.player_id, r.season) for r in out]
    assert len(keys) == len(set(keys)) == len({(r[0], r[1]) for r in rows})
    for kept in out:
        group = [r for r in rows if (r[0], r[1]) == (kept.player_id, kept.season)]
        assert any(_same(tuple(kept), r) for r in group)
        assert _score(tuple(kept)) == max(_score(r) for r in group)


@SETTINGS
@given(rows=roster_rows)
def test_most_complete_ignores_input_order_and_partitioning(spark, rows):
    df = spark.createDataFrame(rows, ROSTER)
    flipped = spark.createDataFrame(list(reversed(rows)), ROSTER).repartition(3)
    dedup = lambda d: sorted(map(repr, dedup_most_complete(d, ["player_id", "season"], ["team", "college", "weight"]).collect()))
    assert dedup(df) == dedup(flipped)


PLAYS = "game_id string, play_id double, epa double, delivered_at timestamp_ntz"
play_rows = st.lists(
    st.tuples(
        st.sampled_from(["G1", "G2", "g1 "]),
        st.sampled_from([1.0, 1.5, 2.0, 2.25, -1.5]),
        st.sampled_from([None, 0.5, -0.3]),
        st.sampled_from([datetime(2024, 9, 8) + timedelta(days=d) for d in (0, 0, 3)]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=play_rows)
def test_cast_key_keeps_latest_delivery_per_truncated_play(spark, rows):
    df = spark.createDataFrame(rows, PLAYS)
    out = dedup_by_cast_key(df, ["game_id", "play_id"], {"play_id": "int"}, prefer_latest="delivered_at").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], int(r[1])), []).append(r)
    assert {(r.game_id, r.play_id) for r in out} == set(groups)
    for kept in out:
        group = groups[(kept.game_id, kept.play_id)]
        assert kept.delivered_at == max(r[3] for r in group)
        assert any(r[2] == kept.epa and r[3] == kept.delivered_at for r in group)


gate_rows = st.lists(
    st.tuples(
        st.sampled_from([2023, 2024, 2025]),
        st.sampled_from([None, "g1", "g2"]),
        st.sampled_from([None, 1.0, 2.5]),
        st.sampled_from([None, "KC", ""]),
    ),
    max_size=60,
)


def _expected_landing(rows, season, min_rows):
    mine = [r for r in rows if r[0] == season]
    if any(r[1] is None for r in mine):
        return "non_null_keys"
    if any(r[2] is None for r in mine):
        return "non_null_keys"
    if len(mine) < min_rows:
        return "min_rows"
    return None


def _expected_cleaning(rows, season, limit):
    mine = [r for r in rows if r[0] == season]
    if not mine:
        return "non_empty"
    if sum(r[3] is None for r in mine) / len(mine) > limit:
        return "null_rate"
    return None


@SETTINGS
@given(rows=gate_rows, min_rows=st.integers(0, 8))
def test_gate_verdicts_match_a_plain_count(spark, rows, min_rows):
    df = spark.createDataFrame(rows, "season int, game_id string, play_id double, team string")
    seasons = [2023, 2024, 2025, 2026]
    landing = landing_verdicts(landing_metrics(df, ["game_id", "play_id"]).collect(), "t",
                               ["game_id", "play_id"], seasons, min_rows)
    cleaning = cleaned_verdicts(cleaned_metrics(df, ["team"]).collect(), "t", [("team", 0.25)],
                                ["team"], seasons)
    for season in seasons:
        assert landing[season].failed_gate == _expected_landing(rows, season, min_rows)
        assert landing[season].rows == sum(r[0] == season for r in rows)
        assert cleaning[season].failed_gate == _expected_cleaning(rows, season, 0.25)
