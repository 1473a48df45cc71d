"""Null counts of the surviving rows, also where repeats differ in what is null."""

from datetime import datetime

from seasonvault.operators.gates import cleaned_metrics
from seasonvault.plans.audits import null_flags_by_key, survivor_null_counts
from seasonvault.plans.datasets import PBP, ROSTERS

PLAY = "season int, game_id string, play_id double, posteam string, defteam string, epa double, delivered_at timestamp_ntz"


def test_same_counts_as_cleaning(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    plays = [
        (1, "a", 1.0, None, "X", 1.0, early), (1, "a", 1.5, "X", "X", 1.0, late), (1, "a", 2.0, "X", None, 1.0, early),
        (1, "b", 1.0, None, "X", 2.0, late), (1, "b", 1.0, "X", "X", 1.0, late), (1, "b", 1.0, "Y", None, 3.0, late),
        (1, None, 1.0, None, None, 1.0, late), (2, "a", 1.0, None, None, 1.0, None), (2, "a", 1.0, None, "X", 1.0, None),
    ]
    plays = spark.createDataFrame(plays, PLAY)
    columns = ["posteam", "defteam"]
    assert null_flags_by_key(PBP, plays, columns).where("open").count() == 2
    want = sorted(map(tuple, cleaned_metrics(PBP.clean(plays), columns).collect()))
    assert sorted(map(tuple, survivor_null_counts(PBP, plays, columns).collect())) == want
    people = "season int, gsis_id string, team string, position string, full_name string"
    people = spark.createDataFrame([(1, "p", "A", None, "n"), (1, "p", None, "K", "n"), (1, "p", None, None, "n"), (1, "q", "A", "K", None)], people)
    want = sorted(map(tuple, cleaned_metrics(ROSTERS.clean(people), ["position", "team"]).collect()))
    assert sorted(map(tuple, survivor_null_counts(ROSTERS, people, ["position", "team"]).collect())) == want
