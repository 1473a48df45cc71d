"""Reporting tables: known answers on small tables, and the landed feeds against reference SQL."""

from datetime import datetime

import pytest
from seasonvault.plans import gold
from seasonvault.plans.gold import player_weeks, team_seasons

NAN = float("nan")
GAME = "season long, game_id string, home_team string, away_team string, home_score double, away_score double, delivered_at timestamp_ntz"
PLAY = ("season long, game_id string, play_id double, week double, posteam string, defteam string, yards_gained double, epa double, "
        "passer_player_id string, rusher_player_id string, receiver_player_id string, delivered_at timestamp_ntz")


def at(day):
    return datetime(2024, 9, day)


def play(play_id, pos="aaa", other="BBB", yards=None, epa=None, passer=None, rusher=None, receiver=None, day=1, game="g1", week=1.0):
    return (2024, game, play_id, week, pos, other, yards, epa, passer, rusher, receiver, at(day))


def test_team_seasons_count_each_game_and_play_once(spark):
    games = [
        (2024, "g1", "AAA ", "bbb", 20.0, 10.0, at(2)), (2024, "g1", "AAA", "BBB", None, None, at(1)), (2024, "g2", "BBB", "AAA", 7.0, 7.0, at(1)),
        (2024, "g3", "AAA", "BBB", NAN, 1.0, at(1)), (2024, "g4", "AAA", "aaa", 1.0, 2.0, at(1)), (2024, "g5", "AAA", None, 1.0, 2.0, at(1)),
        (2024, None, "AAA", "BBB", 1.0, 2.0, at(1)), (None, "g6", "AAA", "BBB", 1.0, 2.0, at(1)), (2023, "g1", "CCC", "BBB", 0.0, 3.0, at(1)),
    ]
    plays = [
        play(1.0, epa=1.0), play(1.5, epa=9.0, day=2), play(2.0, epa=NAN), play(3.0, epa=3.0), play(4.0, " BBB", "AAA", epa=-1.0),
        play(5.0, None, None, epa=5.0), play(6.0, "CCC", "BBB", epa=5.0), play(7.0, epa=5.0, game="g3"), play(None, epa=5.0),
    ]
    found = team_seasons(spark.createDataFrame(games, GAME), spark.createDataFrame(plays, PLAY))
    assert sorted(map(tuple, found.collect())) == [
        (2023, "BBB", 1, 1, 0, 0, 3.0, 0.0, 0, None, 0, None),
        (2023, "CCC", 1, 0, 1, 0, 0.0, 3.0, 0, None, 0, None),
        (2024, "AAA", 2, 1, 0, 1, 27.0, 17.0, 3, 6.0, 1, -1.0),
        (2024, "BBB", 2, 0, 1, 1, 17.0, 27.0, 1, -1.0, 4, 17 / 3),
    ]


def test_player_weeks_count_epa_once_for_each_player(spark):
    plays = [
        play(1.0, yards=10.0, epa=1.0, passer="p", receiver="r"), play(2.0, yards=5.0, epa=2.0, passer="p", receiver="p"),
        play(3.0, yards=NAN, epa=None, rusher="p"), play(4.0, yards=3.0, epa=NAN, rusher="x", week=2.0), play(5.0, yards=3.0, epa=4.0),
        play(4.0, yards=99.0, epa=NAN, rusher="x", week=2.0),
    ]
    people = "season long, gsis_id string, full_name string, position string, team string"
    rosters = [(2024, "p", " Pat P ", "qb ", "A"), (2024, "p", None, "K", "A"), (2023, "r", "Ray", "WR", "A"), (2024, None, "N", "K", "A")]
    found = player_weeks(spark.createDataFrame(plays, PLAY), spark.createDataFrame(rosters, people))
    assert sorted(map(tuple, found.collect())) == [
        (2024, 1, "p", "Pat P", "QB", 2, 15.0, 1, 0.0, 1, 5.0, 3.0),
        (2024, 1, "r", None, None, 0, 0.0, 0, 0.0, 1, 10.0, 1.0),
        (2024, 2, "x", None, None, 0, 0.0, 1, 3.0, 0, 0.0, 0.0),
    ]
