"""The map of player ids against a plain union of sets."""

import random

import pyarrow.parquet as pq

from helpers import sql_rows
from seasonvault.plans.players import (
    GOLD_PLAYER_STINTS_SQL,
    ID_TYPES,
    gold_player_stints,
    player_id_map,
    player_ids_map,
    player_stints,
)

COLUMNS = ", ".join(f"{t} string" for t in ID_TYPES)


def plain(rows):
    """(id_type, id, player_key, gsis_ids) of every id in rows of ids in the order of ID_TYPES."""
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for row in rows:
        nodes = [(i, v) for i, v in enumerate(row) if v]
        for node in nodes:
            a, b = sorted((find(nodes[0]), find(node)))
            root[b] = a
    gsis = {}
    for node in root:
        gsis[find(node)] = gsis.get(find(node), 0) + (node[0] == 0)
    return sorted((ID_TYPES[n[0]], n[1], find(n)[1], gsis[find(n)]) for n in root)


def test_chains_conflicts_and_ids_alone(spark):
    chain = [(None, f"e{i}", f"d{i}", None, None) for i in range(300)] + [(None, f"e{i + 1}", f"d{i}", None, "") for i in range(299)]
    random.Random(1).shuffle(chain)
    rows = chain + [
        ("g9", "e150", None, None, None), ("g1", None, "x", None, None), ("g2", None, "x", None, None), ("g2", None, "x", None, None),
        (None, None, None, "e1", None), (None, None, None, None, "s1"), (None, None, None, "c", "s1"), (None,) * 5, ("",) * 5,
        ("G1", None, None, None, None), ("g1 ", None, None, None, None), ("é", "z", None, None, None),
    ]
    found = sorted(map(tuple, player_ids_map(spark.createDataFrame(rows, COLUMNS)).collect()))
    assert found == plain(rows)
    assert {r[2] for r in found if r[1].startswith("d")} == {"g9"}


def test_landed_ids(spark, landing):
    rows = [tuple(r[t] for t in ID_TYPES) for r in pq.read_table(f"{landing}/player_ids.parquet").to_pylist()]
    rows += [(r["gsis_id"], r["espn_id"], None, None, None) for r in pq.read_table(f"{landing}/rosters.parquet").to_pylist()]
    assert sorted(map(tuple, player_id_map(spark, landing).collect())) == plain(rows)


def test_stints_end_with_a_season_without_the_team(spark):
    rows = [
        (2001, "p", "aaa ", "QB"), (2002, "p", "\tAAA", "k"), (2002, "p", "AAA", " QB"), (2002, "p", "BBB", None), (2004, "p", "AAA", ""),
        (2003, "p", None, "QB"), (2003, "p", " ", "QB"), (2003, None, "AAA", "QB"), (2003, "P", "AAA", "T"), (2001, "p", "aaa ", "QB"),
    ]
    found = player_stints(spark.createDataFrame(rows, "season long, gsis_id string, team string, position string"))
    assert sorted(map(tuple, found.collect())) == [
        ("P", "AAA", 2003, 2003, ["T"]), ("p", "AAA", 2001, 2002, ["K", "QB"]), ("p", "AAA", 2004, 2004, []), ("p", "BBB", 2002, 2002, []),
    ]


def test_landed_stints(spark, landing, lake):
    columns, want = sql_rows(landing, GOLD_PLAYER_STINTS_SQL)
    found = gold_player_stints(spark, landing, lake)
    assert found.columns == columns and sorted(map(tuple, found.collect())) == sorted(want)
