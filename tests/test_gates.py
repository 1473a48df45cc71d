import pytest

from seasonvault.operators.gates import (
    GateFailure,
    check_required_columns,
    cleaned_metrics,
    cleaned_verdicts,
    landing_metrics,
    landing_verdicts,
    min_rows_report,
    non_null_keys_report,
    null_rate_report,
    required_columns_report,
)

ROWS = "season int, game_id string, play_id double"


def test_required_columns_lists_every_missing(spark):
    df = spark.createDataFrame([(2024,)], "season int")
    with pytest.raises(GateFailure) as err:
        check_required_columns(df, "pbp", ["game_id", "play_id"])
    assert "game_id" in str(err.value) and "play_id" in str(err.value)
    report = required_columns_report(spark, "pbp", df, ["season", "game_id"]).collect()
    assert [(r.column, r.present, r.passed) for r in report] == [("season", True, True), ("game_id", False, False)]


def test_null_key_names_first_key_and_count(spark):
    df = spark.createDataFrame(
        [(2024, None, 1.0), (2024, "g", None), (2024, "g", None), (2023, "g", 1.0)], ROWS
    )
    metrics = landing_metrics(df, ["game_id", "play_id"]).collect()
    verdicts = landing_verdicts(metrics, "pbp", ["game_id", "play_id"], [2023, 2024])
    assert verdicts[2023].passed
    assert verdicts[2024].failed_gate == "non_null_keys"
    assert "game_id is null in 1 of 3 rows" in verdicts[2024].message
    report = non_null_keys_report(landing_metrics(df, ["game_id", "play_id"]), "pbp", ["game_id", "play_id"])
    got = {(r.season, r.column): (r.null_rows, r.passed) for r in report.collect()}
    assert got[(2024, "play_id")] == (2, False) and got[(2023, "game_id")] == (0, True)


def test_min_rows_equality_passes(spark):
    df = spark.createDataFrame([(2024, "g", float(i)) for i in range(5)], ROWS)
    metrics = landing_metrics(df, ["game_id"]).collect()
    assert landing_verdicts(metrics, "x", ["game_id"], [2024], min_rows=5)[2024].passed
    failed = landing_verdicts(metrics, "x", ["game_id"], [2024, 2025], min_rows=6)
    assert failed[2024].failed_gate == "min_rows" and failed[2025].rows == 0
    report = min_rows_report(spark, landing_metrics(df, ["game_id"]), "x", [2024, 2025], 5).collect()
    assert {(r.season, r.rows, r.passed) for r in report} == {(2024, 5, True), (2025, 0, False)}


def test_rows_of_other_seasons_are_rejected(spark):
    df = spark.createDataFrame([(2024, "g", 1.0), (2023, "g", 1.0), (None, "g", 1.0)], ROWS)
    verdicts = landing_verdicts(landing_metrics(df, ["game_id"]).collect(), "x", ["game_id"], [2024])
    assert verdicts[2024].failed_gate == "season_scope"


def _clean(spark, values):
    return spark.createDataFrame([(2024, v) for v in values], "season int, team string")


@pytest.mark.parametrize("nulls, passed", [(1, True), (2, False)])
def test_null_rate_limit_is_inclusive(spark, nulls, passed):
    df = _clean(spark, [None] * nulls + ["KC"] * (10 - nulls))
    verdicts = cleaned_verdicts(cleaned_metrics(df, ["team"]).collect(), "r", [("team", 0.10)], ["team"], [2024])
    assert verdicts[2024].passed is passed
    if not passed:
        assert "2/10" in verdicts[2024].message and "10.0%" in verdicts[2024].message
    report = null_rate_report(cleaned_metrics(df, ["team"]), "r", [("team", 0.10)], ["team"]).collect()
    assert [(r.rows, r.null_rows, r.null_rate, r.passed) for r in report] == [(10, nulls, nulls / 10, passed)]


def test_null_rate_absent_column_and_empty_pass(spark):
    df = _clean(spark, ["KC"])
    verdicts = cleaned_verdicts(cleaned_metrics(df, []).collect(), "r", [("position", 0.1)], [], [2024])
    assert verdicts[2024].passed
    empty = cleaned_verdicts([], "r", [("team", 0.1)], ["team"], [2024])
    assert empty[2024].failed_gate == "non_empty"
