import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seasonvault.operators.columns import (
    MissingColumnsError,
    cast_if_present,
    cast_required,
    ensure_partition_column,
    filter_null_keys,
    rename_key,
)


def test_season_added_when_absent(spark):
    df = ensure_partition_column(spark.createDataFrame([("a",), ("b",)], "k string"), 2024)
    assert df.dtypes[-1] == ("season", "int")
    assert [r.season for r in df.collect()] == [2024, 2024]


def test_existing_season_any_case_cast_and_kept(spark):
    df = spark.createDataFrame([(2023, "a"), (None, "b")], "Season bigint, k string")
    out = ensure_partition_column(df, 2024)
    assert out.dtypes == [("season", "int"), ("k", "string")]
    assert [r.season for r in out.collect()] == [2023, None]


def test_filter_null_keys_keeps_nan_and_blank(spark):
    df = spark.createDataFrame(
        [("g", 1.0), (None, 2.0), ("g", None), ("", float("nan")), (" ", 3.0)],
        "game_id string, play_id double",
    )
    kept = filter_null_keys(df, ["game_id", "play_id"]).collect()
    assert len(kept) == 3


def test_casts_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1.9, " 7 "), (-1.9, "8"), (None, None)], "a double, b string")
    out = cast_required(df, ["a", "b"]).collect()
    assert [(r.a, r.b) for r in out] == [(1, 7), (-1, 8), (None, None)]


@pytest.mark.parametrize(
    "value, dtype",
    [("NA", "string"), ("1.0", "string"), (float("nan"), "double"), (3e10, "double")],
)
def test_unrepresentable_values_raise(spark, value, dtype):
    df = spark.createDataFrame([(value,)], f"a {dtype}")
    with pytest.raises(PySparkException):
        cast_if_present(df, ["a"]).collect()


def test_cast_required_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError) as err:
        cast_required(df, ["a", "b", "c"])
    assert err.value.missing == ["b", "c"]


def test_cast_if_present_skips_absent(spark):
    df = spark.createDataFrame([(1.5,)], "week double")
    out = cast_if_present(df, ["week", "down"])
    assert out.dtypes == [("week", "int")]


def test_rename_key_refuses_missing_or_taken(spark):
    df = spark.createDataFrame([("p", "x")], "gsis_id string, name string")
    assert rename_key(df).columns == ["player_id", "name"]
    with pytest.raises(ValueError):
        rename_key(df.drop("gsis_id"))
    with pytest.raises(ValueError):
        rename_key(df.withColumn("player_id", F.lit("y")))


@pytest.mark.parametrize("value, dtype", [("NA", "string"), (float("nan"), "double"), (3e10, "double")])
def test_casts_stay_strict_without_ansi_mode(spark, value, dtype):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(value,), (None,)], f"a {dtype}")
        with pytest.raises(PySparkException):
            cast_required(df, ["a"]).collect()
        fine = spark.createDataFrame([(1.9,), (None,)], "a double")
        assert [r.a for r in cast_required(fine, ["a"]).collect()] == [1, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_season_column_is_found_in_any_case_in_a_case_sensitive_session(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        typed = ensure_partition_column(spark.createDataFrame([(2023, 1)], "Season bigint, x int"), 2024)
        assert typed.columns == ["season", "x"] and typed.first().season == 2023
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
