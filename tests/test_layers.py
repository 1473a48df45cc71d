import pytest

from seasonvault.sources.layers import (
    read_table,
    scan_partition,
    sink_bronze,
    sink_silver,
    write_layer,
)

ROWS = "k string, v double, season int"


def _bag(df):
    return sorted(map(tuple, df.select("k", "v", "season").collect()), key=str)


def test_partition_read_keeps_season(spark, lake):
    df = spark.createDataFrame([("a", 1.0, 2023), ("b", 2.0, 2024), ("b", 2.0, 2024)], ROWS)
    path = sink_bronze(df, lake.bronze("t"))
    part = scan_partition(spark, path, 2024)
    assert ("season", "int") in part.dtypes
    assert _bag(part) == [("b", 2.0, 2024), ("b", 2.0, 2024)]


def test_missing_partition_is_not_found(spark, lake):
    path = sink_bronze(spark.createDataFrame([("a", 1.0, 2023)], ROWS), lake.bronze("t"))
    with pytest.raises(FileNotFoundError) as err:
        scan_partition(spark, path, 1999)
    assert "season=1999" in str(err.value)


def test_dynamic_overwrite_replaces_only_written_seasons(spark, lake):
    path = lake.bronze("t")
    sink_bronze(spark.createDataFrame([("a", 1.0, 2023), ("b", 2.0, 2024)], ROWS), path)
    sink_bronze(spark.createDataFrame([("c", 3.0, 2024), ("c", 3.0, 2024)], ROWS), path)
    assert _bag(read_table(spark, path)) == [("a", 1.0, 2023), ("c", 3.0, 2024), ("c", 3.0, 2024)]
    sink_bronze(spark.createDataFrame([("c", 3.0, 2024), ("c", 3.0, 2024)], ROWS), path)
    assert read_table(spark, path).count() == 3
    sink_bronze(spark.createDataFrame([], ROWS), path)
    assert read_table(spark, path).count() == 3


def test_unpartitioned_write(spark, lake):
    path = write_layer(spark.createDataFrame([("a", 1.0, 2023)], ROWS), lake.bronze("flat"), partition_by=())
    assert read_table(spark, path).columns == ["k", "v", "season"]


def test_silver_stamp_and_null_season(spark, lake):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 2024)], ROWS)
    back = read_table(spark, sink_silver(df, lake.silver("t")))
    rows = back.collect()
    assert {r.season for r in rows} == {None, 2024}
    assert len({r.silver_loaded_at for r in rows}) == 1
    off = read_table(spark, sink_silver(df, lake.silver("u"), add_loaded_at=False))
    assert "silver_loaded_at" not in off.columns


def test_sizing_per_season_counts(spark):
    from seasonvault.sources.layers import sized_for_write

    df = spark.range(100).selectExpr("id", "CAST(id % 3 AS INT) AS season").repartition(10)
    assert sized_for_write(df, {2024: 100}, rows_per_file=30).rdd.getNumPartitions() == 4
    assert sized_for_write(df, {1: 40, 2: 30, 3: 30}, rows_per_file=50).rdd.getNumPartitions() == 3
    skewed = sized_for_write(df, {1: 90, 2: 5, 3: 5}, rows_per_file=50)
    assert skewed.count() == 100


def test_rebalance_skipped_without_adaptive_execution(spark, lake):
    import glob

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame([("a", float(i), 2024) for i in range(40)], ROWS).repartition(4)
        sink_bronze(df, lake.bronze("t"))
        assert read_table(spark, lake.bronze("t")).count() == 40
        assert len(glob.glob(f"{lake.bronze('t')}/season=2024/*.parquet")) == 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_large_multi_season_sizing_handles_map_columns(spark):
    from pyspark.sql import functions as F

    from seasonvault.sources.layers import sized_for_write

    df = spark.range(60).selectExpr("id", "CAST(id % 2 AS INT) AS season").withColumn(
        "tags", F.create_map(F.lit("k"), F.col("id").cast("string"))
    )
    out = sized_for_write(df, {0: 30, 1: 30}, rows_per_file=10)
    assert out.count() == 60 and out.rdd.getNumPartitions() >= 2


def test_season_selection_on_text_and_integral_columns(spark, tmp_path):
    from seasonvault.sources.landing import scan_source_seasons

    text = str(tmp_path / "text.parquet")
    spark.createDataFrame([("a", "2023"), ("b", "2024"), ("c", None)], "k string, season string").write.parquet(text)
    assert sorted(r.k for r in scan_source_seasons(spark, text, [2024, 2023]).collect()) == ["a", "b"]
    flat = str(tmp_path / "flat.parquet")
    spark.createDataFrame([("a",), ("b",)], "k string").write.parquet(flat)
    assert scan_source_seasons(spark, flat, 2024).count() == 2
    with pytest.raises(ValueError):
        scan_source_seasons(spark, flat, [2023, 2024])
