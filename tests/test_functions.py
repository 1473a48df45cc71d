import math
from datetime import datetime

from pyspark.sql import functions as F

from seasonvault.functions.audit import stamp_loaded_at
from seasonvault.functions.strings import normalize_trim, normalize_upper, normalize_upper_trim

CODES = "code string, other string"


def test_upper_keeps_padding_trim_variants(spark):
    df = spark.createDataFrame([(" kc ", "x"), (None, "y"), ("\tlb", "z"), ("", "w")], CODES)
    assert [r.code for r in normalize_upper(df, ["code"]).collect()] == [" KC ", None, "\tLB", ""]
    assert [r.code for r in normalize_upper_trim(df, ["code"]).collect()] == ["KC", None, "\tLB", ""]
    assert [r.code for r in normalize_trim(df, ["code"]).collect()] == ["kc", None, "\tlb", ""]


def test_trim_removes_only_plain_spaces(spark):
    # made-up names for the test
    names = [" Ana  Lu ", "  O'Neil-Smith  ", "Zoë\t"]
    df = spark.createDataFrame([(n, "x") for n in names], CODES)
    assert [r.code for r in normalize_trim(df, ["code"]).collect()] == [
        " Ana  Lu", "O'Neil-Smith", "Zoë\t"
    ]


def test_absent_columns_skipped_and_idempotent(spark):
    df = spark.createDataFrame([(" ab ", "c")], CODES)
    once = normalize_upper_trim(df, ["code", "team_abbr"])
    assert once.columns == ["code", "other"]
    twice = normalize_upper_trim(once, ["code", "team_abbr"])
    assert once.collect() == twice.collect()
    assert normalize_upper(df, ["missing"]).collect() == df.collect()


def test_stamp_one_value_replaces_existing(spark):
    df = spark.range(50).withColumn("silver_loaded_at", F.lit("old"))
    before = datetime.now()
    stamped = stamp_loaded_at(df.repartition(4))
    rows = stamped.collect()
    after = datetime.now()
    assert stamped.columns.count("silver_loaded_at") == 1
    values = {r.silver_loaded_at for r in rows}
    assert len(values) == 1
    value = values.pop()
    assert before.timestamp() - 1 <= value.timestamp() <= after.timestamp() + 1


def test_stamp_injected_time(spark):
    at = datetime(2024, 9, 1, 12, 30)
    rows = stamp_loaded_at(spark.range(3), at=at).collect()
    assert {r.silver_loaded_at for r in rows} == {at}


def test_nan_stays_nan_through_normalisation(spark):
    df = spark.createDataFrame([(" a ", float("nan"))], "code string, v double")
    assert math.isnan(normalize_upper(df, ["code"]).collect()[0].v)
