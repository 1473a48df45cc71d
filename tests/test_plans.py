"""Physical plans: pushdown, pruning, one shuffle per deduplication, no Python UDFs."""

import io
import re
from contextlib import redirect_stdout

from seasonvault.operators.dedup import pbp_one_per_play
from seasonvault.operators.gates import landing_metrics
from seasonvault.plans.audits import gate_null_rate_report
from seasonvault.plans.datasets import PBP
from seasonvault.sources.landing import landed_path, read_landed, scan_source_seasons
from seasonvault.sources.layers import scan_partitions, sink_bronze


def plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(text):
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def test_season_selection_reaches_the_scan(spark, small_landing):
    text = plan(scan_source_seasons(spark, landed_path(small_landing, "pbp"), [2023, 2024]))
    assert "PushedFilters: [In(season, [2023,2024])]" in text


def test_gate_aggregate_reads_only_season_and_keys(spark, small_landing):
    text = plan(landing_metrics(read_landed(spark, small_landing, "pbp"), ["game_id", "play_id"]))
    assert "ReadSchema: struct<play_id:double,game_id:string,season:bigint>" in text


def test_layer_read_lists_only_named_partitions(spark, lake, small_landing):
    raw = read_landed(spark, small_landing, "pbp")
    sink_bronze(raw.withColumn("season", raw.season.cast("int")), lake.bronze("pbp"))
    df = scan_partitions(spark, lake.bronze("pbp"), [2023])
    assert set(r.season for r in df.select("season").distinct().collect()) == {2023}
    assert all("season=2023" in f for f in df.inputFiles())


def test_dedup_is_one_shuffle_with_map_side_limit(spark, small_landing):
    text = plan(pbp_one_per_play(spark, small_landing))
    assert shuffles(text) == 1
    assert "Partial" in text and "WindowGroupLimit" in text


def test_cleaning_is_one_shuffle(spark, small_landing):
    raw = read_landed(spark, small_landing, "pbp").where("season = 2024")
    text = plan(PBP.clean(raw))
    assert shuffles(text) == 1


def test_no_python_udf_in_plans(spark, small_landing):
    for df in (pbp_one_per_play(spark, small_landing), gate_null_rate_report(spark, small_landing)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_link_checks_reduce_before_joining(spark, small_landing):
    from seasonvault.plans.links import pbp_player_links

    text = plan(pbp_player_links(spark, small_landing))
    assert "partial_count" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_null_rates_shuffle_keys_and_flags_only(spark, small_landing):
    from seasonvault.plans.audits import null_flags_by_key

    plays = read_landed(spark, small_landing, "pbp")
    text = plan(null_flags_by_key(PBP, plays, ["posteam", "defteam"]))
    assert shuffles(text) == 1
    assert "ReadSchema: struct<play_id:double,game_id:string,posteam:string,defteam:string,season:bigint,delivered_at:timestamp_ntz>" in text
    assert "partial_max" in text
