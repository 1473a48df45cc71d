from seasonvault.cli import build_parser, main, parse_seasons


def test_season_ranges():
    assert parse_seasons("2001-2003,2010") == [2001, 2002, 2003, 2010]
    assert build_parser().parse_args(["backfill", "--dataset", "pbp", "--landing", "x", "--lake", "y"]).seasons[-1] == 2026


def test_run_and_failed_gate_exit_codes(spark, small_landing, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    assert main(["run", "--dataset", "schedules", "--season", "2024", "--landing", small_landing, "--lake", lake]) == 0
    assert main(["run", "--dataset", "pbp", "--season", "2003", "--landing", small_landing, "--lake", lake]) == 2
    assert "non_null_keys" in capsys.readouterr().err


def test_audit_report_prints(spark, small_landing, capsys):
    assert main(["audit", "--report", "game_links", "--landing", small_landing]) == 0
    assert "unmatched_games" in capsys.readouterr().out


def test_backfill_and_refresh_print_reports(spark, small_landing, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    assert main(["backfill", "--dataset", "rosters", "--seasons", "2002-2004", "--landing", small_landing,
                 "--lake", lake]) == 0
    out = capsys.readouterr().out
    assert "null_rate" in out and "2003" in out
    assert main(["refresh", "--season", "2003", "--landing", small_landing, "--lake", lake]) == 0
    out = capsys.readouterr().out
    assert "non_null_keys" in out and "schedules" in out
