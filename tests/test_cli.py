"""Tests for the command-line interface."""

import csv
from datetime import date, timedelta

import pytest

from tests.support import SAMPLE_DATE, get_sample_dir
from tillwatch import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_parses_options_by_type():
    parse = cli.build_parser().parse_args
    args = parse("stacked_accounts in --report-date 2024-03-10 --gap 90".split())
    assert (args.report_date, args.gap) == (date(2024, 3, 10), timedelta(minutes=90))
    assert parse("band_crossings in --bands 5 9".split()).bands == [5, 9]
    assert parse("load_competitor_files a=x.csv b=y=z.csv".split()).files == {
        "a": "x.csv",
        "b": "y=z.csv",
    }


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "monthly_pack" in parser.format_help()


def test_writes_report_and_exports_csv(run, tmp_path):
    options = ("--out-dir", tmp_path / "out", "--report-date", SAMPLE_DATE)
    stdout = run("shared_wallets", get_sample_dir("sf0.01"), *options)
    run("read_output", tmp_path / "out", "--csv", tmp_path / "csv")
    files = sorted((tmp_path / "csv" / "shared_wallets").glob("*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert rows and stdout == f"shared_wallets: {len(rows)} rows\n"
    assert [row["wallet"] for row in rows] == sorted(row["wallet"] for row in rows)


def test_user_errors_exit_with_one_line_message(run, tmp_path):
    with pytest.raises(
        SystemExit, match="^tillwatch read_output: Nothing has been published"
    ):
        run("read_output", tmp_path)
    with pytest.raises(SystemExit, match="2030-01-10, is after the last"):
        run(
            "monthly_screens_backfill",
            tmp_path,
            "2030-01-10",
            "--last-date",
            SAMPLE_DATE,
        )
