"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from dockscore import Settings, cli
from dockscore.jobs import JOBS
from dockscore.streaming.runner import Feed
from tests.compare import assert_matches_sql


def test_parses_job_settings_and_feed_options():
    assignments = [
        "as_of=2024-03-01T10:00",
        "family=",
        "order_prefixes=PMS,EXC",
        "ignore_case=true",
    ]
    assert cli.parse_job_options(
        JOBS["scorecard_monthly_backfill"], [*assignments, "rerun=2024-02-01"]
    ) == {
        "settings": Settings(
            datetime(2024, 3, 1, 10),
            family=None,
            order_prefixes=("PMS", "EXC"),
            ignore_case=True,
        ),
        "rerun": (date(2024, 2, 1),),
    }
    assert cli.parse_job_options(
        JOBS["stream_delivery_sessions"], ["inbox=in", "gap_minutes=45", "output=a=b"]
    ) == {
        "feed": Feed(inbox="in"),
        "gap_minutes": 45,
        "output": "a=b",
    }


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_documented_defaults_parse_to_job_defaults(job):
    _, _, defaults = cli.describe_job(job).partition("Options and their defaults:\n")
    options = cli.parse_job_options(
        job, [line.strip() for line in defaults.splitlines()]
    )
    assert tuple(options.values()) == job.__defaults__


@pytest.mark.parametrize(
    "assignment", ["colour=red", "lookback_days=soon", "lookback_days=0", "family"]
)
def test_invalid_option_exits_before_running_job(capsys, assignment):
    with pytest.raises(SystemExit):
        cli.main(["run", "price_report", "nowhere", assignment])
    assert assignment.partition("=")[0] in capsys.readouterr().err


def test_run_writes_the_result(spark, hostile, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["run", "latest_item_prices", hostile, "--result", str(tmp_path / "prices")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "prices")), "latest_item_prices", hostile
    )


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
