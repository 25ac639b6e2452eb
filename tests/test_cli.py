"""Tests for the command-line interface. All email addresses are fictitious."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import rows
from tillwise import catalog, cli
from tillwise.sinks.tables import SavedTable

MAIL_ARGS = ["--sender", "office@example.org", "--test-address", "me@example.org"]


def test_help_lists_every_job_with_description():
    help_text = cli.build_parser(date(2025, 1, 1)).format_help()
    assert all(
        name in help_text and catalog.get_job_description(job)
        for name, job in catalog.jobs().items()
    )


def test_report_date_defaults_to_yesterday():
    args = cli.build_parser(date(2025, 1, 1)).parse_args(["store_scorecard", "data"])
    assert args.report_date == date(2024, 12, 31)


def test_daily_report_run_applies_cli_options(spark, small_chain, tmp_path, capsys):
    (tmp_path / "targets.json").write_text('{"daily": {"revenue": 250}}')
    options = ["--run-date", "2024-03-02", "--targets", str(tmp_path / "targets.json")]
    cli.main(
        [
            "daily_report_run",
            small_chain,
            "--output-dir",
            str(tmp_path),
            *options,
            *MAIL_ARGS,
        ]
    )
    assert "message_outbox" in capsys.readouterr().out
    message = (
        SavedTable.under(spark, str(tmp_path), "outbox")
        .read()
        .filter("source_row = 1")
        .first()
    )
    assert (message.sender, message.recipient) == (
        "office@example.org",
        "me+ari@example.org",
    )
    assert "$250.00" in message.body


def test_save_option_writes_result_to_parquet(spark, small_chain, tmp_path):
    options = ["--report-date", "2024-03-01", "--save", f"{tmp_path}/r"]
    cli.main(["board_summary", small_chain, *options])
    assert rows(spark.read.parquet(f"{tmp_path}/r"), "best_store_id") == [
        ("S01",),
        ("S01",),
    ]


@pytest.mark.parametrize(
    "options",
    [
        MAIL_ARGS[:2],
        [*MAIL_ARGS[:3], "nobody"],
        [*MAIL_ARGS, "--targets", "absent.json"],
    ],
)
def test_invalid_options_exit_before_job_runs(tmp_path, options):
    with pytest.raises(SystemExit):
        cli.main(["daily_report_run", "data", "--output-dir", str(tmp_path), *options])
    assert not list(tmp_path.iterdir())
