"""CLI: ``tillwise JOB DATA_DIR [options]``. Options are derived from each job's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path
from typing import Any

from tillwise import catalog
from tillwise.functions.parsing import COMMON_DATE_FORMATS
from tillwise.session import start_session
from tillwise.settings import DEFAULT_TARGETS, MailSettings, Targets, get_report_date


def read_targets(path: str) -> Targets:
    """Override the default targets from a JSON file such as ``{"daily": {"revenue": 2500}}``."""
    try:
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        periods = {
            key: replace(getattr(DEFAULT_TARGETS, key), **overrides[key])
            for key in overrides
        }
    except (OSError, AttributeError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {exc}") from exc
    return Targets(**periods)


def _add_job_arguments(
    parser: argparse.ArgumentParser, param_names: Sequence[str], today: date
) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options: dict[str, dict[str, Any]] = {
        "run_date": {**date_kwargs, "default": today, "help": "default: today"},
        "report_date": {
            **date_kwargs,
            "default": get_report_date(today),
            "help": "default: yesterday",
        },
        "output_dir": {"required": True, "help": "the folder that the job saves to"},
        "targets": {
            "type": read_targets,
            "default": DEFAULT_TARGETS,
            "metavar": "JSON_FILE",
        },
        "files_per_batch": {"type": int, "help": "default: all new files in one batch"},
        "seed": {"type": int, "default": 0},
        "store_id": {"required": True, "help": "the store to report on"},
        "year": {"type": int, "default": today.year - 1, "help": "default: last year"},
        "since": {
            **date_kwargs,
            "help": "default: the end of the month before the report date",
        },
        "report_dates": {
            **date_kwargs,
            "nargs": "+",
            "default": [get_report_date(today)],
        },
        "to_the_end": {
            "action": "store_true",
            "help": "give the last run all remaining lines",
        },
        "date_formats": {
            "nargs": "+",
            "default": COMMON_DATE_FORMATS,
            "metavar": "PATTERN",
        },
        "freak_factor": {"type": float, "help": "default: every day counts in full"},
        "max_season": {"type": float, "help": "default: no limit"},
    }
    for name in param_names:
        if name != "mail":
            parser.add_argument(f"--{name.replace('_', '-')}", **options[name])
    if "mail" in param_names:
        parser.add_argument(
            "--sender", required=True, help="the address that messages come from"
        )
        parser.add_argument(
            "--test-address", required=True, help="the inbox for placeholders"
        )
        parser.add_argument("--sign-off", default=MailSettings.sign_off)
        parser.add_argument(
            "--placeholder-domain", default=MailSettings.placeholder_domain
        )


def _get_job_parameters(job: catalog.Job) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def build_parser(today: date) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Store reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(catalog.jobs().items()):
        job_parser = subparsers.add_parser(
            name,
            help=catalog.get_job_description(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        job_parser.add_argument("data_dir", help="the folder with the input tables")
        job_parser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        _add_job_arguments(job_parser, _get_job_parameters(job), today)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. This is the only place that reads the system clock."""
    parser = build_parser(date.today())
    args = vars(parser.parse_args(argv))
    job = catalog.jobs()[args["job"]]
    param_names = _get_job_parameters(job)
    if "mail" in param_names:
        try:
            args["mail"] = MailSettings(
                **{f.name: args[f.name] for f in fields(MailSettings)}
            )
        except ValueError as exc:
            parser.error(str(exc))

    result_df = job(
        start_session(), args["data_dir"], **{name: args[name] for name in param_names}
    )
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=60)
