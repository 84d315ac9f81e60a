"""Command-line interface: one subcommand per job, with an option for each of the job's keyword arguments."""

import argparse
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from daybrief.catalog import JOBS
from daybrief.days import DayRange, Periods
from daybrief.operators.models import ModelConfig
from daybrief.session import build_session
from daybrief.streaming.runner import TriggerConfig


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    data_dir = options.pop("data_dir")
    output_path = options.pop("save", None)
    trigger_options = {
        name: options.pop(name) for name in ("interval", "max_files") if name in options
    }
    if trigger_options:
        options["pace"] = TriggerConfig(**trigger_options)

    result_df = job(build_session(), data_dir, **options)
    if output_path is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(output_path)


def _parse_day_range(text: str) -> DayRange:
    return DayRange(*map(date.fromisoformat, text.split("..")))


def _parse_periods(text: str) -> Periods:
    recent_oldest, recent_newest, previous_oldest, previous_newest = map(
        int, text.split(",")
    )
    return Periods((recent_oldest, recent_newest), (previous_oldest, previous_newest))


# Maps each parameter type to its string parser and the metavar shown in the help text.
_OPTION_PARSERS: dict[type, tuple[Callable[[str], object], str]] = {
    str: (str, "PATH"),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    time: (time.fromisoformat, "HH:MM"),
    DayRange: (_parse_day_range, "FIRST..LAST"),
    Periods: (_parse_periods, "3,0,6,3"),
    ModelConfig: (pkgutil.resolve_name, "MODULE:NAME"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybrief", description="Run a job. Times without a zone are UTC."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is TriggerConfig:
        subparser.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, such as '5 minutes'",
        )
        subparser.add_argument(
            "--max-files",
            type=int,
            metavar="N",
            help="the most files in one micro-batch",
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        parse_value, metavar = _OPTION_PARSERS[param_type]
        # Always require dates, so a scheduled command that omits one can't silently rerun the example defaults.
        required = (
            param_type in (date, datetime, DayRange)
            or parameter.default is parameter.empty
        )
        subparser.add_argument(
            flag, type=parse_value, metavar=metavar, required=required
        )
