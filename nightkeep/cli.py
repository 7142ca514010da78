"""Command-line interface: ``python -m nightkeep JOB DATA_DIR [options]``.

A job's options are derived from its keyword-only parameters. Options that default to a date or
datetime are required, because running with the example defaults would be unsafe.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, time
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from nightkeep.plans import (
    archive,
    audits,
    catalog,
    counters,
    database,
    engagement,
    erasure,
    feed,
    follows,
    history,
    learning,
    nightly,
    streaks,
    versions,
)
from nightkeep.session import build_session
from nightkeep.streaming import counters as counter_streams
from nightkeep.streaming import feed as feed_streams
from nightkeep.streaming import posts as post_streams
from nightkeep.streaming import results as stream_results
from nightkeep.streaming.runtime import Arrivals

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    time: time.fromisoformat,
    float: float,
    int: int,
    str: str,
}


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that have the job signature, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "output_dir"]
    }


JOBS = _discover_jobs(
    nightly,
    streaks,
    counters,
    feed,
    catalog,
    archive,
    erasure,
    versions,
    database,
    audits,
    engagement,
    history,
    follows,
    learning,
    counter_streams,
    post_streams,
    feed_streams,
    stream_results,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="nightkeep", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds TABLE.parquet for each table"
        )
        subparser.add_argument(
            "--output-dir", help="the folder of published table versions"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind == parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    save_dir = options.pop("save")
    if "inbox_dir" in options:
        options["arrivals"] = Arrivals(
            *(options.pop(field.name) for field in fields(Arrivals))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightkeep").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if param_type is Arrivals:
        parser.add_argument(
            "--inbox-dir", help="default: backfill from the data folder"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=Arrivals.files_per_batch
        )
        parser.add_argument(
            "--backfill", action="store_true", help="stream the data folder too"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    elif param_type in _PARSERS:
        required = parameter.default is parameter.empty or isinstance(
            parameter.default, date
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS[param_type],
            metavar=param_type.__name__.upper(),
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )
