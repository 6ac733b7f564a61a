"""Command-line interface: ``furrow JOB DATA_DIR [options]``, with one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from furrow.plans import (
    backtests,
    diagnostics,
    explanation,
    features,
    forecast,
    forecast_errors,
    geography,
    observations,
    prediction,
    profiling,
    search_reports,
    selection,
    stations,
    training_set,
    tuning,
    weather,
    yields,
)
from furrow.session import build_session
from furrow.settings import DateRange
from furrow.streaming import forecasts as forecast_streams
from furrow.streaming import observations as observation_streams

# Job modules, in pipeline order.
_MODULES = (
    stations,
    geography,
    observations,
    weather,
    features,
    yields,
    training_set,
    profiling,
    selection,
    prediction,
    tuning,
    backtests,
    explanation,
    diagnostics,
    forecast,
    search_reports,
    forecast_errors,
    observation_streams,
    forecast_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def period(text: str) -> DateRange:
    """Parse a ``START:END`` range of ISO dates, such as 2024-07-31."""
    start, _, end = text.partition(":")
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


# ``add_argument`` kwargs by parameter type. Unlisted types are used as their own converter.
_OPTION_KWARGS = {
    DateRange: {"type": period, "metavar": "START:END"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence: {"nargs": "+"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="furrow",
        description="From daily station weather to county crop-yield forecasts.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help="default: %(default)s",
                **_get_option_kwargs(param.annotation),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saved"
        )
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result as Parquet or print its first rows."""
    args = vars(build_parser().parse_args(argv))
    job_name, output_path, n_rows, order_by = map(
        args.pop, ("job", "save", "show", "order_by")
    )
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)

    result_df = JOBS[job_name](build_session(settings=spark_conf), **args)
    if order_by:
        result_df = result_df.orderBy(*order_by)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)


def _get_option_kwargs(annotation: Any) -> dict:
    param_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    return _OPTION_KWARGS.get(
        get_origin(param_type) or param_type, {"type": param_type}
    )
