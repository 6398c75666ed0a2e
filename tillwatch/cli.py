"""Run a job: `tillwatch <job> <input folder> [options]`. Options mirror the job's parameters."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tillwatch.plans.cases import jobs as cases
from tillwatch.plans.cash import jobs as cash
from tillwatch.plans.estimates import jobs as estimates
from tillwatch.plans.market import jobs as market
from tillwatch.plans.models import jobs as models
from tillwatch.plans.monitoring import jobs as monitoring
from tillwatch.plans.networks import jobs as networks
from tillwatch.plans.reviews import jobs as reviews
from tillwatch.plans.schedule import jobs as schedule
from tillwatch.plans.warehouse import jobs as warehouse
from tillwatch.session import build_session
from tillwatch.sources.sheets import write_sheets
from tillwatch.streaming import jobs as streaming

_JOB_MODULES = (
    schedule,
    monitoring,
    cases,
    cash,
    reviews,
    market,
    warehouse,
    networks,
    estimates,
    models,
    streaming,
)

# Maps each parameter type to its argparse converter and metavar.
_VALUE_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    Decimal: (Decimal, "AMOUNT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH:MM]"),
    timedelta: (lambda minutes: timedelta(minutes=float(minutes)), "MINUTES"),
}


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


class _NamedValues(argparse.Action):
    """Collects NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{self.dest} takes NAME=PATH")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_options(annotation: object) -> dict | None:
    """Return the argparse options for a type annotation, or None if the type is unsupported."""
    if isinstance(annotation, types.UnionType):
        return _get_argparse_options(typing.get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Mapping:
        return {"action": _NamedValues, "nargs": "+", "metavar": "NAME=PATH"}
    if typing.get_origin(annotation) is Sequence:
        return _get_argparse_options(typing.get_args(annotation)[0]) | {"nargs": "*"}
    if annotation in _VALUE_TYPES:
        return dict(zip(("type", "metavar"), _VALUE_TYPES[annotation]))
    return None


def _as_typed(value: object) -> str:
    """Format a default value as it would be entered on the command line."""
    if isinstance(value, tuple):
        return " ".join(map(_as_typed, value))
    return (
        f"{value / timedelta(minutes=1):g}"
        if isinstance(value, timedelta)
        else str(value)
    )


def build_parser(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _get_argparse_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, help=options.pop("metavar"), **options
                )
            elif options:
                flag = "--" + parameter.name.replace("_", "-")
                help_text = (
                    f"default: {_as_typed(parameter.default)}"
                    if parameter.default
                    else None
                )
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **options
                )
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="save the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print the first N rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> None:
    """Run one job. Rows may contain PII, so they are only printed with `--show`."""
    arguments = vars(build_parser(modules).parse_args(argv))
    name, csv_dir, show_limit = (arguments.pop(key) for key in ("job", "csv", "show"))
    try:
        result = discover_jobs(modules)[name](build_session(), **arguments)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tillwatch {name}: {error}") from error
    tables = {name: result} if isinstance(result, DataFrame) else result
    if csv_dir:
        write_sheets(tables, csv_dir)
        print(f"Saved {', '.join(tables)} in {csv_dir}")
    for title, df in tables.items():
        if show_limit:
            print(title)
            df.show(show_limit, truncate=False)
        elif not csv_dir:
            print(f"{title}: {df.count()} rows")
