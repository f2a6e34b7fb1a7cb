"""Run any query or job from the command line."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from fieldcast import plans
from fieldcast.session import build_session
from fieldcast.sources.storage import MissingInputError, write_parquet

_OPTION_HELP = {
    "data_dir": "folder that holds the input tables",
    "folder": "folder that holds the CSV files",
    "csv_path": "a CSV file with a header, or a folder of them",
    "output_dir": "where tables, reports and models are kept",
    "model_path": "a saved model",
    "location": "a station name",
    "zones_path": "a table of zone lists",
    "release_path": "a table of released crop figures",
    "depths": "the tree depths to compare",
    "longest_gap": "the most missing days in a row that are filled",
    "current_days": "how many days a current forecast may lag the newest one",
}
_OPTION_TYPES = {int: {"type": int}, Sequence[int]: {"type": int, "nargs": "+"}}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `plans` modules, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    ]
    modules = [import_module(f"{plans.__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter after the session."""
    parser = argparse.ArgumentParser(prog="fieldcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            option_kwargs = {
                "default": parameter.default,
                **_OPTION_TYPES.get(parameter.annotation, {}),
            }
            subparser.add_argument(
                option,
                required=required,
                help=_OPTION_HELP[parameter.name],
                **option_kwargs,
            )
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet table"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fieldcast").setLevel(logging.INFO)
    try:
        result = job(build_session(f"fieldcast {job.__name__}"), **options)
    except MissingInputError as error:
        raise SystemExit(f"fieldcast: {error}") from error
    if result_path:
        write_parquet(result, result_path)
    else:
        result.show(truncate=40)
