"""Command-line interface: ``python -m packflow JOB DATA_DIR [options]``.

Every public function in the job packages that takes a Spark session and a data directory is exposed
as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from packflow.domain import period
from packflow.domain.schemas import TABLE_SCHEMAS
from packflow.plans.imports import export_table, import_table
from packflow.session import build_session
from packflow.warehouse import Warehouse

_PACKAGES = ("plans", "streaming", "reports", "models")
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence: json.loads,
    Mapping: json.loads,
}
_PYTHON_ONLY_PARAMS = {"by_version"}


def discover_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for package in (importlib.import_module(f"packflow.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job, module_info.name)
            }
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="packflow", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_warehouse_commands(subparsers)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="a warehouse, or a folder of tables for a trial run"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name not in _PYTHON_ONLY_PARAMS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Without ``--output``, print the first rows of the result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    data_dir = options.pop("data_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("packflow").setLevel(logging.INFO)
    try:
        _run_command(spark or build_session(), command, data_dir, **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"packflow {command}: {error}\n")


def _add_warehouse_commands(subparsers) -> None:
    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="the warehouse")
        return subparser

    init_parser = add_command("init", "Start a warehouse.")
    init_parser.add_argument(
        "--seed-dir", help="a folder of input tables, which are read in place"
    )
    import_parser = add_command(
        "import_table", "Take in the host's new rows, or its new masters."
    )
    import_parser.add_argument(
        "source", help="a folder of Parquet tables, or a JDBC URL"
    )
    import_parser.add_argument("table", choices=TABLE_SCHEMAS)
    export_parser = add_command(
        "export_table", "Append a table to an existing table of a database."
    )
    export_parser.add_argument("table")
    export_parser.add_argument("url", help="a JDBC URL")
    export_parser.add_argument(
        "--target", help="the database's table, if it is named otherwise"
    )
    add_command("compact", "Rewrite a table into few files.").add_argument("table")
    add_command("unused_folders", "List the data folders that can be removed.")


def _run_command(
    spark: SparkSession,
    command: str,
    data_dir: str,
    output: str | None = None,
    **options,
) -> None:
    if job := discover_jobs().get(command):
        result_df = job(spark, data_dir, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=40)
    elif command == "init":
        Warehouse.create(spark, data_dir, **options)
    elif not Warehouse.exists(data_dir):
        raise FileNotFoundError(f"{data_dir} is not a warehouse")
    elif command == "import_table":
        import_table(Warehouse.open(spark, data_dir), **options)
    elif command == "export_table":
        export_table(Warehouse.open(spark, data_dir), **options)
    elif command == "compact":
        Warehouse.open(spark, data_dir).compact(**options)
    else:
        print(*Warehouse.open(spark, data_dir).unused_folders(), sep="\n")


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    arg_names = inspect.getfullargspec(member).args
    return (
        not member.__name__.startswith("_")
        and len(arg_names) == 2
        and arg_names[0] == "spark"
    )


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    converter = _CONVERTERS[typing.get_origin(param_type) or param_type]
    if parameter.default is inspect.Parameter.empty:
        return {"type": converter, "required": True}
    if parameter.name == "as_of":
        return {"type": converter, "default": period.now(), "help": "default: now"}
    format_hint = "JSON; " if converter is json.loads else ""
    return {
        "type": converter,
        "default": parameter.default,
        "help": f"{format_hint}default: %(default)s",
    }
