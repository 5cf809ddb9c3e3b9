"""Command-line interface: ``python -m tallycart JOB DATA_DIR [options]``.

Each job's options are derived from the keyword arguments of its function.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallycart.catalog import discover_jobs
from tallycart.errors import ValidationError
from tallycart.operators.sizes import input_bytes
from tallycart.session import build_session, configure_shuffle_partitions
from tallycart.sources.shop import validate_table_schemas, read_table, tables_in
from tallycart.sources.store import publish

_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument("data_dir", help="the folder that holds the source tables")
    parser.add_argument("--output-dir", help="the store to write to")
    if "output_dir" not in inspect.signature(job).parameters:
        parser.add_argument(
            "--format", choices=["parquet", "csv"], help="default: parquet"
        )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for param in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + param.name.replace("_", "-")
        if param.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif param.annotation in _ARG_PARSERS:
            arg_type = _ARG_PARSERS[param.annotation]
            help_text = f"default: {param.default}"
            parser.add_argument(
                flag, type=arg_type, default=param.default, help=help_text
            )
        elif param.name != "output_dir":
            help_text = f"as JSON; default: {json.dumps(param.default)}"
            parser.add_argument(
                flag, type=json.loads, default=param.default, help=help_text
            )


def _validate_tables_and_size_shuffles(spark: SparkSession, data_dir: str) -> None:
    """Validate the table schemas in ``data_dir`` and size shuffles for the largest table."""
    tables = tables_in(spark, data_dir)
    validate_table_schemas(spark, data_dir, tables)
    sizes = (input_bytes(read_table(spark, data_dir, table)) for table in tables)
    configure_shuffle_partitions(spark, max(sizes, default=0))


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Callable] | None = None,
    prepare: Callable[[SparkSession, str], None] = _validate_tables_and_size_shuffles,
) -> int:
    """Run a job and print its first result rows. Return exit code 1 for invalid or missing input.

    ``known`` defaults to the shop analytics jobs, and ``prepare`` to validating the shop tables.
    """
    known = known or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tallycart", description="Shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in known.items():
        _add_job_subparser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    rows_to_show = options.pop("show")
    job_writes_output = "output_dir" in inspect.signature(known[name]).parameters
    result_dir = None if job_writes_output else options.pop("output_dir")
    as_csv = options.pop("format", None) == "csv"

    spark = build_session()
    data_dir = options.pop("data_dir")
    try:
        prepare(spark, data_dir)
        result = known[name](spark, data_dir, **options)
    except ValidationError as exc:
        print("\n".join(exc.problems), file=sys.stderr)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        print(exc, file=sys.stderr)
        return 1
    if result_dir:
        result = publish(result, name, result_dir, as_csv)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return 0
