"""List the ready-made queries, or run one over a folder of Parquet tables."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tetralake.session import build_session
from tetralake.sources.scratch import drop_scratch_databases

_QUERY_PACKAGES = (
    "plans.spatial",
    "plans.documents",
    "plans.generation",
    "plans.evaluation",
    "plans.access",
    "streaming",
)


def discover_queries(
    packages: Sequence[str] = _QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions taking `sf_dir` in each package's `queries` module, by name."""
    modules = [
        importlib.import_module(f"tetralake.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "sf_dir" in inspect.signature(function).parameters
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _QUERY_PACKAGES
) -> None:
    queries = discover_queries(packages)
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    query = queries[args.query]
    try:
        parameters = dict(
            _parse_parameter(query, assignment) for assignment in args.set
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tetralake").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = query(spark, args.tables, **parameters)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
    finally:
        drop_scratch_databases(spark)


def _build_parser(queries: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tetralake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each query does")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query", choices=queries, metavar="query")
    run_parser.add_argument("tables", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as radius=0.5 or blocked=scam,spam",
    )
    return parser


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE using the type of the parameter's default, or as a string if it is None."""
    name, _, raw_value = assignment.partition("=")
    parameters = inspect.signature(query).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if name not in defaults:
        raise ValueError(
            f"{query.__name__} has the parameters {list(defaults)}, not {name!r}"
        )
    match defaults[name]:
        case bool() if raw_value.lower() not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        case bool():
            return name, raw_value.lower() == "true"
        case int() | float() as default:
            return name, type(default)(raw_value)
        case tuple():
            return name, tuple(raw_value.split(","))
    return name, raw_value
