"""Command-line interface for listing and running queries and jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_args, get_origin

from tillframe.registry import MODULES, Query, get_all_queries, get_group_queries
from tillframe.session import build_session
from tillframe.sources.delimited import write_csv
from tillframe.sources.parquet import write_table
from tillframe.sources.scratch import staging_scope


def _get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters after `spark` and `data_dir`. Each becomes an option of its subcommand."""
    return list(inspect.signature(query).parameters.values())[2:]


def _get_argument_kwargs(option: inspect.Parameter) -> dict[str, Any]:
    if option.annotation is bool:
        return {"action": "store_true"}
    if get_origin(option.annotation) is tuple:
        element_types = get_args(option.annotation)
        return {"type": element_types[0], "nargs": len(element_types)}
    return {"type": option.annotation if option.annotation in (int, float) else str}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a `list` subcommand and one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="tillframe", description="Sales and retail order analytics on Spark."
    )
    subparsers = parser.add_subparsers(
        dest="command",
        required=True,
        metavar="COMMAND",
        help="'list', or a listed name",
    )
    subparsers.add_parser("list", description="List all queries and jobs.")
    for name, query in get_all_queries().items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for option in _get_query_options(query):
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **_get_argument_kwargs(option),
            )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--to-parquet", metavar="FOLDER", help="write the result to this new folder"
        )
        output_group.add_argument(
            "--to-csv", metavar="FOLDER", help="write the result to this new folder"
        )
        output_group.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="print this many rows instead",
        )
    return parser


def _print_queries() -> None:
    for group in MODULES:
        print(f"{group}:")
        for name, query in get_group_queries(group).items():
            print(f"  {name:<33}{_get_query_summary(query)}")


def _run_query(query: Query, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    result = query(build_session(), args.data_dir, **options)
    if args.to_parquet:
        write_table(result, args.to_parquet)
    elif args.to_csv:
        write_csv(result, args.to_csv)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from spark-submit or spark-defaults.conf."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return

    logging.basicConfig()
    logging.getLogger("tillframe").setLevel(logging.INFO)
    with staging_scope():
        _run_query(get_all_queries()[args.command], args)
