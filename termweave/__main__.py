"""The command line: index a Parquet table, tune and search it, or run one of the ready-made jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence

from termweave import (
    IndexSpec,
    NotSearchableError,
    Paging,
    ResultTable,
    SearchableTable,
    Settings,
    search,
)
from termweave.functions.analyzers import ANALYZERS, DEFAULT_ANALYZER
from termweave.jobs.catalog import discover_jobs, summary
from termweave.session import get_cli_session
from termweave.settings import DEFAULT_SETTINGS, STRATEGIES


def _index(arguments: argparse.Namespace) -> None:
    weights = dict(entry.partition("=")[::2] for entry in arguments.weights)
    spec = IndexSpec(
        arguments.key, weights, arguments.analyzer, include=arguments.include
    )
    spark = get_cli_session()
    table = SearchableTable(spark, arguments.table).create(
        spark.read.parquet(arguments.source), spec
    )
    print(f"indexed {table.rows().count()} rows at {table.path}")


def _tune_command(arguments: argparse.Namespace) -> None:
    table = SearchableTable(get_cli_session(), arguments.table).retune(
        **arguments.settings
    )
    print(f"{table.path} now overrides {json.dumps(table.overrides)}")


def _search_command(arguments: argparse.Namespace) -> None:
    index = SearchableTable(get_cli_session(), arguments.table).index()
    display_cols = [column for column in index.spec.weights if column != index.spec.key]
    results = search(
        index,
        arguments.query,
        Settings(arguments.strategy),
        paging=Paging(arguments.limit),
    )
    hits = results.hits(*display_cols).select(
        "place", index.spec.key, "score", "mode", *display_cols
    )
    hits.orderBy("place").show(arguments.limit, truncate=40)


def _list_jobs_command(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {summary(job)}")


def _run_command(arguments: argparse.Namespace) -> None:
    spark = get_cli_session()
    job = discover_jobs()[arguments.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    df = job(
        spark,
        arguments.data_dir,
        **({"out_dir": arguments.out_dir} if accepts_out_dir else {}),
    )
    if arguments.out_dir:
        result_table = ResultTable(
            spark, f"{arguments.out_dir}/results/{arguments.job}"
        )
        df = result_table.replace(df)
        print("rows written to", *result_table.folders())
    df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    index_parser = subparsers.add_parser(
        "index", help="store a Parquet table with its indexes"
    )
    index_parser.add_argument("source", help="the Parquet table to read")
    index_parser.add_argument("table", help="where the searchable table is kept")
    index_parser.add_argument("--key", required=True)
    index_parser.add_argument(
        "--weights", required=True, nargs="+", metavar="COLUMN=LETTER"
    )
    index_parser.add_argument("--include", nargs="*", default=(), metavar="COLUMN")
    index_parser.add_argument("--analyzer", choices=ANALYZERS, default=DEFAULT_ANALYZER)
    index_parser.set_defaults(command=_index)

    tune_parser = subparsers.add_parser(
        "tune", help="replace the settings that are stored with a table"
    )
    tune_parser.add_argument("table")
    tune_parser.add_argument(
        "settings", type=json.loads, help='a JSON object, such as {"fts_weight": 3}'
    )
    tune_parser.set_defaults(command=_tune_command)

    search_parser = subparsers.add_parser(
        "search", help="show the top hits of one query"
    )
    search_parser.add_argument("table")
    search_parser.add_argument("query")
    search_parser.add_argument("--limit", type=int, default=20)
    search_parser.add_argument(
        "--strategy", choices=STRATEGIES, default=DEFAULT_SETTINGS.query_strategy
    )
    search_parser.set_defaults(command=_search_command)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs_command
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--out-dir", help="where indexes, quarantines and results are kept between runs"
    )
    run_parser.set_defaults(command=_run_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (NotSearchableError, ValueError) as exc:
        parser.exit(1, f"termweave: {exc}\n")


if __name__ == "__main__":
    main()
