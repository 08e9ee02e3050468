"""Command-line interface. See `python -m portledger --help`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.analytics.queries import fact_explorer, importer_search
from portledger.catalog import get_named_queries
from portledger.functions.periods import REPORTING_PERIOD, Period
from portledger.plans.line_table import load_lines
from portledger.plans.refresh import refresh_from_workbooks, refresh_tables
from portledger.report.enrichment import FACT_FIELDS
from portledger.schema import DATA_SHEET
from portledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("portledger").setLevel(logging.INFO)
    arguments.run(arguments)


def _run_publish(arguments: argparse.Namespace) -> None:
    summary = refresh_from_workbooks(
        build_session(),
        arguments.primary,
        arguments.output,
        arguments.secondary,
        arguments.period,
        arguments.sheet,
        arguments.allow_empty,
    )
    summary.show(vertical=True)


def _run_refresh_tables(arguments: argparse.Namespace) -> None:
    lines = build_session().read.parquet(arguments.primary)
    refresh_tables(
        lines, arguments.output, arguments.secondary, arguments.period
    ).show()


def _load(arguments: argparse.Namespace) -> None:
    lines = load_lines(
        build_session(), arguments.exports, arguments.data, arguments.sheet
    )
    print(f"{arguments.data} holds {lines.count()} lines")


def _run_query(arguments: argparse.Namespace) -> None:
    _write_or_show(
        get_named_queries()[arguments.name](build_session(), arguments.data), arguments
    )


def _run_explore(arguments: argparse.Namespace) -> None:
    facts = fact_explorer(build_session(), arguments.data, dict(arguments.filters))
    _write_or_show(facts, arguments, F.asc("position"))


def _run_search(arguments: argparse.Namespace) -> None:
    matches = importer_search(build_session(), arguments.data, arguments.text)
    _write_or_show(matches, arguments, F.desc("fob_usd"))


def _write_or_show(
    result: DataFrame, arguments: argparse.Namespace, *preview_order: Column
) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        (result.orderBy(*preview_order) if preview_order else result).show(truncate=60)


def _parse_filter(text: str) -> tuple[str, str]:
    field, separator, value = text.partition("=")
    if not separator or field not in FACT_FIELDS:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=VALUE; fields: {', '.join(FACT_FIELDS)}"
        )
    return field, value


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "portledger", description="Customs-trade analytics on Spark."
    )
    commands = parser.add_subparsers(title="commands", required=True)

    publish = commands.add_parser(
        "publish", help="turn XLSX exports into the JSON report"
    )
    publish.add_argument(
        "--primary", required=True, help="a workbook, a folder of them or a glob"
    )
    publish.add_argument(
        "--sheet", default=DATA_SHEET, help="the sheet that holds the lines"
    )
    publish.add_argument(
        "--allow-empty", action="store_true", help="publish even if nothing loads"
    )
    publish.set_defaults(run=_run_publish)

    tables = commands.add_parser(
        "tables", help="turn loaded lines into the report's tables"
    )
    tables.add_argument(
        "--primary", required=True, help="a Parquet table of typed lines"
    )
    tables.set_defaults(run=_run_refresh_tables)

    for refresh_parser in (publish, tables):
        refresh_parser.add_argument(
            "--output", required=True, help="the folder to refresh"
        )
        refresh_parser.add_argument(
            "--secondary", help="an export contained in the primary; not read"
        )
        refresh_parser.add_argument(
            "--period",
            type=Period.parse,
            metavar="YYYY-MM/YYYY-MM",
            default=REPORTING_PERIOD,
            help=f"the report's label (default: {REPORTING_PERIOD.label})",
        )

    load = commands.add_parser(
        "load", help="add new XLSX exports to a data folder's line table"
    )
    load.add_argument("--exports", required=True, help="a folder of workbooks")
    load.add_argument(
        "--data", required=True, help="the data folder to create or extend"
    )
    load.add_argument(
        "--sheet", default=DATA_SHEET, help="the sheet that holds the lines"
    )
    load.set_defaults(run=_load)

    query = commands.add_parser("query", help="run a named query on a data folder")
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.set_defaults(run=_run_query)

    explore = commands.add_parser(
        "explore", help="list the facts that meet all given filters"
    )
    explore.add_argument(
        "filters", nargs="*", type=_parse_filter, metavar="FIELD=VALUE"
    )
    explore.set_defaults(run=_run_explore)

    search = commands.add_parser(
        "search", help="find importers by a piece of their name"
    )
    search.add_argument("text", metavar="TEXT")
    search.set_defaults(run=_run_search)

    for read_parser in (query, explore, search):
        read_parser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        read_parser.add_argument(
            "--output", help="a new Parquet table to write (default: a preview)"
        )

    commands.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )
    return parser


if __name__ == "__main__":
    main()
