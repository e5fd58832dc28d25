"""The commands' arguments."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, timedelta

from depotlake.cli import commands
from depotlake.cli.choices import PLANS, REPORTS, STREAM_OPTIONS, STREAMS
from depotlake.functions.objects import STORE_SCHEME
from depotlake.schema import DATE_FORMATS, TABLE_NAME

# Adds a command, given its function and the groups of options that it shares with others.
AddCommand = Callable[..., ArgumentParser]


def _year_month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _lake(command: ArgumentParser, needs_database: bool = False) -> None:
    command.add_argument("--root", required=True, help="the lake's folder")
    command.add_argument(
        "--database", required=needs_database, help="the catalog database of the table"
    )
    command.add_argument(
        "--table", default=TABLE_NAME, help="the table's name (default: %(default)s)"
    )


def _registered_lake(command: ArgumentParser) -> None:
    _lake(command, needs_database=True)


def _dates(command: ArgumentParser) -> None:
    command.add_argument(
        "--date-formats",
        nargs="+",
        default=DATE_FORMATS,
        metavar="FORMAT",
        help="tried in order",
    )


def _csv(command: ArgumentParser) -> None:
    _dates(command)
    command.add_argument(
        "--separator",
        default=",",
        help="the character between fields (default: %(default)s)",
    )
    command.add_argument(
        "--detect",
        action="store_true",
        help="find each file's separator, date order, decimal mark",
    )


def _listing(command: ArgumentParser) -> None:
    command.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="PATTERN",
        help="skip names like '*.tmp'",
    )


def _streaming(command: ArgumentParser) -> None:
    command.add_argument("--checkpoint", required=True, help="where progress is saved")
    command.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )


def _tables(command: ArgumentParser) -> None:
    command.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds the input tables as NAME.parquet",
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    command.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="of the output folder",
    )


def _add_file_loads(add: AddCommand) -> None:
    command = add(commands.load, _lake, _csv, _listing)
    command.add_argument("paths", nargs="+", help="CSV files, or folders of them")
    command.add_argument(
        "--name", help="a name under which this load is applied only once"
    )
    command.add_argument(
        "--replace",
        action="store_true",
        help="replace rows loaded from the same paths before",
    )

    command = add(commands.dialects, _output)
    command.add_argument("paths", nargs="+", help="CSV files, or folders of them")

    add(commands.files, _lake, _output)
    add(commands.retry, _lake, _csv)

    command = add(commands.watch, _lake, _csv, _listing, _streaming)
    command.add_argument("landing", help="the folder in which files arrive")

    command = add(commands.listen, _lake, _csv, _streaming, _output)
    command.add_argument(
        "messages", help="the folder in which notifications arrive as Parquet"
    )
    command.add_argument(
        "--store",
        default=STORE_SCHEME,
        help="what precedes bucket/key (default: %(default)s)",
    )
    command.add_argument(
        "--wait-for",
        nargs=2,
        metavar=("UPLOADS", "WAITS"),
        help="load a file only after its wait has ended, by the uploads and the table of the stream settled_objects",
    )

    command = add(commands.dispatch, _output)
    command.add_argument(
        "--quarantine", help="a folder for the messages and records that cannot be used"
    )
    command.add_argument("messages", help="notifications as Parquet")
    command.add_argument(
        "--requests",
        required=True,
        help="the folder that the load requests are added to",
    )
    command.add_argument(
        "--root", required=True, help="the lake that the files are to be loaded into"
    )

    add(commands.resume, _lake, _csv, _tables, _output)


def _add_delivery_loads(add: AddCommand) -> None:
    command = add(commands.append, _lake, _dates)
    command.add_argument("lines", help="raw order lines as Parquet")
    command.add_argument(
        "--name", help="a name under which this load is applied only once"
    )

    command = add(commands.upsert, _lake, _dates)
    command.add_argument("lines", help="raw order lines as Parquet")

    command = add(commands.withdraw, _lake, _output)
    command.add_argument("deliveries", nargs="+", type=int, metavar="DELIVERY_ID")
    command.add_argument(
        "--force",
        action="store_true",
        help="also if they replaced earlier lines of an order",
    )


def _add_maintenance(add: AddCommand) -> None:
    add(commands.compact, _lake)
    add(commands.repair_catalog, _registered_lake, _output)
    add(commands.migrate, _lake, _output)
    add(commands.remove_doubles, _lake, _output)
    add(commands.recover_undated, _lake)
    add(commands.correct_prices, _lake)
    add(commands.unify_labels, _lake)

    command = add(commands.refresh_summary, _lake, _output)
    command.add_argument("--months", nargs="+", type=_year_month, metavar="YYYY-MM")


def _add_queries(add: AddCommand) -> None:
    command = add(commands.sql, _registered_lake, _output)
    command.add_argument("statement")

    command = add(commands.month, _registered_lake, _output)
    command.add_argument("year", type=int)
    command.add_argument("month", type=int)

    command = add(commands.export, _lake, _output)
    command.add_argument("folder", help="a new folder for the CSV files")

    tomorrow = date.today() + timedelta(days=1)
    command = add(commands.report, _lake, _output)
    command.add_argument(
        "report", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=tomorrow,
        help="the first day of the future",
    )
    command.add_argument(
        "--publish",
        action="store_true",
        help="store the result as the table NAME in the database",
    )

    command = add(commands.stream, _streaming)
    command.add_argument(
        "stream", choices=STREAMS, metavar="NAME", help=", ".join(STREAMS)
    )
    command.add_argument(
        "inboxes", nargs="+", metavar="FOLDER", help="one for each input table"
    )
    command.add_argument("--into", required=True, help="the folder of the live table")
    for name, (kind, meaning) in STREAM_OPTIONS.items():
        command.add_argument(f"--{name.replace('_', '-')}", type=kind, help=meaning)

    command = add(commands.reconcile_matches, _output)
    command.add_argument("uploads", help="the stream's folder of uploads")
    command.add_argument("runs", help="the stream's folder of load runs")
    command.add_argument("--into", required=True, help="the folder of the live table")

    command = add(commands.run, _tables, _output)
    command.add_argument("plan", choices=PLANS, metavar="NAME", help=", ".join(PLANS))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "depotlake",
        description="Load sales CSV files into a Parquet lake and report on it.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        function: Callable, *shared_options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        for add_options in shared_options:
            add_options(command)
        return command

    for add_commands in (
        _add_file_loads,
        _add_delivery_loads,
        _add_maintenance,
        _add_queries,
    ):
        add_commands(add)
    return parser
