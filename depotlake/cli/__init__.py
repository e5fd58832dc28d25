"""Command-line interface: ``python -m depotlake COMMAND``."""

import logging
from argparse import Namespace
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from depotlake.cli import commands
from depotlake.cli.parser import build_parser
from depotlake.session import build_session
from depotlake.sources.tables import save_csv, save_table
from depotlake.sources.workspace import tidy_step


def _write_result(result_df: DataFrame, args: Namespace) -> None:
    if not args.output:
        result_df.show(truncate=False)
    elif args.format == "csv":
        save_csv(result_df, args.output)
    else:
        save_table(result_df, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    with tidy_step(spark) if args.command is commands.report else nullcontext():
        if (result_df := args.command(spark, args)) is not None:
            _write_result(result_df, args)
