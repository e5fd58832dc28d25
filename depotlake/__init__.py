"""Load messy sales CSV uploads into a partitioned Parquet data lake and report on them."""

from depotlake.jobs.load import LoadReport, load_files, load_sales
from depotlake.operators.cleaning import clean_sales
from depotlake.schema import CsvFormat
from depotlake.session import build_session
from depotlake.sources.lake import SalesLake

__all__ = [
    "CsvFormat",
    "LoadReport",
    "SalesLake",
    "build_session",
    "clean_sales",
    "load_files",
    "load_sales",
]
