"""Batch load sales CSV files into a Parquet table registered in the catalog.

Spark's CSV reader would apply one file's header to all the others, so each file's header is read separately
first. The records are then read once, parsed once, never cached, and shuffled once, by month.
Dialect detection takes one extra read per file, as does checking a compressed file for corruption.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from depotlake.functions.money import revenue
from depotlake.functions.text import is_blank
from depotlake.operators.cleaning import (
    clean_fields,
    field_numbers,
    split_file_records,
    split_records,
)
from depotlake.operators.headers import infer_file_layouts, detect_separator
from depotlake.operators.joins import fits_broadcast, lookup_join
from depotlake.operators.records import extract_file_headers
from depotlake.operators.routing import route_counts
from depotlake.quality.dialects import (
    ISO_FORMAT,
    infer_file_dialects,
    normalize_dialects,
)
from depotlake.schema import SEPARATORS, STANDARD_CSV, TABLE_NAME, CsvFormat
from depotlake.sources.catalog import YearMonth
from depotlake.sources.csv_files import (
    READ_FAILURE_PREFIX,
    list_files,
    read_headers,
    read_records,
    estimate_read_cost,
)
from depotlake.sources.lake import SalesLake
from depotlake.sources.partitioned import NULL_KEY_PARTITION, sized_write_tasks
from depotlake.sources.tables import append_rows, read_parquet_or_empty
from depotlake.sources.workspace import materialize

log = logging.getLogger(__name__)

OUTCOMES_FOLDER = "file_outcomes"
_ATTEMPTS_SCHEMA = """
    source_file string, outcome string, error_text string, clashing_names array<string>,
    load_name string, checked_at timestamp"""
LOADED = "loaded"
REJECTED = "rejected"
UNREADABLE = "unreadable"
MISSING = "missing"


@dataclass(frozen=True)
class LoadReport:
    """Summary of the rows a load added. ``files`` lists each ``source_file`` with its ``outcome`` and ``error_text``."""

    dated_rows: int
    undated_rows: int
    months: list[YearMonth]
    files: DataFrame

    @property
    def failed_files(self) -> DataFrame:
        return self.files.filter(col("outcome") != LOADED)


@dataclass(frozen=True)
class ParsedFiles:
    """File ``layouts`` and the records of accepted files, as raw strings in ``fields`` and cleaned in ``rows``."""

    layouts: DataFrame
    fields: DataFrame
    file_key: str
    csv_format: CsvFormat
    text_bytes: int | None = None

    @cached_property
    def rows(self) -> DataFrame:
        if not self.csv_format.detect:
            return clean_fields(
                self.fields, self.file_key, self.csv_format.date_formats
            )
        date_formats = list(dict.fromkeys([ISO_FORMAT, *self.csv_format.date_formats]))
        return clean_fields(
            normalize_dialects(self.fields, self.file_key), self.file_key, date_formats
        )

    def dialects(self) -> DataFrame:
        """Return the field separator, date order and decimal separator of each accepted file that has records."""
        return materialize(infer_file_dialects(self.fields, self.file_key))


def _resolve_separator(csv_format: CsvFormat) -> Column | str:
    return (
        detect_separator([csv_format.separator, *SEPARATORS])
        if csv_format.detect
        else csv_format.separator
    )


def parse_lines(
    lines: DataFrame, file_key: str, csv_format: CsvFormat = STANDARD_CSV
) -> ParsedFiles:
    """Parse a DataFrame of text lines. File layouts are inferred eagerly; records are cleaned lazily."""
    layouts = materialize(
        infer_file_layouts(
            extract_file_headers(lines, file_key), _resolve_separator(csv_format)
        )
    )
    return ParsedFiles(
        layouts, split_file_records(lines, layouts, file_key), file_key, csv_format
    )


def detect_dialects(lines: DataFrame, file_key: str) -> DataFrame:
    """Detect the CSV dialect of each accepted file in a DataFrame of text lines, without loading anything."""
    return parse_lines(lines, file_key, CsvFormat(detect=True)).dialects()


def ingest_files(
    files: DataFrame, csv_format: CsvFormat = STANDARD_CSV, verify: bool = False
) -> ParsedFiles:
    """Like ``parse_lines``, for a DataFrame of paths. Each layout also includes ``outcome`` and ``error_text``."""
    outcome = when(col("missing"), MISSING).when(isnotnull("read_error"), UNREADABLE)
    header_error = when(
        col("rejected"),
        concat(lit("The header repeats "), array_join("clashing_names", ", ")),
    )
    layouts = materialize(
        infer_file_layouts(read_headers(files, verify), _resolve_separator(csv_format))
        .withColumn(
            "outcome", outcome.when(col("rejected"), REJECTED).otherwise(LOADED)
        )
        .withColumn("error_text", coalesce("read_error", header_error))
    )
    accepted_files = layouts.filter(col("outcome") == LOADED)
    parse_specs = accepted_files.select(
        "file_no", "source_file", "separator", *field_numbers(), "pieces"
    )
    can_broadcast, read_cost = parse_specs.agg(
        fits_broadcast(parse_specs.drop("pieces")), estimate_read_cost()
    ).first()
    records = read_records(accepted_files, read_cost).filter(
        ~is_blank(col("line_text"))
    )
    records = records.join(
        (broadcast(parse_specs) if can_broadcast else parse_specs).drop("pieces"),
        "file_no",
    )
    return ParsedFiles(
        layouts, split_records(records), "source_file", csv_format, read_cost
    )


def _read_load_attempts(lake: SalesLake) -> DataFrame:
    return read_parquet_or_empty(
        lake.spark, lake.side_folder(OUTCOMES_FOLDER), _ATTEMPTS_SCHEMA
    )


def file_outcomes(lake: SalesLake) -> DataFrame:
    """Return the outcome (``loaded``, ``rejected``, ``unreadable`` or ``missing``) and any error per load and file.

    If a load was retried, only its latest attempt is reported.
    """
    latest = F.max(
        struct("checked_at", "outcome", "error_text", "clashing_names")
    ).alias("last")
    return (
        _read_load_attempts(lake)
        .groupBy("load_name", "source_file")
        .agg(latest)
        .select("load_name", "source_file", "last.*")
    )


def compute_file_totals(lake: SalesLake, files: DataFrame | None = None) -> DataFrame:
    """Join the lake's row counts and revenue per ``source_file`` onto ``files`` (default: all ``file_outcomes``)."""
    totals = lake.read().groupBy("source_file").agg(*route_counts(), revenue())
    joined_df = lookup_join(
        file_outcomes(lake) if files is None else files, totals, ["source_file"], "left"
    )
    return joined_df.fillna({"dated_rows": 0, "undated_rows": 0, "revenue": 0.0})


def _write_parsed_files(
    lake: SalesLake, parsed: ParsedFiles, name: str, replace: bool
) -> LoadReport:
    """Write the parsed rows to the lake, overwriting existing rows from the same paths if ``replace`` is set.

    Every load records its files in the attempt log before writing any rows. A path that is not in the log
    cannot have rows yet, so the lake is scanned only for files that are being reloaded.
    """
    files = parsed.layouts.select(
        "source_file", "outcome", "error_text", "clashing_names"
    )
    if lake.is_applied(name):
        return LoadReport(0, 0, [], files)
    is_loaded = col("outcome") == LOADED
    loaded_files = files.filter(is_loaded).select("source_file")
    reloaded_files = (
        loaded_files.join(
            _read_load_attempts(lake).filter(is_loaded), "source_file", "left_semi"
        )
        if replace
        else None
    )
    attempt_columns = {"load_name": lit(name), "checked_at": current_timestamp()}
    append_rows(files.withColumns(attempt_columns), lake.side_folder(OUTCOMES_FOLDER))
    if reloaded_files is None or reloaded_files.isEmpty():
        # Cleaned rows are about half the size of the raw text.
        with sized_write_tasks(files.sparkSession, parsed.text_bytes // 2):
            change = lake.append(parsed.rows, name)
        counts = change.keyed_rows, change.keyless_rows
    else:
        change = lake.merge(
            reloaded_files, ["source_file"], lambda existing_df: parsed.rows, name
        )
        # The new data files also contain rows carried over from the files they replace; don't count those.
        counts = (
            lake.read(change.added)
            .join(loaded_files, "source_file", "left_semi")
            .agg(*route_counts())
            .first()
        )
    log.info("Loaded %d dated and %d undated rows into %s", *counts, lake.root)
    return LoadReport(
        *counts,
        [month for month in change.partitions if month != NULL_KEY_PARTITION],
        files
    )


def load_listed_files(
    lake: SalesLake,
    files: DataFrame,
    csv_format: CsvFormat = STANDARD_CSV,
    name: str | None = None,
    replace: bool = False,
) -> LoadReport:
    """Like ``load_files``, for a DataFrame of distinct full paths in a ``source_file`` column."""
    name = name or uuid.uuid4().hex
    try:
        return _write_parsed_files(lake, ingest_files(files, csv_format), name, replace)
    except PythonException as error:
        if READ_FAILURE_PREFIX not in str(error):
            raise
        log.warning(
            "A file failed beyond its header and nothing was stored; checking all files: %s",
            error,
        )
        return _write_parsed_files(
            lake, ingest_files(files, csv_format, verify=True), name, replace
        )


def load_files(
    lake: SalesLake,
    paths: str | Sequence[str],
    csv_format: CsvFormat = STANDARD_CSV,
    name: str | None = None,
    replace: bool = False,
    ignore: Sequence[str] = (),
) -> LoadReport:
    """Clean CSV files, append their rows to a lake and register the affected month partitions.

    Files whose names match an ``ignore`` pattern are skipped. Each file is loaded in full or not at all. Corrupt
    files and files with duplicate header columns are reported in ``file_outcomes``; the others are loaded.

    Rows are not deduplicated, so reloading a file duplicates them. There are two ways to prevent that.
    Passing a ``name`` makes the load idempotent across retries. With ``replace``, each file's rows
    overwrite the existing rows from the same path.
    """
    return load_listed_files(
        lake, list_files(lake.spark, paths, ignore), csv_format, name, replace
    )


def retry_failed_files(
    lake: SalesLake, csv_format: CsvFormat = STANDARD_CSV
) -> LoadReport:
    """Retry files whose latest load attempt failed, for example after a storage outage or a fix to the file."""
    latest_outcomes = (
        _read_load_attempts(lake)
        .groupBy("source_file")
        .agg(max_by("outcome", "checked_at").alias("outcome"))
    )
    failed_files = latest_outcomes.filter(col("outcome") != LOADED).repartition(
        lake.spark.sparkContext.defaultParallelism
    )
    return load_listed_files(lake, failed_files, csv_format, replace=True)


def load_sales(
    spark: SparkSession,
    paths: str | Sequence[str],
    output_root: str,
    database: str | None = None,
    table: str = TABLE_NAME,
    csv_format: CsvFormat = STANDARD_CSV,
) -> LoadReport:
    """Load CSV files into the lake at ``output_root``. Catalog registration is skipped without a ``database``."""
    return load_files(SalesLake(spark, output_root, database, table), paths, csv_format)
