"""Repair jobs for duplicate loads, undated rows, misparsed prices, inconsistent labels and a stale catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    rint,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from depotlake.functions.numbers import line_total, round_total
from depotlake.operators.joins import (
    broadcast_or_shuffle_hash,
    is_small,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.operators.routing import has_partition_keys
from depotlake.quality.dates import RECOVERY_FORMATS, parse_candidate_dates
from depotlake.quality.products import find_label_variants
from depotlake.quality.rows import compute_median_prices
from depotlake.schema import PARTITION_KEYS, SALES_COLUMNS
from depotlake.session import scaled_shuffle_partitions
from depotlake.sources.catalog import YearMonth
from depotlake.sources.lake import SalesLake
from depotlake.sources.marks import RowBitmap, find_matching_positions
from depotlake.sources.partitioned import POSITION_COLUMNS, Change, collect_file_sizes
from depotlake.sources.tables import append_if_not_empty, create_small_dataframe
from depotlake.sources.workspace import materialize

REMOVED_FOLDER = "removed_rows"

# ``origin`` values for rows in which a repair inferred a value.
DATED_BY_ORDER = "dated_by_order"
PRICE_CORRECTED = "price_corrected"
TOTAL_IN_DOUBT = "price_corrected_total_in_doubt"

# String columns that reports group by.
LABEL_COLUMNS = ("customer_type", "product", "category", "region")


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that duplicate a row from an earlier load.

    Only row hashes are shuffled to find candidates that appear in multiple loads. Just those
    candidates are then compared column by column.
    """
    hashed_df = df.withColumn("hash", xxhash64(*SALES_COLUMNS))
    reloaded_df = (
        hashed_df.groupBy("hash")
        .agg((F.min("loaded_at") < F.max("loaded_at")).alias("again"))
        .filter("again")
    )
    hashes = materialize(reloaded_df.select("hash"))
    if is_small(hashes):
        candidates = materialize(
            lookup_join(hashed_df, broadcast(hashes), ["hash"], "left_semi")
        )
    else:
        candidates = materialize(
            RowBitmap(find_matching_positions(hashed_df, hashes, ["hash"])).pick(
                df, marked=True
            )
        )
    first_loads = candidates.groupBy(*SALES_COLUMNS).agg(
        F.min("loaded_at").alias("first_load")
    )
    duplicates = lookup_join(candidates, first_loads, SALES_COLUMNS).filter(
        col("loaded_at") > col("first_load")
    )
    return duplicates.select(*df.columns)


def remove_duplicate_loads(lake: SalesLake) -> DataFrame:
    """Deduplicate rows across loads and return the lake's archive of removed rows.

    Among rows that match on all sales columns, every row from the earliest load is kept, since an order can
    legitimately contain the same line twice. Only files containing duplicates are rewritten, and the removed
    rows are archived first.
    """
    lake.recover()
    duplicates = materialize(_find_duplicate_rows(lake.locate()))
    removed_df = append_if_not_empty(
        duplicates.drop(*POSITION_COLUMNS),
        lake.side_folder(REMOVED_FOLDER),
        skip_stored=True,
    )
    if files := collect_file_sizes(duplicates):
        bitmap = RowBitmap(duplicates)
        deduplicated_df = bitmap.pick(lake.locate(files), marked=False)
        lake.rewrite(
            files, deduplicated_df.drop(*POSITION_COLUMNS), clustered=bitmap.broadcast
        )
    return removed_df


def _build_date_columns(order_date: Column) -> dict[str, Column]:
    """Return the date and partition column values for the given order date."""
    return {
        "order_date": order_date,
        "year": F.year(order_date),
        "month": F.month(order_date),
    }


def recover_undated_rows(
    lake: SalesLake, date_formats: Sequence[str] = RECOVERY_FORMATS
) -> Change:
    """Reparse the raw dates of undated rows and move those with an unambiguous date to their month partition.

    Recovered rows keep ``raw_order_date`` and ``reason``, which distinguishes them from rows that arrived dated.
    The move from the undated folder to the table is one change, so an interruption cannot lose or duplicate rows.
    """
    return lake.update(
        lambda df: df.withColumn(
            "dates", parse_candidate_dates(col("raw_order_date"), date_formats)
        ),
        where=~has_partition_keys() & (size("dates") == 1),
        values=_build_date_columns(get("dates", 0)),
    )


def impute_dates_from_orders(lake: SalesLake) -> Change:
    """Impute missing dates from the order's other lines, if they all agree, and move the rows to that partition.

    This covers rows whose raw date is missing or unparseable. Updated rows have ``origin`` set to
    ``dated_by_order``. Only files in the undated folder are rewritten, and tasks keep only the orders
    with an undated row in memory, never the lake's lines.
    """
    lake.recover()
    undated_df = lake.read_keyless()
    with scaled_shuffle_partitions(undated_df):
        undated_order_ids = broadcast_or_shuffle_hash(
            materialize(undated_df.select("order_id").dropna().distinct())
        )
        order_dates = (
            lookup_join(lake.read(), undated_order_ids, ["order_id"], "left_semi")
            .groupBy("order_id")
            .agg(
                when(
                    F.min("order_date") == F.max("order_date"), F.min("order_date")
                ).alias("agreed_date")
            )
            .dropna()
        )
        date_lookup = broadcast_or_shuffle_hash(materialize(order_dates))
        return lake.update(
            lambda df: lookup_join(df, date_lookup, ["order_id"], "left"),
            where=~has_partition_keys() & isnotnull("agreed_date"),
            values={
                **_build_date_columns(col("agreed_date")),
                "origin": lit(DATED_BY_ORDER),
            },
        )


def correct_hundredfold_prices(lake: SalesLake, tolerance: float = 2) -> Change:
    """Correct prices inflated 100x by a load that stripped the decimal comma, when the raw text is unavailable.

    A price is affected if it is a whole number and price / 100 is within a factor of ``tolerance`` of the product's
    median. The line total may have had zero, one or two decimal places, so it is divided by whichever of
    1, 10 and 100 brings it within that factor of price x quantity x (1 - discount), and ``origin`` is set to
    ``price_corrected``. If no divisor fits, the total is left unchanged and ``origin`` is set to
    ``price_corrected_total_in_doubt``.
    """
    lake.recover()
    medians = prepare_lookup_table(compute_median_prices(lake.read()))
    median = col("median_price")
    price = col("unit_price") / 100
    total = col("totalprice")
    expected_total = line_total(price, col("quantity"), zeroifnull("discount"))
    divisors = [
        when(try_divide(total / n, expected_total).between(1 / tolerance, tolerance), n)
        for n in (1, 10, 100)
    ]
    divisor = coalesce(*divisors)
    return lake.update(
        lambda df: lookup_join(df, medians, ["product"], "left"),
        where=(col("unit_price") == rint("unit_price"))
        & (price / median).between(1 / tolerance, tolerance),
        values={
            "unit_price": price,
            "totalprice": when(divisor > 1, round_total(total / divisor)).otherwise(
                total
            ),
            "origin": when(
                total.isNotNull() & divisor.isNull(), TOTAL_IN_DOUBT
            ).otherwise(PRICE_CORRECTED),
        },
        in_place=is_small(medians),
    )


def normalize_labels(lake: SalesLake, columns: Sequence[str] = LABEL_COLUMNS) -> Change:
    """Normalize labels that differ only in case, whitespace or Unicode form to their most frequent spelling.

    Reports compare strings exactly, so ``north`` would otherwise appear as a separate region. Typos are not
    corrected, since valid labels like ``B2B`` and ``B2C`` differ by one letter. Rows are shuffled only on a column
    with too many variants to broadcast, and even then each task holds only its partition of the variants.
    """
    lake.recover()
    variants = materialize(find_label_variants(lake.read(), columns))
    canonical_columns = {column: f"usual_{column}" for column in columns}
    can_broadcast_all = is_small(variants)
    lookups = {}
    for column, alias in canonical_columns.items():
        lookup_df = (
            variants.filter(col("column_name") == column)
            .select("label", "usual")
            .toDF(column, alias)
        )
        lookups[column] = (
            broadcast(lookup_df)
            if can_broadcast_all
            else broadcast_or_shuffle_hash(lookup_df)
        )

    def with_canonical_labels(df: DataFrame) -> DataFrame:
        for column, lookup_df in lookups.items():
            df = lookup_join(df, lookup_df, [column], "left")
        return df

    with scaled_shuffle_partitions(variants):
        return lake.update(
            with_canonical_labels,
            where=coalesce(*canonical_columns.values()).isNotNull(),
            values={
                column: coalesce(alias, column)
                for column, alias in canonical_columns.items()
            },
            in_place=can_broadcast_all,
        )


def repair_catalog(
    lake: SalesLake, raw_locations: Mapping[YearMonth, str] | None = None
) -> DataFrame:
    """Sync the catalog with the partition folders, without modifying data files, and return a report per month.

    The ``finding`` is ``empty`` (dropped), ``missing`` (added), ``misplaced`` (location updated) or
    ``ok``. ``old_location`` and ``new_location`` are the locations before and after, or null if unregistered.

    Locations are compared as strings, ignoring trailing slashes: on an object store, ``a//b`` is not ``a/b``. Spark
    normalizes the paths it displays, so ``raw_locations`` can supply the locations exactly as registered.
    """
    lake.recover()
    catalog = lake.catalog
    catalog.create()
    row_counts = {
        (year, month): n
        for year, month, n in lake.read_keyed()
        .groupBy(*PARTITION_KEYS)
        .count()
        .collect()
    }
    registered = catalog.locations(raw_locations)
    folders = {month: lake.folder(month) for month in row_counts}

    findings = dict.fromkeys(registered, "empty")
    for month, folder in folders.items():
        if month not in registered:
            findings[month] = "missing"
        else:
            findings[month] = (
                "ok" if registered[month].rstrip("/") == folder else "misplaced"
            )

    catalog.add_partitions(
        {month: folders[month] for month in folders if findings[month] == "missing"}
    )
    catalog.move_partitions(
        {month: folders[month] for month in folders if findings[month] == "misplaced"}
    )
    catalog.drop_partitions(registered.keys() - folders.keys())
    catalog.refresh()
    return create_small_dataframe(
        lake.spark,
        [
            (*m, row_counts.get(m, 0), registered.get(m), folders.get(m), finding)
            for m, finding in findings.items()
        ],
        "year int, month int, lines bigint, old_location string, new_location string, finding string",
    )
