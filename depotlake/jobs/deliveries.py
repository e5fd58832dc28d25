"""Jobs for deliveries: raw order lines with ``line_id``, ``delivery_id`` and ``received_at`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from depotlake.operators.cleaning import UNDATED_METADATA_COLUMNS, clean_sales
from depotlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.operators.routing import filter_undated, has_undated, route_counts
from depotlake.quality.amounts import normalize_decimal_separators, uses_decimal_commas
from depotlake.quality.dates import MONTH_FIRST_FORMATS, uses_month_first
from depotlake.schema import DATE_FORMATS, PARTITION_KEYS
from depotlake.sources.lake import SalesLake
from depotlake.sources.partitioned import Change
from depotlake.sources.tables import append_if_not_empty, read_parquet_or_empty
from depotlake.sources.workspace import materialize

WITHDRAWN_FOLDER = "withdrawn_rows"

_LINE_METADATA_COLUMNS = (
    "line_id",
    "delivery_id",
    "received_at",
    *UNDATED_METADATA_COLUMNS,
)


def clean_deliveries(
    raw_df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean the sales columns, keeping line metadata and, for undated lines, the raw date string and reason."""
    return clean_sales(raw_df, date_formats, keep=_LINE_METADATA_COLUMNS)


def append_sales(
    lake: SalesLake,
    raw_df: DataFrame,
    date_formats: Sequence[str] = DATE_FORMATS,
    name: str | None = None,
) -> Change:
    """Clean lines and append them to their month partitions, however old. Idempotent if ``name`` is given."""
    return lake.append(clean_deliveries(raw_df, date_formats), name)


def screen_deliveries(
    raw_df: DataFrame, quarantine_path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count the dated lines, undated lines and month partitions of each delivery before loading.

    A delivery with more undated than dated lines is flagged as ``held``, and all its lines are written
    unchanged to ``quarantine_path``.
    """
    delivery_stats = materialize(
        clean_deliveries(raw_df, date_formats)
        .groupBy("delivery_id")
        .agg(
            *route_counts(),
            has_undated(),
            count_distinct(*PARTITION_KEYS).alias("partitions"),
        )
        .withColumn("held", col("undated_rows") > col("dated_rows"))
    )
    held_ids = broadcast_if_small(delivery_stats.filter("held").select("delivery_id"))
    append_if_not_empty(
        lookup_join(raw_df, held_ids, ["delivery_id"], "left_semi"),
        quarantine_path,
        skip_stored=True,
    )
    return delivery_stats


def quarantine_undated(
    raw_df: DataFrame, quarantine_path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Quarantine the cleaned undated lines with the metadata needed to repair them; return the quarantine table."""
    return append_if_not_empty(
        filter_undated(clean_deliveries(raw_df, date_formats)),
        quarantine_path,
        skip_stored=True,
    )


def upsert_resent_orders(
    lake: SalesLake, raw_df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> Change:
    """Upsert deliveries by order: an order's latest delivery replaces its existing rows in every partition.

    The latest delivery contains the order's most recently received line; ties go to the highest ``delivery_id``.
    This also applies across calls, so existing rows from a later delivery are kept. Lines without an order id
    replace nothing. New rows have ``origin`` set to ``replaced`` or ``inserted``. The job is idempotent: a rerun
    identifies the rows it wrote by delivery, or by line when the order id is null.
    """
    merge_keys = ["order_id", when(isnull("order_id"), col("line_id"))]
    latest_arrival = F.max(struct("received_at", "delivery_id"))
    incoming_orders = (
        raw_df.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(latest_arrival.alias("offered"))
    )

    def resolve_latest_rows(existing_df: DataFrame) -> DataFrame:
        was_inserted = bool_and(col("origin").eqNullSafe("inserted")).alias(
            "was_inserted"
        )
        existing_orders = existing_df.groupBy("order_id").agg(
            was_inserted, latest_arrival.alias("stored")
        )
        latest_id = col("offered.delivery_id")
        is_replayed_insert = col("was_inserted") & (
            col("stored.delivery_id") == latest_id
        )
        origin = when(
            isnull("was_inserted") | is_replayed_insert, "inserted"
        ).otherwise("replaced")
        is_outdated = (col("offered") < col("stored")).eqNullSafe(True)
        # Resolve conflicts at the order level first, so the lines only go through one join.
        orders = materialize(
            incoming_orders.filter(latest_id.isNotNull())
            .join(existing_orders, "order_id", "left")
            .select(
                "order_id",
                latest_id.alias("_latest"),
                is_outdated.alias("_outdated"),
                origin.alias("origin"),
            )
        )
        is_current = isnull("order_id") | (
            (col("delivery_id") == col("_latest")) & ~col("_outdated")
        )
        upserts = lookup_join(
            raw_df.drop("origin"), orders.hint("merge"), ["order_id"], "left"
        ).filter(is_current)
        upserts = upserts.drop("_latest", "_outdated").withColumn(
            "origin", coalesce("origin", lit("inserted"))
        )
        lines = materialize(
            clean_sales(upserts, date_formats, keep=[*_LINE_METADATA_COLUMNS, "origin"])
        )
        retained_ids = broadcast_if_small(orders.filter("_outdated").select("order_id"))
        return lookup_join(
            existing_df, retained_ids, ["order_id"], "left_semi"
        ).unionByName(lines, allowMissingColumns=True)

    return lake.merge(raw_df, merge_keys, resolve_latest_rows)


def reload_misparsed_deliveries(lake: SalesLake, raw_df: DataFrame) -> Change:
    """Reparse and replace the stored lines of deliveries that use month-first dates or decimal commas.

    Corrected lines move to the right month partition and keep their ``loaded_at``. Lines that are not in
    the lake, for example because their order was resent, are not inserted.
    """
    dialects = raw_df.groupBy("delivery_id").agg(
        uses_month_first(), uses_decimal_commas()
    )
    misparsed_df = lookup_join(
        raw_df,
        prepare_lookup_table(dialects.filter("month_first OR decimal_comma")),
        ["delivery_id"],
    )
    lines = normalize_decimal_separators(materialize(misparsed_df))
    is_month_first = col("month_first")
    corrected_df = clean_deliveries(
        lines.filter(is_month_first), MONTH_FIRST_FORMATS
    ).union(clean_deliveries(lines.filter(~is_month_first)))

    def apply_corrections(existing_df: DataFrame) -> DataFrame:
        return existing_df.select("line_id", "loaded_at", "origin").join(
            corrected_df, "line_id"
        )

    return lake.merge(lines, ["line_id"], apply_corrections)


def withdraw_deliveries(
    lake: SalesLake, deliveries: DataFrame, force: bool = False
) -> DataFrame:
    """Roll back the loads of the given ``delivery_id`` values and return the lake's archive of withdrawn rows.

    Rows are archived first, then deleted from all month partitions and the undated folder. A merge that replaced
    an order's earlier lines cannot be rolled back, as the order would have no lines left. This raises ``ValueError``
    and changes nothing unless ``force`` is set, in which case the earlier delivery should be merged again.
    """
    archive_path = lake.side_folder(WITHDRAWN_FOLDER)

    def archive_and_delete(withdrawn_df: DataFrame) -> DataFrame:
        if not force and (
            row := withdrawn_df.filter(col("origin") == "replaced").first()
        ):
            raise ValueError(
                f"Delivery {row.delivery_id} replaced earlier lines of order {row.order_id}, which withdrawing it "
                "would not bring back. Force the withdrawal, and then merge the earlier delivery again."
            )
        append_if_not_empty(withdrawn_df, archive_path, skip_stored=True)
        return withdrawn_df.limit(0)

    lake.merge(
        deliveries.select("delivery_id").dropna(), ["delivery_id"], archive_and_delete
    )
    return read_parquet_or_empty(lake.spark, archive_path, lake.schema)
