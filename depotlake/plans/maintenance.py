"""Merge and repair plans for a lake that already contains data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    day,
    isnotnull,
    lit,
    rtrim,
    struct,
    substr,
    when,
)

from depotlake.functions.money import revenue
from depotlake.jobs import compaction, deliveries, export, repair, summary, uploads
from depotlake.operators.routing import distinct_partitions, filter_dated
from depotlake.operators.versions import OBJECT_KEY_COLUMNS, VERSION_COLUMNS
from depotlake.plans.lakes import (
    group_by_partition,
    create_empty_lake,
    create_history_lake,
)
from depotlake.quality.dates import classify_date_recovery
from depotlake.schema import PARTITION_KEYS, SALES_COLUMNS
from depotlake.sources import storage
from depotlake.sources.catalog import YearMonth
from depotlake.sources.lake import SalesLake
from depotlake.sources.tables import read_table, save_table, create_small_dataframe
from depotlake.sources.workspace import materialize, unique_shared_path
from depotlake.streaming.replay import split_into_batches


def _restore_catalog(lake: SalesLake, data_dir: str) -> dict[YearMonth, str]:
    """Register the partitions that ``catalog_partitions`` lists for the lake's table, and return their locations."""
    partitions_df = read_table(lake.spark, data_dir, "catalog_partitions").filter(
        col("table_name") == lake.table
    )
    locations = {
        (row.year, row.month): storage.join(lake.root, row.location_path)
        for row in partitions_df.collect()
    }
    lake.catalog.add_partitions(locations)
    return locations


def _relative_location(lake: SalesLake, location_col: str) -> Column:
    """Strip the lake root prefix from a location. Paths without that literal prefix are returned unchanged."""
    root = f"{lake.root}/"
    return when(
        col(location_col).startswith(root), substr(location_col, lit(len(root) + 1))
    ).otherwise(col(location_col))


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw lines' partitions in a partially populated catalog and list all catalog partitions."""
    lake = create_empty_lake(spark)
    existing_locations = _restore_catalog(lake, data_dir)
    partitions_df = distinct_partitions(
        deliveries.clean_deliveries(read_table(spark, data_dir, "raw_order_lines"))
    )
    lake.register(map(tuple, partitions_df.collect()))
    catalog_df = create_small_dataframe(
        spark,
        [
            (*partition, location, partition not in existing_locations)
            for partition, location in lake.catalog.locations(
                existing_locations
            ).items()
        ],
        "year int, month int, location_path string, added boolean",
    )
    relative_path = rtrim(_relative_location(lake, "location_path"), lit("/"))
    return catalog_df.withColumn("location_path", concat(relative_path, lit("/")))


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, then repair a catalog that has missing partitions and incorrect locations."""
    lake = create_empty_lake(spark)
    SalesLake(spark, lake.root).append(
        filter_dated(read_table(spark, data_dir, "sales_history"))
    )
    findings_df = repair.repair_catalog(lake, _restore_catalog(lake, data_dir))
    new_location = concat(_relative_location(lake, "new_location"), lit("/"))
    return findings_df.withColumns(
        {
            "old_location": _relative_location(lake, "old_location"),
            "new_location": new_location,
        }
    )


def replace_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first version of each object, replace its rows with later versions, and return the lake's rows."""
    lake = create_empty_lake(spark)
    versions_df = read_table(spark, data_dir, "uploads")
    lines_df = read_table(spark, data_dir, "upload_lines")
    first_versions_df = versions_df.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.min(struct(*VERSION_COLUMNS))["upload_id"].alias("upload_id")
    )
    for join_type in ("left_semi", "left_anti"):
        uploads.replace_reuploaded_files(
            lake, versions_df.join(first_versions_df, "upload_id", join_type), lines_df
        )
    return lake.read().select("upload_id", *SALES_COLUMNS)


def upsert_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw lines into the sales history by order ID and return all rows with their origin."""
    lake = create_history_lake(spark, data_dir)
    deliveries.upsert_resent_orders(
        lake, read_table(spark, data_dir, "raw_order_lines")
    )
    return lake.read().select(*SALES_COLUMNS, "origin").fillna({"origin": "kept"})


def reload_misread_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines, correct day/month swaps and prices inflated 100x, and return the lake's rows."""
    lake = create_empty_lake(spark)
    raw_df = read_table(spark, data_dir, "raw_order_lines")
    deliveries.append_sales(lake, raw_df)
    deliveries.reload_misparsed_deliveries(lake, raw_df)
    return lake.read().select("line_id", *SALES_COLUMNS)


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw lines, roll back deliveries that fail screening, and return each line's partition and status."""
    lake = create_empty_lake(spark)
    raw_df = read_table(spark, data_dir, "raw_order_lines")
    deliveries.append_sales(lake, raw_df)
    quarantined_df = deliveries.screen_deliveries(
        raw_df, lake.side_folder("held")
    ).filter("held")
    withdrawn_df = deliveries.withdraw_deliveries(lake, quarantined_df).withColumn(
        "withdrawn", lit(True)
    )
    lines_df = lake.read().withColumn("withdrawn", lit(False)).unionByName(withdrawn_df)
    return lines_df.select("line_id", "delivery_id", *PARTITION_KEYS, "withdrawn")


def remove_doubled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, remove duplicates appended by later loads, and return the remaining rows."""
    lake = create_history_lake(spark, data_dir)
    repair.remove_duplicate_loads(lake)
    return lake.read().select(*SALES_COLUMNS, "loaded_at")


def recover_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines, reparse undated rows with fallback date formats, and return each one's outcome."""
    lake = create_empty_lake(spark)
    deliveries.append_sales(lake, read_table(spark, data_dir, "raw_order_lines"))
    repair.recover_undated_rows(lake)
    return classify_date_recovery(lake.read()).select(
        "line_id", "outcome", "order_date", *PARTITION_KEYS
    )


def date_rows_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, impute missing dates from rows of the same order, and aggregate by partition."""
    lake = create_history_lake(spark, data_dir)
    repair.impute_dates_from_orders(lake)
    moved_count = count_if(col("origin") == repair.DATED_BY_ORDER)
    return group_by_partition(lake.read()).agg(
        count("*").alias("lines"), moved_count.alias("moved_lines"), revenue()
    )


def correct_hundredfold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, correct prices inflated 100x by a dropped decimal comma, and return all rows."""
    lake = create_history_lake(spark, data_dir)
    repair.correct_hundredfold_prices(lake)
    is_total_suspect = (
        col("origin").eqNullSafe(repair.TOTAL_IN_DOUBT).alias("total_in_doubt")
    )
    return lake.read().select(
        *SALES_COLUMNS, isnotnull("origin").alias("corrected"), is_total_suspect
    )


def unify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, normalize product, category, region and customer type labels, and return all rows."""
    lake = create_history_lake(spark, data_dir)
    repair.normalize_labels(lake)
    return lake.read().select(*SALES_COLUMNS)


def compact_partitions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Append the sales history in batches by load day, compact it, and return monthly totals and file counts."""
    lake = create_empty_lake(spark)
    history_df = filter_dated(read_table(spark, data_dir, "sales_history")).withColumn(
        "day", day("loaded_at")
    )
    get_batch_index = split_into_batches(history_df, "day", batches)
    for batch_index in range(batches):
        lake.append(
            history_df.filter(get_batch_index("day") == batch_index).drop("day")
        )
    files_before_df = materialize(compaction.count_files_per_month(lake))
    compaction.compact_partitions(lake)
    totals_df = (
        lake.catalog.read()
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("*").alias("lines"),
            count_distinct("order_id").alias("orders"),
            revenue(),
        )
    )
    for name, file_counts_df in (
        ("files_before", files_before_df),
        ("files_after", compaction.count_files_per_month(lake)),
    ):
        totals_df = totals_df.join(
            file_counts_df.select(*PARTITION_KEYS, col("files").alias(name)),
            list(PARTITION_KEYS),
        )
    return totals_df


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales history, append the raw lines, and refresh only the affected months."""
    lake = create_history_lake(spark, data_dir)
    summary.refresh_monthly_summary(lake)
    affected_partitions = deliveries.append_sales(
        lake, read_table(spark, data_dir, "raw_order_lines")
    ).partitions
    summary_table = summary.refresh_monthly_summary(lake, affected_partitions)
    return (
        summary_table.read()
        .drop("fingerprint")
        .withColumn("refreshed", summary_table.within(affected_partitions))
    )


def export_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history, export it as CSV with a size report, and read the files back."""
    lake = create_history_lake(spark, data_dir)
    export_dir = unique_shared_path(spark, "export")
    save_table(
        export.export_sales_csv(lake, export_dir), lake.side_folder("export_sizes")
    )
    return export.read_export(spark, export_dir)
