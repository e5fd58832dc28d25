"""Test that tasks write rows directly to files, so memory usage does not grow with monthly partition size."""

from datetime import date

import pytest

from depotlake.plans import loading, maintenance
from depotlake.session import temporary_settings
from tests.compare import assert_same_rows
from tests.rows import make_raw_lines, make_sale, make_sales_df, table
from tests.work import recorded_work

RUNS = [
    loading.append_sales,
    maintenance.date_rows_by_order,
    loading.query_sales,
    maintenance.refresh_monthly_summary,
    maintenance.repair_catalog,
    loading.scan_month,
    maintenance.export_sales_csv,
    maintenance.unify_labels,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    input_tables = {
        "sales_history": make_sales_df(
            spark,
            make_sale(),
            make_sale(date(2024, 6, 1), region="north"),
            make_sale(None),
        ),
        "raw_order_lines": make_raw_lines(spark, {}),
        "catalog_partitions": table(
            spark, "catalog_partitions", [("processed_sales", 2025, 5, "elsewhere/")]
        ),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize("run", RUNS, ids=lambda run: run.__name__)
def test_monthly_partitions_are_written_without_sorting(spark, tables, tmp_path, run):
    with recorded_work(spark, tmp_path) as metrics:
        assert run(spark, tables).collect()
    assert not metrics.sorted_to_write


def test_writes_one_file_per_partition_when_concurrent_writer_limit_is_exceeded(
    spark, lake
):
    sales_df = make_sales_df(
        spark, *[make_sale(date(2025, month, 1)) for month in range(1, 6)] * 3
    )
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        assert len(lake.append(sales_df).added) == 5
    assert_same_rows(lake.read().select(*sales_df.columns), sales_df)
