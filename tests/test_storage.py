"""Check that partitioned table writes recover from a crash at any point and that the catalog stays in sync."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from depotlake import SalesLake
from depotlake.operators import joins
from depotlake.session import temporary_settings
from depotlake.sources import partitioned, storage
from depotlake.sources.partitioned import NULL_KEY_PARTITION, PartitionedTable
from depotlake.sources.tables import (
    append_if_not_empty,
    save_table,
    create_small_dataframe,
)
from depotlake.sources.workspace import (
    unique_shared_path,
    materialize_to_table,
    tidy_step,
)
from tests.compare import assert_same_rows
from tests.rows import make_sale, make_sales_df
from tests.stops import stop_at_move

SCHEMA = "name string, amount int, part int"


@pytest.fixture
def stored(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    table.append(
        create_small_dataframe(
            spark, [("a", 1, 1), ("b", 2, 1), ("c", 3, 2), (None, 4, None)], SCHEMA
        )
    )
    return table


def test_merge_moves_rows_between_partitions_and_preserves_unaffected_files(
    spark, stored
):
    unaffected_files = stored.files()[(2,)]
    change = stored.merge(
        create_small_dataframe(spark, [("a", 9, 3), (None, 8, 1)], SCHEMA), ["name"]
    )
    assert_same_rows(
        stored.read(), [("a", 9, 3), ("b", 2, 1), ("c", 3, 2), (None, 8, 1)]
    )
    assert (
        change.partitions == [NULL_KEY_PARTITION, (1,), (3,)]
        and stored.files()[(2,)] == unaffected_files
    )


@pytest.mark.parametrize(
    "small_file_bytes, broadcast_limit, files",
    [(2**20, 2**20, 1), (0, 2**20, 2), (0, 0, 1)],
    ids=[
        "small files are combined",
        "large files are not shuffled",
        "too many keys to broadcast",
    ],
)
def test_all_merge_strategies_produce_same_rows(
    spark, stored, monkeypatch, small_file_bytes, broadcast_limit, files
):
    monkeypatch.setattr(partitioned, "SMALL_FILE_BYTES", small_file_bytes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    stored.merge(
        create_small_dataframe(spark, [("a", 9, 1), ("c", 8, None)], SCHEMA), ["name"]
    )
    assert_same_rows(
        stored.read(), [("a", 9, 1), ("b", 2, 1), ("c", 8, None), (None, 4, None)]
    )
    assert len(stored.files()[(1,)]) == files and (2,) not in stored.files()


@pytest.mark.parametrize("move", range(4))
def test_named_change_is_applied_exactly_once_after_crash(spark, stored, move):
    def increment_amounts() -> None:
        keys_df = create_small_dataframe(spark, [("a",), ("c",)], "name string")
        stored.merge(
            keys_df,
            ["name"],
            lambda df: df.withColumn("amount", col("amount") + 1),
            name="raise",
        )

    with stop_at_move(move):
        increment_amounts()
    increment_amounts()
    increment_amounts()
    assert_same_rows(
        stored.read(), [("a", 2, 1), ("b", 2, 1), ("c", 4, 2), (None, 4, None)]
    )


def test_failed_write_leaves_table_unchanged(spark, stored):
    files_before = stored.files()
    failing_df = spark.range(1).select(
        raise_error(lit("lost")).cast("string").alias("name"), lit(1).alias("part")
    )
    with pytest.raises(SparkRuntimeException):
        stored.rewrite(files_before[(1,)], failing_df)
    stored.recover()
    assert stored.files() == files_before


def test_superseded_files_are_retained_outside_table(stored, tmp_path):
    [old_file] = stored.files()[(1,)]
    stored.rewrite(
        [old_file], stored.read([old_file]).filter("name = 'a'"), name="trim"
    )
    assert (
        tmp_path / "table_changes/superseded/trim/part=1" / old_file.rpartition("/")[2]
    ).exists()


def test_purge_deletes_only_files_written_by_same_table_instance(
    spark, stored, tmp_path
):
    reopened_table = PartitionedTable(spark, stored.path, SCHEMA, ["part"])
    [preexisting_file] = reopened_table.files()[(2,)]
    for amount in (7, 8):
        reopened_table.merge(
            create_small_dataframe(spark, [("c", amount, 2)], SCHEMA), ["name"]
        )
    reopened_table.purge_superseded()
    assert [
        file.name for file in tmp_path.glob("table_changes/superseded/*/*/part-*")
    ] == [preexisting_file.rpartition("/")[2]]
    assert_same_rows(reopened_table.read().filter("part = 2"), [("c", 8, 2)])


def test_append_splits_only_skewed_partitions_across_tasks(spark, stored):
    ids_df = spark.range(0, 40_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "md5(string(id)) AS name", "IF(id % 1000 = 0, 5, 4) AS part"
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k",
        "spark.sql.shuffle.partitions": "200",
    }
    with temporary_settings(spark, settings):
        change = stored.append(skewed_df)
    files = stored.files()
    assert (
        len(files[(4,)]) >= 3 and len(files[(5,)]) == 1 and change.keyed_rows == 40_000
    )


def test_append_rejects_schema_mismatch_and_unsafe_change_name(spark, stored):
    with pytest.raises(ValueError, match="amount"):
        stored.append(
            create_small_dataframe(
                spark, [("a", "1", 1)], "name string, amount string, part int"
            )
        )
    with pytest.raises(ValueError, match="name of a change"):
        stored.append(stored.read(), name="../up")


def test_lake_supports_special_characters_in_root_path(spark, lake, tmp_path):
    special_path_lake = SalesLake(
        spark, str(tmp_path / "it's 100% a+b"), lake.database, table="sales_2"
    )
    special_path_lake.append(
        make_sales_df(spark, make_sale(), make_sale(order_id="ORD2"), make_sale(None))
    )
    special_path_lake.merge(
        make_sales_df(spark, make_sale(date(2025, 6, 1))), ["order_id"]
    )
    assert_same_rows(
        special_path_lake.query("SELECT order_id, month FROM sales_2"),
        [("ORD1", 6), ("ORD2", 5)],
    )
    assert special_path_lake.read().count() == 2


def test_lake_registers_and_appends_to_externally_written_data(spark, lake):
    sales_df = make_sales_df(spark, make_sale(), make_sale(None)).drop("loaded_at")
    sales_df.dropna(subset="year").write.partitionBy("year", "month").parquet(lake.path)
    sales_df.filter("year IS NULL").write.parquet(storage.join(lake.path, "no_date"))
    external_lake = SalesLake(
        spark, lake.root, lake.database, undated_folder="processed/no_date"
    )
    external_lake.register(external_lake.files())
    external_lake.append(sales_df)
    assert (
        external_lake.catalog.read().count(),
        external_lake.read_keyless().count(),
        external_lake.read().count(),
    ) == (2, 2, 4)


def test_partition_registration_is_idempotent_and_preserves_existing_locations(lake):
    lake.catalog.create()
    lake.catalog.add_partitions({(2020, 1): storage.join(lake.root, "old")})
    partitions = [(year, month) for year in range(2020, 2030) for month in range(1, 13)]
    lake.register(partitions)
    lake.register(partitions)
    locations = lake.catalog.locations()
    assert sorted(locations) == partitions
    assert locations[2020, 1].endswith("/old") and locations[2029, 5].endswith(
        "/processed/year=2029/month=5"
    )


def test_failed_partition_registration_raises(spark, lake):
    lake.catalog.create()
    spark.sql(f"CREATE TABLE {lake.database}.flat (id int) USING PARQUET")
    with pytest.raises(AnalysisException):
        SalesLake(spark, lake.root, lake.database, "flat").register([(2025, 5)])


def test_publish_overwrites_published_table_but_rejects_sales_table(spark, lake):
    for row_count in (3, 2):
        lake.publish("figures", spark.range(row_count))
        assert lake.query("SELECT * FROM figures").count() == row_count
    with pytest.raises(ValueError, match="sales table"):
        lake.publish(lake.table, spark.range(1))


def test_save_table_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_table(spark.range(1), str(tmp_path))


def test_append_with_skip_stored_is_idempotent_and_preserves_input_duplicates(
    spark, tmp_path
):
    df = create_small_dataframe(spark, [(1,), (1,), (None,)], "id int")
    path = str(tmp_path / "side")
    append_if_not_empty(df, path, skip_stored=True)
    assert_same_rows(append_if_not_empty(df, path, skip_stored=True), df)


def test_append_with_skip_stored_writes_files_only_for_new_rows(spark, tmp_path):
    output_dir = tmp_path / "side"
    for _ in range(2):
        append_if_not_empty(spark.range(2), str(output_dir), skip_stored=True)
    assert len(list(output_dir.glob("part-*"))) == 1
    assert_same_rows(
        append_if_not_empty(spark.range(3), str(output_dir), skip_stored=True),
        spark.range(3),
    )
    assert list(tmp_path.iterdir()) == [output_dir]


def test_concurrent_appends_to_same_directory_keep_all_rows(spark, tmp_path):
    path = str(tmp_path / "side")
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda i: append_if_not_empty(spark.range(i, i + 1), path), range(6)
            )
        )
    assert_same_rows(spark.read.parquet(path), spark.range(6))


def test_append_respects_session_max_records_per_file(spark, stored):
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        assert (
            len(
                stored.append(
                    create_small_dataframe(spark, [("x", 0, 7)] * 5, SCHEMA)
                ).added
            )
            == 3
        )


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    path = unique_shared_path(spark, "trial")
    assert path.startswith(
        spark.sparkContext.getCheckpointDir()
    ) and path != unique_shared_path(spark, "trial")
    assert spark.conf.get("spark.checkpoint.dir", "") in path


def test_step_cleanup_removes_only_its_own_intermediate_tables(spark, tmp_path):
    preexisting_df = materialize_to_table(spark.range(3))
    with tidy_step(spark):
        intermediate_df = materialize_to_table(preexisting_df)
        result_df = materialize_to_table(intermediate_df, str(tmp_path))
    tables = preexisting_df, intermediate_df, result_df, materialize_to_table(result_df)
    assert [storage.exists(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        False,
        True,
        True,
    ]
