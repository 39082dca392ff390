"""Tests for warehouse tables and scratch storage."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import Warehouse
from tallyhouse.schema import (
    BATCH_PARTITION,
    CURATED,
    DIM_CUSTOMER,
    FACT_SALES,
    SEMANTIC,
    Partition,
    Table,
)
from tallyhouse.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import (
    facts,
    list_data_files,
    reopen_warehouse,
    collect_sorted_rows,
    stop_at,
)

PRICE_BUCKET_PARTITION = Partition("tens", "price / 10")
PRICES = Table(
    CURATED,
    "prices",
    {"id": "int", "price": "int"},
    key="id",
    partition=PRICE_BUCKET_PARTITION,
)
LATEST_PRICES = Table(
    CURATED, "latest", PRICES.types, key="id", partition=BATCH_PARTITION, fold={}
)


def prices(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, price int")


def test_merge_upserts_and_moves_rows_across_partitions(spark, warehouse):
    warehouse.replace(PRICES, prices(spark, (1, 10), (2, 11), (3, 20), (4, 30)))
    warehouse.merge(PRICES, prices(spark, (1, 12), (3, 40), (5, 50)))
    warehouse.merge(PRICES, prices(spark))
    merged_df = reopen_warehouse(warehouse).read(PRICES)
    assert collect_sorted_rows(merged_df) == [
        (1, 12),
        (2, 11),
        (3, 40),
        (4, 30),
        (5, 50),
    ]


@pytest.mark.parametrize("in_new_session", [False, True])
def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, warehouse, in_new_session
):
    warehouse.replace(PRICES, prices(spark, (1, 10), (2, 11), (3, 20)))
    with stop_at(PRICES):
        warehouse.merge(PRICES, prices(spark, (1, 12)))
    # Simulate the worst case: a partition's old files are deleted before the new ones are committed.
    partition_files = list(
        Path(warehouse.root.removeprefix("file:"), "dw/prices/tens=1").glob("*.parquet")
    )
    assert partition_files
    for path in partition_files:
        path.unlink()

    warehouse = reopen_warehouse(warehouse) if in_new_session else warehouse
    assert collect_sorted_rows(warehouse.read(PRICES)) == [(1, 12), (2, 11), (3, 20)]
    warehouse.append(PRICES, prices(spark, (4, 13)))
    assert reopen_warehouse(warehouse).read(PRICES).count() == 4


def test_read_only_warehouse_rejects_writes_and_skips_merge_recovery(spark, warehouse):
    warehouse.replace(PRICES, prices(spark, (1, 10)))
    with stop_at(PRICES):
        warehouse.merge(PRICES, prices(spark, (1, 12)))
    reader = Warehouse(spark, warehouse.root, warehouse.prefix, read_only=True)
    assert collect_sorted_rows(reader.read(PRICES)) == [(1, 10)]
    with pytest.raises(ValueError, match="read-only"):
        reader.append(PRICES, prices(spark, (2, 20)))
    with pytest.raises(ValueError, match="read-only"):
        reader.merge(PRICES, prices(spark, (2, 20)))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(PRICES)) == [(1, 12)]


def test_batch_write_keeps_existing_files_and_compaction_preserves_rows(
    spark, warehouse
):
    def collect_totals():
        return collect_sorted_rows(
            warehouse.read(LATEST_PRICES).selectExpr("count(*)", "sum(price)")
        )

    warehouse.file_batch(
        LATEST_PRICES, spark.range(100_000).selectExpr("id", "1 AS price"), 0
    )
    old_files = list_data_files(warehouse, LATEST_PRICES)
    for batch_id in (1, 2):
        updates_df = spark.range(30 * batch_id, 30 * batch_id + 30).selectExpr(
            "id", f"{batch_id + 1} AS price"
        )
        warehouse.file_batch(LATEST_PRICES, updates_df, batch_id)
    assert old_files < list_data_files(
        warehouse, LATEST_PRICES
    ) and collect_totals() == [(100_000, 100_090)]

    with stop_at(LATEST_PRICES):
        warehouse.compact(LATEST_PRICES)
    warehouse.file_batch(LATEST_PRICES, updates_df, 2)
    assert collect_totals() == [(100_000, 100_090)]
    partition_dirs = {
        path.parent.name for path in list_data_files(warehouse, LATEST_PRICES)
    }
    assert partition_dirs == {"batch_id=1", "batch_id=2"}


def test_date_range_filter_prunes_month_partitions(spark, warehouse, capsys):
    order_dates = [
        date(2022, 2, 28),
        date(2022, 3, 1),
        date(2022, 3, 21),
        date(2022, 4, 1),
    ]
    warehouse.append(
        FACT_SALES, facts(spark, *({"order_date": day} for day in order_dates))
    )
    march_df = warehouse.star((date(2022, 3, 1), date(2022, 3, 20))).facts
    march_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202203.*<= 202203", capsys.readouterr().out
    )
    assert collect_sorted_rows(march_df, "order_date") == [(date(2022, 3, 1),)]


def test_read_only_warehouse_does_not_replace_views(spark, warehouse):
    warehouse.publish(SEMANTIC, "answer", "SELECT 1 AS value")
    reader = Warehouse(spark, warehouse.root, warehouse.prefix, read_only=True)
    reader.publish(SEMANTIC, "answer", "SELECT 2 AS value")
    assert collect_sorted_rows(reader.view("answer")) == [(1,)]


def test_append_does_not_commit_orphaned_task_output(spark, warehouse):
    # Simulate the files Hadoop leaves when an application dies between task commit and job commit.
    orphaned_output_path = (
        f"{warehouse.root}/dw/prices/_temporary/0/task_1_0001_m_000000/tens=1"
    )
    prices(spark, (1, 10)).write.parquet(orphaned_output_path)
    warehouse.append(PRICES, prices(spark, (1, 10), (2, 20)))
    assert collect_sorted_rows(warehouse.read(PRICES)) == [(1, 10), (2, 20)]


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/Ann's shop/", prefix="oddly_named_")
    warehouse.append(PRICES, prices(spark, (1, 10)))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(PRICES)) == [(1, 10)]


def test_two_warehouses_cannot_share_database_names(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="prefix of its own"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix)


def test_attached_files_are_read_only(warehouse, awkward_dir):
    warehouse.attach(DIM_CUSTOMER, f"{awkward_dir}/stored_customers.parquet")
    with pytest.raises(ValueError, match="read-only"):
        warehouse.replace(DIM_CUSTOMER, warehouse.read(DIM_CUSTOMER).limit(0))
    assert not warehouse.read(DIM_CUSTOMER).isEmpty()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unrelated_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        retained_df, discarded_df = scratch.keep_all(spark.range(5), spark.range(4))
        scratch.discard(discarded_df)
        assert retained_df.count() == 5
        assert len(list(Path(scratch.folder.removeprefix("file:")).iterdir())) == 1
    assert scratch.folder.startswith(get_checkpoint_dir(spark))
    assert not Path(scratch.folder.removeprefix("file:")).exists()
    assert unrelated_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
