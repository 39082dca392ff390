"""Tests for the query plan properties that determine performance on a large cluster."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tallyhouse.operators import (
    dimensions,
    integrity,
    quality,
    screening,
    semantic,
    sizing,
)
from tallyhouse.operators.baskets import products_ordered_together
from tallyhouse.operators.drilldown import DASHBOARD_FILTERS
from tallyhouse.operators.ranking import rank_rows
from tallyhouse.operators.staging import type_sales
from tallyhouse.plans.delivery import Delivery
from tallyhouse.plans.marts import export_flat_sales
from tallyhouse.plans.refresh import append_delivery
from tallyhouse.queries import audits, kpis, reports
from tallyhouse.schema import GEOGRAPHY_COLUMNS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import Scratch, keep
from tests.support import delivery, facts, line, collect_sorted_rows, settings

# Simulate a large cluster: disable auto-broadcast joins and lower the skew threshold to 1 KB.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_executed_plan(df, capsys):
    """Execute the DataFrame and return its executed physical plan as text."""
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark, sample_dir):
    """Return a raw batch and a star schema where a third of the rows share the same join keys."""
    dataset = Dataset(spark, sample_dir)

    def inject_skew(df, hot_keys):
        is_hot = pmod(F.hash("row_id"), lit(3)) == 0
        skewed_columns = {
            name: when(is_hot, value).otherwise(col(name))
            for name, value in hot_keys.items()
        }
        return keep(df.withColumns(skewed_columns).repartition(8))

    join_keys = [
        "row_id",
        "customer_id",
        "country",
        "region",
        "state",
        "city",
        "postal_code",
    ]
    raw_df = inject_skew(dataset.raw, {name: line()[name] for name in join_keys})
    facts_df = inject_skew(
        dataset.facts, {"customer_id": "C1", "product_id": "P1", "geography_id": 1}
    )
    return raw_df, dataset.star._replace(facts=facts_df)


@pytest.mark.parametrize(
    ("build", "keys"),
    [
        (
            lambda raw_df, star: dimensions.flatten(star),
            {"customer_id", "product_id", "geography_id"},
        ),
        (
            lambda raw_df, star: integrity.orphaned_facts(star),
            {"customer_id", "product_id"},
        ),
        (
            lambda raw_df, star: screening.screen(raw_df, stored=star),
            {"customer_id", "row_id"},
        ),
        (
            lambda raw_df, star: screening.mark_stored(type_sales(raw_df), star.facts),
            {"row_id"},
        ),
        (
            lambda raw_df, star: dimensions.fact_sales(
                type_sales(raw_df), star.geography
            ),
            {"country"},
        ),
        (
            lambda raw_df, star: quality.rows_not_loaded(
                type_sales(raw_df), star.facts
            ),
            {"row_id"},
        ),
    ],
    ids=[
        "flatten",
        "orphaned_facts",
        "screen",
        "mark_stored",
        "fact_sales",
        "rows_not_loaded",
    ],
)
def test_joins_split_skewed_partitions(spark, skewed, capsys, build, keys):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(build(*skewed), capsys)
    assert keys <= set(re.findall(r"Join\(skew=true\) \[(\w+)", plan))


def test_ranking_distributes_tied_rows_across_partitions(spark):
    tied_df = spark.range(64_000).withColumn("sales", lit(0))
    with settings(spark, LARGE_SCALE_CONF):
        ranked_df = rank_rows(tied_df, ["-sales", "id"])
        partition_sizes = (
            ranked_df.groupBy(spark_partition_id()).agg(count("position")).collect()
        )
    assert max(row_count for _, row_count in partition_sizes) < 3 * 64_000 / 32


def test_small_batch_lookup_uses_broadcast_join_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    facts_df = Dataset(spark, sample_dir).facts
    batch_df = delivery(spark, line(" 005"), line("9"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        screening.find_redelivered_facts(facts_df, batch_df).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "GreaterThanOrEqual(row_id,5), LessThanOrEqual(row_id,9)" in plan


def test_seasonality_prunes_unused_measures_and_pushes_down_date_filter(
    spark, sample_dir, capsys
):
    kpis.seasonality(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<order_date:date,sales:decimal(18,4)>"
    ]
    assert "GreaterThanOrEqual(order_date,2021-01-01)" in plan


def test_top_customers_share_reads_only_customer_id_and_sales(
    spark, sample_dir, capsys
):
    kpis.top_customers_share(spark, sample_dir).explain("formatted")
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out))
    assert set(re.findall(r"(\w+):", schemas)) == {"customer_id", "sales"}


@pytest.mark.parametrize(
    "query",
    [
        kpis.customer_sales_ranked,
        audits.warehouse_validation,
        audits.data_quality_audit,
        reports.state_monthly_ma,
        reports.trailing_year_kpis,
        reports.products_ordered_together,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, awkward_dir, capsys, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, awkward_dir).explain()
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython", capsys.readouterr().out
    )


def test_results_do_not_depend_on_partitioning(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    rankings = [
        collect_sorted_rows(
            semantic.customer_sales_ranked(
                semantic.customer_sales(facts_df, dataset.customers)
            )
        )
        for facts_df in (dataset.facts, dataset.facts.repartition(11))
    ]
    assert rankings[0] == rankings[1]


def get_max_shuffle_partitions(keys, plan):
    """Return the largest partition count among hash shuffles on exactly these keys, or 0 if none."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return max(
        map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)),
        default=0,
    )


def test_product_pair_shuffle_partitions_scale_with_pair_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    items_df = spark.range(150).selectExpr(
        "id % 3 AS order_id", "id div 3 AS product_id"
    )
    pairs_df = products_ordered_together(items_df)
    assert (
        get_max_shuffle_partitions(
            ["product_a", "product_b"], get_executed_plan(pairs_df, capsys)
        )
        >= 3 * 1225 / 50
    )
    assert [pair.orders_together for pair in pairs_df.collect()] == [3] * 1225


def test_incremental_load_does_not_materialize_or_shuffle_full_rows(
    spark, warehouse, capsys
):
    raw_df = delivery(spark, line(1), line(2), line(2), line(3, city=None))
    scratch = Scratch(spark)
    batch = Delivery.parse(raw_df, warehouse.calendar, scratch)
    with patch.object(
        Scratch, "keep", autospec=True, side_effect=Scratch.keep
    ) as mock_keep:
        append_delivery(warehouse, batch)
    materialized_columns = [
        set(call.args[1].columns) for call in mock_keep.call_args_list
    ]
    assert not any(
        {"row_id", "product_name"} <= columns for columns in materialized_columns
    )
    star = warehouse.star()
    assert collect_sorted_rows(star.facts, "row_id") == [(1,)]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        screened_df, new_ids_df = screening.screen_without_stored_flag(
            batch.lines, warehouse.calendar, star, scratch
        )
        assert "hashpartitioning" not in get_executed_plan(screened_df, capsys)
    assert collect_sorted_rows(screening.get_accepted_lines(screened_df), "row_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(new_ids_df) == [(2,), (3,)]


def test_cube_distinct_count_partitions_scale_with_row_count(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", Dataset(spark, awkward_dir).facts.count() // 10
    )
    plan = get_executed_plan(reports.dashboard_cube(spark, awkward_dir), capsys)
    assert (
        get_max_shuffle_partitions([*DASHBOARD_FILTERS, "kind", "member"], plan) >= 20
    )
    assert get_max_shuffle_partitions(["kind", "member"], plan) >= 20


def test_flat_export_splits_large_input_partition_across_tasks(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    star = Dataset(spark, awkward_dir).star._replace(
        facts=facts(spark, *[{}] * 2000).coalesce(1)
    )
    rows_per_file_df = (
        export_flat_sales(warehouse, star).groupBy(input_file_name()).count()
    )
    counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(counts) == 2000 and max(counts) < 200


def test_rollup_distinct_count_partitions_scale_with_row_count(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", Dataset(spark, awkward_dir).facts.count() // 10
    )
    with patch(
        "tallyhouse.operators.drilldown.keep", side_effect=lambda df: df
    ) as mock_keep:
        reports.geography_rollup(spark, awkward_dir)
    plan = get_executed_plan(mock_keep.call_args.args[0], capsys)
    assert (
        get_max_shuffle_partitions([*GEOGRAPHY_COLUMNS, "kind", "member"], plan) >= 20
    )
    assert get_max_shuffle_partitions(["kind", "member"], plan) >= 20
