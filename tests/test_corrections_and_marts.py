"""Tests for correction upserts and the data marts derived from the fact table."""

from datetime import date

import pytest

from tallyhouse.plans import corrections, marts
from tallyhouse.plans.reporting import ReconciliationError
from tallyhouse.schema import DIM_CUSTOMER, FACT_SALES
from tallyhouse.sources.dataset import Dataset
from tests.support import (
    delivery,
    facts,
    list_data_files,
    create_dataframe,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    stop_at,
)


def test_correction_upsert_recovers_from_failure_and_ignores_stale_snapshots(
    spark, warehouse
):
    warehouse.append(FACT_SALES, facts(spark, {"order_date": date(2022, 2, 1)}, {}))
    unaffected_files = {
        path
        for path in list_data_files(warehouse, FACT_SALES)
        if "=202202" in str(path)
    }
    stale_line = line(1, sales="11", snapshot_no=1)
    snapshots_df = delivery(
        spark,
        stale_line,
        line(1, sales="12", order_date="7/1/2017", snapshot_no=2),
        *[line(1, sales="13", snapshot_no=3)] * 2,
        line(5, order_date="7/1/2017", snapshot_no=1),
    )
    with stop_at(FACT_SALES, after=True):
        corrections.upsert_fact_corrections(warehouse, snapshots_df)
    warehouse = reopen_warehouse(warehouse)
    corrections.upsert_fact_corrections(warehouse, snapshots_df)
    files_after_upsert = list_data_files(warehouse, FACT_SALES)
    corrections.upsert_fact_corrections(warehouse, delivery(spark, stale_line))

    assert collect_sorted_rows(warehouse.read(FACT_SALES), "row_id", "sales") == [
        (0, 10),
        (1, 12),
        (5, 10),
    ]
    assert collect_sorted_rows(warehouse.read(corrections.FACT_VERSIONS)) == [
        (1, 2, False),
        (5, 1, True),
    ]
    assert (
        set()
        < unaffected_files
        < files_after_upsert
        == list_data_files(warehouse, FACT_SALES)
    )


def test_reverting_to_previous_customer_name_creates_new_version(spark, warehouse):
    names = [(1, "Ann"), (2, "Bo"), (3, "Cy"), (3, "Ann"), (5, "Bo"), (6, "Ann")]
    snapshots_df = delivery(
        spark, *(line(snapshot_no=n, customer_name=name) for n, name in names)
    )
    existing_df = create_dataframe(spark, [line()], DIM_CUSTOMER.types)
    corrections.write_customer_history(warehouse, snapshots_df, existing_df)
    history_df = corrections.write_customer_history(
        warehouse, snapshots_df, existing_df
    )
    assert collect_sorted_rows(history_df.drop("customer_id", "segment")) == [
        (1, "Ann", None, 2, False),
        (2, "Bo", 2, 6, False),
        (3, "Ann", 6, None, True),
    ]


def test_restates_only_months_with_new_facts(spark, warehouse):
    existing_df = facts(
        spark, {"order_date": date(2021, 1, 31)}, {"order_date": date(2022, 3, 31)}
    )
    new_df = facts(spark, {"customer_id": "C2"}, {"order_date": date(2023, 5, 2)})
    marts.write_monthly_kpis(warehouse, existing_df)
    initial_files = list_data_files(warehouse, marts.MONTHLY_KPIS)

    restated_df = marts.restate_months(warehouse, existing_df, new_df)
    columns = [
        "added_lines",
        "sales_before",
        "sales_after",
        "orders_after",
        "customers_after",
    ]
    assert collect_sorted_rows(restated_df, *columns) == [
        (0, 10, 10, 1, 1),
        (1, 10, 20, 1, 2),
        (1, None, 10, 1, 1),
    ]
    assert len(initial_files & list_data_files(warehouse, marts.MONTHLY_KPIS)) == 1

    first_report = collect_sorted_rows(restated_df)
    first_kpis = collect_sorted_rows(warehouse.read(marts.MONTHLY_KPIS))
    assert (
        collect_sorted_rows(marts.restate_months(warehouse, existing_df, new_df))
        == first_report
    )
    assert collect_sorted_rows(warehouse.read(marts.MONTHLY_KPIS)) == first_kpis


def test_flat_export_is_fully_overwritten_and_reconciled(spark, warehouse, awkward_dir):
    star = Dataset(spark, awkward_dir).star
    assert marts.export_flat_sales(warehouse, star).count() == star.facts.count()
    marts.export_flat_sales(warehouse, star._replace(facts=facts(spark, {})))
    assert {
        path.parent.name for path in list_data_files(warehouse, marts.FLAT_SALES)
    } == {"year=2022"}

    star_with_duplicates = star._replace(customers=star.customers.union(star.customers))
    with pytest.raises(ReconciliationError):
        marts.export_flat_sales(warehouse, star_with_duplicates)
