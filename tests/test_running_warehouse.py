"""Tests for routine operations: recurring loads, calendar extension, quarantine and orphan repair."""

from datetime import date
from unittest.mock import patch

import pytest

from tallyhouse import Calendar, Warehouse
from tallyhouse.operators import dimensions
from tallyhouse.operators.integrity import ConstraintError
from tallyhouse.plans import backlog, build, refresh, repair, snapshot_series, views
from tallyhouse.plans.calendar import extend_calendar
from tallyhouse.plans.delivery import Delivery
from tallyhouse.plans.full_load import full_load
from tallyhouse.plans.landing import NothingLandedError
from tallyhouse.plans.tables import LANDING, QUARANTINE
from tallyhouse.queries import loads
from tallyhouse.schema import DIM_DATE, DIM_PRODUCT, FACT_SALES
from tallyhouse.sources.scratch import Scratch
from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_star_schema_rows,
    delivery,
    create_export_folder,
    facts,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    stop_at,
)


def test_export_loads_are_idempotent_and_skip_rejected_files(warehouse, tmp_path):
    build.build_warehouse(warehouse, create_export_folder(tmp_path / "first", line(1)))
    lines = (
        line(1),
        line(2, customer_id="C2", sales="5"),
        line(3),
        line(3),
        line(4, sales="?"),
    )
    second_export_dir = create_export_folder(tmp_path / "second", *lines)
    expected_checks = [(0, 5, 3, 1, 2, 2, *[15, 4] * 5)]
    assert (
        collect_sorted_rows(build.refresh_warehouse(warehouse, second_export_dir))
        == expected_checks
    )
    refreshed_rows = collect_star_schema_rows(warehouse)
    assert (
        collect_sorted_rows(build.refresh_warehouse(warehouse, second_export_dir))
        == expected_checks
    )

    bad_encoding_dir = create_export_folder(
        tmp_path / "third", line(9, city="Åby"), encoding="latin-1"
    )
    with pytest.raises(NothingLandedError, match="bad_encoding"):
        build.build_warehouse(warehouse, bad_encoding_dir)
    assert warehouse.read(LANDING).count() == 5
    assert build.refresh_warehouse(warehouse, bad_encoding_dir).first()[:3] == (1, 0, 0)
    assert (
        collect_star_schema_rows(warehouse) == refreshed_rows
        and warehouse.read(QUARANTINE).count() == 3
    )


def test_incremental_load_preserves_previously_quarantined_lines(spark, warehouse):
    first_batch_df = delivery(spark, line(1, sales="?"))
    second_batch_df = delivery(spark, line(1), line("x"))
    for raw_df in (first_batch_df, second_batch_df, second_batch_df):
        assert (
            refresh.incremental_load(warehouse, raw_df).first().quarantined_lines == 1
        )
    backlog_df = backlog.quarantine_backlog(warehouse)
    assert collect_sorted_rows(backlog_df, "row_id", "status") == [
        ("1", "loaded"),
        ("x", "no_id"),
    ]


def test_quarantine_backlog_matches_reference_implementation(spark, data_dir):
    reference, rejected = by_hand.ReferenceWarehouse(data_dir), []
    for _, lines in by_hand.read_snapshots(data_dir):
        rejected += [pair for pair in zip(lines, reference.reasons(lines)) if pair[1]]
        reference.load(reference.passing(lines))

    def build_expected_row(fields, reason):
        fact = reference.facts.get(fields["row_id"], {})
        status = "no_id" if fields["row_id"] is None else "loaded" if fact else "open"
        raw_columns = ["snapshot_no", "row_id", "order_id", "customer_id", "sales"]
        status_fields = {
            "reason": reason,
            "status": status,
            "loaded_snapshot": fact.get("snapshot_no"),
        }
        return {name: fields["raw"][name] for name in raw_columns} | status_fields

    assert_same_rows(
        loads.quarantine_backlog(spark, data_dir),
        [build_expected_row(*pair) for pair in rejected],
    )


def test_reloading_latest_snapshot_is_idempotent(spark, warehouse):
    latest_snapshot = line(1, snapshot_no=2), line(2, sales=None, snapshot_no=2)
    for lines in (
        [line(1, sales="?", snapshot_no=1), *latest_snapshot],
        latest_snapshot,
    ):
        backlog.refresh_from_snapshots(warehouse, delivery(spark, *lines))
    columns = ["delivery_id", "status", "loaded_snapshot"]
    backlog_rows = collect_sorted_rows(backlog.quarantine_backlog(warehouse), *columns)
    assert backlog_rows == [(1, "loaded", 2), (2, "open", None)]
    assert warehouse.read(FACT_SALES).count() == 1


def test_incremental_loads_and_published_views_use_stored_calendar(spark, warehouse):
    warehouse_args = spark, warehouse.root, warehouse.prefix
    initial_calendar = Calendar(date(2015, 1, 1), date(2015, 12, 31), shift_years=0)
    full_load(Warehouse(*warehouse_args, initial_calendar), delivery(spark, line(1)))
    views.publish_views(Warehouse(*warehouse_args))
    for _ in range(2):
        extend_calendar(Warehouse(*warehouse_args), date(2016, 12, 31))
    with pytest.raises(ValueError, match="shifted by 0 years"):
        Warehouse(*warehouse_args, Calendar())

    refresh.incremental_load(
        Warehouse(*warehouse_args), delivery(spark, line(2, order_date="2/29/2016"))
    )
    audit = views.audit(warehouse).first()
    assert audit.monthly_sales == audit.fact_sales == 20
    assert warehouse.read(DIM_DATE).count() == 365 + 366


def test_incremental_load_without_new_geography_scans_only_fact_ids_once(
    spark, warehouse
):
    full_load(warehouse, delivery(spark, line(1)))
    batch = Delivery.parse(
        delivery(spark, line(1), line(2)), warehouse.calendar, Scratch(spark)
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_execution_id = get_latest_execution_id()
    refresh.append_delivery(warehouse, batch)
    plans = (
        status_store.execution(execution_id + 1).get().physicalPlanDescription()
        for execution_id in range(previous_execution_id, get_latest_execution_id())
    )
    plan_lines = (
        plan_line
        for plan in plans
        for plan_line in plan.split("== Initial Plan ==")[0].splitlines()
    )
    (scan,) = (
        plan_line
        for plan_line in plan_lines
        if "FileScan" in plan_line and "dw.fact_sales" in plan_line
    )
    assert scan.endswith("ReadSchema: struct<row_id:bigint>")


@pytest.mark.parametrize(
    "load",
    [
        refresh.incremental_load,
        refresh.incremental_load_all_or_nothing,
        snapshot_series.refresh_snapshot_series,
        backlog.refresh_from_snapshots,
    ],
    ids=lambda load: load.__name__,
)
def test_incremental_loads_validate_constraints_before_first_append(
    spark, warehouse, load
):
    original_new_products = dimensions.new_products
    with (
        patch.object(
            dimensions,
            "new_products",
            lambda *args: original_new_products(*args).limit(0),
        ),
        pytest.raises(ConstraintError, match="unknown product_id"),
    ):
        load(warehouse, delivery(spark, line(1, snapshot_no=1)))
    assert collect_star_schema_rows(warehouse) == [[], [], [], []]


def test_interrupted_repair_recovers_without_duplicate_dimension_rows(spark, warehouse):
    warehouse.append(
        FACT_SALES, facts(spark, {}, {"customer_id": "C2", "product_id": "P2"})
    )
    conflicting_lines = (
        line(customer_id="C2", segment=segment, sales="?") for segment in ("Home", None)
    )
    raw_df = delivery(spark, line(), *conflicting_lines)
    with stop_at(DIM_PRODUCT):
        repair.repair_orphan_facts(warehouse, raw_df)
    warehouse = reopen_warehouse(warehouse)
    for _ in range(2):
        repair_log_df = repair.repair_orphan_facts(warehouse, raw_df)
        assert collect_sorted_rows(
            repair_log_df,
            "member_id",
            "is_placeholder",
            "segment",
            "product_name",
            "sales",
        ) == [
            ("1", True, None, None, 20),
            ("C1", False, "Trade", None, 10),
            ("C2", True, None, None, 10),
            ("P1", False, None, "Hose", 10),
            ("P2", True, None, None, 10),
        ]
    assert [len(rows) for rows in collect_star_schema_rows(warehouse)] == [2, 2, 1, 2]
