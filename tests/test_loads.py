"""Tests for full and incremental loads: output, failure recovery and idempotency."""

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse import Warehouse
from tallyhouse.operators.dimensions import flatten
from tallyhouse.plans.full_load import full_load, full_load_all_or_nothing
from tallyhouse.plans.refresh import incremental_load, incremental_load_all_or_nothing
from tallyhouse.plans.snapshot_series import LOAD_LOG, refresh_snapshot_series
from tallyhouse.plans.tables import QUARANTINE
from tallyhouse.queries import loads
from tallyhouse.schema import DIM_DATE, DIM_GEOGRAPHY, FACT_SALES
from tests import by_hand
from tests.support import (
    collect_star_schema_rows,
    delivery,
    facts,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    stop_at,
    collect_column_values,
)

# Synthetic lines keyed by the data quality rule they violate in an all-or-nothing load.
QUALITY_VIOLATIONS = {
    "unreadable_lines": [line(11, sales="n/a")],
    "conflicting_customers": [
        line(n, customer_id="C7", segment=str(n)) for n in (12, 13)
    ],
    "missing_value_lines": [line(14, order_id=None)],
    "outside_calendar_lines": [line(15, order_date="1/1/2018")],
    "repeated_row_ids": [line(16), line("016")],
}


def make_line_with_new_dimensions(row_id, **fields):
    """Build a sales line whose customer, product and city are unique to its row ID."""
    dimension_values = {
        "customer_id": f"C{row_id}",
        "product_id": f"P{row_id}",
        "city": str(row_id),
    }
    return line(row_id, **dimension_values, **fields)


def test_full_load_quarantines_invalid_lines_with_raw_values(spark, warehouse):
    late_shipment = line(1, order_date="12/30/2017", ship_date="1/5/2018")
    invalid_lines = [
        fields for lines in QUALITY_VIOLATIONS.values() for fields in lines
    ]
    summary = full_load(
        warehouse, delivery(spark, late_shipment, line(2, state=None), *invalid_lines)
    )

    assert collect_sorted_rows(warehouse.read(FACT_SALES), "row_id", "ship_date") == [
        (1, date(2025, 1, 5))
    ]
    assert dict(
        collect_sorted_rows(warehouse.read(QUARANTINE), "row_id", "reason")
    ) == {
        "11": "unreadable",
        "12": "customer_conflict",
        "13": "customer_conflict",
        "14": "missing_value",
        "15": "outside_calendar",
        "16": "repeated_row_id",
        "016": "repeated_row_id",
    }
    assert summary == {
        "staging_rows": 9,
        "fact_rows": 1,
        "quarantined_lines": 7,
        "customer_count": 1,
        "product_count": 1,
        "geography_count": 2,
        "date_count": 1461,
        "missing_geography_matches": 1,
    }


def test_interrupted_full_load_recovers_on_rerun_without_stale_rows(spark, warehouse):
    full_load(
        warehouse,
        delivery(spark, make_line_with_new_dimensions(1, order_date="1/1/2014")),
    )
    second_batch_df = delivery(spark, make_line_with_new_dimensions(2))
    with stop_at(FACT_SALES):
        full_load(warehouse, second_batch_df)
    warehouse = reopen_warehouse(warehouse)
    full_load(warehouse, second_batch_df)
    assert [len(rows) for rows in collect_star_schema_rows(warehouse)] == [1, 1, 1, 1]
    assert collect_sorted_rows(
        flatten(warehouse.star()), "row_id", "segment", "city"
    ) == [(2, "Trade", "2")]


@pytest.mark.parametrize(
    ("load", "row_ids"),
    [(full_load_all_or_nothing, [2]), (incremental_load_all_or_nothing, [1, 2])],
)
def test_all_or_nothing_load_rejects_batch_on_any_violation(
    spark, warehouse, load, row_ids
):
    load(warehouse, delivery(spark, line(1)))
    rows_before = collect_star_schema_rows(warehouse)
    for rule, lines in QUALITY_VIOLATIONS.items():
        violations = load(
            warehouse, delivery(spark, make_line_with_new_dimensions(2), *lines)
        )
        assert {name: count for name, count in violations.items() if count} == {rule: 1}
    assert collect_star_schema_rows(warehouse) == rows_before

    # Lines with incomplete geography produce no fact row, so fact-level rules don't apply.
    exempt_lines = [
        line(2, state=None),
        make_line_with_new_dimensions(3, state=None, sales=None),
    ]
    assert not any(
        load(
            warehouse, delivery(spark, make_line_with_new_dimensions(2), *exempt_lines)
        ).values()
    )
    assert collect_column_values(warehouse.read(FACT_SALES), "row_id") == row_ids
    assert collect_column_values(warehouse.star().customers, "customer_id") == [
        "C1",
        "C2",
        "C3",
    ]


def test_incremental_load_preserves_existing_rows_and_surrogate_keys(spark, warehouse):
    full_load(warehouse, delivery(spark, line(1, city="B"), line(2, city="D")))
    updated_line = line(
        1, city="B", sales="99", customer_name="Renamed", product_name="Other"
    )
    incremental_load(
        warehouse, delivery(spark, updated_line, updated_line, line(3, city="A"))
    )
    columns = [
        "row_id",
        "sales",
        "customer_name",
        "product_name",
        "city",
        "geography_id",
    ]
    assert collect_sorted_rows(flatten(warehouse.star()), *columns) == [
        (1, 10, "Ann", "Hose", "B", 1),
        (2, 10, "Ann", "Hose", "D", 2),
        (3, 10, "Ann", "Hose", "A", 3),
    ]
    assert warehouse.read(QUARANTINE).isEmpty()


@pytest.mark.parametrize(
    "table", [DIM_GEOGRAPHY, FACT_SALES], ids=lambda table: table.name
)
def test_interrupted_incremental_load_recovers_on_rerun(spark, warehouse, table):
    warehouse.append(FACT_SALES, facts(spark, {"geography_id": 40}))
    raw_df = delivery(
        spark,
        make_line_with_new_dimensions(2),
        make_line_with_new_dimensions(3),
        *QUALITY_VIOLATIONS["repeated_row_ids"],
    )
    with stop_at(table):
        incremental_load(warehouse, raw_df)
    warehouse = reopen_warehouse(warehouse)
    assert warehouse.read(FACT_SALES).count() == 1

    incremental_load(warehouse, raw_df)
    recovered_rows = collect_star_schema_rows(warehouse)
    fact_locations = collect_sorted_rows(
        flatten(warehouse.star()), "row_id", "geography_id", "city"
    )
    assert fact_locations == [(0, 40, None), (2, 41, "2"), (3, 42, "3")]
    incremental_load(warehouse, raw_df)
    assert collect_star_schema_rows(warehouse) == recovered_rows
    assert warehouse.read(QUARANTINE).count() == 2


def test_longer_calendar_extends_date_dimension(spark, warehouse):
    full_load(warehouse, delivery(spark, line(1)))
    calendar = replace(warehouse.calendar, last_day=date(2025, 1, 31))
    extended_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix, calendar)
    incremental_load(
        extended_warehouse,
        delivery(spark, *QUALITY_VIOLATIONS["outside_calendar_lines"]),
    )
    assert (
        extended_warehouse.read(FACT_SALES).count(),
        extended_warehouse.read(DIM_DATE).count(),
    ) == (2, 1461 + 31)


def test_snapshot_series_matches_reference_implementation(spark, data_dir):
    reference = by_hand.ReferenceWarehouse(data_dir)
    expected = []
    for snapshot_no, lines in by_hand.read_snapshots(data_dir):
        counts_before, reason = reference.sizes(), reference.refusal(lines)
        if reason is None:
            reference.load(lines)
        insert_counts = [
            after - before for after, before in zip(reference.sizes(), counts_before)
        ]
        sales = sum(fact["sales"] for fact in reference.facts.values())
        expected.append(
            (
                snapshot_no,
                reason is None,
                reason,
                *insert_counts,
                len(reference.facts),
                sales,
            )
        )
    assert (
        collect_sorted_rows(loads.refresh_snapshot_series(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("after", [False, True], ids=["before_facts", "before_log"])
def test_interrupted_series_resumes_from_incomplete_snapshot(spark, warehouse, after):
    # Duplicate row IDs are allowed if an earlier snapshot loaded them; rejected snapshots don't count.
    ids_by_snapshot = {1: [1], 2: [1, 1, 2], 3: [2, 2, 3], 4: [4, 5, 5], 5: [4, 4]}
    snapshots_df = delivery(
        spark,
        *(
            make_line_with_new_dimensions(n, snapshot_no=snapshot_no)
            for snapshot_no in ids_by_snapshot
            for n in ids_by_snapshot[snapshot_no]
        ),
    )
    with stop_at(FACT_SALES, write=2, after=after):
        refresh_snapshot_series(warehouse, snapshots_df)
    warehouse = reopen_warehouse(warehouse)
    assert collect_column_values(warehouse.read(LOAD_LOG), "snapshot_no") == [1]

    expected = [(n, True, None, 1, 1, 1, 1, n, 10 * n) for n in (1, 2, 3)]
    expected += [(n, False, "repeated_row_id", 0, 0, 0, 0, 3, 30) for n in (4, 5)]
    assert (
        collect_sorted_rows(refresh_snapshot_series(warehouse, snapshots_df))
        == expected
    )
    assert (
        collect_sorted_rows(refresh_snapshot_series(warehouse, snapshots_df))
        == expected
    )
    assert [len(rows) for rows in collect_star_schema_rows(warehouse)] == [3, 3, 3, 3]
