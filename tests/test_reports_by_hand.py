"""Check each report against hand-calculated results on a synthetic dataset of six fact rows."""

from datetime import date

import pytest

from tallyhouse.queries import audits, deltas, kpis, reports
from tests import awkward
from tests.support import DEFAULT_FACT_ROW, line, to_decimal, collect_sorted_rows

JAN_21 = date(2021, 1, 1)
MAR_21 = date(2021, 3, 1)
JAN_22 = date(2022, 1, 1)
DEC_24 = date(2024, 12, 1)
FACT_FIELDS = (
    "order_id order_date ship_date customer_id product_id geography_id sales profit"
)
FACTS = [
    ("O1", date(2021, 1, 10), date(2021, 1, 12), "C1", "P1", 1, 10, 2),
    ("O1", date(2021, 1, 11), date(2021, 1, 17), "C1", "P2", 1, 30, -6),
    ("O2", date(2021, 3, 5), date(2021, 3, 4), "C2", "P1", 2, 40, 10),
    ("O3", date(2022, 1, 20), date(2022, 1, 20), "C1", "P1", 2, 20, 8),
    # O4 has no matching customer, product or geography; O5 predates the calendar range.
    ("O4", date(2024, 12, 30), date(2025, 1, 2), "C9", "P9", 9, 60, 6),
    ("O5", date(2020, 6, 1), date(2020, 6, 1), "C2", "P2", 1, 100, 16),
]


def write_sales_dataset(output_dir, facts, customer_ids):
    dimension_rows = [
        line(product_id="P1", city="Aby") | {"geography_id": 1},
        line(product_id="P2", product_name="Rake", city="Bby") | {"geography_id": 2},
    ]
    unchanged_fields = {
        "order_date": "1/10/2014",
        "ship_date": "1/12/2014",
        "ship_mode": None,
    }
    tables = {
        "stored_facts": [
            DEFAULT_FACT_ROW | {"row_id": row_id} | fact
            for row_id, fact in enumerate(facts)
        ],
        "stored_customers": [
            line(customer_id=customer_id) for customer_id in customer_ids
        ],
        "stored_products": dimension_rows,
        "stored_geography": dimension_rows,
        "sales_raw": [
            line(0, **unchanged_fields),
            line("00", **unchanged_fields, sales="12.5", quantity="3", segment=None),
            line(70, order_id="O7", product_name="hose"),
            line(71, order_id="O8", customer_id="C8", product_name="hose"),
            line(72, order_date=None, customer_id=None),
            line(73, sales="?"),
        ],
    }
    awkward.write_tables(output_dir, tables)
    return str(output_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    facts = [dict(zip(FACT_FIELDS.split(), fact)) for fact in FACTS]
    facts[1]["discount"] = to_decimal(0.5)
    dataset_dir = write_sales_dataset(
        tmp_path_factory.mktemp("shop"), facts, ["C1", "C2"]
    )
    return lambda query, condition="true": collect_sorted_rows(
        query(spark, dataset_dir).filter(condition)
    )


def test_seasonality(run):
    assert run(kpis.seasonality) == [(1, "Jan", 30), (3, "Mar", 40), (12, "Dec", 60)]


def test_earliest_ma(run):
    assert run(kpis.earliest_ma) == [
        (JAN_21, 40, 40, 40, -4, -4, -4),
        (MAR_21, 40, 40, 40, 10, 3, 3),
        (JAN_22, 20, 100 / 3, 100 / 3, 8, 14 / 3, 14 / 3),
        (DEC_24, 60, 40, 40, 6, 8, 5),
    ]


def test_product_sales(run):
    assert run(kpis.product_sales) == [
        ("P1", "Garden", "Hoses", "Hose", 70, 20, 3, 0, 3, 2, 70 / 3, 20 / 70),
        ("P2", "Garden", "Hoses", "Rake", 130, 10, 2, 0.25, 2, 2, 65, 10 / 130),
    ]


def test_geography_sales(run):
    assert run(kpis.geography_sales) == [
        (
            1,
            "Norland",
            "West",
            "Fell",
            "Aby",
            "00501",
            140,
            12,
            3,
            0.5 / 3,
            2,
            2,
            12 / 140,
        ),
        (2, "Norland", "West", "Fell", "Bby", "00501", 60, 18, 2, 0, 2, 2, 0.3),
    ]


def test_dashboard_cube(run):
    cube = run(reports.dashboard_cube)
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (0, 11, 15)] == [
        (0, 2021, "Trade", "West", "Garden", 80, 6, 2, 2, 0.075),
        (0, 2022, "Trade", "West", "Garden", 20, 8, 1, 1, 0.4),
        (11, None, "Trade", None, None, 100, 14, 3, 2, 0.14),
        (15, None, None, None, None, 100, 14, 3, 2, 0.14),
    ]


def test_geography_rollup(run):
    assert run(reports.geography_rollup, "depth IN (0, 1, 4)") == [
        (0, None, None, None, None, None, 200, 30, 4, 2, 0.15, None),
        (1, "Norland", None, None, None, None, 200, 30, 4, 2, 0.15, 1),
        (4, "Norland", "West", "Fell", "Aby", None, 140, 12, 2, 2, 12 / 140, 0.7),
        (4, "Norland", "West", "Fell", "Bby", None, 60, 18, 2, 2, 0.3, 0.3),
    ]


def test_trailing_year_kpis(run):
    month_filter = (
        "start_of_month IN (DATE '2021-12-01', DATE '2022-01-01', DATE '2023-01-01')"
    )
    assert run(reports.trailing_year_kpis, month_filter) == [
        (date(2021, 12, 1), 80, 6, 2, 2, 80, 6, 2, 2),
        (JAN_22, 60, 18, 2, 2, 20, 8, 1, 1),
        (date(2023, 1, 1), 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_customer_cohort_retention(run):
    assert run(reports.customer_cohort_retention) == [
        (JAN_21, 0, 1, 1, 1, 40),
        (JAN_21, 12, 1, 1, 1, 20),
        (MAR_21, 0, 1, 1, 1, 40),
        (DEC_24, 0, 1, 1, 1, 60),
    ]


def test_shipping_lead_times(run):
    assert run(reports.shipping_lead_times) == [
        (JAN_21, None, 2, 4, 2, 6, 6, 0, 0),
        (MAR_21, None, 1, -1, -1, -1, -1, 1, 0),
        (JAN_22, None, 1, 0, 0, 0, 0, 0, 0),
        (DEC_24, None, 1, 3, 3, 3, 3, 0, 1),
    ]


def test_product_monthly_yoy(run):
    assert run(reports.product_monthly_yoy) == [
        ("P1", JAN_21, "Garden", 10, 2, 1, *[None] * 5),
        ("P1", MAR_21, "Garden", 40, 10, 1, *[None] * 5),
        ("P1", JAN_22, "Garden", 20, 8, 1, 10, 2, 1, 1, 3),
        ("P2", JAN_21, "Garden", 30, -6, 1, *[None] * 5),
    ]


def test_state_monthly_ma(run):
    monthly_metrics = [row[4:] for row in run(reports.state_monthly_ma)]
    assert len(monthly_metrics) == 48 and monthly_metrics[-1] == (0,) * 6
    assert monthly_metrics[:4] == [
        (40, -4, 40, 40, -4, -4),
        (0, 0, 20, 20, -2, -2),
        (40, 10, 80 / 3, 80 / 3, 2, 2),
        (0, 0, 40 / 3, 20, 10 / 3, 1.5),
    ]


def test_top_products_per_region(run):
    assert run(reports.top_products_per_region) == [
        (2021, "Norland", "West", 1, "P1", "Hose", 50, 12, 0.625),
        (2021, "Norland", "West", 2, "P2", "Rake", 30, -6, 0.375),
        (2022, "Norland", "West", 1, "P1", "Hose", 20, 8, 1),
    ]


def test_product_sales_ranked(run):
    assert run(reports.product_sales_ranked) == [
        ("P1", "Garden", 70, 2, 2, 0.35, 1, 1),
        ("P2", "Garden", 130, 1, 1, 0.65, 0.65, 0.5),
    ]


def test_order_sales(run):
    assert run(reports.order_sales, "order_id IN ('O1', 'O4')") == [
        ("O1", date(2021, 1, 10), date(2021, 1, 17), 2, 2, 1, 40, -4, 2, 0.25, -0.1),
        ("O4", date(2024, 12, 30), date(2025, 1, 2), 1, 1, 1, 60, 6, 1, 0, 0.1),
    ]


def test_discount_profitability(run):
    assert run(reports.discount_profitability) == [
        ("Garden", "Hoses", 0, 4, 0, 170, 36, 4, 36 / 170),
        ("Garden", "Hoses", to_decimal(0.5), 1, 1, 30, -6, 1, -0.2),
    ]


def test_source_kpi_reconciliation(run):
    # Row ID 0 is duplicated and C1 has conflicting segments, so only line 71 produces a fact row.
    assert run(audits.source_kpi_reconciliation) == [
        (JAN_21, to_decimal(22.5), None, 4, None, 1, 0, 1, 0),
        (date(2022, 3, 1), 20, 10, 4, 2, 2, 1, 2, 1),
        (None, 10, None, 2, None, 1, 0, 0, 0),
    ]


def test_ignored_changes(run):
    assert run(deltas.ignored_fact_changes) == [
        (0, "sales,quantity", to_decimal(2.5), 0)
    ]
    assert run(deltas.ignored_dimension_changes) == [
        ("product_name", "P1", "hose", "Hose", 2),
        ("segment", "C1", None, "Trade", 1),
    ]


def test_reports_with_many_months_and_customers(spark, tmp_path):
    # In month n of 2021-2022, customer n makes one purchase with a sales amount of n.
    months = {n: date(2021 + (n - 1) // 12, (n - 1) % 12 + 1, 1) for n in range(1, 25)}
    facts = [
        {"order_date": day, "customer_id": f"C{n}", "sales": n}
        for n, day in months.items()
    ]
    dataset_dir = write_sales_dataset(
        tmp_path, facts, [fact["customer_id"] for fact in facts]
    )

    yoy_rows = collect_sorted_rows(kpis.latest_yoy(spark, dataset_dir))
    assert (
        len(yoy_rows) == 20
        and len(collect_sorted_rows(kpis.earliest_ma(spark, dataset_dir))) == 12
    )
    assert yoy_rows[0] == (months[5], 5, None, None, 1, None, None, 0.4, None, None)
    assert yoy_rows[11] == (months[16], 16, 4, 3, 1, 1, 0, 0.125, 0.5, -0.375)
    assert collect_sorted_rows(
        reports.top_customers_share_by_segment(spark, dataset_dir)
    ) == [
        (2021, "Trade", 12, 2, 78, 23 / 78),
        (2022, "Trade", 12, 2, 222, 47 / 222),
    ]
