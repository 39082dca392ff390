"""Tests for parsing and casting raw string columns in the staging layer."""

import random
from datetime import date

import pytest

from tallyhouse import Calendar
from tallyhouse.operators import staging
from tallyhouse.schema import CAST_COLUMNS
from tests import by_hand
from tests.support import (
    assert_same_rows,
    delivery,
    line,
    to_decimal,
    collect_sorted_rows,
    settings,
    collect_column_values,
)

# Synthetic boundary values and malformed inputs for numeric and date parsing.
EDGE_CASE_VALUES = [
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1_0",
        "7\n",
        "\t7",
        "+",
        ".",
        "e5",
        "1e",
        "- 1",
    ],
    *[
        "\N{ARABIC-INDIC DIGIT THREE}",
        "\N{NO-BREAK SPACE}7",
        "3.0",
        "-0",
        "+.5",
        "5.",
        "5.e1",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "-9223372036854775808",
        "0" * 60 + "7",
        "0." + "0" * 60 + "7e61",
        "1." + "4" * 90,
    ],
    *[
        "99.99994",
        "99.99995",
        "99999999999999.99994",
        "99999999999999.99995",
        "5e-5",
        "-4.9e-5",
    ],
    *[
        "0e50",
        "1e-99999999",
        "1e99999999",
        "1e-99999999999999999999",
        "0e99999999999999999999",
    ],
    *[
        "2/29/2016",
        "2/29/2015",
        "2/29/1900",
        "13/1/2015",
        "0/1/2015",
        "1/1/15",
        "001/1/2015",
    ],
    *[
        "1/1/0000",
        "1/1/0001",
        "10/10/1575",
        "12/31/9992",
        "1/1/9993",
        "1/1/12015",
        "1/1/2015 0:0",
    ],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_matches_python_reference(spark, ansi):
    rng = random.Random(1)
    fuzz_values = [
        "".join(rng.choices("0011259+-.eE/ ", k=rng.randint(1, 9))) for _ in range(2000)
    ]
    records = [
        line(order_id=text) | dict.fromkeys(CAST_COLUMNS, text)
        for text in EDGE_CASE_VALUES + fuzz_values
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = staging.parse_lines(delivery(spark, *records)).select(
            "order_id", *CAST_COLUMNS
        )
        expected = map(by_hand.read_line, records)
        assert_same_rows(
            parsed_df,
            [{name: row[name] for name in parsed_df.columns} for row in expected],
        )


def test_dates_shift_seven_years_and_leap_days_are_clamped(spark):
    date_strings = ["1/3/2014", "01/03/2014", "2/29/2016", "2/28/2017"]
    typed_df = staging.type_sales(
        delivery(spark, *(line(order_date=text) for text in date_strings))
    )
    expected_dates = [
        date(2021, 1, 3),
        date(2021, 1, 3),
        date(2023, 2, 28),
        date(2024, 2, 28),
    ]
    assert collect_column_values(typed_df, "order_date") == expected_dates


def test_calendar_configures_date_order_and_year_shift(spark):
    raw_df = delivery(spark, line(order_date="31/1/2020", ship_date="1/2/2020"))
    typed_df = staging.type_sales(raw_df, Calendar(shift_years=0, date_order="DMY"))
    assert collect_sorted_rows(typed_df, "order_date", "ship_date") == [
        (date(2020, 1, 31), date(2020, 2, 1))
    ]


@pytest.mark.parametrize(
    "fields", [{"last_day": date(2020, 1, 1)}, {"date_order": "MMY"}]
)
def test_calendar_rejects_invalid_config(fields):
    with pytest.raises(ValueError):
        Calendar(**fields)


def test_decimals_round_half_away_from_zero(spark):
    typed_df = staging.type_sales(
        delivery(spark, line(sales="1.00005"), line(sales="-1.00005"))
    )
    assert collect_column_values(typed_df, "sales") == [
        to_decimal("-1.0001"),
        to_decimal("1.0001"),
    ]


def test_cast_violations_report_invalid_values_and_ignore_nulls(spark):
    raw_df = delivery(
        spark, line(" 7", quantity="3.0", discount="100", sales="NaN"), line(sales=None)
    )
    assert collect_sorted_rows(staging.cast_violations(raw_df)) == [
        (" 7", "discount", "100"),
        (" 7", "quantity", "3.0"),
        (" 7", "sales", "NaN"),
    ]
    assert collect_sorted_rows(staging.type_sales(raw_df), "row_id", "sales") == [
        (1, None)
    ]


def test_measure_types_and_preview(spark):
    raw_df = delivery(spark, *map(line, range(30)))
    assert collect_sorted_rows(staging.measure_types(staging.type_sales(raw_df))) == [
        ("decimal(18,4)",) * 2
    ]
    assert staging.measure_types(staging.type_sales(delivery(spark))).isEmpty()
    assert staging.preview_raw(raw_df).count() == 20


def test_sql_operators_leave_no_temp_views_and_preserve_input_cache(spark):
    raw_df = delivery(spark, line()).cache()
    tables_before = spark.catalog.listTables()
    assert staging.type_sales(raw_df).count() == 1
    assert spark.catalog.listTables() == tables_before
    assert raw_df.storageLevel.useMemory
    raw_df.unpersist()
