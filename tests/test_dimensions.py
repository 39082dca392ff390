"""Tests for building dimension and fact tables and validating their constraints."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyhouse import Calendar, Star
from tallyhouse.operators import dimensions, integrity, quality
from tallyhouse.operators.staging import type_sales
from tests.support import (
    delivery,
    facts,
    line,
    collect_sorted_rows,
    collect_column_values,
)


def build_star_schema(spark, *lines):
    typed_df = type_sales(delivery(spark, *lines))
    geography_df = spark.createDataFrame(dimensions.dim_geography(typed_df).toArrow())
    dimension_dfs = (
        dimensions.dim_customer(typed_df),
        dimensions.dim_product(typed_df),
        geography_df,
    )
    return Star(*dimension_dfs, dimensions.fact_sales(typed_df, geography_df))


def test_most_frequent_attribute_combination_is_canonical(spark):
    names_by_id = {
        "most": ["B", "B", "A"],
        "tie": ["B", "A"],
        "null": [None, "Z"],
        "whole": ["B", "B"],
    }
    lines = [
        line(product_id=key, product_name=name)
        for key in names_by_id
        for name in names_by_id[key]
    ]
    lines += [
        line(product_id="whole", product_name="A", category=category)
        for category in "xyz"
    ]
    canonical_df = dimensions.dim_product(delivery(spark, *lines))
    assert dict(collect_sorted_rows(canonical_df, "product_id", "product_name")) == {
        "most": "B",
        "tie": "A",
        "null": "Z",
        "whole": "B",
    }


def test_dimension_attributes_come_from_earliest_snapshot(spark):
    earliest_line = line(snapshot_no=1, product_name="Z", segment="Z")
    snapshots_df = delivery(
        spark, earliest_line, *[line(snapshot_no=2, product_name="A", segment="A")] * 3
    )
    assert collect_column_values(
        dimensions.dim_product(snapshots_df, ["snapshot_no"]), "product_name"
    ) == ["Z"]
    assert collect_column_values(
        dimensions.dim_customer(snapshots_df, ["snapshot_no"]), "segment"
    ) == ["Z"]


def test_rows_with_incomplete_geography_are_excluded_from_facts(spark):
    lines = [line(1), line(2, postal_code=None), line(3, country=None)]
    star = build_star_schema(spark, *lines)
    assert collect_sorted_rows(star.geography, "geography_id", "postal_code") == [
        (1, "00501"),
        (2, None),
    ]
    assert collect_column_values(star.facts, "row_id") == [1]
    unmatched_count_df = quality.missing_geography_count(
        delivery(spark, *lines), star.geography
    )
    assert collect_sorted_rows(unmatched_count_df) == [(2,)]


def test_date_dimension_includes_start_and_end_dates(spark):
    dates_df = dimensions.dim_date(spark, Calendar(date(2024, 2, 28), date(2024, 4, 1)))
    assert collect_sorted_rows(quality.calendar_bounds(dates_df)) == [
        (date(2024, 2, 28), date(2024, 4, 1), 34)
    ]
    assert collect_sorted_rows(dates_df)[1] == (
        date(2024, 2, 29),
        2024,
        2,
        "Feb",
        1,
        202402,
        date(2024, 2, 1),
    )


def test_nulls_violate_primary_key_but_not_unique_or_foreign_key_constraints(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (None, "b")]
    df = spark.createDataFrame(rows, ["k", "v"])
    assert collect_sorted_rows(integrity.primary_key_violations(df, ["k"])) == [
        (1, 2),
        (2, 2),
        (None, 1),
    ]
    assert collect_sorted_rows(integrity.unique_violations(df, ["k", "v"])) == [
        (1, "a", 2)
    ]
    assert collect_sorted_rows(integrity.not_null_violations(df, ["k", "v"])) == [
        ("k", 1),
        ("v", 2),
    ]
    assert collect_sorted_rows(
        integrity.foreign_key_violations(df, "k", spark.range(2), "id")
    ) == [
        (2, None),
        (2, None),
    ]


def test_duplicate_rows_and_duplicate_ids_are_counted_differently(spark):
    facts_df = facts(spark, *({"row_id": row_id} for row_id in (1, 1, 1, 2)))
    assert collect_sorted_rows(quality.fact_duplicate_count(facts_df)) == [(2,)]
    assert collect_sorted_rows(quality.duplicate_row_ids(facts_df)) == [(1, 3)]
    assert collect_sorted_rows(
        quality.audit_counts(facts_df, facts(spark, {"row_id": 2}))
    ) == [(1, 3)]


def test_all_star_schema_constraints_are_checked(spark):
    valid_star = build_star_schema(spark, line(1), line(2, customer_id="C2"))
    dates_df = dimensions.dim_date(spark)
    integrity.enforce_constraints(valid_star, dates_df)

    invalid_star = Star(
        valid_star.customers.union(
            valid_star.customers.withColumn("customer_id", lit(None))
        ),
        valid_star.products.union(valid_star.products),
        valid_star.geography.union(
            valid_star.geography.withColumn("geography_id", lit(2))
        ),
        facts(
            spark,
            {"row_id": 5, "customer_id": "C9"},
            {"row_id": 5, "geography_id": 9},
            {"product_id": "P9", "order_date": date(2025, 1, 1), "sales": None},
        ),
    )
    assert collect_column_values(
        integrity.constraint_violations(invalid_star, dates_df), "rule"
    ) == [
        "missing sales",
        "null key customer_id",
        "repeated place",
        "repeated product_id",
        "repeated row_id",
        "unknown customer_id",
        "unknown geography_id",
        "unknown order_date",
        "unknown product_id",
    ]
    with pytest.raises(integrity.ConstraintError, match="unknown order_date"):
        integrity.enforce_constraints(invalid_star, dates_df)


def test_new_rows_may_reference_existing_dimensions_but_not_duplicate_keys(spark):
    existing_star = build_star_schema(spark, line(1))
    dates_df = dimensions.dim_date(spark)
    empty_dimensions = (df.limit(0) for _, df in existing_star.dimensions())
    integrity.enforce_constraints(
        Star(*empty_dimensions, facts(spark, {"row_id": 2})), dates_df, existing_star
    )
    keys = ["customer_id", "geography_id", "place", "product_id", "row_id"]
    assert collect_column_values(
        integrity.constraint_violations(existing_star, dates_df, existing_star), "rule"
    ) == [f"repeated {key}" for key in keys]
