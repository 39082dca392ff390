"""Pure Python reference implementation of the load rules, used to verify the Spark jobs."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.schema import (
    CALENDAR,
    CAST_COLUMNS,
    GEOGRAPHY_COLUMNS,
    REQUIRED_COLUMNS,
)
from tests.support import read_parquet_rows

LIMITS = {
    "row_id": 2**63,
    "quantity": 2**31,
    "discount": 100,
    "sales": 10**14,
    "profit": 10**14,
}


def parse_value(column, text):
    """Parse text as the column's type, returning None if it is null, malformed or out of range."""
    text = (text or "").strip(" ")
    if column.endswith("_date"):
        if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            return None
        month, day, year = map(int, text.split("/"))
        try:
            return date(year, month, day).replace(
                year + 7, day=min(day, 28) if month == 2 else day
            )
        except ValueError:
            return None
    if column in ("row_id", "quantity"):
        is_valid = (
            re.fullmatch(r"[+-]?[0-9]+", text)
            and -LIMITS[column] <= int(text) < LIMITS[column]
        )
        return int(text) if is_valid else None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if not 1e-20 < abs(float(text)) < 1e20:
        return Decimal(0) if abs(float(text)) < 1 else None
    amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return amount if abs(amount) < LIMITS[column] else None


def read_line(raw):
    line = raw | {column: parse_value(column, raw[column]) for column in CAST_COLUMNS}
    order_date = line["order_date"]
    return line | {
        "unreadable": any(
            line[column] is None and raw[column] is not None for column in CAST_COLUMNS
        ),
        "missing": any(line[column] is None for column in REQUIRED_COLUMNS),
        "outside": order_date is not None
        and not CALENDAR.first_day <= order_date <= CALENDAR.last_day,
        "raw": raw,
        "place": tuple(line[column] for column in GEOGRAPHY_COLUMNS),
    }


def read_snapshots(folder):
    lines = [read_line(raw) for raw in read_parquet_rows(folder, "sales_snapshots")]
    for snapshot_no in sorted({line["snapshot_no"] for line in lines}):
        yield snapshot_no, [
            line for line in lines if line["snapshot_no"] == snapshot_no
        ]


class ReferenceWarehouse:
    """An in-memory reference model of the warehouse."""

    def __init__(self, folder):
        def read_by_key(key, table):
            return {row[key]: row for row in read_parquet_rows(folder, table)}

        self.facts = read_by_key("row_id", "stored_facts")
        self.customers = read_by_key("customer_id", "stored_customers")
        self.products = read_by_key("product_id", "stored_products")
        geography = read_parquet_rows(folder, "stored_geography")
        self.places = {
            tuple(row[column] for column in GEOGRAPHY_COLUMNS) for row in geography
        }

    def sizes(self):
        return [
            len(self.customers),
            len(self.products),
            len(self.places),
            len(self.facts),
        ]

    def refusal(self, lines):
        candidates = [line for line in lines if self._is_candidate(line)]
        violations = {
            "unreadable": any(line["unreadable"] for line in lines),
            "customer_conflict": self._conflicts(lines),
            "missing_value": any(line["missing"] for line in candidates),
            "outside_calendar": any(line["outside"] for line in candidates),
            "repeated_row_id": self._repeats(candidates),
        }
        return next((reason for reason, applies in violations.items() if applies), None)

    def reasons(self, lines):
        """Yield each line's quarantine reason, or None if it is valid."""
        flag_reasons = dict(
            unreadable="unreadable", missing="missing_value", outside="outside_calendar"
        )
        valid_lines = [
            line for line in lines if not any(line[flag] for flag in flag_reasons)
        ]
        duplicate_ids = self._repeats(valid_lines)
        conflicting_customers = self._conflicts(valid_lines)
        for line in lines:
            violations = {reason: line[flag] for flag, reason in flag_reasons.items()}
            violations["repeated_row_id"] = line["row_id"] in duplicate_ids
            violations["customer_conflict"] = (
                line["customer_id"] in conflicting_customers
            )
            yield next(
                (reason for reason, applies in violations.items() if applies), None
            )

    def passing(self, lines):
        return [
            line for line, reason in zip(lines, self.reasons(lines)) if reason is None
        ]

    def load(self, lines):
        def product_sort_key(line):
            values = (
                line[column] for column in ("product_name", "category", "sub_category")
            )
            return tuple((value is None, value) for value in values)

        counts = Counter((line["product_id"], product_sort_key(line)) for line in lines)
        sorted_lines = sorted(lines, key=product_sort_key)
        for line in sorted(
            sorted_lines,
            key=lambda line: -counts[line["product_id"], product_sort_key(line)],
        ):
            if line["customer_id"] is not None:
                self.customers.setdefault(line["customer_id"], line)
            if line["product_id"] is not None:
                self.products.setdefault(line["product_id"], line)
            if line["country"] is not None:
                self.places.add(line["place"])
            if self._is_candidate(line):
                self.facts[line["row_id"]] = line

    def _is_candidate(self, line):
        return None not in line["place"] and line["row_id"] not in self.facts

    def _repeats(self, lines):
        counts = Counter(line["row_id"] for line in lines)
        return {row_id for row_id, count in counts.items() if count > 1} - set(
            self.facts
        )

    def _conflicts(self, lines):
        records = {
            (line["customer_id"], line["customer_name"], line["segment"])
            for line in lines
        }
        counts = Counter(
            customer_id for customer_id, _, _ in records if customer_id is not None
        )
        return {
            customer_id for customer_id, count in counts.items() if count > 1
        } - set(self.customers)
