"""SQL expressions that parse raw strings into ids, amounts and dates.

Each returns null for invalid input, regardless of the session's ANSI and date parser settings.
A regex guards every cast, because Spark's casts also accept tabs, non-ASCII digits and the like.
"""

from tallyhouse.schema import LINE_TYPES, Calendar

# Accepted formats. Leading and trailing spaces are allowed.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + "[eE]" + INTEGER_PATTERN
DATE_PART_PATTERNS = {"D": "[0-9]{1,2}", "M": "[0-9]{1,2}", "Y": "(?!0000)[0-9]{4}"}

MAX_YEAR = 9999


def converted(column: str, calendar: Calendar) -> str:
    """Return SQL that parses a raw order line column into its target type."""
    data_type = LINE_TYPES[column]
    if data_type == "date":
        return _date(column, calendar)
    if data_type.startswith("decimal"):
        return _parse_decimal(column, data_type)
    return f"CASE WHEN {_matches_pattern(column, INTEGER_PATTERN)} THEN try_cast({column} AS {data_type}) END"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *+{pattern} *+\z'"


def _parse_decimal(text: str, data_type: str) -> str:
    # A direct cast would reject 0e50 and take minutes on 1e-99999999, so treat both as zero.
    decimal_cast = f"try_cast({text} AS {data_type})"
    is_near_zero = f"abs(try_cast({text} AS double)) < 1e-9"
    return f"""CASE
        WHEN {_matches_pattern(text, DECIMAL_PATTERN)} THEN {decimal_cast}
        WHEN {_matches_pattern(text, SCIENTIFIC_PATTERN)} THEN if({is_near_zero}, cast(0 AS {data_type}), {decimal_cast})
    END"""


def _date(text: str, calendar: Calendar) -> str:
    pattern = "/".join(DATE_PART_PATTERNS[part] for part in calendar.date_order)
    parts = [
        f"substring_index(ltrim({text}), '/', 1)",
        f"substring_index(substring_index({text}, '/', 2), '/', -1)",
        f"substring_index(rtrim({text}), '/', -1)",
    ]
    year, month, day = (parts[calendar.date_order.index(part)] for part in "YMD")
    source_date = f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"
    year_in_range = f"{year} <= '{MAX_YEAR - max(calendar.shift_years, 0):04}'"
    return f"""CASE WHEN {_matches_pattern(text, pattern)} AND {year_in_range}
        THEN add_months({source_date}, {12 * calendar.shift_years})
    END"""
