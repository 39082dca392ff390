"""Date attributes shared by the date dimension, the views and the exports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONTH = "start_of_month"

DATE_ATTRIBUTES = {
    "year": "year({day})",
    "month_number": "month({day})",
    "month_name": "monthname({day})",
    "quarter": "quarter({day})",
    "year_month": "year({day}) * 100 + month({day})",
    MONTH: "trunc({day}, 'month')",
}


def date_attributes_sql(day: str, *names: str) -> str:
    """Return the named attributes of a date column as a SQL select list."""
    return ", ".join(
        f"{DATE_ATTRIBUTES[name].format(day=day)} AS {name}" for name in names
    )


def date_attribute(name: str, day: str = "order_date") -> Column:
    """Return one attribute of a date column, aliased to the attribute name."""
    return expr(DATE_ATTRIBUTES[name].format(day=day)).alias(name)
