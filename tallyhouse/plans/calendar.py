"""Persist the calendar in the warehouse for use by later loads and the views."""

from dataclasses import asdict, replace
from datetime import date

from tallyhouse.operators.dimensions import dim_date
from tallyhouse.schema import CALENDARS, DIM_DATE
from tallyhouse.sources.warehouse import Warehouse


def store_calendar(warehouse: Warehouse) -> None:
    """Append missing dates to the date dimension if the calendar is new or has been extended."""
    if warehouse.calendar != warehouse.stored_calendar:
        dates = dim_date(warehouse.spark, warehouse.calendar)
        warehouse.append(
            DIM_DATE, dates.join(warehouse.read(DIM_DATE), "date_key", "anti")
        )
        _save_calendar_bounds(warehouse)


def replace_calendar(warehouse: Warehouse) -> None:
    """Overwrite the date dimension from the current calendar."""
    warehouse.replace(DIM_DATE, dim_date(warehouse.spark, warehouse.calendar))
    if warehouse.calendar != warehouse.stored_calendar:
        _save_calendar_bounds(warehouse)


def extend_calendar(warehouse: Warehouse, target_date: date) -> None:
    """Extend the calendar forward or backward to include ``target_date``.

    Published views pick up the new range. The operation is idempotent.
    """
    target_range = replace(
        warehouse.calendar, first_day=target_date, last_day=target_date
    )
    warehouse.calendar = warehouse.calendar.joined_with(target_range)
    store_calendar(warehouse)


def _save_calendar_bounds(warehouse: Warehouse) -> None:
    """Persist the calendar bounds.

    Call this after writing the date dimension, so no load accepts a date that is missing from it.
    """
    warehouse.append_row(CALENDARS, asdict(warehouse.calendar))
    warehouse.stored_calendar = warehouse.calendar
