"""Bootstrap a warehouse from existing tables."""

from collections.abc import Sequence
from functools import partial

from tallyhouse.plans.calendar import replace_calendar
from tallyhouse.plans.tables import LANDING
from tallyhouse.schema import DIM_DATE, STAR_TABLES, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import STORED_STAR_TABLES, Dataset
from tallyhouse.sources.warehouse import Warehouse


def create_working_copy(
    dataset: Dataset, tables: Sequence[Table] = (*STAR_TABLES, DIM_DATE)
) -> Warehouse:
    """Copy a dataset's tables into a scratch warehouse, for jobs that modify them."""
    warehouse = Warehouse.scratch(dataset.spark)
    copies = [
        (table, df) for table, df in zip(STAR_TABLES, dataset.star) if table in tables
    ]
    writes = [partial(warehouse.replace, *copy) for copy in copies]
    if DIM_DATE in tables:
        writes.append(partial(replace_calendar, warehouse))
    run_concurrently(dataset.spark, *writes)
    return warehouse


def open_in_place(dataset: Dataset, with_dates: bool = False) -> Warehouse:
    """Attach a dataset's raw delivery and star schema to a scratch warehouse without copying."""
    warehouse = Warehouse.scratch(dataset.spark)
    for table, source in zip(
        [LANDING, *STAR_TABLES], ["sales_raw", *STORED_STAR_TABLES]
    ):
        warehouse.attach(table, dataset.path(source))
    if with_dates:
        replace_calendar(warehouse)
    return warehouse
