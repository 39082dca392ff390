"""Full rebuild of the star schema from a single delivery.

The new star schema is built and validated before any table is written. Tables are then overwritten
separately, facts last, so readers may see a mix of old and new data. Rerun the load after a failure.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators import dimensions, quality, screening
from tallyhouse.operators.integrity import enforce_constraints
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.plans.calendar import replace_calendar
from tallyhouse.plans.delivery import Delivery
from tallyhouse.plans.reporting import log_summary
from tallyhouse.plans.tables import QUARANTINE
from tallyhouse.schema import DIM_DATE, FACT_SALES, GEOGRAPHY_COLUMNS, Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def full_load(warehouse: Warehouse, raw: DataFrame) -> dict[str, Any]:
    """Overwrite the warehouse with a delivery, quarantining invalid lines.

    Logs and returns staging and fact row counts, dimension sizes and the missing geography count.
    """
    with Scratch(warehouse.spark) as scratch:
        delivery = Delivery.parse(raw, warehouse.calendar, scratch)
        screened = screening.screen_parsed(
            delivery.lines, warehouse.calendar, None, scratch
        )
        _rebuild(warehouse, scratch.keep(screened), delivery, scratch)
    star = warehouse.star()
    summary = combine_summaries(
        quality.reconcile_row_counts(raw, star.facts),
        quality.row_count(warehouse.read(QUARANTINE), "quarantined_lines"),
        quality.dimension_counts(star, warehouse.read(DIM_DATE)),
        quality.missing_geography_count(raw, star.geography),
    )
    return log_summary("Full load", summary)


def full_load_all_or_nothing(warehouse: Warehouse, raw: DataFrame) -> dict[str, int]:
    """Overwrite the warehouse with a delivery only if it passes validation; otherwise write nothing.

    Returns the violation count per rule; all zeros means the delivery was loaded. Fact rules skip
    lines with incomplete geography, but all lines are used to build the dimensions.
    """
    with Scratch(warehouse.spark) as scratch:
        delivery = Delivery.parse(raw, warehouse.calendar, scratch)
        lines = delivery.lines.withColumn("stored", lit(False))
        violations = log_summary(
            "Rule breaches", screening.count_rule_violations(lines, warehouse.calendar)
        )
        if not any(violations.values()):
            screened = lines.withColumn("reason", lit(None).cast("string"))
            _rebuild(warehouse, screened, delivery, scratch)
    return violations


def replace_star(warehouse: Warehouse, star: Star) -> None:
    """Overwrite the four dimension tables concurrently, then the fact table."""
    dimension_writes = (
        partial(warehouse.replace, *dimension) for dimension in star.dimensions()
    )
    run_concurrently(
        warehouse.spark, *dimension_writes, partial(replace_calendar, warehouse)
    )
    warehouse.replace(FACT_SALES, star.facts)


def _rebuild(
    warehouse: Warehouse, screened: DataFrame, delivery: Delivery, scratch: Scratch
) -> None:
    lines = screening.get_accepted_lines(screened)
    customers, products, geography = run_concurrently(
        warehouse.spark,
        lambda: scratch.keep(dimensions.dim_customer(lines)),
        lambda: scratch.keep(dimensions.dim_product(lines)),
        lambda: dimensions.dim_geography(lines, scratch),
    )
    facts = lines.join(geography, GEOGRAPHY_COLUMNS).select(FACT_SALES.columns)
    star = Star(customers, products, geography, facts)
    enforce_constraints(star, dimensions.dim_date(warehouse.spark, warehouse.calendar))
    run_concurrently(
        warehouse.spark,
        lambda: replace_star(warehouse, star),
        lambda: warehouse.replace(QUARANTINE, delivery.rejected(screened)),
    )
