"""Insert-only incremental load: append a delivery's new rows without updating existing ones.

Inserts are computed against the current tables, and dimension rows are appended before the facts
that reference them. A load that fails at any point can therefore be completed by rerunning it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators import dimensions, quality, screening
from tallyhouse.operators.integrity import enforce_constraints
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.ranking import assign_surrogate_keys
from tallyhouse.plans.calendar import store_calendar
from tallyhouse.plans.delivery import Delivery
from tallyhouse.plans.reporting import log_summary
from tallyhouse.plans.tables import QUARANTINE
from tallyhouse.schema import (
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    GEOGRAPHY_COLUMNS,
    Star,
    Table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch, keep
from tallyhouse.sources.warehouse import Warehouse


def incremental_load(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Append a delivery's new dimension and fact rows, and quarantine its rejected lines.

    Returns one row of post-load checks computed from the written tables.
    """
    with Scratch(warehouse.spark) as scratch:
        delivery = Delivery.parse(raw, warehouse.calendar, scratch)
        append_delivery(warehouse, delivery)
        star = warehouse.star()
        is_current_delivery = col("delivery_id") == delivery.checksum
        checks = combine_summaries(
            quality.member_counts(star),
            quality.post_load_totals(star.facts),
            quality.row_count(
                warehouse.read(QUARANTINE).filter(is_current_delivery),
                "quarantined_lines",
            ),
            quality.audit_counts(delivery.typed, star.facts),
        )
        return keep(checks)


def append_delivery(
    warehouse: Warehouse, delivery: Delivery, members_only: bool = False
) -> None:
    """Validate a parsed delivery and perform the writes for ``incremental_load``.

    ``members_only`` skips the fact append, simulating a failure at that step.
    """
    with Scratch(warehouse.spark) as scratch:
        existing = prune_to_matching_keys(warehouse.star(), delivery.lines, scratch)
        screened, new_ids = screening.screen_without_stored_flag(
            delivery.lines, warehouse.calendar, existing, scratch
        )
        accepted = screening.get_accepted_lines(screened)
        inserts = plan_inserts(warehouse, accepted, existing, scratch, new_ids=new_ids)
        validate_inserts(warehouse, inserts, existing)
        run_concurrently(
            warehouse.spark,
            lambda: append_dimensions(warehouse, inserts),
            lambda: warehouse.replace_partitions(
                QUARANTINE, delivery.rejected(screened)
            ),
        )
        if not members_only:
            warehouse.append(FACT_SALES, inserts.facts)


def incremental_load_all_or_nothing(
    warehouse: Warehouse, raw: DataFrame
) -> dict[str, int]:
    """Append a delivery's new rows only if it passes validation; otherwise write nothing.

    Returns the violation count per rule; all zeros means the delivery was loaded.
    """
    calendar = warehouse.calendar
    with Scratch(warehouse.spark) as scratch:
        parsed = Delivery.parse(raw, calendar, scratch).lines.drop("text")
        existing = prune_to_matching_keys(warehouse.star(), parsed, scratch)
        lines = scratch.keep(screening.mark_stored(parsed, existing.facts))
        conflicts = screening.conflicting_customers(lines, existing.customers)
        violations = log_summary(
            "Rule breaches", screening.count_rule_violations(lines, calendar, conflicts)
        )
        if not any(violations.values()):
            inserts = plan_inserts(warehouse, lines, existing, scratch)
            validate_inserts(warehouse, inserts, existing)
            append_dimensions(warehouse, inserts)
            warehouse.append(FACT_SALES, inserts.facts)
    return violations


def prune_to_matching_keys(existing: Star, lines: DataFrame, scratch: Scratch) -> Star:
    """Prune the existing customers, products and facts to the keys that also appear in ``lines``.

    Screening, insert planning and constraint checks need only these keys, so they share one scan of
    each key column and their own cost scales with the size of the delivery alone.
    """

    def find_matching_keys(dimension: DataFrame, key: str) -> DataFrame:
        return scratch.keep(
            dimension.select(key).join(lines.select(key).distinct(), key, "semi")
        )

    customers, products, facts = run_concurrently(
        scratch.spark,
        partial(find_matching_keys, existing.customers, "customer_id"),
        partial(find_matching_keys, existing.products, "product_id"),
        lambda: scratch.keep(
            screening.find_redelivered_facts(existing.facts.select("row_id"), lines)
        ),
    )
    return Star(customers, products, existing.geography, facts)


def plan_inserts(
    warehouse: Warehouse,
    lines: DataFrame,
    existing: Star,
    scratch: Scratch,
    sequence_columns: Sequence[str] = (),
    new_ids: DataFrame | None = None,
) -> Star:
    """Compute the rows to insert into each table from the accepted lines.

    New dimension rows are materialized in scratch so they don't change as the tables grow. If the
    lines span several deliveries, ``sequence_columns`` names the column that orders them, and each
    new row carries it to identify its source delivery.

    If ``lines`` has no ``stored`` flag, pass ``new_ids``, the row IDs not yet loaded. Only the fact
    columns are joined to those IDs, and the join runs once.
    """
    customers, products, existing_lookup, geography = run_concurrently(
        scratch.spark,
        lambda: scratch.keep(
            dimensions.new_customers(lines, existing.customers, sequence_columns)
        ),
        lambda: scratch.keep(
            dimensions.new_products(lines, existing.products, sequence_columns)
        ),
        lambda: scratch.keep(dimensions.deduplicate_place_ids(existing.geography)),
        lambda: plan_geography_inserts(warehouse, lines, scratch, sequence_columns),
    )
    geography_lookup = existing_lookup.union(geography.select(existing_lookup.columns))
    joined = lines.join(geography_lookup, GEOGRAPHY_COLUMNS)
    columns = [*FACT_SALES.columns, *sequence_columns]
    if new_ids is None:
        facts = joined.filter(screening.is_new_fact()).select(columns)
    else:
        facts = scratch.keep(joined.join(new_ids, "row_id").select(columns))
    return Star(customers, products, geography, facts)


def plan_geography_inserts(
    warehouse: Warehouse,
    lines: DataFrame,
    scratch: Scratch,
    sequence_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the new geography rows in ``lines``, with surrogate keys assigned.

    Keys start above the maximum in both the dimension and the facts, so an orphaned fact's key is
    never reused for an unrelated location. The facts are scanned only if there are new rows.
    """
    geography = warehouse.read(DIM_GEOGRAPHY)
    new_places = dimensions.find_new_places(lines, geography, sequence_columns)
    keyed_places = assign_surrogate_keys(new_places, "geography_id", scratch=scratch)
    if keyed_places.isEmpty():
        return keyed_places
    max_id = dimensions.max_geography_id(geography, warehouse.read(FACT_SALES))
    return keyed_places.withColumn("geography_id", col("geography_id") + max_id)


def validate_inserts(warehouse: Warehouse, inserts: Star, existing: Star) -> None:
    """Check inserts against existing rows and the date dimension, raising ``ConstraintError`` if invalid."""
    store_calendar(warehouse)
    enforce_constraints(inserts, warehouse.read(DIM_DATE), existing)


def append_dimensions(warehouse: Warehouse, inserts: Star) -> None:
    """Append new rows to the dimension tables concurrently."""

    def append_if_nonempty(table: Table, df: DataFrame) -> None:
        # Appending an empty DataFrame would still write a file.
        if not df.isEmpty():
            warehouse.append(table, df)

    run_concurrently(
        warehouse.spark,
        *(partial(append_if_nonempty, *dimension) for dimension in inserts.dimensions())
    )
