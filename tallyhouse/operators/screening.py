"""Validate delivered lines and assign rejection reasons.

A lenient load quarantines invalid lines (``screen``). A strict load counts rule violations
(``count_rule_violations``) and rejects the whole delivery if there are any.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tallyhouse.operators.dimensions import place_is_complete
from tallyhouse.operators.joins import broadcast_if_few_keys, union_by_name
from tallyhouse.operators.staging import raw_text_columns, parse_lines
from tallyhouse.schema import CALENDAR, DIM_CUSTOMER, REQUIRED_COLUMNS, Calendar, Star
from tallyhouse.sources.scratch import Scratch

# Line-level rejection reasons, in evaluation order.
UNREADABLE = "unreadable"
MISSING_VALUE = "missing_value"
OUTSIDE_CALENDAR = "outside_calendar"
REPEATED_ROW_ID = "repeated_row_id"
CUSTOMER_CONFLICT = "customer_conflict"
INCOMPLETE_PLACE = "incomplete_place"

# Maps each ``count_rule_violations`` column to its rejection reason, highest priority first.
REJECTION_REASONS = {
    "unreadable_lines": UNREADABLE,
    "conflicting_customers": CUSTOMER_CONFLICT,
    "missing_value_lines": MISSING_VALUE,
    "outside_calendar_lines": OUTSIDE_CALENDAR,
    "repeated_row_ids": REPEATED_ROW_ID,
}


def lacks_required_value() -> Column:
    """Return a predicate that is true when any required column of a typed line is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))


def line_validation_error(calendar: Calendar) -> Column:
    """Return the first row-level validation error of a parsed line, or null if it is valid."""
    return (
        when(col("unreadable"), UNREADABLE)
        .when(lacks_required_value(), MISSING_VALUE)
        .when(~calendar.covers(), OUTSIDE_CALENDAR)
    )


def conflicting_customers(
    lines: DataFrame, customers: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return customer ids with multiple names or segments, excluding those in ``customers``."""
    lines_with_id = lines.filter(col("customer_id").isNotNull())
    records = lines_with_id.select(*within, *DIM_CUSTOMER.columns).distinct()
    conflicts = (
        records.groupBy(*within, "customer_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return (
        conflicts
        if customers is None
        else conflicts.join(customers, "customer_id", "anti")
    )


def flag_lines(
    parsed: DataFrame,
    calendar: Calendar,
    stored: Star | None,
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the row-level ``fault`` column and three cross-row flags computed from valid lines.

    ``stored``: the id already exists in the fact table. ``repeated``: the id is new and duplicated
    across valid lines. ``conflicting``: the customer is new and has multiple names or segments.
    The ``within`` columns identify the delivery when the input contains more than one.

    Flags are aggregated and joined back instead of computed with windows, so the lines of a
    skewed id or customer never end up in a single task.
    """
    lines = parsed.withColumn("fault", line_validation_error(calendar))
    valid = lines.filter("fault IS NULL")

    ids = valid.groupBy(*within, "row_id").count()
    ids = (
        mark_stored(ids, stored.facts)
        if stored
        else ids.withColumn("stored", lit(False))
    )
    ids = (
        ids.filter("stored OR count > 1")
        .withColumn("repeated", ~col("stored"))
        .drop("count")
    )
    conflicts = conflicting_customers(
        valid, stored.customers if stored else None, within
    )

    # Materialize both so Spark knows their size and, if they are small, avoids shuffling the lines.
    ids, conflicts = scratch.keep_all(
        ids, conflicts.withColumn("conflicting", lit(True))
    )
    return (
        lines.join(conflicts, [*within, "customer_id"], "left")
        .join(ids, [*within, "row_id"], "left")
        .fillna(False, ["stored", "repeated", "conflicting"])
    )


def mark_stored(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a ``stored`` flag indicating whether each line's id exists in ``facts``."""
    ids = facts.select("row_id", lit(True).alias("stored"))
    return lines.join(ids, "row_id", "left").fillna(False, ["stored"])


def find_redelivered_facts(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the facts whose id appears in ``lines``, where ids may be strings or numbers.

    Parquet statistics let Spark skip facts outside the incoming id range, though this prunes
    little when a delivery repeats old ids. The facts aren't shuffled as long as the incoming ids
    are few enough to broadcast.
    """
    ids = lines.select(col("row_id").try_cast("bigint"))
    min_id, max_id = ids.agg(F.min("row_id"), F.max("row_id")).first()
    in_range = facts.filter(col("row_id").between(min_id, max_id))
    return in_range.join(ids.distinct(), "row_id", "semi")


def with_rejection_reason(flagged: DataFrame) -> DataFrame:
    """Replace the validation flags with a rejection ``reason``, null for accepted lines."""
    reason = coalesce(
        "fault",
        when(col("repeated"), REPEATED_ROW_ID).when(
            col("conflicting"), CUSTOMER_CONFLICT
        ),
    )
    screened = flagged.withColumn("reason", reason)
    return screened.drop("unreadable", "fault", "repeated", "conflicting")


def screen(
    raw: DataFrame,
    calendar: Calendar = CALENDAR,
    stored: Star | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Parse and validate raw lines, adding the ``stored`` flag and any rejection ``reason``.

    Pass ``stored`` to validate for a refresh; omit it for a full load.
    """
    scratch = scratch or Scratch(raw.sparkSession)
    return screen_parsed(
        scratch.keep(parse_lines(raw, calendar)), calendar, stored, scratch
    )


def screen_parsed(
    parsed: DataFrame, calendar: Calendar, stored: Star | None, scratch: Scratch
) -> DataFrame:
    """Validate lines that are already parsed and materialized. See ``screen``."""
    return with_rejection_reason(flag_lines(parsed, calendar, stored, scratch))


def screen_without_stored_flag(
    parsed: DataFrame, calendar: Calendar, stored: Star, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the ``screen_parsed`` result without ``stored``, and the new ids of the valid lines.

    Any fraction of a delivery may already be stored, so adding that flag shuffles full rows.
    Rejection reasons need only the duplicate ids and conflicting customers, which are broadcast
    when small to avoid shuffling the lines.
    """
    lines = parsed.withColumn("fault", line_validation_error(calendar))
    valid = lines.filter("fault IS NULL")
    new_ids, conflicts = scratch.keep_all(
        valid.groupBy("row_id").count().join(stored.facts, "row_id", "anti"),
        conflicting_customers(valid, stored.customers).withColumn(
            "conflicting", lit(True)
        ),
    )
    duplicate_ids = new_ids.filter("count > 1").select(
        "row_id", lit(True).alias("repeated")
    )
    flagged = (
        lines.join(broadcast_if_few_keys(conflicts), "customer_id", "left")
        .join(broadcast_if_few_keys(duplicate_ids), "row_id", "left")
        .fillna(False, ["repeated", "conflicting"])
    )
    return with_rejection_reason(flagged), new_ids.select("row_id")


def get_accepted_lines(screened: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return screened.filter(col("reason").isNull())


def is_new_fact() -> Column:
    """Return a predicate that is true when an accepted line adds a row to the fact table."""
    return place_is_complete() & ~col("stored")


def get_quarantined_lines(screened: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected lines with their raw values and rejection reason."""
    return screened.filter(col("reason").isNotNull()).select(
        *extra_cols, *raw_text_columns(), "reason"
    )


def get_full_load_rejects(screened: DataFrame) -> DataFrame:
    """Return lines that yield no fact in a full load: rejected, or with incomplete geography."""
    reason = coalesce("reason", when(~place_is_complete(), INCOMPLETE_PLACE))
    return get_quarantined_lines(screened.withColumn("reason", reason))


def count_rule_violations(
    lines: DataFrame,
    calendar: Calendar = CALENDAR,
    conflicts: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the violations of each strict-load rule, returning one row per delivery.

    ``lines`` must be parsed and have the ``stored`` flag. Fact rules apply only to lines that would
    insert a fact. ``conflicts`` defaults to all conflicting customers found in ``lines``.
    """
    if conflicts is None:
        conflicts = conflicting_customers(lines, within=within)
    is_insert = ~col("unreadable") & is_new_fact()
    ids = (
        lines.filter(is_insert & col("row_id").isNotNull())
        .groupBy(*within, "row_id")
        .count()
    )
    violations = union_by_name(
        lines.select(
            *within,
            col("unreadable").alias("unreadable_lines"),
            (is_insert & lacks_required_value()).alias("missing_value_lines"),
            (is_insert & ~calendar.covers()).alias("outside_calendar_lines"),
        ),
        conflicts.select(*within, lit(True).alias("conflicting_customers")),
        ids.select(*within, (col("count") > 1).alias("repeated_row_ids")),
    )
    counts = [count_if(rule).alias(rule) for rule in REJECTION_REASONS]
    return violations.groupBy(*within).agg(*counts)


def get_rejection_reason(violations: Row) -> str | None:
    """Return the highest-priority rejection reason for a ``count_rule_violations`` row, if any."""
    return next(
        (reason for rule, reason in REJECTION_REASONS.items() if violations[rule]), None
    )
