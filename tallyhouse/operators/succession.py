"""Validate multiple numbered snapshots in one batch, as if they were loaded sequentially.

Most rules apply only to new ids and customers, so loading an earlier snapshot can resolve
violations in later ones but never cause them. Both operators start from what is valid on its own
and iterate to a fixed point. This takes a pass or two regardless of the number of snapshots, and
the fact table is read once rather than once per snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.operators import screening
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.schema import Calendar, Star
from tallyhouse.sources.scratch import Scratch

BY_SNAPSHOT = ["snapshot_no"]
ACCEPTED_CONDITION = "fault IS NULL AND NOT repeated AND NOT conflicting"


def screen_snapshots_in_order(
    parsed: DataFrame, calendar: Calendar, stored: Star, scratch: Scratch
) -> DataFrame:
    """Validate like ``screen_parsed``, treating rows loaded by earlier snapshots as stored."""
    lines = scratch.keep(
        screening.flag_lines(parsed, calendar, stored, scratch, BY_SNAPSHOT)
    )
    initially_accepted = lines.filter(ACCEPTED_CONDITION)
    pending = lines.filter("fault IS NULL AND (repeated OR conflicting)")

    accepted, previous_count = initially_accepted, 0
    while True:
        resolved = _clear_resolved_flags(pending, accepted).filter(ACCEPTED_CONDITION)
        resolved_count = resolved.count()
        if resolved_count == previous_count:
            return screening.with_rejection_reason(
                _clear_resolved_flags(lines, accepted)
            )
        accepted = initially_accepted.unionByName(scratch.keep(resolved))
        previous_count = resolved_count


def get_snapshot_rejection_reasons(
    lines: DataFrame, calendar: Calendar, customers: DataFrame
) -> dict[int, str | None]:
    """Map each snapshot number to its strict-refresh rejection reason, or None if accepted.

    ``lines`` must be parsed and have the ``stored`` flag. ``customers`` is the existing dimension.
    """
    reasons: dict[int, str | None] = {}
    while True:
        is_accepted = col("snapshot_no").isin(get_accepted_snapshot_numbers(reasons))
        accepted = lines.filter(is_accepted)
        pending = lines.filter(~is_accepted)
        conflicts = screening.conflicting_customers(pending, customers, BY_SNAPSHOT)
        violations = screening.count_rule_violations(
            mark_loaded_earlier(pending, accepted),
            calendar,
            _flag_seen_earlier(conflicts, accepted, "customer_id").filter("NOT seen"),
            BY_SNAPSHOT,
        )
        new_reasons = {
            row.snapshot_no: screening.get_rejection_reason(row)
            for row in violations.collect()
        }
        reasons |= new_reasons
        if all(new_reasons.values()):
            return reasons


def get_accepted_snapshot_numbers(reasons: dict[int, str | None]) -> list[int]:
    """Return the numbers of the snapshots with no rejection reason."""
    return [snapshot_no for snapshot_no, reason in reasons.items() if reason is None]


def mark_loaded_earlier(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Set ``stored`` on lines whose id is inserted by an earlier snapshot in ``loaded``."""
    lines = _flag_seen_earlier(lines, loaded.filter(screening.is_new_fact()), "row_id")
    return lines.withColumn("stored", expr("stored OR seen")).drop("seen")


def _clear_resolved_flags(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Clear the violation flags resolved by ``accepted`` lines from earlier snapshots."""
    conflicts = _flag_seen_earlier(lines.filter("conflicting"), accepted, "customer_id")
    conflicts = conflicts.withColumn("conflicting", ~col("seen")).drop("seen")
    lines = mark_loaded_earlier(
        lines.filter("NOT conflicting").unionByName(conflicts), accepted
    )
    return lines.withColumn("repeated", expr("repeated AND NOT stored"))


def _flag_seen_earlier(df: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Add a ``seen`` flag: whether the row's key appears in an earlier snapshot of ``lines``."""
    first_seen = lines.groupBy(key).agg(F.min("snapshot_no").alias("seen"))
    return skew_aware_join(df, first_seen, key).withColumn(
        "seen", expr("(seen < snapshot_no) IS TRUE")
    )
