"""Recurring incremental load of numbered snapshots, with all-or-nothing validation per snapshot."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quality import post_load_totals
from tallyhouse.operators.screening import mark_stored
from tallyhouse.operators.staging import parse_lines
from tallyhouse.operators.succession import (
    BY_SNAPSHOT,
    get_accepted_snapshot_numbers,
    mark_loaded_earlier,
    get_snapshot_rejection_reasons,
)
from tallyhouse.plans.refresh import (
    append_dimensions,
    validate_inserts,
    plan_inserts,
    prune_to_matching_keys,
)
from tallyhouse.plans.reporting import log
from tallyhouse.schema import FACT_SALES, STAGING, TOTAL_TYPE, Star, Table
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

INSERT_COUNT_COLUMNS = ["new_customers", "new_products", "new_geographies", "new_facts"]
LOG_ENTRY_TYPES = {
    "snapshot_no": "int",
    "accepted": "boolean",
    "reason": "string",
    **dict.fromkeys(INSERT_COUNT_COLUMNS, "bigint"),
    "fact_rows": "bigint",
    "total_sales": TOTAL_TYPE,
}
LOAD_LOG = Table(STAGING, "load_log", LOG_ENTRY_TYPES)

# Write-ahead log: an accepted snapshot's entry is recorded here before its data is written. A resumed
# run counts only the remaining inserts, so it logs this original entry instead.
LOAD_INTENTS = Table(STAGING, "load_intents", LOG_ENTRY_TYPES)


def refresh_snapshot_series(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Apply the snapshots not yet in the load log, in order, and return the log.

    All pending snapshots are staged, validated and planned before the first write. Each accepted
    snapshot then writes its dimension rows, facts and log entry in turn; rejected ones are only logged.
    """
    load_log = warehouse.read(LOAD_LOG)
    intents = warehouse.read(LOAD_INTENTS).join(load_log, BY_SNAPSHOT, "anti").collect()
    in_progress = {intent.snapshot_no: intent.asDict() for intent in intents}

    with Scratch(warehouse.spark) as scratch:
        rejection_reasons, inserts = _plan_snapshot_loads(
            warehouse, snapshots.join(load_log, BY_SNAPSHOT, "anti"), scratch
        )
        for entry in _build_log_entries(
            rejection_reasons, inserts, warehouse.read(FACT_SALES)
        ):
            snapshot_no = entry["snapshot_no"]
            if entry["accepted"]:
                if snapshot_no in in_progress:
                    entry = in_progress[snapshot_no]
                else:
                    warehouse.append_row(LOAD_INTENTS, entry)
                snapshot_inserts = Star(
                    *(df.filter(col("snapshot_no") == snapshot_no) for df in inserts)
                )
                append_dimensions(warehouse, snapshot_inserts)
                warehouse.append(FACT_SALES, snapshot_inserts.facts)
            warehouse.append_row(LOAD_LOG, entry)
            log.info("Snapshot %d: %s", snapshot_no, entry["reason"] or "accepted")
    return warehouse.read(LOAD_LOG)


def _plan_snapshot_loads(
    warehouse: Warehouse, snapshots: DataFrame, scratch: Scratch
) -> tuple[dict[int, str | None], Star]:
    """Return each snapshot's rejection reason, if any, and the inserts for accepted snapshots."""
    lines = scratch.keep(
        parse_lines(snapshots, warehouse.calendar, keep=BY_SNAPSHOT).drop("text")
    )
    existing = prune_to_matching_keys(warehouse.star(), lines, scratch)
    staged = scratch.keep(mark_stored(lines, existing.facts))
    rejection_reasons = get_snapshot_rejection_reasons(
        staged, warehouse.calendar, existing.customers
    )
    accepted = staged.filter(
        col("snapshot_no").isin(get_accepted_snapshot_numbers(rejection_reasons))
    )
    accepted = mark_loaded_earlier(accepted, accepted)
    inserts = plan_inserts(warehouse, accepted, existing, scratch, BY_SNAPSHOT)
    inserts = inserts._replace(facts=scratch.keep(inserts.facts, *BY_SNAPSHOT))
    validate_inserts(warehouse, inserts, existing)
    return rejection_reasons, inserts


def _build_log_entries(
    rejection_reasons: dict[int, str | None], inserts: Star, facts: DataFrame
) -> list[dict[str, Any]]:
    """Build the log entries in snapshot order, with running totals for the fact table."""
    labelled = (
        df.withColumn("kind", lit(kind))
        for df, kind in zip(inserts, INSERT_COUNT_COLUMNS)
    )
    count_exprs = [count_if(col("kind") == kind) for kind in INSERT_COUNT_COLUMNS]
    summary = (
        union_by_name(*labelled).groupBy(BY_SNAPSHOT).agg(F.sum("sales"), *count_exprs)
    )
    deltas = {snapshot_no: delta for snapshot_no, *delta in summary.collect()}

    fact_rows, total_sales, _ = post_load_totals(facts).first()
    entries = []
    for snapshot_no, reason in sorted(rejection_reasons.items()):
        sales, *counts = deltas.get(snapshot_no, [None, 0, 0, 0, 0])
        if sales is not None:
            fact_rows = fact_rows + counts[-1]
            total_sales = (total_sales or 0) + sales
        values = [snapshot_no, reason is None, reason, *counts, fact_rows, total_sales]
        entries.append(dict(zip(LOG_ENTRY_TYPES, values)))
    return entries
