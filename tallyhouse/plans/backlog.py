"""Run a lenient refresh from numbered snapshots and track the status of quarantined lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.parsing import converted
from tallyhouse.operators import screening
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.succession import BY_SNAPSHOT, screen_snapshots_in_order
from tallyhouse.plans.delivery import Delivery
from tallyhouse.plans.refresh import (
    append_dimensions,
    validate_inserts,
    plan_inserts,
    prune_to_matching_keys,
)
from tallyhouse.plans.tables import QUARANTINE
from tallyhouse.schema import (
    BATCH_PARTITION,
    CAST_COLUMNS,
    FACT_SALES,
    LINE_TYPES,
    STAGING,
    Table,
    to_ddl,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

# The validation result of every line, and a log of the batches fully written to that table.
SCREENED_LINES = Table(
    STAGING,
    "screened_lines",
    {
        "batch_id": "bigint",
        "snapshot_no": "int",
        **LINE_TYPES,
        "text": f"struct<{to_ddl(dict.fromkeys(CAST_COLUMNS, 'string'))}>",
        "stored": "boolean",
        "reason": "string",
    },
    partition=BATCH_PARTITION,
)
SCREENED_BATCHES = Table(STAGING, "screened_batches", {"batch_id": "bigint"})


def refresh_from_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, batch_id: int | None = None
) -> None:
    """Load complete snapshots in one batch, with the same result as loading them sequentially.

    Rejected lines are quarantined with their snapshot number as the delivery id. Validation results
    are persisted before the warehouse changes, keyed by ``batch_id`` (default: the lines'
    checksum). A replay reuses them, because revalidating against a partially loaded batch would
    expose lines to dimension members from later snapshots.
    """
    with Scratch(warehouse.spark) as scratch:
        delivery = Delivery.parse(
            snapshots, warehouse.calendar, scratch, keep=BY_SNAPSHOT
        )
        batch_id = delivery.checksum if batch_id is None else batch_id
        batch_filter = col("batch_id") == batch_id
        is_replay = not warehouse.read(SCREENED_BATCHES).filter(batch_filter).isEmpty()
        pruned_star = prune_to_matching_keys(warehouse.star(), delivery.lines, scratch)
        if not is_replay:
            screened = screen_snapshots_in_order(
                delivery.lines, warehouse.calendar, pruned_star, scratch
            )
            warehouse.file_batch(SCREENED_LINES, screened, batch_id)
            warehouse.append_row(SCREENED_BATCHES, {"batch_id": batch_id})

        screened = warehouse.read(SCREENED_LINES).filter(batch_filter)
        accepted = screening.get_accepted_lines(screened)
        inserts = plan_inserts(warehouse, accepted, pruned_star, scratch, BY_SNAPSHOT)
        if is_replay:
            inserts = inserts._replace(
                facts=inserts.facts.join(pruned_star.facts, "row_id", "anti")
            )
        validate_inserts(warehouse, inserts, pruned_star)

        rejected = screening.get_quarantined_lines(screened, "snapshot_no")
        rejected = rejected.withColumnRenamed("snapshot_no", "delivery_id")
        run_concurrently(
            warehouse.spark,
            lambda: append_dimensions(warehouse, inserts),
            lambda: warehouse.replace_partitions(QUARANTINE, rejected),
        )
        warehouse.append(FACT_SALES, inserts.facts)


def fact_origins(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_id`` and source ``snapshot_no`` of each fact inserted by a snapshot."""
    loaded = screening.get_accepted_lines(warehouse.read(SCREENED_LINES)).filter(
        screening.is_new_fact()
    )
    return loaded.select("row_id", "snapshot_no")


def quarantine_backlog(warehouse: Warehouse) -> DataFrame:
    """Return every quarantined line with a ``status`` of ``loaded``, ``open`` or ``no_id``.

    A line is ``loaded`` once any delivery has added its id to the fact table, and ``no_id`` if it
    has no usable id. ``loaded_snapshot`` is the snapshot that inserted the fact, if any.
    """
    parsed_row_id = expr(converted("row_id", warehouse.calendar))
    facts = warehouse.read(FACT_SALES).selectExpr(
        "row_id AS number", "true AS is_loaded"
    )
    status = "CASE WHEN number IS NULL THEN 'no_id' WHEN is_loaded THEN 'loaded' ELSE 'open' END"
    origins = fact_origins(warehouse).toDF("number", "loaded_snapshot")
    lines = warehouse.read(QUARANTINE).withColumn("number", parsed_row_id)
    joined = skew_aware_join(lines, facts.join(origins, "number", "left"), "number")
    return joined.selectExpr(
        *QUARANTINE.columns, f"{status} AS status", "loaded_snapshot"
    )
