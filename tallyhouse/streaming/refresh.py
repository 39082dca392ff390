"""Streaming insert-only refresh that loads numbered snapshots as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dimensions import flatten
from tallyhouse.plans.backlog import fact_origins, refresh_from_snapshots
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start


def load_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load streamed snapshots. They must arrive complete and in order, any number per batch."""
    return start(
        snapshots,
        warehouse,
        "refresh",
        partial(refresh_from_snapshots, warehouse),
        every,
    )


def read_streamed_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded by the stream with their dimension attributes and source snapshot."""
    star = warehouse.star()
    return flatten(
        star._replace(facts=star.facts.join(fact_origins(warehouse), "row_id"))
    )
