"""Log job metrics to the ``tallyhouse`` logger and check that totals reconcile."""

import logging
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("tallyhouse")


class ReconciliationError(RuntimeError):
    """Raised when the totals of a derived table or view don't match the fact table."""


def log_summary(title: str, summary: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary, log it and return it as a dict."""
    rows = summary.collect()
    metrics = rows[0].asDict() if rows else {}
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics


def assert_reconciled(metrics: dict[str, Any], *prefixes: str) -> None:
    """Raise unless every ``fact_<x>`` metric equals ``<prefix>_<x>`` for each prefix."""
    for prefix, name in product(prefixes, metrics):
        if (
            name.startswith("fact_")
            and metrics[name] != metrics[prefix + name.removeprefix("fact")]
        ):
            raise ReconciliationError(
                f"The {prefix} totals differ from the fact table's: {metrics}"
            )
