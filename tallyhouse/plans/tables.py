"""Staging table definitions shared across jobs."""

from tallyhouse.schema import BATCH_PARTITION, RAW_TYPES, STAGING, Partition, Table

NON_STREAMING_BATCH_ID = -1

LANDING = Table(
    STAGING,
    "fact_sales_raw",
    {"file_name": "string", **RAW_TYPES},
    partition=BATCH_PARTITION,
)
FILE_LOG = Table(
    STAGING,
    "file_log",
    {
        "file_name": "string",
        "accepted": "boolean",
        "reason": "string",
        "landed_rows": "bigint",
    },
    partition=BATCH_PARTITION,
)

# Partitioned by delivery so a rerun overwrites only that delivery's rejected lines.
QUARANTINE = Table(
    STAGING,
    "quarantine",
    {"delivery_id": "bigint", **RAW_TYPES, "reason": "string"},
    partition=Partition("delivery_id"),
)
