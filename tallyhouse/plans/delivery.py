"""Parse and materialize a delivery once for reuse by every step of a load."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.operators.screening import get_quarantined_lines
from tallyhouse.operators.staging import parse_lines
from tallyhouse.schema import LINE_TYPES, Calendar
from tallyhouse.sources.scratch import Scratch


@dataclass(frozen=True)
class Delivery:
    """The output of ``parse_lines``, materialized in scratch storage."""

    lines: DataFrame

    @classmethod
    def parse(
        cls,
        raw: DataFrame,
        calendar: Calendar,
        scratch: Scratch,
        keep: Sequence[str] = (),
    ) -> "Delivery":
        return cls(
            scratch.keep(parse_lines(_repartition_if_few_splits(raw), calendar, keep))
        )

    @cached_property
    def checksum(self) -> int:
        """An order-independent checksum of the lines, used to detect reruns of a delivery."""
        hash_sum = self.lines.agg(F.sum(xxhash64("*").cast("decimal(20,0)"))).first()[0]
        return int(hash_sum or 0) % 2**62

    @property
    def typed(self) -> DataFrame:
        """The lines with no failed casts."""
        return self.lines.filter("NOT unreadable").select(*LINE_TYPES)

    def rejected(self, screened: DataFrame) -> DataFrame:
        """Return the quarantine rows from ``screened``, with the checksum as ``delivery_id``."""
        return get_quarantined_lines(screened).withColumn(
            "delivery_id", lit(self.checksum)
        )


def _repartition_if_few_splits(raw: DataFrame) -> DataFrame:
    """Repartition file-based input that has too few splits to use half of the cores."""
    min_partitions = raw.sparkSession.sparkContext.defaultParallelism // 2
    has_few_splits = raw.inputFiles() and raw.rdd.getNumPartitions() < min_partitions
    return raw.repartition(min_partitions) if has_few_splits else raw
