"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes, which is a poor estimate of memory use when rows are
exploded, widened or held in a hash table. Such steps get more partitions as their input grows.
"""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(rows: DataFrame, expected: int, *keys: str) -> DataFrame:
    """Repartition about ``expected`` rows by ``keys``, targeting up to ``ROWS_PER_TASK`` per task.

    Aggregating by the same keys needs no further shuffle. The estimate never affects results.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, -(-expected // ROWS_PER_TASK)), *keys)
