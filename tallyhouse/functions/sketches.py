"""Fixed-size, mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

# 2**14 registers take 16 KB at most and give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch.

    Values are hashed first, because the sketch would skip the empty string.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def distinct_estimate(column: str) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return hll_sketch_estimate(distinct_sketch(column))
