"""Join and union helpers that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

MAX_BROADCAST_KEYS = 1_000_000


def skew_aware_join(
    df: DataFrame, derived_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to the result of an aggregation or another join.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle, which an aggregation on the join key doesn't. The rebalance hint restores that plan
    shape. It also exposes the actual size of ``derived_df``, so Spark broadcasts it only when small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(derived_df.hint("rebalance"), join_keys, how)


def broadcast_if_few_keys(keys_df: DataFrame) -> DataFrame:
    """Count a materialised key table and add a broadcast hint if within ``MAX_BROADCAST_KEYS``."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row summaries into one row, computing them in parallel."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
