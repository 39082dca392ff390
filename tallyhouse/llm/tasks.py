"""Helpers for running Python functions in Spark tasks via Arrow, with bounded memory use."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Approximate number of bytes of an Arrow batch to materialize as Python objects at a time.
BATCH_BYTES = 4 << 20


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, as tuples and in order, through a generator function."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def transform_partition(batches):
        results = transform(
            row for batch in batches for row in _iter_tuples(batch.columns)
        )
        for chunk in batch_by_weight(
            results, lambda row: sum(map(sys.getsizeof, row)), BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(transform_partition, schema)


def map_values(
    columns: Sequence[Column | str],
    transform: Callable[[Iterator[tuple]], Iterable[Any]],
    result_type: str,
) -> Column:
    """Compute a column with a generator function that yields one value per input tuple."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def transform_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(transform(_iter_tuples(batch.flatten()))), arrow_type)

    return arrow_udf(transform_batch, result_type)(struct(*columns))


def batch_by_weight(
    items: Iterable, weight_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    num_rows = len(columns[0])
    chunk_size = max(
        1, num_rows * BATCH_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    for start in range(0, num_rows, chunk_size):
        yield from zip(
            *(_to_python_values(column.slice(start, chunk_size)) for column in columns)
        )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to Python values, using NumPy arrays for numeric or boolean lists."""
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    values = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return [values[start:end] for start, end in pairwise(offsets - offsets[0])]
