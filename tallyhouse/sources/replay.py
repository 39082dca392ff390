"""Replay a stored table to a streaming job as batches of files, as in a backfill."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch

NUM_BATCHES = 3


def assign_batch_by_hash(*columns: str) -> Column:
    """Assign batch numbers by hash, so rows with equal values in ``columns`` share a batch."""
    return pmod(xxhash64(*columns), lit(NUM_BATCHES))


def assign_batch_by_range(rows: DataFrame, column: str) -> Column:
    """Assign batch numbers by ascending range of an integer column. Equal values share a batch."""
    lower, upper = (
        bound or 0 for bound in rows.agg(F.min(column), F.max(column)).first()
    )
    return expr(
        f"(bigint({column}) - ({lower})) * {NUM_BATCHES} div {upper - lower + 1}"
    )


class StreamReplayer:
    """Stages rows as batches of files and moves them into ``inbox`` one batch at a time."""

    def __init__(
        self,
        rows: DataFrame,
        batch_expr: Column,
        write: Callable[[DataFrame, str], None] = lambda rows, path: rows.write.parquet(
            path
        ),
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = Scratch(self._spark).folder
        self.inbox, _ = files.make_temp_folder(self._spark, self._waiting, "inbox")
        write_tasks = (
            partial(
                write,
                rows.filter(batch_expr == batch_no),
                f"{self._waiting}/{batch_no}",
            )
            for batch_no in range(NUM_BATCHES)
        )
        run_concurrently(self._spark, *write_tasks)

    def stream(self) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a stream with the source DataFrame's schema."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def arrivals(self) -> Iterator[int]:
        """Move one whole batch into ``inbox`` per iteration and yield its batch number."""
        for batch_no in range(NUM_BATCHES):
            files.move(
                self._spark, f"{self._waiting}/{batch_no}", f"{self.inbox}/{batch_no}"
            )
            yield batch_no
