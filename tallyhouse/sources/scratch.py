"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class Scratch:
    """A temp directory in shared storage, deleted after its ``with`` block or when Spark exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder, self._remove = files.make_temp_folder(
            spark, get_checkpoint_dir(spark), "tallyhouse", until_exit=True
        )
        self._removers: dict[DataFrame, Callable[[], None]] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove()

    def keep(self, rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        Besides truncating the lineage, Parquet enables column pruning downstream and gives the
        planner accurate size statistics. ``options`` are passed to the writer.
        """
        path, cleanup = files.make_temp_folder(self.spark, self.folder, "rows")
        rows.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
            path
        )
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        self._removers[materialized_df] = cleanup
        return materialized_df

    def discard(self, *materialized_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``. They can't be read again."""
        for df in materialized_dfs:
            self._removers.pop(df)()

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently."""
        return run_concurrently(self.spark, *(partial(self.keep, df) for df in dfs))


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and retain it until Spark exits, so lazy results can depend on it."""
    return Scratch(rows.sparkSession).keep(rows)
