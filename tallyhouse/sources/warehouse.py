"""A warehouse of Parquet tables under one root directory, registered in Spark's catalog."""

from collections.abc import Mapping
from datetime import date
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallyhouse.functions.sql_text import SqlOperator
from tallyhouse.schema import (
    CALENDAR,
    CALENDARS,
    CURATED,
    SEMANTIC,
    STAGING,
    STAR_TABLES,
    Calendar,
    Star,
    Table,
    to_ddl,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch

# Merge commit markers: the rows are fully staged (prepared) or written to the table (applied).
PREPARED_MARKER = "_PREPARED"
APPLIED_MARKER = "_APPLIED"


class Warehouse:
    """Manages the staging, curated and semantic layers under ``root``, creating them if needed.

    The layers are the databases ``<prefix>stg``, ``<prefix>dw`` and ``<prefix>sem``. Tables are
    external and are registered on first use, so a warehouse can be reopened from its directories
    in a session without a metastore.

    The first load persists ``calendar``, so it can be omitted afterwards. A wider calendar extends
    the date dimension on the next load; one that parses dates differently raises ``ValueError``.

    Only one writer is supported at a time. Other jobs must open the warehouse ``read_only``, so
    that they don't try to recover a merge that is still in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        calendar: Calendar | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.read_only = read_only
        self._opened: set[str] = set()
        self._attached: set[str] = set()
        for layer in (STAGING, CURATED, SEMANTIC):
            self._create_layer(layer)
        self.stored_calendar = self._read_calendar()
        self.calendar = calendar or self.stored_calendar or CALENDAR
        if self.stored_calendar:
            self.calendar = self.stored_calendar.joined_with(self.calendar)

    @classmethod
    def scratch(cls, spark: SparkSession, calendar: Calendar = CALENDAR) -> "Warehouse":
        """Create an empty temporary warehouse in shared storage, deleted when Spark exits."""
        return cls(
            spark, Scratch(spark).folder, f"scratch_{uuid4().hex[:12]}_", calendar
        )

    def name_in(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view in a layer."""
        return f"{self.prefix}{layer}.{name}"

    def open(self, table: Table) -> str:
        """Register a table and return its name. Recover interrupted merges unless read-only."""
        name = self.name_in(table.layer, table.name)
        if name not in self._opened:
            self._register(table)
            if not self.read_only:
                self._finish_merges(table)
            self._opened.add(name)
        return name

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a read-only external table without copying them."""
        name = self.name_in(table.layer, table.name)
        columns = to_ddl(table.types)
        location = _quote_literal(files.qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {location}"
        )
        self._opened.add(name)
        self._attached.add(name)

    def read(
        self, table: Table, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written.

        For a table partitioned by month, ``date_range`` prunes the scan to overlapping months.
        """
        df = self.spark.table(self.open(table))
        return (
            df.filter(table.partition.between(*date_range)) if date_range else df
        ).select(table.columns)

    def star(self, date_range: tuple[date, date] | None = None) -> Star:
        """Read the star schema, applying the optional ``date_range`` to the fact table only."""
        *dim_tables, fact_table = STAR_TABLES
        return Star(*map(self.read, dim_tables), self.read(fact_table, date_range))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. As in all writes, columns are matched by name and extras are ignored."""
        self._open_to_write(table)
        self._insert(table, _cast_to_table_schema(table, rows), "INTO")

    def append_row(self, table: Table, values: Mapping[str, Any]) -> None:
        """Append one row, such as a log entry. The write is atomic because it is a single file."""
        row = {name: lit(value) for name, value in values.items()}
        self.append(table, self.spark.range(0, 1, numPartitions=1).withColumns(row))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._open_to_write(table)
        self._insert(table, _cast_to_table_schema(table, rows), "OVERWRITE")

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._open_to_write(table)
        self._insert(
            table, _cast_to_table_schema(table, rows), "OVERWRITE", partitions="dynamic"
        )

    def file_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition. Replaying the batch overwrites that partition."""
        self.replace_partitions(
            table, rows.withColumn(table.partition.column, lit(batch_id))
        )

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` on the table's key.

        Only the affected partitions are rewritten.
        """
        name = self._open_to_write(table)
        with Scratch(self.spark) as scratch:
            merged_df = _merge_affected_partitions(
                table,
                self.spark.table(name),
                scratch.keep(_cast_to_table_schema(table, rows)),
            )
            if merged_df is not None:
                self._rewrite(table, merged_df)

    def compact(self, table: Table) -> None:
        """Compact a table's batches into one, except the latest, which may still be replayed."""
        self._open_to_write(table)
        changes_df = self.spark.table(self._stored_name(table))
        partition_col = table.partition.column
        (latest_batch_id,) = changes_df.agg(F.max(partition_col)).first()
        if latest_batch_id is not None:
            compacted_df = _merge_on_read_sql(
                changes_df.filter(col(partition_col) < latest_batch_id), table
            )
            compacted_df = _cast_to_table_schema(
                table, compacted_df.withColumn(partition_col, lit(latest_batch_id - 1))
            )
            self._rewrite(
                table,
                compacted_df.unionByName(
                    changes_df.filter(col(partition_col) == latest_batch_id)
                ),
            )

    def publish(self, layer: str, view: str, query: str) -> str:
        """Create or replace a view and return its name. If read-only, create it only if missing."""
        name = self.name_in(layer, view)
        create_clause = (
            "CREATE VIEW IF NOT EXISTS" if self.read_only else "CREATE OR REPLACE VIEW"
        )
        self.spark.sql(f"{create_clause} {name} AS {query}")
        return name

    def view(self, view: str, layer: str = SEMANTIC) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.name_in(layer, view))

    def _open_to_write(self, table: Table) -> str:
        name = self.open(table)
        if self.read_only or name in self._attached:
            raise ValueError(f"{name} is read-only")
        return name

    def _create_layer(self, layer: str) -> None:
        database = f"{self.prefix}{layer}"
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(location)}"
        )
        metadata = dict(self.spark.sql(f"DESCRIBE DATABASE {database}").collect())
        if unquote(metadata["Location"]) != location:
            raise ValueError(
                f"Database {database} lies in {metadata['Location']}, not in {location}; "
                "give this warehouse a prefix of its own"
            )

    def _read_calendar(self) -> Calendar | None:
        if not files.list_names(self.spark, self._folder(CALENDARS)):
            return None
        widest_calendar = (
            self.read(CALENDARS).orderBy("first_day", desc("last_day")).first()
        )
        return Calendar(*widest_calendar) if widest_calendar else None

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _stored_name(self, table: Table) -> str:
        return self.name_in(
            table.layer, table.name + ("" if table.fold is None else "_changes")
        )

    def _register(self, table: Table) -> None:
        name = self._stored_name(table)
        location = self._folder(table)
        files.ensure_folder(self.spark, location)
        partition_clause = (
            f"PARTITIONED BY ({table.partition.column})" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(_get_storage_types(table))}) "
            f"USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
        )
        if table.partition and files.list_names(self.spark, location):
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)
        if table.fold is not None:
            self.publish(table.layer, table.name, _merge_on_read_sql.sql(name, table))

    def _insert(
        self, table: Table, rows: DataFrame, how: str, partitions: str = "static"
    ) -> None:
        name = self._stored_name(table)
        if table.partition and table.partition.expression:
            # Rebalance to coalesce small partitions and split large ones across tasks.
            rows = rows.hint("rebalance", table.partition.column)
        _build_insert_sql(rows, name, how, partitions)
        self.spark.catalog.refreshTable(name)

    def _rewrite(self, table: Table, df: DataFrame) -> None:
        """Write a DataFrame derived from a table back to that table.

        The data is fully staged first, so a crash at any point loses no data: an interrupted
        overwrite is recovered the next time the table is opened.
        """
        name = self.name_in(table.layer, table.name)
        staging_dir, cleanup = files.make_temp_folder(
            self.spark, self._merge_folder(table), "merge"
        )
        df.write.mode("append").parquet(staging_dir)

        # Mark the table unopened until the merge is applied, so the next open recovers a failure.
        self._opened.remove(name)
        files.touch(self.spark, f"{staging_dir}/{PREPARED_MARKER}")
        self._apply_merge(table, staging_dir)
        self._opened.add(name)
        cleanup()

    def _merge_folder(self, table: Table) -> str:
        return f"{self.root}/merges/{table.name}"

    def _finish_merges(self, table: Table) -> None:
        for merge_name in files.list_names(self.spark, self._merge_folder(table)):
            staging_dir = f"{self._merge_folder(table)}/{merge_name}"
            file_names = files.list_names(self.spark, staging_dir)
            if PREPARED_MARKER in file_names and APPLIED_MARKER not in file_names:
                self._apply_merge(table, staging_dir)

    def _apply_merge(self, table: Table, staging_dir: str) -> None:
        types = _get_storage_types(table)
        partition_col = table.partition.column
        staged_df = self.spark.read.schema(
            to_ddl(types | {"superseded": "boolean"})
        ).parquet(staging_dir)
        current_df = staged_df.filter("superseded IS NULL").drop("superseded")
        if table.fold is not None:
            self._insert(table, current_df, "OVERWRITE")
        else:
            self._insert(table, current_df, "OVERWRITE", partitions="dynamic")
            counts_df = staged_df.groupBy(partition_col).agg(
                expr("count_if(superseded IS NULL)")
            )
            for partition_value, row_count in counts_df.collect():
                if row_count == 0:
                    self._empty_partition(table, partition_value)
        files.touch(self.spark, f"{staging_dir}/{APPLIED_MARKER}")

    def _empty_partition(self, table: Table, partition_value: int) -> None:
        nulls = ", ".join(["NULL"] * (len(_get_storage_types(table)) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name_in(table.layer, table.name)} "
            f"PARTITION ({table.partition.column} = {partition_value}) SELECT {nulls} WHERE false"
        )


@SqlOperator
def _build_insert_sql(rows: str, table: str, how: str, partitions: str) -> str:
    """Build an INSERT that, unlike ``insertInto``, sets options without changing session config.

    Hadoop commits all output under a write's attempt ID, which defaults to 0. A unique ID prevents
    a write from committing files left behind by a killed write.
    """
    return f"""
        INSERT {how} {table} WITH (
            'partitionOverwriteMode' = '{partitions}',
            'mapreduce.job.application.attempt.id' = '{uuid4().int % 2**31}'
        )
        TABLE {rows}
    """


@SqlOperator
def _merge_on_read_sql(changes: str, table: Table) -> str:
    """Build a query that aggregates a table's change records into one row per key."""
    latest_aggs = {
        name: f"max_by({name}, {table.partition.column})" for name in table.columns
    }
    aggs = latest_aggs | dict(table.fold) | {table.key: table.key}
    columns = (
        f"cast({aggs[name]} AS {dtype}) {name}" for name, dtype in table.types.items()
    )
    return f"SELECT {', '.join(columns)} FROM {changes} GROUP BY {table.key}"


def _merge_affected_partitions(
    table: Table, target_df: DataFrame, changes: DataFrame
) -> DataFrame | None:
    """Return the merged rows of all affected partitions, or None if there are no changes.

    Replaced rows are retained and flagged ``superseded`` to identify partitions that become empty.
    """
    partition_col = table.partition.column
    affected_df = changes.select(partition_col).union(
        target_df.join(changes, table.key, "semi").select(partition_col)
    )
    partitions = [value for (value,) in affected_df.distinct().collect()]
    if not partitions:
        return None
    return (
        target_df.filter(col(partition_col).isin(partitions))
        .join(
            changes.select(table.key, lit(True).alias("superseded")), table.key, "left"
        )
        .unionByName(changes, allowMissingColumns=True)
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_storage_types(table: Table) -> dict[str, str]:
    """Return a table's column types in storage order, with the partition column last."""
    types = dict(table.types)
    if table.partition:
        types[table.partition.column] = types.pop(table.partition.column, "int")
    return types


def _cast_to_table_schema(table: Table, rows: DataFrame) -> DataFrame:
    if table.partition and table.partition.expression:
        partition_expr = expr(table.partition.expression).cast("int")
        rows = rows.withColumn(table.partition.column, partition_expr)
    return rows.selectExpr(
        *(
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in _get_storage_types(table).items()
        )
    )
