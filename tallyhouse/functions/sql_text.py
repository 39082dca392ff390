"""Operators written once in Spark SQL, to be run on DataFrames or stored as catalog views."""

from collections.abc import Callable
from functools import update_wrapper
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame


class SqlOperator:
    """Wraps a function that builds a SQL statement from relation names.

    Calling it with DataFrames in place of the names runs the statement on them. ``.sql`` returns
    the query for ``CREATE VIEW``: unlike a DataFrame's temp view, a SQL-defined view persists
    across sessions and resolves its tables' current files on every query.
    """

    def __init__(self, sql: Callable[..., str]) -> None:
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, first_df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = first_df.sparkSession
        temp_views = []

        def register_if_dataframe(argument: Any) -> Any:
            if not isinstance(argument, DataFrame):
                return argument
            temp_views.append(f"input_{uuid4().hex}")
            # Dropping a view uncaches its plan, so add a no-op filter to protect the caller's cache.
            argument.filter("true").createTempView(temp_views[-1])
            return temp_views[-1]

        try:
            sql_args = [
                register_if_dataframe(argument) for argument in (first_df, *args)
            ]
            sql_kwargs = {
                name: register_if_dataframe(value) for name, value in kwargs.items()
            }
            return spark.sql(self.sql(*sql_args, **sql_kwargs))
        finally:
            for view in temp_views:
                spark.catalog.dropTempView(view)
