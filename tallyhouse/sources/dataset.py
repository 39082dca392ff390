"""Reader for a directory of Parquet tables: source data to load and existing warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    RAW_TYPES,
    Star,
    to_ddl,
)

TABLE_TYPES = {
    "sales_raw": RAW_TYPES,
    "sales_clean": RAW_TYPES,
    "sales_snapshots": {"snapshot_no": "int", **RAW_TYPES},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "stored_customers": DIM_CUSTOMER.types,
    "stored_products": DIM_PRODUCT.types,
    "stored_geography": DIM_GEOGRAPHY.types,
    "stored_facts": FACT_SALES.types,
}
STORED_STAR_TABLES = [
    "stored_customers",
    "stored_products",
    "stored_geography",
    "stored_facts",
]


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_TYPES[table])).parquet(
            self.path(table)
        )

    @property
    def raw(self) -> DataFrame:
        """A single extract of raw order lines, with all columns as strings."""
        return self.read("sales_raw")

    @property
    def snapshots(self) -> DataFrame:
        """Successive source snapshots, numbered in arrival order."""
        return self.read("sales_snapshots")

    @property
    def export_lines(self) -> DataFrame:
        """CSV exports, one row per physical line."""
        return self.read("export_lines")

    @property
    def customers(self) -> DataFrame:
        return self.read("stored_customers")

    @property
    def products(self) -> DataFrame:
        return self.read("stored_products")

    @property
    def geography(self) -> DataFrame:
        return self.read("stored_geography")

    @property
    def facts(self) -> DataFrame:
        return self.read("stored_facts")

    @property
    def star(self) -> Star:
        return Star(*map(self.read, STORED_STAR_TABLES))
