"""Typed scans of the store tables.

``scan_table`` reads one Parquet table and casts it to its declared schema.
The casts are projections, so Catalyst still prunes columns and pushes
filters into the Parquet scan; a cast to the type the file already has is
removed by the optimizer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import STORE_SCHEMAS, columns_of


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns in order, cast to the declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns_of(ddl)])


def check_schema(df: DataFrame, ddl: str, table: str = "table") -> None:
    """Raise SchemaMismatch when a declared column is missing or differs in type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for name, kind in columns_of(ddl):
        if name not in actual:
            raise SchemaMismatch(f"{table}: declared column {name!r} is missing")
        if actual[name] != kind:
            raise SchemaMismatch(
                f"{table}: column {name!r} is {actual[name]}, declared {kind}"
            )


def scan_table(spark: SparkSession, path: str, ddl: str, strict: bool = False,
               name: str = "table") -> DataFrame:
    """Read a Parquet table with its declared column names and types.

    With ``strict`` the file's own schema must already match the declaration.
    """
    raw = spark.read.parquet(path)
    if strict:
        check_schema(raw, ddl, name)
    return conform(raw, ddl)


class Store:
    """The store tables of one folder, each scanned lazily with its schema."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    def replacing(self, **tables: DataFrame) -> "Store":
        """The same store with some tables replaced, e.g. by a micro-batch of new rows."""
        other = Store(self.spark, self.store_dir)
        other.__dict__.update(tables)
        return other

    def with_items(self, items: DataFrame) -> "Store":
        return self.replacing(items=items)

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, table_path(self.store_dir, name), STORE_SCHEMAS[name],
                          name=name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("store_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @cached_property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @cached_property
    def sale_requests(self) -> DataFrame:
        return self.table("sale_requests")
