"""A common interface to a shop's tables across storage backends."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.table import Table, Version
from tillroll.sources.database import Database
from tillroll.sources.schemas import (
    NameMapping,
    SchemaError,
    conform_to_schema,
    resolve_source_name,
)

_MISSING_TABLE_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


class Shop:
    """The shop's tables, loaded lazily and validated against their declared schemas.

    ``load`` returns the source table for a declared name. ``names`` maps declared names to source
    names: ``{"shop_orders": "orders", "shop_orders.status": "order_status"}``. ``describe``
    returns a fingerprint that changes whenever any of the given tables changes.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        names: NameMapping = None,
        describe: Callable[[Iterable[str]], str] | None = None,
    ):
        self.names = names
        self._load = load
        self._describe = describe
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, names: NameMapping = None
    ) -> Shop:
        """Create a shop from Parquet files or directories named ``<table>.parquet``."""

        def get_path(table: str) -> str:
            return f"{folder.rstrip('/')}/{resolve_source_name(names, table)}.parquet"

        return cls(
            load=lambda table: spark.read.parquet(get_path(table)),
            names=names,
            describe=lambda tables: _digest_files(spark, map(get_path, tables)),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Shop:
        """Create a shop from extracted or imported tables at ``folder/<table>``, pinning each version on first use."""

        @cache
        def get_version(table: str) -> Version:
            if (current := Table(spark, f"{folder}/{table}").current()) is None:
                raise SchemaError(f"{table} is missing")
            return current

        return cls(
            load=lambda table: Table(spark, f"{folder}/{table}").read(
                get_version(table)
            ),
            describe=lambda tables: " ".join(
                get_version(table).parts[-1] for table in tables
            ),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, names: NameMapping = None
    ) -> Shop:
        """Create a shop from a namespace in the session catalog."""
        return cls(
            lambda table: spark.table(
                f"{namespace}.{resolve_source_name(names, table)}"
            ),
            names,
        )

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: Database,
        names: NameMapping = None,
        slices: int = 4,
    ) -> Shop:
        """Create a shop from a relational database, reading each table in ``slices`` JDBC partitions."""
        return cls(
            lambda table: database.read_table(spark, table, slices, names), names
        )

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a shop with the given tables overridden, e.g. ``shop.replacing(shop_orders=cleaned_df)``."""
        return Shop(
            lambda table: tables[table] if table in tables else self.table(table)
        )

    def table(self, table: str) -> DataFrame:
        """Return a table by its declared name."""
        if table not in self._tables:
            try:
                source_df = self._load(table)
            except AnalysisException as error:
                if error.getCondition() in _MISSING_TABLE_ERRORS:
                    raise SchemaError(f"{table} is missing") from error
                raise
            self._tables[table] = conform_to_schema(source_df, table, self.names)
        return self._tables[table]

    def checked(self, tables: Iterable[str]) -> Shop:
        """Validate ``tables`` eagerly so that a job fails on schema errors before writing anything."""
        for table in tables:
            self.table(table)
        return self

    def snapshot(self, tables: Iterable[str]) -> str | None:
        """Return the current fingerprint of ``tables``, or None if the source does not support change detection."""
        return (
            f"{self._describe(tables)} as {sorted((self.names or {}).items())}"
            if self._describe
            else None
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("shop_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("shop_payments")

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("shop_sellers")

    @property
    def category_labels(self) -> DataFrame:
        return self.table("shop_category_labels")

    @property
    def order_changes(self) -> DataFrame:
        return self.table("shop_order_changes")

    @property
    def import_lines(self) -> DataFrame:
        return self.table("shop_import_lines")


Source = Shop | str | os.PathLike


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Resolve a job's ``source`` argument: open a Parquet directory, or return an existing ``Shop`` unchanged."""
    return (
        source
        if isinstance(source, Shop)
        else Shop.from_folder(spark, os.fspath(source))
    )


def _digest_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Compute a digest of file paths, sizes and modification times without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files} files, digest {digest}"
