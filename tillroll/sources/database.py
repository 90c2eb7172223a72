"""Parallel, lossless JDBC reads from the shop's relational database."""

from __future__ import annotations

import dataclasses
import os
import re
from collections.abc import Mapping
from bisect import bisect_left
from functools import partial
from itertools import accumulate, pairwise
from string import ascii_letters, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StructField

from tillroll.sources.schemas import (
    TIME,
    NameMapping,
    resolve_source_fields,
    resolve_source_name,
)

# Defaults for the connection environment variables. DB_PASSWORD has no default.
CONNECTION_DEFAULTS = {
    "DB_HOST": "localhost",
    "DB_PORT": "5432",
    "DB_NAME": "postgres",
    "DB_USER": "postgres",
}

# Without a fetch size, the PostgreSQL driver buffers an entire partition in memory.
FETCH_SIZE = 10_000
# Row limit for a query read over a single connection, and therefore by a single task.
MAX_RESULT_ROWS = 1_000_000

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*")
_HASH_MODULUS = 32_749


@dataclasses.dataclass(frozen=True)
class Database:
    """A JDBC database. The password is passed as a connection property and kept out of the URL and repr."""

    url: str
    user: str | None = None
    password: str | None = dataclasses.field(default=None, repr=False)

    @classmethod
    def from_settings(cls, settings: Mapping[str, str] = os.environ) -> Database:
        """Use ``DB_URL`` if set; otherwise build a PostgreSQL URL from ``DB_HOST``, ``DB_PORT`` and ``DB_NAME``."""
        config = {**CONNECTION_DEFAULTS, **settings}
        url = config.get(
            "DB_URL"
        ) or "jdbc:postgresql://{DB_HOST}:{DB_PORT}/{DB_NAME}".format_map(config)
        return cls(url, config["DB_USER"], config.get("DB_PASSWORD"))

    def properties(self) -> dict[str, str]:
        """Return connection properties for Spark's JDBC reader and writer."""
        credentials = {"user": self.user, "password": self.password}
        return {
            "fetchsize": str(FETCH_SIZE),
            "preferTimestampNTZ": "true",
            **{name: value for name, value in credentials.items() if value is not None},
        }

    def query(
        self, spark: SparkSession, statement: str, max_rows: int = MAX_RESULT_ROWS
    ) -> DataFrame:
        """Push a query down to the database over one connection. Raise if the result exceeds ``max_rows``."""
        subquery = f"({statement.strip().rstrip(';')}\n) answer"
        read_jdbc = partial(spark.read.jdbc, self.url, properties=self.properties())
        if (
            n_rows := read_jdbc(
                f"(SELECT COUNT(*) AS n FROM {subquery}) counted"
            ).first()[0]
        ) > max_rows:
            raise ValueError(
                f"{n_rows} rows are too many for one connection; run the statement on Shop.from_database"
            )
        return read_jdbc(subquery)

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        slices: int = 4,
        names: NameMapping = None,
    ) -> DataFrame:
        """Read the source columns of a shop table over ``slices`` parallel connections.

        Rows are partitioned by a hash of all columns, which needs no sorting or row numbering and avoids skew
        from hot or null keys. Each partition scans the table in its own transaction, so read from a replica or
        a snapshot if there are concurrent writes. Timestamps are transferred as strings: JDBC timestamps are
        converted through the JVM time zone, which cannot represent times in a daylight saving gap.
        """
        if slices < 1:
            raise ValueError("slices must be at least 1")
        source_table = _validate_table_name(resolve_source_name(names, table))
        source_df = spark.read.jdbc(
            self.url, source_table, properties=self.properties()
        )
        fields = list(resolve_source_fields(source_df.schema, table, names).values())
        timestamp_cols = [field.name for field in fields if field.dataType == TIME]
        select_list = ", ".join(
            (
                f"CAST({_quote_identifier(field)} AS VARCHAR(40)) AS {_quote_identifier(field)}"
                if field.name in timestamp_cols
                else _quote_identifier(field)
            )
            for field in fields
        )
        subquery = f"(SELECT {select_list} FROM {source_table}) source"
        predicates = (
            self._equal_shares(spark, subquery, _row_hash(fields), slices)
            if slices > 1
            else None
        )
        df = spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=self.properties()
        )
        return df.withColumns(
            {name: df[f"`{name}`"].cast(TIME) for name in timestamp_cols}
        )

    def _equal_shares(
        self, spark: SparkSession, subquery: str, row_hash: str, slices: int
    ) -> list[str]:
        """Build balanced partition predicates such that every row matches exactly one.

        Boundaries come from a histogram of the row hash, which has at most ``_HASH_MODULUS`` buckets.
        """
        histogram_sql = f"(SELECT lot, COUNT(*) AS n FROM (SELECT {row_hash} AS lot FROM {subquery}) lots GROUP BY lot) counted"
        counts = sorted(
            spark.read.jdbc(
                self.url, histogram_sql, properties=self.properties()
            ).collect()
        )
        cumulative = list(accumulate(n_rows for _, n_rows in counts))
        bounds = {
            counts[bisect_left(cumulative, cumulative[-1] * i / slices)][0]
            for i in range(1, slices)
            if counts
        }
        return [
            f"{row_hash} BETWEEN {low + 1} AND {high}"
            for low, high in pairwise([-1, *sorted(bounds), _HASH_MODULUS])
        ]


def _row_hash(fields: list[StructField]) -> str:
    """Build a SQL expression for a non-negative, non-null row hash. No hash function is portable across databases,
    so this uses arithmetic on numeric values and on the last characters of strings and timestamps.
    """
    terms = []
    for field in fields:
        if isinstance(field.dataType, NumericType):
            int_expr = (
                _quote_identifier(field)
                if isinstance(field.dataType, IntegralType)
                else f"CAST({_quote_identifier(field)} AS BIGINT)"
            )
            terms.append(f"ABS(MOD({int_expr}, {_HASH_MODULUS}))")
        else:
            str_expr = f"CAST({_quote_identifier(field)} AS VARCHAR(32000))"
            last_chars = (
                f"CAST(SUBSTR('    ' || {str_expr}, LENGTH({str_expr}) + {i}, 1) AS VARCHAR(1))"
                for i in range(1, 5)
            )
            terms += [
                f"{{fn LOCATE({character}, '{digits + ascii_letters}')}}"
                for character in last_chars
            ]
    weighted_terms = (
        f"MOD(COALESCE({term}, 0) * {pow(1_021, n, _HASH_MODULUS)}, {_HASH_MODULUS})"
        for n, term in enumerate(terms, 2)
    )
    return f"MOD({' + '.join(weighted_terms)}, {_HASH_MODULUS})"


def _quote_identifier(column: StructField) -> str:
    return '"' + column.name.replace('"', '""') + '"'


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name
