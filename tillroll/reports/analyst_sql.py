"""Run analyst-supplied SQL against the seven report tables and publish the results like the workbook.

Statements are written for the shop's PostgreSQL database and run on Spark. Most of that syntax is already
valid Spark SQL; ``dialect`` translates common differences and rejects constructs that would change the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from importlib.resources import files
from itertools import chain, count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.reports import dialect
from tillroll.reports.workbook import export_sheets, read_manifest
from tillroll.session import create_isolated_session
from tillroll.sinks.report import Report
from tillroll.sources.database import Database
from tillroll.sources.schemas import REPORT_SCHEMAS, TIME, resolve_source_name
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import new_scratch_path


class ShopSql:
    """Runs PostgreSQL-dialect queries against a shop in a Spark session isolated from the caller's.

    Tables and columns use their source names, so existing statements run unmodified.
    """

    def __init__(self, spark: SparkSession, source: Source):
        shop = open_shop(spark, source).checked(REPORT_SCHEMAS)
        self._session = create_isolated_session(spark, dialect.SETTINGS)
        for ddl in dialect.helper_function_ddl():
            self._session.sql(ddl)
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        for table, schema in REPORT_SCHEMAS.items():
            view = resolve_source_name(shop.names, table).rpartition(".")[2]
            columns = [
                resolve_source_name(shop.names, table, column)
                for column in schema.names
            ]
            # A global temp view is the only way to share a DataFrame with another session.
            global_view = f"{table}_{uuid.uuid4().hex}"
            shop.table(table).toDF(*columns).createGlobalTempView(global_view)
            self._session.table(f"{global_temp_db}.{global_view}").createTempView(view)
            spark.catalog.dropGlobalTempView(global_view)

    def query(self, statement: str) -> DataFrame:
        """Return a lazy DataFrame for a query. The statement is wrapped in parentheses so commands fail to parse.

        Duplicate column names are suffixed with ``_2``, ``_3`` and so on, because output files need unique names.
        """
        result = self._session.sql(f"({dialect.to_spark_sql(statement)})")
        dialect.validate_arithmetic(result)
        result = result.toDF(*_deduplicate_names(result.columns))
        timestamp_columns = [
            name for name, dtype in result.dtypes if dtype == "timestamp"
        ]
        return result.withColumns(
            {name: F.col(f"`{name}`").cast(TIME) for name in timestamp_columns}
        )


def read_statements(folder: str | None = None) -> dict[str, str]:
    """Read each ``<name>.sql`` file in a local folder into a dict keyed by name; defaults to packaged statements."""
    entries = (Path(folder) if folder else files(__package__) / "statements").iterdir()
    sql_files = sorted(
        (entry for entry in entries if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def sql_query(
    spark: SparkSession, source: Source, statement: str | None = None
) -> DataFrame:
    """Return the result of one statement, by default the packaged ``promise_margin_by_quarter`` query."""
    return ShopSql(spark, source).query(
        statement or read_statements()["promise_margin_by_quarter"]
    )


def sql_report(
    spark: SparkSession,
    source: Source | Database,
    output: str | None = None,
    statements: Mapping[str, str] | str | None = None,
) -> DataFrame:
    """Publish each named statement's result as a sheet under ``output/exports/statements``; return the manifest.

    ``statements`` maps names to SQL or is a folder of ``.sql`` files, and defaults to the packaged statements.
    If ``source`` is a ``Database``, the statements are pushed down to it unchanged, which is only suitable
    for small results; for large results, pass ``Shop.from_database``.
    """
    if not isinstance(statements, Mapping):
        statements = read_statements(statements)
    query = (
        partial(source.query, spark)
        if isinstance(source, Database)
        else ShopSql(spark, source).query
    )
    # Analyse all statements up front so an invalid one fails before any sheet is computed.
    results = {name: query(statement) for name, statement in statements.items()}
    report = Report(
        spark, f"{output or new_scratch_path(spark, 'sql_report')}/exports/statements"
    )
    export_sheets(
        report,
        {name: partial(results.get, name) for name in results},
        kept_when_empty=(),
    )
    return read_manifest(report)


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
