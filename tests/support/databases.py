"""Embedded test databases using in-memory Derby, which ships with Spark and runs in the test JVM."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from tillroll.sources.database import Database


def create_embedded_database(
    spark: SparkSession, tables: dict[str, list[tuple]]
) -> Database:
    """Create and populate a database. ``tables`` maps each definition (the DDL after ``CREATE TABLE``) to its rows."""
    database = Database(f"jdbc:derby:memory:test_{uuid.uuid4().hex}", user="shop")
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        f"{database.url};create=true;user={database.user}"
    )
    statement = connection.createStatement()
    for definition, rows in tables.items():
        statement.execute(f"CREATE TABLE {definition}")
        for row in rows:
            statement.execute(
                f"INSERT INTO {definition.split()[0]} VALUES ({', '.join(map(_to_sql_literal, row))})"
            )
    connection.close()
    return database


def _to_sql_literal(value: object) -> str:
    if isinstance(value, (str, datetime)):
        return "'" + str(value).replace("'", "''") + "'"
    return "NULL" if value is None else str(value)
