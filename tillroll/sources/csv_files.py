"""Stage CSV files as numbered lines for the import jobs."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.sinks.table import Table
from tillroll.workspace import materialize, short_lived

# A file name is the table name plus an optional number or date: shop_orders_2025-01-31.csv.
_TABLE_SUFFIX_PATTERN = r"([_-][0-9].*|\..*)"

_CSV_GLOB = "*.{csv,csv.gz,csv.bz2}"
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_FILE_SPLIT_KEYS = ["file_name", "offset"]


@short_lived()
def stage_csv_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Append the lines of new files in ``inbox`` to ``output/shop_import_lines`` and return those lines.

    Files are identified by name and must contain one record per line. Large files are read in parallel:
    each input split numbers its own lines, and computing the global offsets needs only one row per split.
    Lines with invalid UTF-8 get a null ``line_text``.
    """
    staging_table = Table(spark, f"{output}/shop_import_lines")
    current = staging_table.current()
    file_names = _new_files(
        spark,
        str(inbox),
        _staged_files(staging_table, Table(spark, f"{output}/staged_files")),
    )
    lines_df = spark.read.text(
        [_escape_glob(f"{inbox}/{name}") for name in file_names]
    ).select(
        _file_name(),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.try_validate_utf8("value").alias("line_text"),
    )
    lines_df = materialize(lines_df)

    n_staged = current.note["n_lines"] if current else 0
    arrival_window = Window.orderBy("arrived_at", *_FILE_SPLIT_KEYS)
    file_window = Window.partitionBy("file_name").orderBy("offset")
    split_offsets_df = (
        lines_df.groupBy(*_FILE_SPLIT_KEYS, "arrived_at")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            *_FILE_SPLIT_KEYS,
            (
                F.sum("n_lines").over(arrival_window) + n_staged - F.col("last_place")
            ).alias("id_shift"),
            (F.sum("n_lines").over(file_window) - F.col("last_place")).alias(
                "number_shift"
            ),
        )
    )
    numbered_df = salted_join(lines_df, split_offsets_df, _FILE_SPLIT_KEYS).select(
        (F.col("place") + F.col("id_shift")).alias("line_id"),
        "file_name",
        F.regexp_replace("file_name", _TABLE_SUFFIX_PATTERN, "").alias("table_name"),
        (F.col("place") + F.col("number_shift")).alias("line_no"),
        "line_text",
    )
    return staging_table.read_newest_write(
        staging_table.append(numbered_df, n_lines=n_staged + lines_df.count())
    )


def _staged_files(staging_table: Table, file_index: Table) -> DataFrame | None:
    """Incrementally update the file index from newly staged lines and return all staged file names."""
    if staging_table.current() is None:
        return None
    n_lines, n_indexed = (
        table.current().note["n_lines"] if table.current() else 0
        for table in (staging_table, file_index)
    )
    if n_indexed < n_lines or file_index.current() is None:
        headers_df = staging_table.read().filter(
            (F.col("line_id") > n_indexed) & (F.col("line_no") == 1)
        )
        file_index.append(headers_df.select("file_name"), n_lines=n_lines)
    return file_index.read()


def _new_files(
    spark: SparkSession, inbox: str, staged_df: DataFrame | None
) -> list[str]:
    try:
        files_df = spark.read.load(
            f"{_escape_glob(inbox)}/{_CSV_GLOB}", "binaryFile"
        ).select(_file_name())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [
        row.file_name
        for row in (
            files_df if staged_df is None else files_df.subtract(staged_df)
        ).collect()
    ]


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _file_name() -> Column:
    # Spark URI-encodes file names. Escape "+" so that url_decode does not turn it into a space.
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
