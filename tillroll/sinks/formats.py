"""File formats configured for lossless write/read round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SPREADSHEET_ROWS = 1_048_576


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its writer and reader options."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def guarded(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a check that fails the write if a single-column CSV would contain a null.

        Such a row is a blank line in CSV and would be silently dropped.
        """
        if self.name != "csv" or len(rows.columns) > 1:
            return rows
        null_error = F.raise_error("a CSV file of one column cannot hold a null")
        return rows.select(F.coalesce(rows[0], null_error).alias(rows.columns[0]))


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Each file has a header and stays within the spreadsheet row limit. Nulls are written as empty fields and
# empty strings as ""; the reader only distinguishes them if nullValue is a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": MAX_SPREADSHEET_ROWS - 1,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}
