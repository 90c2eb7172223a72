"""Streaming source for tables delivered as Parquet files in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import declared_schema


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = 1_000,
    text_ids: bool = False,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the declared schema of ``table``.

    Files must be added atomically. ``files_per_batch`` limits the micro-batch size when there is a backlog.
    """
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(declared_schema(table, text_ids))
        .options(**options)
        .parquet(str(folder))
    )
