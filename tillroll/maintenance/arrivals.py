"""Incremental reads from append-only tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Watermark = list[str | None]


def get_incremental_rows(
    rows: DataFrame, arrival_col: str, watermark: Watermark | None
) -> tuple[DataFrame, Watermark]:
    """Return the rows after ``watermark`` and the new watermark to save once they are processed.

    ``arrival_col`` must be non-null and increase in arrival order. This is verified with a checksum of that
    column only: if the rows up to the watermark no longer match it, all rows are returned. Delivery is
    therefore at-least-once, and the caller must tolerate reprocessing a row.
    """
    last_seen, saved_checksum = watermark or (None, None)
    is_processed = F.col(arrival_col) <= F.lit(last_seen).cast(
        rows.schema[arrival_col].dataType
    )
    arrival_hash = F.xxhash64(arrival_col).cast("decimal(20,0)")
    agg_exprs = (
        F.sum(F.when(is_processed, arrival_hash)),
        F.max(arrival_col),
        F.sum(arrival_hash),
    )
    actual_checksum, *new_watermark = rows.agg(
        *(expr.cast("string") for expr in agg_exprs)
    ).first()
    return (
        rows.filter(~is_processed)
        if saved_checksum and saved_checksum == actual_checksum
        else rows
    ), new_watermark
