"""Deterministic random sampling that depends only on the input rows and the seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import attach
from tillroll.operators.ranking import top_k_per_group

_RANDOM_BITS = 52


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int = 0,
    copies: str | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, keeping smaller strata in full.

    Sampling is uniform, and duplicates count as separate rows. ``copies`` optionally names a column of
    row frequencies. ``weight`` is the stratum size divided by its number of sampled rows. Sort keys are
    derived from hashes of the values, so input order, partitioning and task retries do not change the sample.
    """
    columns = [name for name in rows.columns if name != copies]
    row_counts = rows.groupBy(*columns).agg(
        (F.sum(copies) if copies else F.count("*")).alias("_copies")
    )
    return stratified_sample_from_counts(
        row_counts, "_copies", strata, sample_size, seed
    )


def stratified_sample_from_counts(
    row_counts: DataFrame,
    copies: str,
    strata: Sequence[str],
    sample_size: int,
    seed: int = 0,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Sample like ``stratified_sample`` from distinct rows whose frequencies are in ``copies``.

    ``totals`` is an optional, cheaper DataFrame with the same sum of ``copies`` per stratum.
    """
    n_rows = F.sum(copies)
    totals = row_counts if totals is None else totals
    weights = totals.groupBy(*strata).agg(
        (n_rows / F.least(n_rows, F.lit(sample_size))).alias("weight")
    )
    columns = [name for name in row_counts.columns if name != copies]
    row_counts = row_counts.withColumnRenamed(copies, "_copies")
    # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
    row_hash = F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))

    def sample_spacing(rank: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("_identity", rank), 64 - _RANDOM_BITS)
        return -F.log((bits + 0.5) / 2**_RANDOM_BITS) / (F.col("_copies") - rank + 1)

    # For n exponential sort keys, the spacing before the k-th smallest is exponential with rate n - k + 1.
    # For a heavily duplicated row, this generates only the few smallest keys that could be selected.
    candidates = (
        row_counts.withColumn("_identity", row_hash)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
        .withColumn(
            "_lot",
            F.aggregate(
                F.sequence(F.lit(1), "_copy"),
                F.lit(0.0),
                lambda acc, k: acc + sample_spacing(k),
            ),
        )
    )
    sampled = top_k_per_group(
        candidates, strata, ["_lot", *columns], sample_size, "_place"
    ).select(*columns)
    return attach(sampled, weights, strata)
