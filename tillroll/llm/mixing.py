"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all capped per-document sampling rates that meet every source's token target, we choose those closest
in relative entropy to a uniform rate. They have the form ``base * exp(tilt * size)``, clipped at the cap, with
one tilt per source. A source is therefore upsampled or downsampled mainly through its long documents, which
shifts the most tokens for the smallest change in rates. The tilts minimise a convex dual; each Newton step gets
its gradient and curvature from one Spark aggregation over the document counts per source and size.

Rates are then stochastically rounded to integer copy counts. Documents are never shuffled: they only need a
broadcast lookup table with an entry per source and size class, and a limit on the number of sources is enforced.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.steps import evaluate_once, stored_result
from tillroll.llm.words import word_count
from tillroll.workspace import materialize

MAX_SOURCES = 20_000
NUM_SAMPLING_BUCKETS = 1024
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MixConfig:
    """Target mixture: a budget of ``volume`` times the corpus token count, split across sources by ``weights``.

    Unlisted sources get no tokens. No document is sampled more than ``max_copies`` times, and any resulting
    shortfall is redistributed to the other sources by weight. The key ``None`` covers documents with a null source.
    """

    weights: Mapping[str | None, float]
    volume: float = 1.0
    max_copies: int = 2

    def __post_init__(self) -> None:
        if (
            self.volume <= 0
            or self.max_copies < 1
            or any(weight < 0 for weight in self.weights.values())
        ):
            raise ValueError(
                "A mix needs a positive volume, at least one copy and no negative weight"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Return the target token count for each source, given the source ``sizes``."""
        weights = {
            source: Fraction(self.weights[source])
            for source in sizes
            if self.weights.get(source)
        }
        remaining_tokens = Fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            target = min(
                remaining_tokens * weights[source] / remaining_weight,
                self.max_copies * sizes[source],
            )
            targets[source] = float(target)
            remaining_tokens = remaining_tokens - target
            remaining_weight = remaining_weight - weights[source]
        return targets


def get_source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct source names sorted by code point, nulls last."""
    names = [
        row.source for row in _collect_source_rows(docs.select("source").distinct())
    ]
    return sorted(names, key=lambda name: (name is None, name))


def compute_mix_rates(
    docs: DataFrame, mix: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute each document's sampling rate and copy count.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and
    ``copies``.

    ``size`` is a document's token count and defaults to its word count. A null or empty text has size 0 and gets no
    copies. Each source approximately meets its target, and results are deterministic. A document's random draw
    depends only on its id and size, so duplicate rows are each counted and are rounded the same way, as are null
    ids of the same size. Other columns are ignored, and empty input returns no rows.
    """
    sized = materialize(docs.select("doc_id", "source", _size(size).alias("size")))
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    return _with_copy_counts(sized, _build_sampling_plan(sized, mix), mix).select(
        *columns
    )


def mix_documents(
    docs: DataFrame, mix: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row by its copy count from ``compute_mix_rates``, leaving all columns unchanged."""
    sized = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        evaluate_once(_size(size)).alias("size"),
    )
    with_copies = _with_copy_counts(
        sized, _build_sampling_plan(materialize(sized.drop("row")), mix), mix
    )
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _size(size: Column | None) -> Column:
    return word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))


def _collect_source_rows(rows: DataFrame) -> list:
    collected = rows.take(MAX_SOURCES + 1)
    if len(collected) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    return collected


@stored_result
def _build_sampling_plan(sized: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``tilt`` and sampling cutoff per size class (``winning``)."""
    counts = materialize(sized.groupBy("source", "size").count())
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    sources = _solve_tilts(counts, dict(_collect_source_rows(totals)), mix)
    bucket_stats = (
        _with_sampling_rate(sized.filter(F.col("size") > 0), sources, mix)
        .groupBy(
            "source",
            _size_class().alias("size_class"),
            _sampling_bucket().alias("ticket"),
        )
        .agg(
            F.sum("size").alias("tokens"),
            F.sum(F.col("size") * (F.col("rate") % 1)).alias("owed"),
        )
    )
    cutoffs = (
        bucket_stats.groupBy("source")
        .applyInArrow(
            _compute_sampling_cutoffs, "drawn string, size_class int, winning long"
        )
        .groupBy("drawn")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("size_class", "winning"))).alias(
                "winning"
            )
        )
    )
    return sources.join(cutoffs, F.equal_null("source", "drawn"), "left").drop("drawn")


def _solve_tilts(
    counts: DataFrame, sizes: dict[str | None, int], mix: MixConfig
) -> DataFrame:
    """Solve for every source's tilt with Newton's method, falling back to bisection if a step leaves the bracket."""
    totals = np.array(list(sizes.values()), np.int64)
    targets = np.array(list(mix.targets(sizes).values()), float)
    base_rate = min(mix.volume, mix.max_copies)
    # Non-empty documents have size >= 1, so these bracket the root: ``low`` undersamples and ``high`` hits the cap.
    low = np.minimum(
        np.log(np.maximum(targets / np.maximum(totals, 1) / base_rate, 1e-300)), 0.0
    )
    high = np.full(len(sizes), np.log(mix.max_copies / base_rate) + 1)
    tilts = np.select(
        [targets == 0, targets == mix.max_copies * totals], [low, high], 0.0
    )

    tokens = F.col("count") * F.col("size") * F.col("rate")
    moments = [
        F.sum(tokens),
        F.sum(
            F.when(F.col("rate") < mix.max_copies, tokens * F.col("size")).otherwise(
                0.0
            )
        ),
    ]
    for _ in range(_MAX_ITERATIONS):
        sources = _create_source_df(
            counts.sparkSession, list(sizes), totals, targets, tilts
        )
        sums = _with_sampling_rate(counts, sources, mix).groupBy("source").agg(*moments)
        moments_by_source = {row[0]: row[1:] for row in sums.collect()}
        expected_tokens, curvature = (
            np.array([moments_by_source[source] for source in sizes]).reshape(-1, 2).T
        )
        gradient = expected_tokens - targets
        unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(targets, 1)
        if not unconverged.any():
            return sources
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        newton = tilts - gradient / np.maximum(curvature, 1e-100)
        tilts = np.where(
            unconverged,
            np.where((low <= newton) & (newton < high), newton, (low + high) / 2),
            tilts,
        )
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_ITERATIONS} steps"
    )


def _create_source_df(
    spark: SparkSession,
    names: list[str | None],
    totals: np.ndarray,
    targets: np.ndarray,
    tilts: np.ndarray,
) -> DataFrame:
    # Nine significant digits are enough, and mask floating-point noise from Spark's nondeterministic summation order.
    rounded = np.array([float(f"{tilt:.8e}") for tilt in tilts])
    columns = {
        "source": pa.array(names, pa.string()),
        "source_size": totals,
        "target": targets,
        "tilt": rounded,
    }
    return spark.createDataFrame(pa.table(columns))


def _with_sampling_rate(
    rows: DataFrame, sources: DataFrame, mix: MixConfig
) -> DataFrame:
    rate = F.least(
        min(mix.volume, mix.max_copies) * F.exp(F.col("tilt") * F.col("size")),
        F.lit(float(mix.max_copies)),
    )
    joined = rows.join(
        F.broadcast(sources.withColumnRenamed("source", "listed")),
        F.equal_null("source", "listed"),
    )
    return joined.withColumn(
        "rate", F.when((F.col("size") > 0) & (F.col("target") > 0), rate).otherwise(0.0)
    )


def _with_copy_counts(sized: DataFrame, plan: DataFrame, mix: MixConfig) -> DataFrame:
    round_up = _sampling_bucket() < F.zeroifnull(
        F.try_element_at("winning", _size_class())
    )
    return _with_sampling_rate(sized, plan, mix).withColumn(
        "copies", F.floor("rate").cast("int") + round_up.cast("int")
    )


def _size_class() -> Column:
    return F.length(F.bin("size"))


def _sampling_bucket() -> Column:
    """Return the bucket that ranks a document for an extra copy, as in Pareto sampling (Rosén, 1997).

    The bucket falls in the lower half of the range with probability equal to the fractional part of the rate.
    An integer rate maps past the last bucket, so it is never rounded up.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 12) + 0.5) / float(
        1 << 52
    )
    fraction = F.col("rate") % 1
    reject_weight = uniform * (1 - fraction)
    accept_weight = fraction * (1 - uniform)
    return F.floor(
        NUM_SAMPLING_BUCKETS * (reject_weight / (reject_weight + accept_weight))
    )


def _compute_sampling_cutoffs(source: tuple, tickets: pa.Table) -> pa.Table:
    """For each size class of a source, choose the bucket cutoff that best matches its expected extra tokens.

    Each class's rounding error carries over to the next smaller class, so the source ends up within one small
    document of its target. The input for a source has at most 64 classes of ``NUM_SAMPLING_BUCKETS`` + 1 rows.
    """
    tickets = tickets.sort_by("ticket")
    classes, buckets, tokens, expected = (
        tickets[name].to_numpy() for name in ("size_class", "ticket", "tokens", "owed")
    )
    classes_desc = np.unique(classes)[::-1]
    cutoffs = []
    residual = 0.0
    for size_class in classes_desc:
        in_class = classes == size_class
        residual = round(residual + expected[in_class].sum(), 3)
        cumulative_tokens = np.cumsum(
            np.bincount(buckets[in_class] + 1, tokens[in_class])
        )[: NUM_SAMPLING_BUCKETS + 1]
        cutoffs.append(np.argmin(np.abs(cumulative_tokens - residual)))
        residual -= cumulative_tokens[cutoffs[-1]]
    return pa.table(
        {
            "drawn": pa.repeat(source[0], len(cutoffs)),
            "size_class": classes_desc,
            "winning": cutoffs,
        }
    )
