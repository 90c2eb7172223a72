"""Skew-resistant joins for data where one key holds a large share of the rows.

None of them forces a broadcast. Spark broadcasts a side when its size is under the session's
threshold and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reshape import union_all
from tillroll.operators.weights import repeat_rows, tally
from tillroll.session import get_shuffle_parallelism
from tillroll.workspace import materialize

ROWS_PER_SALT_BUCKET = 1_000
_HOT_KEY_SAMPLE_HITS = 20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. An upstream aggregation or a
    downstream operation on the same key silently disables this. To prevent that, the join matches on
    ``greatest(key, key)`` and outputs ``least(key, key)``: the values are unchanged, but the planner
    sees a partitioning that no other operator shares.

    Only an inner join can split its right side, so other join types should have one row per key there.
    With ``null_safe``, null keys match each other, as they do in ``groupBy``.
    """
    aliases = {key: f"_right_{key}" for key in _to_column_list(on)}
    conditions = []
    for key, alias in aliases.items():
        left_key = F.greatest(key, key)
        right_key = F.greatest(alias, alias)
        conditions += (
            [left_key.eqNullSafe(right_key)]
            if null_safe
            else [left_key == right_key, F.isnotnull(key), F.isnotnull(alias)]
        )
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    return joined.withColumns({key: F.least(key, key) for key in aliases}).drop(
        *aliases.values()
    )


def attach(
    rows: DataFrame, summary: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary``.

    Without ``groups``, the summary is a single row that Spark evaluates once as a scalar subquery.
    """
    if groups:
        return salted_join(rows, summary, groups, null_safe=True)
    summary_subquery = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_subquery).select(
        *rows.columns, "_summary.*"
    )


def find_hot_keys(
    tables: Sequence[DataFrame],
    on: str | Sequence[str],
    lane_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Sample ``tables`` and materialize the keys with roughly ``lane_rows`` or more rows across all of them."""
    keys = _to_column_list(on)
    key_rows = union_all(df.select(*keys) for df in tables).dropna()
    sample_counts = tally(
        key_rows.sample(min(_HOT_KEY_SAMPLE_HITS / lane_rows, 1.0), seed=0),
        *keys,
        count="_rows",
    )
    return materialize(
        sample_counts.filter(
            F.col("_rows") >= min(_HOT_KEY_SAMPLE_HITS, lane_rows)
        ).select(*keys)
    )


def many_to_many_join(
    sides: Sequence[DataFrame],
    on: str | Sequence[str],
    lane_rows: int = ROWS_PER_SALT_BUCKET,
    probes: Sequence[DataFrame] = (),
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join of all ``sides``, spreading each hot key's output across tasks.

    AQE detects skew from a partition's input size, but a key with 100,000 rows on each side has a small
    input and a huge output. Hot keys, with roughly ``lane_rows`` or more rows, are therefore detected first
    and salted on both sides. Other keys use a plain join, which shuffles each side once, or not at all if
    it is bucketed. Detection uses a sample because it only selects the join strategy for a key: both
    strategies join all of its rows. If the sides are expensive to compute, pass their source tables as ``probes``.
    Joins of the same tables can reuse one ``find_hot_keys`` result by passing it as ``crowded``.
    """
    keys = _to_column_list(on)
    if crowded is None:
        crowded = find_hot_keys(probes or sides, keys, lane_rows)
    plain_join = partial(reduce, lambda left, right: left.join(right, keys))
    if crowded.isEmpty():
        return plain_join(sides)
    unskewed_result = plain_join(
        salted_join(side, crowded, keys, "left_anti") for side in sides
    )
    skewed_sides = (salted_join(side, crowded, keys, "left_semi") for side in sides)
    return unskewed_result.unionByName(
        reduce(
            partial(_two_sided_salted_join, keys=keys, lane_rows=lane_rows),
            skewed_sides,
        )
    )


def _two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], lane_rows: int
) -> DataFrame:
    """Salt each key's rows into buckets on both sides and join each pair of buckets as a unit of work.

    A row's salt depends only on its values, so a retried task assigns rows to the same buckets.
    """
    sides = {"left": left, "right": right}
    row_counts = {
        name: materialize(tally(df, *df.columns, count=f"_{name}_copies"))
        for name, df in sides.items()
    }
    left_salt_counts, right_salt_counts = (
        df.groupBy(*keys).agg(F.ceil(F.count("*") / lane_rows).alias(f"_{name}_lanes"))
        for name, df in row_counts.items()
    )
    salt_counts = materialize(left_salt_counts.join(right_salt_counts, keys))
    salted_keys = [*keys, "_left_lane", "_right_lane"]

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return (
            salted_join(row_counts[side], salt_counts, keys)
            .withColumn(
                f"_{side}_lane",
                F.pmod(F.xxhash64(*sides[side].columns), F.col(f"_{side}_lanes")),
            )
            .withColumn(
                f"_{other_side}_lane",
                F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_lanes") - 1)),
            )
            .drop("_left_lanes", "_right_lanes")
            .repartition(get_shuffle_parallelism(left.sparkSession), *salted_keys)
        )

    joined = salt_and_replicate("left", "right").join(
        salt_and_replicate("right", "left"), salted_keys
    )
    n_copies = (F.col("_left_copies") * F.col("_right_copies")).alias("_copies")
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    return repeat_rows(joined.select(*columns, n_copies), "_copies")


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
