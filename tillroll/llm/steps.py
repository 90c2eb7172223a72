"""Query plan helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import changed_settings
from tillroll.workspace import materialize_and_clean_up

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: each batch sent to Python has several off-heap copies, in buffers that grow by doubling.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate data from disk.

    The result is written to the shared directory. Spark removes each step's shuffle files as soon as the step is
    materialized, and sends rows to Python in batches of a few megabytes regardless of text length.
    """

    @wraps(build)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with changed_settings(
            df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
        ):
            return materialize_and_clean_up(lambda: build(df, *args, **kwargs))

    return wrapper


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so the optimizer cannot inline it into later filters and lambdas."""
    return F.explode(F.array(expr))


def id_sort_key(id_col: str, *tiebreakers: str) -> Column:
    """Return a sort key that orders documents by id, nulls last, and then by ``tiebreakers``."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("doc_id"), *tiebreakers
    )


def pack_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its ``key`` to avoid collisions with internal column names."""
    return docs.select(F.struct("*").alias("row"), evaluate_once(key).alias("key"))


def get_first_row_per_group(keyed_df: DataFrame, group_col: Column | str) -> DataFrame:
    """Return the lowest-id document per group of ``pack_rows_with_key`` rows. Each task shuffles one row per group."""
    return (
        keyed_df.groupBy(group_col)
        .agg(F.min_by("row", id_sort_key("row.doc_id", "key")).alias("row"))
        .select("row.*")
    )
