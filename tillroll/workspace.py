"""Scratch folders on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.sinks.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_FILE = 250_000

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_block", default=None
)
_observer: ContextVar[Callable[[DataFrame], object]] = ContextVar(
    "observer", default=lambda df: None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate results.

    If none is configured, local sessions fall back to a temporary directory and other sessions raise an error.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, used by jobs when no output folder is given."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillroll/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The files are deleted when the application or an enclosing ``short_lived`` block exits.
    For narrow rows, pass a known upper bound on the row count as ``at_most`` to avoid writing many small files.
    """
    if at_most is not None:
        rows = rows.coalesce(at_most // ROWS_PER_FILE + 1)
    _observer.get()(rows)
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "intermediate"))
    try:
        rows.write.parquet(folder.path)
    finally:
        if (scoped_folders := _scoped_folders.get()) is None:
            folder.discard_on_exit()
        else:
            scoped_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the files that ``materialize`` writes within this block or decorated function on exit.

    This keeps long-running applications from accumulating intermediate files. Write final results before exiting.
    """
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it materialized."""
    outer_context = copy_context()
    with short_lived():
        return outer_context.run(materialize, build())


def memoize_step(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``build`` across concurrent jobs: the first caller runs it and the others wait for its result.

    Anything it materializes belongs to the scope enclosing this call, so it outlives the first calling job.
    """
    outer_context = copy_context()
    lock = Lock()
    cached_build = cache(build)

    def get_or_build() -> DataFrame:
        with lock:
            return outer_context.run(cached_build)

    return get_or_build


@contextmanager
def observed_steps(observe: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``observe`` on each DataFrame just before it is materialized within this block.

    A query plan starts at the last materialized step; ``observed_steps(lambda df: df.explain())`` shows the rest.
    """
    token = _observer.set(observe)
    try:
        yield
    finally:
        _observer.reset(token)
