"""Publish named datasets atomically as a report, in a layout that any tool can read.

Each report version has its own run directory with one folder per sheet. A pointer file names the current one::

    workbook/CURRENT.txt
    workbook/run-00000002/manifest.json
    workbook/run-00000002/monthly_sales/part-00000-....csv

Each sheet is written to a staging directory and moved into the run directory when complete. The pointer is
updated once all sheets are committed, so readers never see mixed versions or partial writes. Older run
directories remain readable until a retention job removes the paths listed by ``superseded``. Concurrent
writers to the same report are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.reshape import union_all
from tillroll.session import run_concurrently
from tillroll.sinks.files import Folder, Journal
from tillroll.sinks.formats import FORMATS, PARQUET, FileFormat
from tillroll.workspace import short_lived

log = logging.getLogger(__name__)

CURRENT = "CURRENT.txt"
MANIFEST = "manifest.json"

# Maximum sheet name length allowed by spreadsheet applications.
SHEET_NAME_LENGTH = 31

_SHEET_NAME = re.compile(r"[^\W_][\w .-]*")

Datasets = Mapping[str, Callable[[], DataFrame]]
Appendices = Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]]


@dataclass(frozen=True)
class Sheet:
    """The manifest entry for one dataset."""

    name: str
    n_rows: int
    written_in_run: int
    file_format: str
    schema: dict[str, Any]

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Report:
    """A versioned report stored in ``folder``. ``file_format`` is only used for writing."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.folder = Folder(spark, str(folder))
        self.file_format = file_format
        self._runs = Journal(spark, f"{self.folder.path}/_runs")

    def export(
        self,
        datasets: Datasets,
        *,
        drop_if_empty: Collection[str] = (),
        appendices: Appendices | None = None,
        snapshot: str | None = None,
        workers: int = 8,
    ) -> list[Sheet]:
        """Write the datasets, up to ``workers`` concurrently, and publish them as the current report version.

        ``appendices`` are additional datasets derived from the written sheets. ``snapshot`` identifies the input
        version: if the snapshot and sheets match the previous run, its directory and committed sheets are
        reused, so an interrupted export can resume. Without a snapshot, every dataset is rewritten.
        """
        appendices = appendices or {}
        names = sheet_names([*datasets, *appendices, MANIFEST])
        run_id, run_dir = self._begin(
            snapshot
            and [snapshot, self.file_format.name, list(names), sorted(drop_if_empty)]
        )
        write_sheet = partial(self._finish, run_id, run_dir)
        jobs = [
            partial(write_sheet, names[name], datasets[name], name in drop_if_empty)
            for name in datasets
        ]
        sheets = [
            sheet
            for sheet in run_concurrently(self.spark, jobs, workers)
            if run_dir.holds(sheet.name)
        ]
        sheet_dfs = {
            sheet.name: self._load(run_dir / sheet.name, sheet)
            for sheet in sheets
            if appendices
        }
        appendix_sheets = [
            write_sheet(names[name], partial(build, sheet_dfs), False)
            for name, build in appendices.items()
        ]

        manifest = {
            "sheets": list(map(asdict, sheets)),
            "appendices": list(map(asdict, appendix_sheets)),
        }
        if not run_dir.holds(MANIFEST):
            run_dir.publish_text(MANIFEST, json.dumps(manifest, indent=1))
        self.folder.update_text(CURRENT, f"{run_dir.name}\n")
        log.info(
            "Published %s: %d sheets, %d rows",
            run_dir.path,
            len(sheets),
            sum(sheet.n_rows for sheet in sheets),
        )
        return sheets

    def current(self) -> Folder:
        """Return the run directory of the currently published report."""
        if not self.folder.holds(CURRENT):
            raise FileNotFoundError(
                f"no report has been published in {self.folder.path}"
            )
        return self.folder / self.folder.read_text(CURRENT).strip()

    def manifest(self) -> list[Sheet]:
        """Return the manifest entries of the published sheets, in order."""
        return _read_manifest_section(self.current(), "sheets")

    def read(self, in_order: bool = True) -> dict[str, DataFrame]:
        """Return the published sheets as DataFrames, keyed by sheet name.

        ``in_order`` restores the write order, which requires a sort because Spark reads larger files first.
        """
        sheet_dfs = self._read_all("sheets")
        return (
            {name: df.orderBy(*write_order_keys()) for name, df in sheet_dfs.items()}
            if in_order
            else sheet_dfs
        )

    def appendix(self, name: str) -> DataFrame:
        return self._read_all("appendices")[name]

    def superseded(self) -> list[str]:
        """List run directories older than the current one and staging directories older than the latest run."""
        current_run = self.current().name
        staging_root = self.folder / "_drafts"
        last_run = _run_name(self._runs.last_number())
        stale_dirs = [
            self.folder / name
            for name in self.folder.names()
            if _run_name(0) < name < current_run
        ]
        return [
            folder.path
            for folder in stale_dirs
            + [staging_root / name for name in staging_root.names() if name < last_run]
        ]

    def _begin(self, fingerprint: list | None) -> tuple[int, Folder]:
        run_id = self._runs.last_number() + 1
        record = {"content": fingerprint, "tree": _run_name(run_id)}
        if (
            fingerprint
            and run_id > 1
            and (prev_record := self._runs.read(run_id - 1)).get("content")
            == fingerprint
        ):
            record = prev_record
        self._runs.add(record, run_id)
        return run_id, self.folder / record["tree"]

    @short_lived()
    def _finish(
        self,
        run_id: int,
        run_dir: Folder,
        name: str,
        build: Callable[[], DataFrame],
        drop_if_empty: bool,
    ) -> Sheet:
        commits_dir = run_dir / "_finished"
        if commits_dir.holds(f"{name}.json"):
            return Sheet(**json.loads(commits_dir.read_text(f"{name}.json")))
        staging_dir = self.folder / "_drafts" / _run_name(run_id) / name
        # Count rows during the write. Spark does not double-count retried tasks.
        observation = Observation()
        df = self.file_format.guarded(build()).observe(
            observation, F.count("*").alias("n_rows")
        )
        df.write.save(
            staging_dir.path, self.file_format.name, **self.file_format.write_options
        )
        sheet = Sheet(
            name,
            observation.get["n_rows"],
            run_id,
            self.file_format.name,
            df.schema.jsonValue(),
        )
        should_publish = (
            not drop_if_empty or not self._load(staging_dir, sheet).isEmpty()
        )
        if run_dir.holds(name):
            # A previous run was interrupted while moving this sheet; renames are not atomic on object stores.
            (run_dir / name).move_to(f"{staging_dir.path}+interrupted")
        if should_publish:
            staging_dir.move_to(f"{run_dir.path}/{name}")
        else:
            staging_dir.discard()
        commits_dir.publish_text(f"{name}.json", json.dumps(asdict(sheet)))
        return sheet

    def _read_all(self, section: str) -> dict[str, DataFrame]:
        run_dir = self.current()
        return {
            sheet.name: self._load(run_dir / sheet.name, sheet)
            for sheet in _read_manifest_section(run_dir, section)
        }

    def _load(self, folder: Folder, sheet: Sheet) -> DataFrame:
        file_format = FORMATS[sheet.file_format]
        return self.spark.read.load(
            folder.path, file_format.name, sheet.columns(), **file_format.read_options
        )


def write_order_keys() -> list[Column]:
    """Return sort keys that restore the original row order when reading the output of a single Spark write."""
    partition_id, file_index = (
        F.regexp_extract("_metadata.file_name", r"part-(\d+)-.*-c(\d+)\.", group)
        for group in (1, 2)
    )
    return [
        partition_id.cast("int"),
        file_index.cast("int"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    ]


def sheet_names(names: Iterable[str]) -> dict[str, str]:
    """Map each dataset name to a sheet name truncated to ``SHEET_NAME_LENGTH``.

    Raises ``ValueError`` if names are unsafe as folder names or collide (case-insensitively) after truncation.
    """
    names = list(names)
    if invalid_names := [name for name in names if not _SHEET_NAME.fullmatch(name)]:
        raise ValueError(
            f"names must start with a letter or digit and go on with those, spaces or _.-: {invalid_names}"
        )
    truncated_names = {name: name[:SHEET_NAME_LENGTH] for name in names}
    if len({sheet.casefold() for sheet in truncated_names.values()}) < len(names):
        raise ValueError(
            f"names must differ in their first {SHEET_NAME_LENGTH} characters, case aside: {names}"
        )
    return truncated_names


def count_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name``, ``sheet_name`` and ``n_rows`` of each dataset without writing it."""
    return union_all(
        datasets[name].agg(
            F.lit(name).alias("name"),
            F.lit(sheet).alias("sheet_name"),
            F.count("*").alias("n_rows"),
        )
        for name, sheet in sheet_names(datasets).items()
    )


def _run_name(run_id: int) -> str:
    return f"run-{run_id:08d}"


def _read_manifest_section(run_dir: Folder, section: str) -> list[Sheet]:
    return [
        Sheet(**entry) for entry in json.loads(run_dir.read_text(MANIFEST))[section]
    ]
