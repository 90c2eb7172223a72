from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import get_executed_plan_nodes
from tillroll.sinks.files import Journal
from tillroll.sinks.formats import CSV
from tillroll.sinks.table import Table
from tillroll.workspace import (
    materialize_and_clean_up,
    materialize,
    get_shared_folder,
    short_lived,
)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "month string, n long")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(frame(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("n", F.raise_error("stopped").cast("long"))
        )
    table.stage(frame(spark, ("never published", 0)))
    assert rows_of(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, tmp_path):
    table = Table(spark, tmp_path)
    snapshot_df = table.read(table.replace(frame(spark, ("a", 1))))
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    append_version = table.append(frame(spark, ("b", 5)))
    assert rows_of(snapshot_df) == [("a", 1)] and rows_of(
        table.read_newest_write(append_version)
    ) == [("b", 5)]
    assert_same_rows(table.read(), [("a", 2), ("b", 5)])


def test_concurrent_write_conflict_fails_second_commit(spark, tmp_path):
    table = Table(spark, tmp_path)
    staged_version = table.stage(frame(spark, ("slow", 1)))
    table.replace(frame(spark, ("fast", 1)))
    with pytest.raises(FileExistsError):
        table.publish(staged_version)


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(frame(spark, ("a", 1)))
    with pytest.raises(ValueError, match="schema"):
        table.append(spark.range(1))


def test_partitions_are_overwritten_selectively_and_pruned_on_read(spark, tmp_path):
    table = Table(spark, tmp_path, split_by="month")
    table.replace(frame(spark, ("01", 1), ("a/b=c", 2), ("03", 3), (None, 4)))
    table.replace_splits(frame(spark, (None, 40)), ["a/b=c", None])
    assert_same_rows(table.read(), [("01", 1), ("03", 3), (None, 40)])
    assert any(
        "PartitionFilters: [isnotnull(month" in node
        for node in get_executed_plan_nodes(table.read().filter("month = '01'"))
    )
    assert [Path(folder).name for folder in table.superseded()] == [
        "month=__HIVE_DEFAULT_PARTITION__",
        "month=a%2Fb%3Dc",
    ]


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = Table(spark, tmp_path, keys=["month"])
    for step, key in enumerate(["a", None, "a", "b", None]):
        version = table.append(
            frame(spark, (key, step if step < 4 else None)), max_parts=3
        )
        assert len(version.parts) <= 3
    assert_same_rows(Table(spark, tmp_path).read(), [("a", 2), ("b", 3), (None, None)])
    assert_same_rows(
        table.read(matching=frame(spark, (None, 0), ("b", 0))), [("b", 3), (None, None)]
    )


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_compaction_limits_part_count_without_rewriting_largest_part(
    spark, tmp_path, keys
):
    table = Table(spark, tmp_path, keys=keys)
    [base_part] = table.replace(spark.range(50_000)).parts
    for step in range(1, 6):
        version = table.append(
            spark.range(-step, 1 - step, numPartitions=1), max_parts=3, step=step
        )
        assert version.parts[0] == base_part and len(version.parts) <= 3
    assert rows_of(table.read_newest_write(version)) == [(-5,)]
    assert (
        table.version(version.number - 1).note == {"step": 4}
        and table.read().count() == 50_005
    )


def test_journal_finds_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.last_number() == 0
    assert [journal.add({"step": step}) for step in range(18)] == list(range(1, 19))
    assert journal.read(journal.last_number()) == {"step": 17}


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV edge cases.
    values = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "a\rb",
        "#x",
        "\t",
        "\x00",
        "\ufeffx",
        "null",
        "é" * 50_000,
    ]
    table = Table(spark, tmp_path, file_format=CSV)
    rows = [(value, value) for value in values]
    assert_same_rows(
        table.read(
            table.replace(spark.createDataFrame(rows, "a string, b string").coalesce(1))
        ),
        rows,
    )


def test_single_column_csv_rejects_null_row(spark, tmp_path):
    with pytest.raises(Exception, match="cannot hold a null"):
        Table(spark, tmp_path, file_format=CSV).replace(
            frame(spark, ("a", 1), ("b", None)).select("n")
        )


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_intermediate_results_are_marked_for_removal_at_exit(spark):
    folder = spark._jvm.org.apache.hadoop.fs.Path(
        materialize(spark.range(3)).inputFiles()[0]
    ).getParent()
    assert folder.getFileSystem(spark._jsc.hadoopConfiguration()).cancelDeleteOnExit(
        folder
    )


def test_cleanup_removes_only_intermediate_results_created_in_scope(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3))
    with short_lived():
        scoped_df = materialize(outer_df)
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)

    intermediates = []
    result_df = materialize_and_clean_up(
        lambda: intermediates.append(materialize(outer_df)) or intermediates[0]
    )
    assert (
        exists_on_disk(outer_df)
        and exists_on_disk(result_df)
        and not exists_on_disk(intermediates[0])
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master, conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
