"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.workspace import observed_steps

# Disable automatic broadcast joins and lower AQE size thresholds so Spark plans small test data as it would large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_executed_plan_nodes(frame: DataFrame) -> list[str]:
    """Execute ``frame`` and return a description of each node in its final plan. Reused nodes appear once."""
    frame.collect()
    return [node.simpleString(200) for node in _iter_plan_nodes(frame)]


def shuffled_rows(frame: DataFrame, by: str) -> int:
    """Count the rows written by shuffles whose partitioning key mentions ``by``. Collect ``frame`` first."""
    shuffles = [
        node
        for node in _iter_plan_nodes(frame)
        if node.nodeName() == "Exchange" and by in node.simpleString(200)
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def get_max_task_share(rows: DataFrame) -> float:
    """Return the largest fraction of ``rows`` produced by a single task."""
    sizes = [
        size
        for _, size in rows.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def capture_physical_plans(build_df: Callable[[], DataFrame]) -> list[str]:
    """Return the physical plan of each step that ``build_df`` materializes, followed by the plan of its result."""
    plans = []

    def record_plan(rows: DataFrame) -> None:
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    with observed_steps(record_plan):
        record_plan(build_df())
    return plans


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows read from files across all Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _iter_plan_nodes(frame: DataFrame) -> Iterator[Any]:
    stack = [frame._jdf.queryExecution().executedPlan()]
    seen = set()
    while stack:
        node = stack.pop()
        if node.id() in seen:
            continue
        seen.add(node.id())
        yield node
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type.startswith("Reused"):
            stack.append(node.child())
        for nodes in (node.children(), node.subqueries()):
            stack += [nodes.apply(index) for index in range(nodes.size())]
