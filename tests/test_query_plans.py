"""Check that the physical plans of the analyses, including materialized intermediates, scale to large tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.parallel import run_in_parallel
from tests.support.plans import LARGE_DATA_CONF, get_executed_plan_nodes, shuffled_rows
from tests.support.shops import write_shop_tables
from tillroll import open_shop
from tillroll.jobs import discover_batch_jobs
from tillroll.maintenance.bucketing import bucket_tables
from tillroll.plans.sales import monthly_sales
from tillroll.plans.samples import orders_sample, stratified_orders_sample
from tillroll.plans.shipping import freight_vs_payment, shipping_cost_range
from tillroll.session import create_isolated_session
from tillroll.workspace import observed_steps

ANALYSES = {
    name: job
    for name, job in discover_batch_jobs().items()
    if job.__module__.startswith("tillroll.plans.")
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def large(spark):
    return create_isolated_session(spark, LARGE_DATA_CONF)


@pytest.fixture(scope="module")
def steps_of(request, large, awkward_shop):
    def collect_plans(name):
        intermediate_plans = []
        with observed_steps(
            lambda df: intermediate_plans.append(get_executed_plan_nodes(df))
        ):
            result_df = ANALYSES[name](large, awkward_shop)
        return [*intermediate_plans, get_executed_plan_nodes(result_df)]

    yield from run_in_parallel(request, collect_plans)


@pytest.mark.parametrize("name", ANALYSES)
def test_plans_avoid_cross_joins_row_udfs_and_duplicate_column_scans(steps_of, name):
    for plan_nodes in steps_of(name=name):
        assert not [node for node in plan_nodes if node.startswith(SLOW_OPERATORS)]
        scans = [
            re.search(r"(shop_\w+)\.parquet.*ReadSchema: (.*)", node)
            for node in plan_nodes
        ]
        reads = Counter(
            (scan[1], column)
            for scan in scans
            if scan
            for column in re.findall(r"(\w+):", scan[2])
        )
        assert max(reads.values(), default=1) == 1, reads


def test_scan_uses_predicate_pushdown_and_column_pruning(large, awkward_shop):
    plan_nodes = get_executed_plan_nodes(shipping_cost_range(large, awkward_shop))
    [orders_scan] = [node for node in plan_nodes if "shop_orders.parquet" in node]
    pushed_filters, _, read_schema = orders_scan.partition("PushedFilters")[
        2
    ].partition("ReadSchema")
    assert "(status,delivered)" in pushed_filters
    assert (
        "GreaterThanOrEqual(purchased_at" in pushed_filters
        and "LessThan(purchased_at" in pushed_filters
    )
    assert "customer_id" not in read_schema and "promised_at" not in read_schema


def test_bucketed_tables_join_on_bucket_key_without_shuffle(large, awkward_shop):
    bucketed = bucket_tables(
        large, open_shop(large, awkward_shop), "bucketed_shop", buckets=4
    )

    def count_shuffles(df):
        return sum(
            node.startswith("Exchange") and "order_id" in node
            for node in get_executed_plan_nodes(df)
        )

    for analysis in (monthly_sales, freight_vs_payment):
        assert_same_rows(
            analysis(large, bucketed), rows_of(analysis(large, awkward_shop))
        )
        assert (
            count_shuffles(analysis(large, bucketed)),
            count_shuffles(analysis(large, awkward_shop)),
        ) == (0, 3)


def test_orders_sample_shuffles_only_rows_for_sampled_orders(spark, tmp_path):
    ids = range(20_000)
    tables = dict(
        orders=[(n, n, "sent") for n in ids],
        payments=[(n, "card", str(n)) for n in ids],
    )
    shop = write_shop_tables(
        tmp_path, customers=[(n, "x", "AA") for n in ids], **tables
    )
    sample_df = orders_sample(
        create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
        shop,
        n=10,
    )
    assert len(sample_df.collect()) == 10
    assert shuffled_rows(sample_df, by="_id") <= 30


def test_stratified_sample_salts_skewed_many_to_many_join(spark, tmp_path):
    indices = range(1_500)
    tables = dict(
        orders=[(1, 1, f"status {n}") for n in indices],
        payments=[(1, "card", str(n)) for n in indices],
    )
    sample_df = stratified_orders_sample(
        spark, write_shop_tables(tmp_path, customers=[(1, "x", "AA")], **tables)
    )
    assert any(
        node.startswith("Exchange") and "_lane" in node
        for node in get_executed_plan_nodes(sample_df)
    )
    assert [row.weight for row in sample_df.collect()] == [1_500**2 / 100] * 100
