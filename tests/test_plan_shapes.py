"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from chronomart.gold import queries as gold
from chronomart.identity import queries as identity
from chronomart.learning import queries as learning
from chronomart.marts import queries as marts
from chronomart.model import ORDER
from chronomart.operators.pit import explode_spans_to_days
from chronomart.quality import queries as quality
from chronomart.vault import queries as vault
from chronomart.vault.views import ReplayedVault


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        gold.dim_customer,
        gold.rpt_revenue_by_tier_and_category,
        marts.fact_orders_at_order_time,
        marts.rpt_revenue_as_of,
        marts.daily_order_backlog,
        marts.tier_migration,
        marts.price_changes_while_pending,
        marts.revenue_restatement,
        quality.reconcile_feed_with_extracts,
        identity.match_similar_customers,
    ],
)
def test_calendar_and_time_range_queries_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_executed_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query", [marts.top_products_by_tier, learning.recommend_products]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(query(spark, odd_dir))
    )


def test_global_ranking_avoids_single_partition_stage(spark, odd_dir):
    assert "SinglePartition" not in get_executed_plan(
        marts.customer_value(spark, odd_dir)
    )


def test_hub_scan_is_pruned_to_key_and_timestamp_columns(spark, odd_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(ReplayedVault.read(spark, odd_dir, ORDER).hub(ORDER)),
    )
    assert [re.findall("[a-z_]+(?=#)", columns) for columns in scans] == [
        ["order_id", "created_at", "extracted_at"]
    ]


def test_spans_are_exploded_to_days_after_last_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        explode_spans_to_days(
            ReplayedVault.read(spark, odd_dir, ORDER).pit_spans(ORDER)
        )
    )
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_pit_spans_use_one_materialised_history_per_entity(spark, odd_dir):
    plan = get_executed_plan(vault.pit_spans(spark, odd_dir))
    assert "src_" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "query", [marts.rpt_revenue_as_of, marts.rpt_revenue_as_published]
)
def test_revenue_history_is_aggregated_before_exploding_by_load(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert plan.count("FileScan") <= 5
    assert plan.count("Generate explode") == 1
    assert plan.index("Generate explode") < plan.index("Aggregate")
