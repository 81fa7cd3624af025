"""Test the physical plan properties that the pipelines rely on to scale."""

import re

import pytest
from aislewise.operators.joins import filter_by_keys
from aislewise.plans import popularity
from aislewise.sources import collections as c
from aislewise.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        popularity.cold_start_recs,
    ],
)
def test_plan_has_no_cross_join(spark, odd_shop, plan):
    physical_plan = get_physical_plan(plan(spark, odd_shop))
    assert (
        "CartesianProduct" not in physical_plan
        and "NestedLoopJoin" not in physical_plan
    )


def test_count_uses_column_pruning_and_partial_aggregation(spark, odd_shop):
    physical_plan = get_physical_plan(popularity.top_hot_products(spark, odd_shop))
    assert "ReadSchema: struct<product_id:bigint>" in physical_plan
    assert "partial_count" in physical_plan and "TakeOrderedAndProject" in physical_plan


def test_time_window_filter_is_pushed_down(spark, odd_shop):
    physical_plan = get_physical_plan(popularity.trailing_hot_products(spark, odd_shop))
    assert "GreaterThanOrEqual(rated_at,1733097600)" in physical_plan


@pytest.mark.parametrize("plan", [popularity.top_products_per_month])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_shop, plan):
    limit_nodes = [
        line
        for line in get_physical_plan(plan(spark, odd_shop)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_nodes)


def test_key_filter_is_pushed_down_for_small_batch(spark, odd_shop):
    filtered_df = filter_by_keys(
        read_table(spark, odd_shop, c.RATINGS),
        spark.range(7, 9).toDF("user_id"),
        "user_id",
    )
    assert "PushedFilters: [In(user_id, [7,8])]" in get_physical_plan(filtered_df)
