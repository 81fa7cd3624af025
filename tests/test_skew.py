"""Test that skew-aware operators split hot keys and return the same rows as their standard equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aislewise.operators import history, neighbourhoods
from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import rank_per_group, exclusive_running_totals
from aislewise.plans.popularity_sql import COLD_START_RECS
from aislewise.sources import collections as c
from aislewise.sources.tables import read_table
from tests.odd_shop import BUSY_USER
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_tuples,
    with_limits,
)


def make_skewed_rows(spark):
    """Return a DataFrame in which a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 700 END AS key"
    return spark.range(3_000).selectExpr("id", key_expr, "id % 7 AS amount")


@pytest.mark.parametrize("salt_by", [None, "id"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(cramped, how, salt_by):
    facts_df = make_skewed_rows(cramped)
    lookup_df = cramped.range(600).selectExpr("id % 500 AS key", "id AS value")
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how, salt_by=salt_by),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark):
    session = with_limits(spark, broadcastBytes=0, rowsPerKey=30)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        make_skewed_rows(session).select("key"), session.range(700).toDF("key"), "key"
    )
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        >= 6
    )


def test_lookup_table_is_broadcast_only_within_size_limit(cramped):
    facts_df = cramped.range(100)
    small_df = cramped.range(10)
    large_df = small_df.selectExpr("id", "explode(sequence(1, 100))")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, small_df, "id")
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(facts_df, large_df, "id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", ["id < 30", "id % 7 > 7"])
def test_large_lookup_is_prefiltered_by_small_fact_table_without_shuffle(
    cramped, how, condition
):
    facts_df = make_skewed_rows(cramped).filter(condition)
    lookup_df = cramped.range(9, 2_000).selectExpr("-id AS value", "id AS key")
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_ranks_continue_across_range_partitions_of_large_group(cramped):
    df = make_skewed_rows(cramped).dropna()
    order_by = [F.desc("amount"), "id"]
    expected_df = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        rank_per_group(df, "key", order_by, largest_group=3_000).select(
            expected_df.columns
        ),
        expected_df,
    )


@pytest.mark.parametrize("total", [F.sum, F.max])
def test_running_totals_continue_across_segments(spark, total):
    args = make_skewed_rows(spark), ["key"], ["id"], {"amount": total}
    assert_same_rows(
        exclusive_running_totals(*args, segment=F.expr("id div 400")),
        exclusive_running_totals(*args),
    )


def test_long_history_is_paginated(cramped, odd_shop):
    pages_df = history.build_history_pages(
        read_table(cramped, odd_shop, c.RATINGS)
    ).filter(F.col("user_id") == BUSY_USER)
    *full_page_sizes, last_page_size = [
        size
        for _, size in to_sorted_tuples(pages_df.selectExpr("page", "size(history)"))
    ]
    assert set(full_page_sizes) == {60} and 0 < last_page_size <= 60


def test_connected_components_converge_on_chain_and_star_graphs(spark):
    chain_edges_df = spark.range(1, 200).selectExpr(
        "id * 37 % 211 AS a", "(id + 1) * 37 % 211 AS b"
    )
    star_edges_df = spark.range(1_000, 1_300).selectExpr("id", "1150L")
    components_df = neighbourhoods.connected_components(
        chain_edges_df.union(star_edges_df)
    )
    sizes_df = components_df.groupBy("low").agg(F.count("*"), F.count_distinct("high"))
    assert to_sorted_tuples(sizes_df) == [(1, 199, 199), (1_000, 299, 299)]
