"""Test batch job outputs and idempotency."""

from math import sqrt

import pytest
from aislewise.operators import lists
from aislewise.sources import collections as c
from aislewise.sources.tables import read_table
from aislewise.streaming.counters import start_cooccurrence
from tests.support import RATINGS_SCHEMA, assert_same_rows


def test_prune_similarities_is_idempotent(spark, odd_shop):
    pruned_df = lists.prune_similarities(
        read_table(spark, odd_shop, c.SIMILARITY_LISTS)
    )
    assert_same_rows(lists.prune_similarities(pruned_df), pruned_df)
