"""Skew-resistant joins for data in which one product or user accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import SEED
from aislewise.limits import Limits
from aislewise.sources.scratch import SizedDataFrame, materialize, materialize_with_size

# Only the most frequent keys are salted; any other key holds less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_SALTS_PER_TASK = 4
# Hot key detection samples about this many rows from a key that is at the per-task row limit.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Above this many lookup rows per distinct fact key, prefiltering the lookup table is worth an extra scan of the facts.
_TABLE_ROWS_PER_LOOKUP_KEY = 4
_MAX_PUSHDOWN_KEYS = 20_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(table: SizedDataFrame) -> bool:
    """Return whether the table is within the broadcast size limit."""
    return table.byte_count <= Limits.of(table.rows.sparkSession).broadcast_bytes


def lookup_join(
    facts: DataFrame,
    table: DataFrame | SizedDataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    fan_out: int = 1,
    salt_by: str | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Join ``facts`` to the lookup ``table``. ``how`` is inner, left, left_semi or left_anti.

    The table is broadcast if its measured size is within the limit. Otherwise the join strategy is chosen from a sample
    of the facts. If they have few distinct keys, as in a micro-batch, the table is prefiltered to those keys. Hot keys
    are salted across several tasks, and their lookup rows are replicated for each salt.

    ``fan_out`` estimates the rows produced per fact row, so that keys are weighted by their cost. ``salt_by`` names a
    column that distinguishes fact rows with the same key, which avoids checkpointing the facts. ``is_even`` declares
    that the facts are evenly distributed over the table's keys, which skips sampling.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = materialize_with_size(table)
    hot_keys = None
    if not is_broadcastable(table) and not is_even:
        key_count, hot_keys = _sample_keys(facts, keys, fan_out)
        if key_count * _TABLE_ROWS_PER_LOOKUP_KEY < table.row_count:
            table = _prefilter_table(
                table, materialize_with_size(facts.select(*keys).distinct())
            )
    if is_broadcastable(table):
        return facts.join(F.broadcast(table.rows), keys, how)
    if hot_keys and hot_keys.row_count:
        return _salted_join(facts, table.rows, keys, how, hot_keys.rows, salt_by)
    # Force a sort-merge join: Spark's size estimate ignores exploded arrays, so it might broadcast this large table.
    return facts.join(table.rows.hint("merge"), keys, how)


def filter_by_keys(
    df: DataFrame, lookup: DataFrame | SizedDataFrame, key: str
) -> DataFrame:
    """Return the rows whose id in column ``key`` occurs in ``lookup``.

    Up to 20,000 distinct ids, as in a micro-batch, become an IN predicate that can be pushed down to the Parquet scan.
    """
    if not isinstance(lookup, SizedDataFrame) or lookup.row_count > _MAX_PUSHDOWN_KEYS:
        lookup = materialize_with_size(
            (lookup.rows if isinstance(lookup, SizedDataFrame) else lookup)
            .select(key)
            .distinct()
        )
    ids = lookup.rows.select(key).dropna()
    if lookup.row_count > _MAX_PUSHDOWN_KEYS:
        return lookup_join(df, lookup.bounding(ids), key, "left_semi")
    id_literals = ", ".join(
        f"{value:d}L" for value in ids.toArrow()[key].unique().sort().to_pylist()
    )
    return df.filter(f"{key} IN ({id_literals})" if id_literals else "false")


def _sample_keys(
    facts: DataFrame, keys: list[str], fan_out: int
) -> tuple[float, SizedDataFrame]:
    """Return an approximate upper bound on the distinct key count, and the hot keys with salt counts in ``_salts``."""
    facts_per_task = max(1, Limits.of(facts.sparkSession).rows_per_key // fan_out)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / facts_per_task)
    counts = materialize_with_size(
        facts.select(*keys).sample(fraction, SEED).groupBy(*keys).count()
    )
    salt_count = F.least(
        F.ceil(F.col("count") / (fraction * facts_per_task)), F.lit(_max_salts(facts))
    )
    hot_keys = counts.rows.select(*keys, salt_count.alias("_salts")).filter(
        "_salts > 1"
    )
    return counts.row_count / fraction, materialize_with_size(
        hot_keys.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS)
    )


def _prefilter_table(
    table: SizedDataFrame, fact_keys: SizedDataFrame
) -> SizedDataFrame:
    """Filter the table with a broadcast semi-join, or return it unchanged if the keys are too large to broadcast."""
    if not is_broadcastable(fact_keys):
        return table
    return materialize_with_size(
        table.rows.join(
            F.broadcast(fact_keys.rows), fact_keys.rows.columns, "left_semi"
        )
    )


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_by: str | None,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys), keys, "left").fillna(1, "_salts")

    if salt_by:
        hashed = facts.withColumn("_salt", F.xxhash64(salt_by))
    else:
        # Salting by row position also distributes duplicates. The checkpoint keeps salts stable across task retries.
        hashed = materialize(facts).withColumn(
            "_salt", F.xxhash64(F.monotonically_increasing_id())
        )
    # Null keys match nothing, but an outer or anti join would still send them all to one task.
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_count = F.expr(f"if({has_null}, {_max_salts(facts)}, _salts)")
    salted = with_salt_count(hashed).withColumn("_salt", F.pmod("_salt", salt_count))
    replicated = with_salt_count(table).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _max_salts(facts: DataFrame) -> int:
    return _SALTS_PER_TASK * Limits.of(facts.sparkSession).shuffle_tasks
